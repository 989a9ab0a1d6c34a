"""Tests for importance resampling against a reference implementation that does not split text into lines."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

from matchweave.llm import jobs
from matchweave.llm.importance import (
    SegmentedCorpus,
    sample_by_importance,
    compute_importance_weights,
)
from tests.llm.corpora import make_text, write_corpus
from tests.support import create_df, collect_tuples

TEXTS = [
    None,
    "",
    "\n\n",
    "One",
    "Élan\n--\n\nÉLAN élan 😀\r\nA_b\n",
    "a\n" * 3000,
    make_text(1, 19),
    make_text(1, 20),
]
TEXTS += [
    make_text(2, 30_000),
    *(
        f"{make_text(n, 9)}\nAll rights reserved.\n\n{make_text(n % 5, 15)}"
        for n in range(60)
    ),
]
TARGET = [None, "élan A\nb", *[make_text(3, 15)] * 2]


def hash_features(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [
        crc32(feature) % 10_000
        for feature in (*words, *map(b" ".join, pairwise(words)))
    ]


def compute_reference_weights(texts, target_texts):
    source_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_features(text))
        for corpus in (texts, target_texts)
    )
    totals = source_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    for doc_id, buckets in enumerate(map(hash_features, texts)):
        yield doc_id, len(buckets), sum(map(log_ratios.get, buckets)) // max(
            len(buckets), 1
        )


def compute_gumbel_noise(doc_id):
    uniform = (int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def test_job_weights_scores_and_ranks_match_reference(spark, tmp_path):
    scored = [
        (*row, row[2] + compute_gumbel_noise(row[0]))
        for row in compute_reference_weights(TEXTS, TARGET)
    ]
    eligible = sorted(
        (-score, doc_id) for doc_id, n_features, _, score in scored if n_features >= 39
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(eligible[: len(eligible) // 4], 1)
    }
    data_dir = write_corpus(
        tmp_path, documents=[*enumerate(TEXTS)], benchmark=[*enumerate(TARGET)]
    )
    sampled_df = jobs.importance_sample(spark, data_dir)
    assert sorted(collect_tuples(sampled_df)) == [
        (*row, ranks.get(row[0])) for row in scored
    ]
    assert len(ranks) == 15 and {dtype for _, dtype in sampled_df.dtypes} == {"bigint"}


def test_weights_deduplicate_ids_and_treat_empty_target_as_uniform(spark):
    rows = [*enumerate(TEXTS[:8]), (7, TEXTS[7]), (6, "shorter"), (None, "no id")]
    docs_df = create_df(spark, "key long, body string, weight string", rows)
    weighted_df = compute_importance_weights(
        docs_df, docs_df.where("false"), id_column="key", text_column="body"
    )
    assert sorted(collect_tuples(weighted_df)) == list(
        compute_reference_weights(TEXTS[:8], [])
    )


def test_duplicate_lines_are_featurized_once(spark):
    segmented = SegmentedCorpus.of(
        create_df(spark, "id long, text string", [(1, "a b\nc\n?\na b"), (2, "a b")]),
        10_000,
    )
    assert collect_tuples(segmented.lines, "occurrences", "buckets") == [
        (1, hash_features("c")),
        (3, hash_features("a b")),
    ]
    assert collect_tuples(segmented.documents, "id", "buckets") == [
        (1, hash_features("b c a")[3:]),
        (2, []),
    ]


def test_sampling_breaks_score_ties_by_id(spark):
    weighted_df = create_df(
        spark,
        "doc_id long, n_features long, weight long",
        [(n, 99, -compute_gumbel_noise(n)) for n in (4, 2, 3, 1)],
    )
    sampled_df = sample_by_importance(weighted_df, percent=50)
    assert collect_tuples(sampled_df, "doc_id", "score", "rank") == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, None),
        (4, 0, None),
    ]
