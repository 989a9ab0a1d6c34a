"""Tests for cross-entropy difference scores against two pure-Python reference bigram models."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from matchweave.llm import jobs
from matchweave.llm.cross_entropy import fit_matched_models, score_cross_entropy
from tests.llm.corpora import (
    DOCS_SCHEMA,
    is_held_out,
    make_labelled_corpus,
    make_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, create_df

COLUMNS = ("doc_id", "n_tokens", "target_entropy", "background_entropy", "score")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def extract_bigrams(text, vocabulary):
    words = (word if word in vocabulary else "<unknown>" for word in tokenize(text))
    return list(pairwise(["<edge>", *words, "<edge>"]))


def fit_bigram_model(texts, vocabulary, discount):
    counts = Counter(
        bigram for text in texts for bigram in extract_bigrams(text, vocabulary)
    )
    context_counts = Counter()
    discounted_counts = Counter()
    for (context, _), count in counts.items():
        context_counts[context] += count
        discounted_counts[context] += max(count - discount, 0)
    smoothed_total = context_counts.total() + len(vocabulary) / 2
    unigram_probs = {
        word: (context_counts[word] + 0.5) / smoothed_total for word in vocabulary
    }

    def probability(context, word):
        total = max(context_counts[context], 1)
        return (
            max(counts[context, word] - discount, 0) / total
            + (1 - discounted_counts[context] / total) * unigram_probs[word]
        )

    assert sum(probability("<edge>", word) for word in vocabulary) == pytest.approx(1)
    return probability


def compute_reference_scores(target, background, rows, discount=1.0):
    counts = Counter(word for text in target for word in tokenize(text))
    vocabulary = {
        "<edge>",
        "<unknown>",
        *(word for word in counts if counts[word] >= 2),
    }
    bigrams_by_doc = defaultdict(list)
    models = [
        fit_bigram_model(texts, vocabulary, discount) for texts in (target, background)
    ]
    expected = []
    for doc_id, text in rows:
        bigrams_by_doc[doc_id] += extract_bigrams(text, vocabulary)
    for doc_id, bigrams in bigrams_by_doc.items():
        entropies = [
            -sum(math.log2(model(*bigram)) for bigram in bigrams) / len(bigrams)
            for model in models
        ]
        expected.append(
            dict(
                zip(
                    COLUMNS,
                    (doc_id, len(bigrams), *entropies, entropies[0] - entropies[1]),
                )
            )
        )
    return expected


@pytest.mark.parametrize(
    ("discount", "broadcast_words", "broadcast_bigrams"),
    [(1.0, 50, 40), (0.7, 50, 0), (1.0, 0, 40), (1.0, 10**6, 40)],
)
def test_scores_match_reference_regardless_of_broadcast_limits(
    spark, discount, broadcast_words, broadcast_bigrams
):
    target = [f"The cat sat—on the mat. {make_text(seed, 30)}" for seed in range(20)]
    rows = [
        *enumerate(
            [
                None,
                "",
                "?!",
                "the CAT sat on the mat",
                make_text(99, 20_000),
                *map(make_text, range(20, 60)),
            ]
        )
    ]
    rows += [(None, "no id"), (None, "the mat"), rows[5]]
    docs_df = create_df(spark, f"{DOCS_SCHEMA}, target string", rows)
    models = fit_matched_models(
        create_df(spark, DOCS_SCHEMA, enumerate(target)),
        docs_df,
        broadcast_words,
        discount=discount,
    )
    actual = collect_dicts(
        score_cross_entropy(docs_df, models, broadcast_bigrams=broadcast_bigrams)
    )
    assert_same_rows(
        actual,
        compute_reference_scores(target, [text for _, text in rows], rows, discount),
    )
    assert min(actual, key=lambda row: row["score"])["doc_id"] == 3


def test_rarest_words_in_large_vocabulary_are_not_mapped_to_unknown(
    spark, without_broadcast
):
    # The vocabulary is synthetic.
    target = [" ".join(f"w{index:05d}" for index in range(70_000))] * 2
    rows = [
        *enumerate(
            ["w69997 w69998 w69999", "x1 x2 x3", "w00001 w69998 x1 w69999 w00002"]
        )
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, rows)
    actual = collect_dicts(
        score_cross_entropy(
            docs_df,
            fit_matched_models(
                create_df(spark, DOCS_SCHEMA, enumerate(target)), docs_df
            ),
        )
    )
    assert_same_rows(
        actual, compute_reference_scores(target, [text for _, text in rows], rows)
    )
    entropies = {row["doc_id"]: row["target_entropy"] for row in actual}
    assert entropies[0] < entropies[1]


@pytest.mark.parametrize("target", [[], ["a b c", "a b c a"]])
def test_scores_out_of_vocabulary_words(spark, target):
    rows = [*enumerate(["a b new c", "new words", None])]
    corpus_df = create_df(spark, DOCS_SCHEMA, enumerate(target))
    models = fit_matched_models(corpus_df, corpus_df.where("false"), 1)
    assert_same_rows(
        collect_dicts(score_cross_entropy(create_df(spark, DOCS_SCHEMA, rows), models)),
        compute_reference_scores(target, [], rows),
    )


def test_job_scores_all_documents_against_clean_target_and_splits_long_words(
    spark, tmp_path
):
    tables = make_labelled_corpus(100)
    rows = [row[:2] for row in tables["documents"]]
    target = [
        text for doc_id, text in rows if doc_id % 7 > 1 and not is_held_out(doc_id)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, (100, "x" * 64 + "an")], labels=tables["labels"]
    )
    rows.append((100, "x" * 64 + " an"))
    expected = compute_reference_scores(target, [text for _, text in rows], rows)
    assert_same_rows(jobs.cross_entropy_differences(spark, data_dir), expected)
