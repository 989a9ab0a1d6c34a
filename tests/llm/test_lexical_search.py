"""Tests for ranked lexical search against brute-force scoring of every query-document pair."""

import math
import re
import sys
from collections import Counter

import numpy as np
import pytest

from matchweave.llm import jobs, lexical_search, statements
from matchweave.llm.lexical_search import (
    PostingCursor,
    accumulate_postings,
    build_lexical_index,
    search_lexically,
    walk,
)
from tests.llm.corpora import make_text, write_corpus
from tests.support import query_duckdb, assert_same_rows, create_df, collect_tuples

TEXTS = [
    None,
    "",
    "?!",
    "Élan ÉLAN élan",
    "AN an_ber\ncO",
    make_text(1, 30_000),
    *[make_text(2)] * 30,
    *map(make_text, range(150)),
]
DOCUMENTS = [(1000 - 7 * i, text) for i, text in enumerate(TEXTS)]
ITEMS = [
    *enumerate(
        [
            None,
            "",
            "unknown",
            "Élan",
            "an an an BER",
            make_text(2),
            *(make_text(n, 12) for n in range(3, 20)),
        ]
    )
]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_reference_hits(queries, top_k):
    term_freqs_by_doc = {
        doc_id: Counter(tokenize(text)) for doc_id, text in DOCUMENTS if tokenize(text)
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    total_tokens = sum(map(Counter.total, term_freqs_by_doc.values()))

    def score_term(term, term_freqs):
        idf = math.floor(
            1000
            * math.log((2 * len(term_freqs_by_doc) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (
                1000 * term_freqs[term]
                + 12
                * (
                    75
                    + 25 * term_freqs.total() * len(term_freqs_by_doc) // total_tokens
                )
            )
        )

    for item_id, text in queries:
        ranked = sorted(
            (-sum(score_term(term, term_freqs) for term in tokenize(text)), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        )


@pytest.fixture(scope="module")
def index(spark):
    rows = [*DOCUMENTS, DOCUMENTS[8], (DOCUMENTS[9][0], "shorter"), (None, "Élan")]
    return build_lexical_index(
        create_df(spark, "doc_id long, text string, term int", rows).repartition(3),
        20_000,
    )


@pytest.mark.parametrize(("short_share", "results"), [(0, 3), (0.3, 20), (1, 500)])
def test_hits_match_reference_for_any_short_posting_list_threshold(
    spark, index, monkeypatch, short_share, results
):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 8)
    monkeypatch.setattr(lexical_search, "SEGMENTS_PER_TILE", 4)
    queries_df = create_df(
        spark,
        "item_id long, text string, score int",
        [*ITEMS, ITEMS[4], (5, "an"), (None, "ber")],
    )
    hits = collect_tuples(search_lexically(index, queries_df, results, short_share))
    assert Counter(hits) == Counter(
        compute_reference_hits([*ITEMS, (None, "ber")], results)
    )


def test_long_low_scoring_posting_list_is_pruned_once_accumulators_fill_heap():
    long_cursor = PostingCursor(
        [*range(1000), sys.maxsize], [1] * 1000, weight=2, bound=2
    )
    heap = []
    short_postings = [
        (np.array([0, 1, 500]), np.array([5, 5, 4]), 2),
        (np.array([500, 900]), np.array([3, 1]), 1),
    ]
    assert (
        walk(
            [long_cursor, accumulate_postings(short_postings, 1000)],
            range(1000),
            heap,
            wanted=2,
        )
        == 4
    )
    assert sorted(heap) == [(12, 0), (13, -500)]


def test_job_matches_reference_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS, benchmark=[*ITEMS, ITEMS[4]])
    expected = query_duckdb(data_dir, statements.BENCHMARK_MATCHES)
    assert sorted(tuple(row.values()) for row in expected) == list(
        compute_reference_hits(ITEMS, 20)
    )
    assert_same_rows(jobs.benchmark_matches(spark, data_dir), expected)
