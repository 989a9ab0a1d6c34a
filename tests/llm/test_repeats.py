"""Tests for suffix arrays against a naive sort, and for substring deduplication against a brute-force lookup."""

import os
import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from matchweave.llm import anchors, jobs
from matchweave.llm.arrays import to_byte_buffers
from matchweave.llm.repeats import remove_repeats
from matchweave.llm.suffix_arrays import (
    lcp_array,
    merge_sorted_runs,
    suffix_array,
    append_sentinels,
)
from tests.llm.corpora import make_text, replace_words, write_corpus
from tests.support import collect_dicts, create_df, collect_tuples


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["banana", "", "ban\0"],
        ["a" * 700, "a" * 700, "ab" * 90],
        [make_text(1)] * 2,
    ],
)
def test_suffix_and_lcp_arrays_match_naive_sort(texts):
    symbols = append_sentinels(*to_byte_buffers(pa.array(texts)))
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    order = suffix_array(symbols)
    assert (len(symbols) - order).tolist() == list(map(len, suffixes))
    assert lcp_array(symbols, order).tolist() == [
        0,
        *map(len, map(os.path.commonprefix, pairwise(suffixes))),
    ]


def test_sorted_runs_are_merged():
    rng = np.random.default_rng(1)
    runs = [
        np.sort(rng.integers(0, 50, size)).view([("key", "i8")])
        for size in (30, 0, 1, 200, 7)
    ]
    assert merge_sorted_runs(runs, "key")["key"].tolist() == sorted(
        np.concatenate(runs)["key"].tolist()
    )


@pytest.mark.parametrize("length", [1, 7, 50])
def test_every_window_has_one_content_defined_anchor(monkeypatch, length):
    monkeypatch.setattr(anchors, "HASHED_AT_ONCE", 97)
    texts = [make_text(1), "", "short", make_text(2) + make_text(1), "x" * 300, ""]
    data, offsets = to_byte_buffers(pa.array(texts))
    runs = anchors.find_anchor_runs(data, offsets, length)
    anchor_by_window = {}
    window_anchors = [
        (start, anchor)
        for first, end, anchor in zip(*runs[2:])
        for start in range(first, end)
    ]
    assert [start for start, _ in window_anchors] == [
        start for a, b in pairwise(offsets) for start in range(a, b - length + 1)
    ]
    assert all(
        anchor_by_window.setdefault(data[start : start + length].tobytes(), anchor)
        == anchor
        for start, anchor in window_anchors
    )


def compute_reference_removals(texts: dict, length: int) -> dict:
    """Return the removed spans and the remaining bytes for each document id."""
    seen, removals = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ], bytearray(len(text))
        for start in (start for start, window in enumerate(windows) if window in seen):
            removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        remaining = bytes(
            value for value, is_removed in zip(text, removal_mask) if not is_removed
        )
        removals[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining
    return removals


def make_texts_with_repeats() -> dict:
    rng = random.Random(1)
    boilerplate = make_text(1, 25)
    min_length_text = "é" * 24 + "ab"
    texts = [
        None,
        "",
        min_length_text,
        f"<{min_length_text}>",
        min_length_text[:-1],
        "z" * 9000,
        "z" * 5000 + make_text(2),
        make_text(3) * 2,
        "\0" * 60,
    ] * 2
    texts += [
        f"{make_text(seed, 12)} {boilerplate} {make_text(-seed, rng.randrange(4))}"
        for seed in range(100, 900)
    ]
    texts += [
        replace_words(make_text(4, 3000), {rng.randrange(3000): "other"})
        for _ in range(4)
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=200)) for _ in range(20)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("length", "shard_bytes"), [(50, 1500), (9, 50_000)])
def test_removed_spans_match_reference_for_any_shard_size(spark, length, shard_bytes):
    texts = make_texts_with_repeats()
    rows = [(doc_id, text, "clashes") for doc_id, text in texts.items()]
    rows += [rows[20], (rows[21][0], "shorter"), (None, rows[20][1])]
    docs_df = create_df(spark, "id long, body string, kept string", rows).repartition(3)
    result_rows = collect_dicts(
        remove_repeats(docs_df, length, shard_bytes, "id", "body")
    )
    actual = {
        row["id"]: ([tuple(span.values()) for span in row["removed"]], row["kept"])
        for row in result_rows
    }
    assert len(result_rows) == len(actual) and actual == compute_reference_removals(
        texts, length
    ) | {None: ([], rows[20][1].encode())}


def test_job_returns_sizes_and_digests(spark, tmp_path):
    texts = make_texts_with_repeats()
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in compute_reference_removals(texts, 50).items()
        for n_bytes in [len((texts[doc_id] or "").encode())]
    }
    assert (
        set(
            collect_tuples(
                jobs.repeated_passages(
                    spark, write_corpus(tmp_path, documents=list(texts.items()))
                )
            )
        )
        == expected
    )
