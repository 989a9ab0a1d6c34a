"""Tests for set sketch statistics, and for near-duplicate grouping against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from matchweave.llm import jobs, set_sketch, statements
from matchweave.llm.arrays import lengths_to_offsets
from matchweave.llm.near_duplicates import find_near_duplicate_groups
from tests.brute_force import find_connected_components
from tests.llm.corpora import DOCS_SCHEMA, make_text, replace_words, write_corpus
from tests.support import query_duckdb, assert_same_rows, create_df, collect_tuples


def build_sketches(*sets):
    return set_sketch.sketch_sets(
        np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
    )


def elements(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


@pytest.mark.parametrize("size", [3, 60, 6000])
def test_merged_sketches_equal_sketch_of_union(size):
    union = elements(size, size)
    first, second, empty_sketch, union_sketch = build_sketches(
        union[: 2 * size // 3], union[size // 3 :], union[:0], union
    )
    assert (
        np.array_equal(set_sketch.merge_sketches(first, second), union_sketch)
        and not empty_sketch.any()
    )
    assert np.array_equal(build_sketches(union[::-1])[0], union_sketch)


@pytest.mark.parametrize(
    ("only_first", "shared", "only_second"), [(15, 170, 15), (0, 17, 3), (900, 300, 0)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_register_match_rate(
    only_first, shared, only_second
):
    union_size = only_first + shared + only_second
    joint_estimates = []
    match_rates = []
    for union in (elements(seed, union_size) for seed in range(300)):
        first, second = build_sketches(union[: only_first + shared], union[only_first:])
        sizes = only_first + shared, np.array([shared + only_second])
        joint_estimates.append(
            set_sketch.estimate_similarity(first, sizes[0], second[None], sizes[1])[0]
        )
        match_rates.append(np.mean(first == second))
    assert (
        np.mean(joint_estimates)
        == pytest.approx(shared / union_size, abs=0.005)
        == np.mean(match_rates)
    )
    assert np.std(joint_estimates) <= 1.02 * np.std(match_rates) and min(
        joint_estimates
    ) > set_sketch.min_similarity_estimate(shared / union_size)


def test_groups_match_brute_force_when_large_bucket_is_split_into_blocks(spark):
    rng = random.Random(1)
    original = make_text(0, 150)
    edits = (
        {
            position: str(rng.random())
            for position in rng.sample(range(150), rng.randrange(6))
        }
        for _ in range(150)
    )
    texts = [replace_words(original, edit) for edit in edits]
    texts += [replace_words(text, {0: "twin"}) for text in texts[:40]]
    texts += [
        replace_words(make_text(1, 150), dict.fromkeys(range(0, 14 * step, 7), "chain"))
        for step in range(10)
    ]
    texts += [f"{make_text(2, 100)} {make_text(seed, 20)}" for seed in range(3, 60)]
    rng.shuffle(texts)
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    pairs = itertools.combinations_with_replacement(range(len(shingles)), 2)
    groups = find_connected_components(
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    expected = {
        (node, len(shingles[node]), min(group), node == min(group))
        for group in groups
        for node in group
    }
    rows = [*enumerate(texts), *[(0, texts[0], "repeated")] * 100, (None, original)]
    actual = collect_tuples(
        find_near_duplicate_groups(
            create_df(spark, f"{DOCS_SCHEMA}, id string", rows), block_rows=25
        )
    )
    assert set(actual) == expected and len(actual) == len(expected)


def test_text_duplicates_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    words = [f"w{number}" for number in range(23)]
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "one two",
        "one\x0btwo",
        "one two three",
        "É",
        "é",
        "a b",
    ]
    texts += [
        " ".join(words[:19]),
        " ".join(words[:22]),
        " ".join(words[5:]),
        "la " * 9,
        "la " * 4,
    ]
    texts += [make_text(1, 40_000), make_text(1, 39_000), make_text(1, 20_000)]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    expected = query_duckdb(data_dir, statements.TEXT_DUPLICATES)
    assert {row["doc_id"] for row in expected if not row["kept"]} == {5, 7, 13, 16, 18}
    assert_same_rows(jobs.text_duplicates(spark, data_dir), expected)
