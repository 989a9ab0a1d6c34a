"""Tests for source mixing against iterative budget reallocation and a per-source sort by hash."""

from collections import Counter, defaultdict

import pytest

from matchweave.llm import mixing
from tests.support import collect_dicts, create_df, collect_tuples


def compute_reference_allocation(sizes, weights, budget):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 2 * sizes[source]
            for source in unallocated
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: budget_per_weight * weights[source] for source in unallocated
        }
        unallocated -= targets.keys()
    return targets


def test_nested_mixes_approximate_targets_by_selecting_lowest_hashes(spark):
    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    sizes_df = spark.range(0, 20_000, 1, 3).selectExpr(
        "id as doc_id",
        "get(array('a', 'a', 'a', 'a', 'b', 'b', 'é', 'B'), int(id % 9)) as source",
        "id * 7 % 50 as size",
    )
    plan = mixing.plan_mixes(
        sizes_df, mixing.repeating_weights([3, 1, 2]), shares=[0.1, 1.5, 3]
    )
    hashed_df = mixing.count_copies(sizes_df, plan).selectExpr(
        "*", "xxhash64(0, doc_id) >>> 4 as hash"
    )
    mixes = defaultdict(list)
    copies = defaultdict(list)
    for row in sorted(
        collect_dicts(hashed_df), key=lambda row: (row["share"], row["hash"])
    ):
        mixes[row["share"], row["source"]].append(row)
        copies[row["doc_id"]].append(row["copies"])
    totals = {
        source: sum(row["size"] for row in mixes[3, source]) for source in weights
    }
    for (share, source), rows in mixes.items():
        target = compute_reference_allocation(
            totals, weights, share * sum(totals.values())
        )[source]
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            totals[source],
            pytest.approx(target),
        )
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= 25
        counts = [row["copies"] for row in rows]
        assert counts == sorted(counts, reverse=True) and counts[0] - counts[-1] <= 1
    assert len(copies) == 20_000 and all(
        small <= medium <= large == 2 for small, medium, large in copies.values()
    )


def test_mix_preserves_columns_on_edge_cases_without_python_udfs_or_sorts(
    spark, capsys
):
    rows = [
        (1, "a", "one word\x0btwo"),
        (1, "a", "one word\x0btwo"),
        (None, "a", "w " * 50_000),
        (2, "a", None),
    ]
    rows += [(3, "blank", " \n"), (4, None, "no weight")]
    docs_df = create_df(
        spark,
        "doc_id long, source string, text string, copies string, size string",
        rows,
    )
    sizes_df = mixing.measure_sizes(docs_df)
    assert collect_tuples(sizes_df, "doc_id", "size") == [
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 2),
        (None, 50_000),
    ]
    mixed_df = mixing.apply_mix(
        docs_df,
        mixing.plan_mixes(
            sizes_df, mixing.named_weights({"a": 1, "blank": 5}), shares=[9]
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_dicts(mixed_df)) == {
        1: 4,
        2: 2,
        None: 2,
    }
    mixed_df.explain()
    physical_plan = capsys.readouterr().out
    assert "Python" not in physical_plan and "Sort" not in physical_plan
