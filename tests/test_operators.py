"""Compare operators with plain Python implementations, using low size limits to exercise the large-input code paths."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matchweave.operators.components import connected_components
from matchweave.operators.first_come import first_come_winners
from matchweave.operators.lookup import lookup
from matchweave.operators.nearest import nearest_within
from matchweave.operators.picking import earliest_per_key, latest_per_key
from matchweave.operators.similarity import similar_texts
from matchweave.operators.spans import spans_at
from matchweave.operators.timeline import Timeline
from matchweave.session import FORCE_SKEW_JOIN_KEY
from tests import brute_force
from tests.support import create_df, collect_tuples, utc


def test_latest_and_earliest_per_key_return_whole_rows_including_nulls(spark):
    df = create_df(
        spark,
        "key string, turn int, value string",
        [("a", 1, "old"), ("a", 2, None), (None, 3, "x")],
    )
    assert set(
        collect_tuples(latest_per_key(df, ["key"], ["turn"], rows=F.count("*")))
    ) == {
        ("a", 2, None, 2),
        (None, 3, "x", 1),
    }
    assert set(collect_tuples(earliest_per_key(df, ["key"], ["turn"]))) == {
        ("a", 1, "old"),
        (None, 3, "x"),
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_skewed_key_across_tasks_in_any_session(spark, how):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN_KEY)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k"
    )
    facts_df = session.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 7, id) as key", "xxhash64(id) as noise"
    )
    joined_df = lookup(
        facts_df, session.range(400_000).selectExpr("id as key"), ["key"], how
    )
    tasks_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.collect_set("task"), F.max("noise"))
    )
    assert (
        tasks_df.agg(F.max(F.size("collect_set(task)")), F.max("max(noise)")).first()[0]
        >= 4
    )


@pytest.mark.parametrize("chunks", [1, 7])
def test_timeline_computes_lag_and_running_totals_across_chunks(spark, chunks):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), turn, rng.randrange(9)) for turn in range(200)]
    timeline = Timeline.of(
        create_df(spark, "key string, turn int, value int", rows),
        ["key"],
        [F.desc("turn")],
        chunks,
    )
    result_df = (
        timeline.with_previous("previous", F.col("value"))
        .with_running_totals(total=F.col("value"))
        .rows
    )
    expected = set()
    for key, turn, value in rows:
        preceding = [
            other_value
            for other_key, other_turn, other_value in rows
            if other_key == key and other_turn > turn
        ]
        expected.add(
            (turn, preceding[0] if preceding else None, value + sum(preceding))
        )
    assert set(collect_tuples(result_df, "turn", "previous", "total")) == expected


def test_spans_at_joins_points_to_containing_intervals(spark):
    rng = random.Random(2)
    points = [(rng.choice("ab"), rng.randrange(-40, 40)) for _ in range(60)] + [
        ("a", 10**15)
    ]
    intervals = [
        (rng.choice("abc"), start, rng.choice([None, start, start + 1, start + 25]))
        for start in range(-45, 45)
    ]
    result_df = spans_at(
        create_df(spark, "key string, at long", points),
        create_df(spark, "key string, start long, end long", intervals),
        ["key"],
        10,
    )
    expected = [
        (start, point)
        for (key, start, end), (point_key, point) in itertools.product(
            intervals, set(points)
        )
        if key == point_key and start <= point and (end is None or point < end)
    ]
    assert sorted(collect_tuples(result_df, "start", "at")) == sorted(expected)


def test_nearest_within_searches_both_directions_and_across_time_buckets(spark):
    rng = random.Random(3)

    def make_random_timestamp():
        return utc("2026-01-01") + timedelta(minutes=30 * rng.randrange(48 * 45))

    probes = [
        (rng.choice(["a", "b", None]), make_random_timestamp()) for _ in range(900)
    ]
    targets = [
        (rng.choice(["a", "b", None]), make_random_timestamp(), f"t{i}")
        for i in range(200)
    ]
    expected = set()
    for key, probe_ts in probes:
        candidates = (
            (
                abs(target_ts - probe_ts),
                name,
                abs(target_ts.timestamp() // 3600 - probe_ts.timestamp() // 3600),
            )
            for target_key, target_ts, name in targets
            if target_key == key
        )
        if key and (
            within_tolerance := [
                candidate for candidate in candidates if candidate[2] <= 12
            ]
        ):
            expected.add((key, probe_ts, *min(within_tolerance)[1:]))
    result_df = nearest_within(
        create_df(spark, "key string, at timestamp", probes),
        create_df(spark, "key string, at timestamp, target string", targets),
        ["key"],
        12,
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_chain_star_and_random_graphs(
    spark, edges_per_task
):
    rng = random.Random(4)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(200)] + [
        ("hub", f"leaf{n}") for n in range(150)
    ]
    edges += [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(80)] + [
        ("alone", "alone")
    ]
    labels = collect_tuples(
        connected_components(
            create_df(spark, "a string, b string", edges), edges_per_task
        )
    )
    components = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert components == set(
        map(frozenset, brute_force.find_connected_components(edges))
    )
    assert len(labels) == sum(map(len, components))


@pytest.mark.parametrize("conflicts_per_task", [0, 100, 10_000])
def test_first_come_winners_matches_sequential_greedy_allocation(
    spark, conflicts_per_task
):
    rng = random.Random(5)
    claims = {turn: {str(rng.randrange(70)) for _ in range(2)} for turn in range(80)}
    requests = {
        turn: {str(rng.randrange(70)) for _ in range(rng.randrange(3))}
        for turn in claims
    }
    expected = []
    for turn in claims:
        if requests[turn].isdisjoint(item for _, item in expected):
            expected += [(turn, item) for item in claims[turn]]
    input_dfs = (
        create_df(
            spark,
            "turn int, item string",
            [(t, item) for t in side for item in side[t]],
        )
        for side in (requests, claims)
    )
    assert sorted(
        collect_tuples(
            first_come_winners(*input_dfs, conflicts_per_task), "turn", "item"
        )
    ) == sorted(expected)


@pytest.mark.parametrize("texts_per_tile", [20, 10_000])
def test_similarity_join_finds_all_pairs_at_each_threshold(spark, texts_per_tile):
    rng = random.Random(6)
    alphabet = "abcdefg $星𠀀"

    def apply_random_edits(text):
        for _ in range(rng.randrange(len(text) // 2 + 2)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(
                [rng.choice(alphabet) + text[pos:], text[pos + 1 :]]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 5, 8, 9, 12, 17, 24, 40, 70)
    ] + ["a" * 30]
    probes, candidates = (
        {apply_random_edits(base_text) for base_text in base_texts for _ in range(9)}
        for _ in range(2)
    )
    thresholds = (40, 66, 70, 72, 75, 80, 82, 90, 94, 100)
    input_dfs = (
        create_df(
            spark,
            "block string, text string, min_ratio int, member int",
            [(str(t), text, t, 0) for t in thresholds for text in side],
        )
        for side in (probes, candidates)
    )
    expected = [
        (str(threshold), probe, candidate, brute_force.text_ratio(probe, candidate))
        for threshold, probe, candidate in itertools.product(
            thresholds, probes, candidates
        )
        if brute_force.text_ratio(probe, candidate) >= threshold
    ]
    result_df = similar_texts(*input_dfs, texts_per_tile)
    assert sorted(
        collect_tuples(result_df, "block", "text", "offered_text", "ratio")
    ) == sorted(expected)
