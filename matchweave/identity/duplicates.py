"""Detect duplicate teams, players and fixtures in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.times import epoch_hour
from matchweave.identity.crowds import sample_dense_cluster_members
from matchweave.identity.fixtures import TEAM_PAIR
from matchweave.identity.mappings import with_team_ids
from matchweave.identity.scoring import (
    PLAYER_RULES,
    TEAM_RULES,
    MatchRules,
    assign_blocks,
    similar_items,
)
from matchweave.operators.components import connected_components
from matchweave.operators.lookup import lookup
from matchweave.workspace import (
    run_concurrently,
    materialize,
    materialize_with_count,
    union_all,
)

SAME_FIXTURE_HOURS = 12
DENSE_CLUSTER_PIVOTS = 32
MIN_DENSE_CLUSTER_FRACTION = 0.02


def _edges_between(some: DataFrame, others: DataFrame, rules: MatchRules) -> DataFrame:
    """Build edges that yield the same connected components as all automatic matches between two sets of entities.

    If two items are similar, all their members are neighbours. To avoid emitting every pair, each item gets a
    representative member: the two representatives are linked, and each other member is linked to its representative.
    """
    probes = assign_blocks(some, rules, rules.accept, "probe", "canonical_id")
    candidates = assign_blocks(others, rules, rules.accept, "offer", "canonical_id")
    pairs = similar_items(probes, candidates)
    member_edges = [
        lookup(
            members,
            pairs.select(item_column, representative_column)
            .toDF("item", "b")
            .distinct(),
            ["item"],
            "inner",
        )
        for members, item_column, representative_column in (
            (probes, "item", "leader"),
            (candidates, "offered_item", "offered_leader"),
        )
    ]
    representative_edges = pairs.selectExpr("leader as a", "offered_leader as b")
    return representative_edges.union(
        union_all(member_edges).select("member", "b")
    ).where("a != b")


def _build_match_edges(entities: DataFrame, rules: MatchRules) -> DataFrame:
    """Build edges that yield the same connected components as all automatic matches within one entity type.

    Each dense cluster is expanded from a few pivot members. It is then known to be connected, so it only needs
    to be compared with the entities outside it.
    """
    edges = []
    remaining = entities.where(f"entity_type = '{rules.entity_type}'")
    remaining_count = remaining.count()
    while (
        pivots := sample_dense_cluster_members(
            remaining,
            remaining_count,
            rules,
            rules.accept,
            "canonical_id",
            DENSE_CLUSTER_PIVOTS,
        )
    ) is not None:
        components = connected_components(
            _edges_between(
                remaining.join(pivots, "canonical_id", "left_semi"), remaining, rules
            )
        )
        largest_component, size = (
            components.groupBy("component").count().orderBy(F.desc("count")).first()
        )
        if size < MIN_DENSE_CLUSTER_FRACTION * remaining_count:
            break
        dense_cluster = components.where(F.col("component") == largest_component).toDF(
            "canonical_id", "leader"
        )
        cluster_members = remaining.join(dense_cluster, "canonical_id", "left_semi")
        remaining, remaining_count = materialize_with_count(
            remaining.join(dense_cluster, "canonical_id", "left_anti")
        )
        edges += [
            dense_cluster.toDF("a", "b"),
            _edges_between(remaining, cluster_members, rules),
        ]
    return union_all([*edges, _edges_between(remaining, remaining, rules)])


def cluster_entities(entities: DataFrame) -> DataFrame:
    """Cluster canonical entities that would be linked automatically, either directly or transitively.

    `entities` has `canonical_id`, `entity_type`, `normalized_name` and the context columns of both types. Returns
    the entities in clusters of two or more, with the cluster's smallest id as `cluster_id` and its `cluster_size`.
    """
    spark = entities.sparkSession
    edges = run_concurrently(
        spark,
        lambda rules: _build_match_edges(entities, rules),
        [TEAM_RULES, PLAYER_RULES],
    )
    members = connected_components(union_all(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = (
        lookup(members, clusters, ["component"])
        .withColumnRenamed("node", "canonical_id")
        .drop("component")
    )
    return entities.select("canonical_id", "entity_type").join(
        clustered, "canonical_id"
    )


def group_duplicate_matches(
    matches: DataFrame, mappings: DataFrame, max_hours: int = SAME_FIXTURE_HOURS
) -> DataFrame:
    """Group match records of the same fixture: same teams, with consecutive kickoff hours at most `max_hours` apart.

    Each `canonical_id` gets its group's smallest id as `fixture_id`, the number of `listings` and `sources`,
    and a `score_conflict` flag that is set if the group's finished records disagree on the score.

    This is gap-based sessionization: a new group starts wherever the gap between kickoff hours exceeds the limit.
    Only each team pair's distinct hours are sorted, so window partitions are bounded by the time range.
    """
    slot_key = [*TEAM_PAIR, "hour"]
    has_result = (
        "status = 'finished' and home_score is not null and away_score is not null"
    )
    score_expr = f"if({has_result}, (home_score, away_score), null)"
    match_records = materialize(
        with_team_ids(matches, mappings).select(
            "canonical_id",
            "source",
            *TEAM_PAIR,
            epoch_hour("kickoff_utc").alias("hour"),
            F.expr(score_expr).alias("score"),
        )
    )
    slots = (
        match_records.dropna(subset=TEAM_PAIR)
        .groupBy(*slot_key)
        .agg(
            F.expr("min(canonical_id) as first_id"),
            F.expr("count(*) as listings"),
            F.expr("collect_set(source) as sources"),
            F.expr("min(score) as least_score"),
            F.expr("max(score) as greatest_score"),
        )
    )
    hour_window = Window.partitionBy(*TEAM_PAIR).orderBy("hour")
    sessionized = slots.withColumn(
        "gap", F.col("hour") - F.lag("hour").over(hour_window)
    ).withColumn("fixture", F.count_if(F.col("gap") > max_hours).over(hour_window))
    fixture_window = f"over (partition by {', '.join(TEAM_PAIR)}, fixture)"
    fixtures = sessionized.selectExpr(
        *slot_key,
        f"min(first_id) {fixture_window} as fixture_id",
        f"sum(listings) {fixture_window} as listings",
        f"bigint(size(array_distinct(flatten(collect_set(sources) {fixture_window})))) as sources",
        f"min(least_score) {fixture_window} != max(greatest_score) {fixture_window} as score_conflict",
    )
    return lookup(match_records, materialize(fixtures), slot_key).selectExpr(
        "canonical_id",
        "coalesce(fixture_id, canonical_id) as fixture_id",
        "coalesce(listings, 1) as listings",
        "coalesce(sources, 1) as sources",
        "coalesce(score_conflict, false) as score_conflict",
    )
