"""Propose merges of duplicate teams, players and fixtures; `repairs.redirects` applies them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.duplicates import cluster_entities, group_duplicate_matches
from matchweave.identity.fixtures import deduplicate_fixtures
from matchweave.identity.mappings import with_labels
from matchweave.operators.lookup import lookup
from matchweave.store import Store
from matchweave.store.catalog import CANONICAL_TABLES
from matchweave.workspace import materialize


def apply_redirects(
    rows: DataFrame, redirects: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Replace each `old_id` in the given columns with its `new_id`, and flag the updated rows as `moved`."""
    redirected = rows.withColumn("moved", F.lit(False))
    for column in id_columns:
        replacements = redirects.selectExpr(
            f"old_id as {column}", "new_id as successor"
        )
        updates = {
            column: F.coalesce("successor", column),
            "moved": F.expr("moved or successor is not null"),
        }
        redirected = (
            lookup(redirected, replacements, [column])
            .withColumns(updates)
            .drop("successor")
        )
    return redirected.select(*rows.columns, "moved")


def get_smallest_ids(
    rows: DataFrame, group_column: str, id_column: str, mappings: DataFrame
) -> DataFrame:
    """Return each group's smallest id as `new_id`. Generated ids are ordered by label, not by hash."""
    labelled = with_labels(
        rows.select(group_column, id_column), mappings, label=id_column
    )
    return labelled.groupBy(group_column).agg(
        F.min_by(id_column, "label").alias("new_id")
    )


def _build_survivor_redirects(
    members: DataFrame, group_column: str, mappings: DataFrame
) -> DataFrame:
    members = materialize(members)
    with_survivors = lookup(
        members,
        get_smallest_ids(members, group_column, "canonical_id", mappings),
        [group_column],
    )
    return materialize(
        with_survivors.selectExpr(
            "canonical_id as old_id", "new_id", "entity_type"
        ).where("old_id != new_id")
    )


def propose_merges(store: Store) -> DataFrame:
    """Return redirects from each duplicate to its group's smallest id, for curators to review or apply directly.

    Fixtures are compared using the merged team ids, because match records of a duplicated club only share
    a team pair once the club is merged.
    """
    teams, players = (
        store.read(table.name).withColumn("entity_type", F.lit(entity_type))
        for entity_type, table in CANONICAL_TABLES.items()
    )
    clusters = cluster_entities(teams.unionByName(players, True))
    mappings = store.read("id_mappings")
    entity_redirects = _build_survivor_redirects(clusters, "cluster_id", mappings)
    merged_teams = materialize(
        apply_redirects(
            mappings.where("entity_type = 'team'"), entity_redirects, ["canonical_id"]
        )
    )
    # Deduplicate records that share an id from an earlier merge, so that each id has a single redirect target.
    match_groups = group_duplicate_matches(
        materialize(deduplicate_fixtures(store.read("matches"))), merged_teams
    )
    duplicate_matches = match_groups.where("listings > 1").withColumn(
        "entity_type", F.lit("match")
    )
    return entity_redirects.union(
        _build_survivor_redirects(duplicate_matches, "fixture_id", mappings)
    )
