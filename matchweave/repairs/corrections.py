"""Undo false merges by replacing incorrect mappings with curator overrides and reassigning the affected facts.

Stored facts do not retain their source ids, and a false merge may have overwritten other facts. Each load's raw
rows are therefore replayed twice, with the incorrect and the corrected mappings, and only the keys whose results
differ are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.curation import preview_override_effects
from matchweave.identity.mappings import (
    filter_mappings,
    with_canonical_ids,
    with_labels,
)
from matchweave.operators.differences import side_by_side
from matchweave.operators.lookup import prepare_join_ids
from matchweave.sources.runner import LoadContext, Source, read_loaded_rows
from matchweave.store import Change, Delete, Store, Upsert
from matchweave.store.catalog import MAPPING_KEY
from matchweave.workspace import (
    run_concurrently,
    materialize,
    materialize_with_count,
    scratch_scope,
    union_all,
)

# Maps each fact table to the id column of the entity that its rows belong to.
FACT_OWNER_COLUMNS = {
    "squad_valuations": "player_canonical_id",
    "player_ratings": "player_canonical_id",
    "injury_reports": "player_canonical_id",
    "xg_records": "match_canonical_id",
    "odds_snapshots": "match_canonical_id",
}
# Per profile table, maps each canonical id column to its entity type and source id column.
PROFILE_IDS = {
    "teams": {"canonical_id": ("team", "source_id")},
    "players": {
        "canonical_id": ("player", "source_id"),
        "team_canonical_id": ("team", "team_source_id"),
    },
}
_COMMIT_NUMBER_EXPR = "zeroifnull(commit_number) as commit_number"


def _corrected_profiles(store: Store, table: str, corrections: DataFrame) -> Upsert:
    profiles = store.read(table).withColumn("is_wrong", F.lit(False))
    for column, (entity_type, source_id_col) in PROFILE_IDS[table].items():
        mapped_df = with_canonical_ids(
            profiles, filter_mappings(corrections, entity_type), right_id=source_id_col
        )
        updates = {
            column: F.coalesce("right_id", column),
            "is_wrong": F.expr("is_wrong or right_id is not null"),
        }
        profiles = mapped_df.withColumns(updates).drop("right_id")
    return Upsert(table, profiles.where("is_wrong").drop("is_wrong"), unique_keys=True)


def _diff_upserts(old: Upsert, new: Upsert, keys: Sequence[str]) -> list[Change]:
    """Build changes that delete the keys whose rows differ between the upserts, then apply `new` to those keys only."""
    signed_df = old.rows.withColumn("sign", F.lit(-1)).union(
        new.rows.withColumn("sign", F.lit(1))
    )
    diff_df = (
        signed_df.groupBy(*new.rows.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
    changed_keys = materialize(diff_df.select(*keys).distinct())
    join_condition = [new.rows[key].eqNullSafe(changed_keys[key]) for key in keys]
    return [
        Delete(new.table, changed_keys),
        replace(new, rows=new.rows.join(changed_keys, join_condition, "left_semi")),
    ]


def _combine_upserts(upserts: Sequence[Upsert]) -> Upsert:
    """Combine upserts into one that is equivalent to applying them in order."""
    combined_df = union_all(
        upsert.rows.withColumn("load_turn", F.lit(index))
        for index, upsert in enumerate(upserts)
    )
    return Upsert(upserts[0].table, combined_df, ["load_turn", *upserts[0].order])


def _corrected_facts(
    store: Store,
    wrong_mappings: DataFrame,
    right_mappings: DataFrame,
    run_at: datetime,
    source: Source,
) -> list[Change]:
    loaded_df = read_loaded_rows(store, source)
    id_col = source.locator[0]
    commits = sorted(
        commit for (commit,) in loaded_df.select("commit_number").distinct().collect()
    )
    raw_df = source.read(store.spark).join(
        prepare_join_ids(loaded_df.select(id_col)), id_col, "left_semi"
    )
    valid_df = materialize(
        source.validate(raw_df).where("reason is null").drop("reason")
    )

    def filter_by_commit(commit: int) -> DataFrame:
        return valid_df.join(
            prepare_join_ids(
                loaded_df.where(F.col("commit_number") == commit).select(id_col)
            ),
            id_col,
            "left_semi",
        )

    records_by_commit = {
        commit: filter_by_commit(commit) if len(commits) > 1 else valid_df
        for commit in commits
    }

    def replay_load(mappings: DataFrame, commit: int) -> list[Change]:
        """Replay a load with the mappings visible to it: those from earlier commits, plus its own team mappings."""
        commit_col = F.col("commit_number")
        context = LoadContext(
            store, run_at, source.feed, mappings.where(commit_col < commit)
        )
        return source.translate(
            records_by_commit[commit],
            filter_mappings(mappings.where(commit_col <= commit), "team"),
            context,
        )

    def build_changes_by_table(mappings: DataFrame) -> list[Sequence[Change]]:
        return list(
            zip(*run_concurrently(store.spark, partial(replay_load, mappings), commits))
        )

    changes = []
    for old, new in zip(
        *run_concurrently(
            store.spark, build_changes_by_table, [wrong_mappings, right_mappings]
        )
    ):
        if (table := new[0].table) in FACT_OWNER_COLUMNS:
            changes += _diff_upserts(
                _combine_upserts(old), _combine_upserts(new), store.table(table).keys
            )
        elif table == "id_mappings":
            changes += new
    return changes


def correct_mappings(store: Store, sources: Sequence[Source], run_at: datetime) -> None:
    """Atomically replace mappings that conflict with manual overrides and repair the facts loaded from `sources`.

    The repaired facts match what the original loads would have written with the corrected mappings. Raw rows that
    were never loaded are excluded. This is a no-op if no override is blocked by an existing mapping.
    """
    with scratch_scope(store.spark), store.transaction() as transaction:
        mappings = store.read("id_mappings").selectExpr(
            *MAPPING_KEY, "canonical_id", _COMMIT_NUMBER_EXPR
        )
        blocked = preview_override_effects(
            store.read("manual_overrides"), mappings
        ).where("effect = 'blocked'")
        blocked_with_commit = blocked.join(
            mappings.drop("canonical_id"), list(MAPPING_KEY)
        )
        corrections, count = materialize_with_count(
            blocked_with_commit.select(mappings.columns)
        )
        if not count:
            return
        corrected = materialize(
            mappings.join(corrections, list(MAPPING_KEY), "left_anti").union(
                corrections
            )
        )
        fact_changes = run_concurrently(
            store.spark,
            partial(_corrected_facts, store, mappings, corrected, run_at),
            sources,
        )
        transaction.apply(
            Upsert(
                "id_mappings",
                corrections.withColumn("mapped_at", F.lit(run_at)),
                unique_keys=True,
            ),
            *(_corrected_profiles(store, table, corrections) for table in PROFILE_IDS),
            *(change for changes in fact_changes for change in changes),
        )


def fact_differences(store: Store, before: Mapping[str, DataFrame]) -> DataFrame:
    """Count the keys removed, added and changed since the `before` snapshot, per fact table and affected entity."""

    def diff_table(table: str) -> DataFrame:
        return (
            side_by_side(before[table], store.read(table), store.table(table).keys)
            .groupBy(
                F.lit(table).alias("table_name"),
                F.col(FACT_OWNER_COLUMNS[table]).alias("owner_id"),
            )
            .agg(
                F.expr("count_if(after is null) as removed"),
                F.expr("count_if(before is null) as added"),
                F.expr("count_if(before != after) as changed"),
                F.expr("count(after) as rows_after"),
            )
        )

    diff_df = union_all(map(diff_table, FACT_OWNER_COLUMNS)).where(
        "removed + added + changed > 0"
    )
    labelled_df = with_labels(
        diff_df,
        store.read("id_mappings").where("entity_type = 'match'"),
        owner_ref="owner_id",
    )
    return labelled_df.select(
        "table_name", "owner_ref", "removed", "added", "changed", "rows_after"
    )
