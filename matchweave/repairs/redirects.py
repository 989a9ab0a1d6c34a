"""Retire canonical ids by redirecting every reference in the store to their replacements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.mappings import with_labels
from matchweave.identity.merging import apply_redirects
from matchweave.operators.lookup import prepare_join_ids, lookup
from matchweave.operators.picking import earliest_per_key
from matchweave.store import Append, Change, Merge, Store, Table, Upsert
from matchweave.store.catalog import ODDS_SNAPSHOTS
from matchweave.store.folders import TableFolders
from matchweave.store.tables import PERIOD_COLUMN
from matchweave.streaming.prices import CLOSING_LINES, PRICE_BARS, fold_bars
from matchweave.workspace import (
    run_concurrently,
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
    materialize_with_metrics,
    union_all,
)

# Lets consumers resolve a retired id to its replacement with a single lookup.
ID_REDIRECTS = Table(
    "id_redirects",
    "old_id string not null, new_id string not null, entity_type string not null, merged_at timestamp",
    ("old_id",),
)
# Column name suffixes that identify canonical id columns in any table.
ID_COLUMNS = ("canonical_id", "candidate_id", "home_team_id", "away_team_id", "new_id")
# SQL sort keys for price rows with conflicting keys. The row that would have been kept under a single id sorts first.
_ROW_ID_DESC = "row_id is null, ~row_id"
LATEST_FIRST = {
    ODDS_SNAPSHOTS.name: _ROW_ID_DESC,
    CLOSING_LINES.name: f"-unix_micros(captured_at), {_ROW_ID_DESC}",
}


def _id_columns(table: Table) -> list[str]:
    return [name for name in table.schema.names if name.endswith(ID_COLUMNS)]


def _rows_referencing(table: Table, df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that reference one of `ids` in any id column. `ids` must be distinct."""
    flagged = df
    flag_columns = {column: f"_cites_{column}" for column in _id_columns(table)}
    for column, flag_column in flag_columns.items():
        flagged = lookup(
            flagged, ids.toDF(column).withColumn(flag_column, F.lit(True)), [column]
        )
    return flagged.where(" or ".join(flag_columns.values())).select(df.columns)


@dataclass(frozen=True)
class _DeleteByIds(Change):
    """Delete the rows in `folders` that reference any of the ids in `rows`. Only id columns are compared."""

    folders: Sequence[str]

    def apply(self, stored: TableFolders) -> tuple[TableFolders, int]:
        affected = stored.only(self.folders)
        remaining = affected.scan()
        for column in _id_columns(stored.table):
            remaining = lookup(remaining, self.rows.toDF(column), [column], "left_anti")
        return (stored - affected) | stored.write(remaining)[0], 0


def _resolve_redirect_chains(redirects: DataFrame, existing: DataFrame) -> DataFrame:
    """Resolve each redirect to its final target, also following the `existing` redirects.

    Each iteration halves the chain lengths, so an iteration that resolves no chain indicates a cycle.
    """
    edges = redirects.withColumn("is_new", F.lit(True)).unionByName(existing, True)
    previous_count = None
    while True:
        edges, updated_count = materialize_with_count(
            apply_redirects(edges.drop("moved"), edges, ["new_id"]).distinct(), "moved"
        )
        if not updated_count:
            return edges.where("is_new").select("old_id", "new_id", "entity_type")
        if updated_count == previous_count:
            raise ValueError("the redirects lead in a circle")
        previous_count = updated_count


def _resolve_key_conflicts(
    table: Table, stored: DataFrame, moved: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the moved rows that rank first for their new key, among both moved and existing rows."""
    id_keys = [key for key in table.keys if key in _id_columns(table)]
    if not id_keys:
        return moved
    candidates = moved.unionByName(
        table.by_key(stored, moved, "left_semi").withColumn("moved", F.lit(False))
    )
    old_ids = {f"_old_{key}": F.col(f"_were.{key}") for key in id_keys}
    labelled = with_labels(
        candidates.withColumns(old_ids),
        mappings,
        **{f"{name}_ref": name for name in old_ids},
    )
    key_changed = " or ".join(f"not {key} <=> _were.{key}" for key in id_keys)
    sort_keys = [
        LATEST_FIRST.get(table.name, "0"),
        key_changed,
        "not moved",
        *(f"{name}_ref" for name in old_ids),
    ]
    deduplicated = earliest_per_key(
        labelled, table.keys, [F.expr(f"struct({', '.join(sort_keys)})")]
    )
    return materialize(deduplicated.where("moved").select(moved.columns))


def _build_reinsert_change(
    table: Table, moved: DataFrame, retained: DataFrame
) -> Change:
    """Build the change that writes the rows back under their new ids."""
    if not table.keys:
        return Append(table.name, retained.drop("_were", "moved"))
    if table.name == PRICE_BARS.name:
        return Merge(table.name, moved.select(table.schema.names), fold_bars)
    return Upsert(table.name, retained.drop("_were", "moved"), unique_keys=True)


def _count_id_references(
    table: Table, df: DataFrame, id_alias: str, count_alias: str
) -> DataFrame:
    """Count the rows that reference each id in any id column."""
    references = df.select(
        F.explode(F.array_distinct(F.array(*_id_columns(table)))).alias(id_alias)
    )
    return references.groupBy(F.lit(table.name).alias("table_name"), id_alias).agg(
        F.count("*").alias(count_alias)
    )


def _apply_redirects(store: Store, redirects: DataFrame, run_at: datetime) -> DataFrame:
    tables = [
        table
        for table in store.tables.values()
        if _id_columns(table) and not store.is_empty(table.name)
    ]
    with store.transaction() as transaction:
        redirects, mappings = _resolve_redirect_chains(
            redirects, store.read(ID_REDIRECTS.name)
        ), store.read("id_mappings")
        retired_ids = prepare_join_ids(redirects.select("old_id"))
        affected_ids = prepare_join_ids(
            redirects.selectExpr("explode(array(old_id, new_id))")
        )

        def redirect_table(table: Table) -> DataFrame:
            # A moved row's key can only conflict with rows that reference an old or a new id.
            affected_rows = materialize(
                _rows_referencing(table, store.folders(table.name).scan(), affected_ids)
            )
            # Unless the key determines the period, a row keeps the period it was assigned at load time.
            rows = (
                affected_rows.drop(PERIOD_COLUMN)
                if table.dated_by in table.identity
                else affected_rows
            )
            stored = rows.withColumn("_were", F.struct(*table.schema.names))
            redirected = apply_redirects(stored, redirects, _id_columns(table)).where(
                "moved"
            )
            moved, metrics = materialize_with_metrics(
                redirected, folders="collect_set(_folder)"
            )
            retained = moved = moved.drop("_folder")
            if metrics["folders"]:
                retained = _resolve_key_conflicts(
                    table, stored.drop("_folder"), moved, mappings
                )
                transaction.apply(
                    _DeleteByIds(table.name, retired_ids, metrics["folders"]),
                    _build_reinsert_change(table, moved, retained),
                )
            before_counts = _count_id_references(
                table, moved.select("_were.*"), "old_id", "rows_before"
            )
            retained_counts = _count_id_references(
                table, retained.select("_were.*"), "old_id", "rows_moved"
            )
            return before_counts.join(retained_counts, ["table_name", "old_id"], "left")

        table_counts = union_all(
            run_concurrently(store.spark, redirect_table, tables or [ID_REDIRECTS])
        )
        transaction.apply(
            Upsert(
                ID_REDIRECTS.name,
                redirects.withColumn("merged_at", F.lit(run_at)),
                unique_keys=True,
            )
        )
    after_counts = (
        _count_id_references(table, store.read(table.name), "new_id", "rows_after")
        for table in tables or [ID_REDIRECTS]
    )
    report = lookup(
        table_counts.join(redirects, "old_id"),
        union_all(after_counts),
        ["table_name", "new_id"],
    ).fillna(0)
    dropped_expr = "rows_before - rows_moved as rows_dropped"
    return report.selectExpr(
        "table_name", "old_id", "new_id", "rows_moved", dropped_expr, "rows_after"
    )


def retire_ids(store: Store, redirects: DataFrame, run_at: datetime) -> DataFrame:
    """Atomically replace each `old_id` with its `new_id` in every table, leaving other values unchanged.

    On a key conflict, one row is kept intact. Price tables keep the latest row. Other tables keep the row that
    already had the key, or else the one with the smallest old key. Price bars are merged. Each source keeps its
    own record of a fixture, under the fixture's id. Only folders that have rows removed are rewritten.

    Returns the counts of rows moved, rows dropped and rows now referencing the new id, for each table and each
    old id found in it.
    """
    store.declare(ID_REDIRECTS)
    return materialize_with_cleanup(
        store.spark, lambda: _apply_redirects(store, redirects, run_at)
    )
