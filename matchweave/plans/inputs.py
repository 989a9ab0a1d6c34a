"""Read input tables (one Parquet file or directory each) and seed stores from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchweave.files import Folder
from matchweave.identity.curation import build_override_upsert
from matchweave.session import enable_skew_join_optimization
from matchweave.sizing import configure_partition_sizes, read_spread
from matchweave.sources.inputs import RAW_SCHEMAS, raw_id
from matchweave.sources.odds_log import ODDS_LOG, build_snapshot_upsert
from matchweave.sources.players import FACT_LISTS
from matchweave.sources.runner import (
    RunReport,
    Source,
    load_in_transaction,
    record_load_failure,
    was_loaded,
)
from matchweave.sources.state import STATE_SCHEMAS, build_entity_upsert
from matchweave.store import Change, Replace, Store, Upsert
from matchweave.store.catalog import ODDS_SNAPSHOTS
from matchweave.workspace import run_concurrently, new_scratch_path, scratch_scope

# As-of timestamp of the exported input tables.
RUN_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)

# Maps store tables to the input tables that have the same columns.
MIRRORED_INPUTS = {
    "matches": "stored_matches",
    "id_mappings": "id_mappings",
    "entity_review_queue": "review_queue",
    "odds_log": "odds_log",
}
FIXTURE_STATE = ("matches", "id_mappings")
TEAM_STATE = ("id_mappings", "canonical_teams", "manual_overrides")
PLAYER_STATE = ("id_mappings", "canonical_players", "manual_overrides")
FEED_STATE = ("matches", *TEAM_STATE)
WHOLE_STATE = (*FEED_STATE, "canonical_players", "entity_review_queue")


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def __post_init__(self):
        enable_skew_join_optimization(self.spark)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema, or infer the schema if none is declared."""
        schema = RAW_SCHEMAS.get(table) or STATE_SCHEMAS.get(table)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(table)
        )

    def read_spread(self, feed: str) -> DataFrame:
        """Read a raw table for heavy processing, repartitioning by the downstream grouping keys if needed."""
        partition_cols = (
            ("match_canonical_id", "bookmaker")
            if feed == ODDS_LOG.name
            else (raw_id(feed),)
        )
        return read_spread(
            self.spark, self.path(feed), RAW_SCHEMAS[feed], *partition_cols
        )

    def analysed(self, store_path: str | None, *tables: str) -> list[DataFrame]:
        """Read tables for analysis from the store at `store_path`, or from the inputs if no path is given.

        `prices` is an alias for the store's odds table or the input odds log. The odds table does not record
        arrival times, so its `received_at` is set to `captured_at`.
        """
        if not store_path:
            return [self._exported(table) for table in tables]
        store_dfs = Store(self.spark, store_path).read_together(
            {*tables, ODDS_SNAPSHOTS.name} - {"prices"}
        )
        store_dfs["prices"] = store_dfs[ODDS_SNAPSHOTS.name].selectExpr(
            "*", "captured_at as received_at"
        )
        return [store_dfs[table] for table in tables]

    def _exported(self, table: str) -> DataFrame:
        for fact_list in FACT_LISTS:
            if table == fact_list.table.name:
                return fact_list.current(
                    self.read("player_records"), self.read("id_mappings")
                )
        return (
            self.read_spread(ODDS_LOG.name)
            if table == "prices"
            else self.read(MIRRORED_INPUTS[table])
        )

    def state(self, table: str) -> Change:
        """Build the change that seeds a store table from the inputs."""
        if table == ODDS_LOG.name:
            return Replace(table, self.read(table))
        if table in MIRRORED_INPUTS:
            return Upsert(table, self.read(MIRRORED_INPUTS[table]))
        if table == "manual_overrides":
            return build_override_upsert(self.read("curator_actions"))
        entity_type = {"canonical_teams": "team", "canonical_players": "player"}[table]
        return build_entity_upsert(self.read("canonical_entities"), entity_type)

    def store(self, path: str | None, tables: Sequence[str] = ()) -> Store:
        """Open the store at `path` and seed any empty `tables` from the inputs.

        Without a path, create a scratch store that reads mirrored inputs in place instead of copying them.
        """
        store = Store(
            self.spark, path or new_scratch_path(self.spark, "store"), [ODDS_LOG]
        )
        empty_tables = [table for table in tables if store.is_empty(table)]
        tables_to_attach = (
            []
            if path
            else [table for table in empty_tables if table in MIRRORED_INPUTS]
        )
        with store.transaction() as transaction:
            for table in tables_to_attach:
                transaction.attach(
                    table, input_path := self.path(MIRRORED_INPUTS[table])
                )
                configure_partition_sizes(
                    self.spark, Folder(self.spark, input_path).size()
                )
            transaction.apply(
                *(
                    self.state(table)
                    for table in empty_tables
                    if table not in tables_to_attach
                )
            )
        return store

    def fill_empty_tables(
        self, store: Store, sources: Sequence[Source], run_at: datetime
    ) -> None:
        """Load the odds log and sources concurrently into empty tables, skipping previously loaded sources.

        The loads share one transaction, so they cannot see each other's new mappings.
        """
        pending = [
            source
            for source in sources
            if store.is_empty(source.target) and not was_loaded(store, source)
        ]
        with scratch_scope(self.spark), record_load_failure(
            store
        ), store.transaction() as transaction:

            def load(source: Source | None) -> None:
                if source:
                    load_in_transaction(
                        transaction,
                        source,
                        RunReport(source.name, source.target, run_at),
                    )
                elif store.is_empty(ODDS_SNAPSHOTS.name):
                    transaction.apply(
                        build_snapshot_upsert(self.read_spread(ODDS_LOG.name))
                    )

            run_concurrently(self.spark, load, [*pending, None])
