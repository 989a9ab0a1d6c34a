"""The source interface and the shared runner that loads sources into the store."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.sizing import read_spread
from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.store import Append, Change, Insert, Store
from matchweave.store.catalog import INGEST_RUNS, LOADED_ROWS, QUARANTINE
from matchweave.store.store import Transaction
from matchweave.workspace import (
    materialize_with_count,
    scratch_scope,
    create_small_df,
    union_all,
)

log = logging.getLogger(__name__)


@dataclass
class LoadContext:
    """Context for a source's `transform`: the pre-load store and mappings, the run time and the rejected rows."""

    store: Store
    run_at: datetime
    feed: str
    mappings: DataFrame | None = None
    _rejected: list[DataFrame] = field(default_factory=list)

    def __post_init__(self):
        if self.mappings is None:
            self.mappings = self.store.read("id_mappings")

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ingested_at", F.lit(self.run_at))

    def filed(self, df: DataFrame, table: str, time_column: str) -> DataFrame:
        """Add `ingested_at` and derive the time partition from `time_column`, which is not in the table's schema."""
        return (
            self.stamp(df)
            .select("*", self.store.table(table).period_of(F.col(time_column)))
            .drop(time_column)
        )

    def sift(self, df: DataFrame, id_column: str, *path: Column | str) -> DataFrame:
        """Quarantine rows that have a `reason`, keyed by raw row id and nested path, and return the valid rows."""
        self._rejected.append(
            df.where("reason is not null").select(
                F.concat_ws(".", *path).alias("path"),
                F.col(id_column).alias("raw_id"),
                "source",
                "reason",
            )
        )
        return df.where("reason is null").drop("reason")

    def quarantine(self) -> Insert:
        """Build the quarantine insert for all rows rejected so far."""
        metadata_columns = {
            "feed": F.lit(self.feed),
            "quarantined_at": F.lit(self.run_at),
        }
        return Insert(
            QUARANTINE.name,
            union_all(self._rejected).distinct().withColumns(metadata_columns),
        )


class Source(ABC):
    """Base class for a feed. Subclasses define how to read, validate and transform it; the runner executes the load.

    name: the name that runs are recorded under.
    feed: the raw table to read.
    target: the table whose rows are counted in `records_stored`.
    locator: the lineage columns that trace a record to its raw row, starting with the raw row id.
    counts_as_fetched: a SQL predicate selecting the records counted in `records_fetched`.
    """

    name: str
    feed: str
    target: str
    locator: tuple[str, ...]
    counts_as_fetched: str = "true"

    def __init__(self, df_or_path: DataFrame | str):
        """`df_or_path` is a DataFrame of raw rows or the path to their Parquet files."""
        self.landed = df_or_path

    @property
    def schema(self) -> str:
        """The raw table's schema. Sources with a custom feed override this."""
        return RAW_SCHEMAS[self.feed]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the raw rows to load."""
        if isinstance(self.landed, DataFrame):
            return self.landed
        return read_spread(spark, self.landed, self.schema, self.locator[0])

    def validate(self, raw_df: DataFrame) -> DataFrame:
        """Return deduplicated records, each with a rejection `reason` (null if valid)."""
        return raw_df.dropDuplicates(list(self.locator)).withColumn(
            "reason", F.lit(None).cast("string")
        )

    @abstractmethod
    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        """Build the store changes for the valid records. They may span any number of tables."""

    def translate(
        self, records: DataFrame, team_ids: DataFrame, context: LoadContext
    ) -> list[Change]:
        """Build the changes from already resolved ids. Sources that do name matching skip that step here."""
        return self.transform(records, context)


@dataclass
class RunReport:
    """The outcome of a load. `records_stored` counts the rows submitted to `target` before deduplication by key.

    Quarantined records do not count as `errors`. `changes` is populated only when `keep_changes` is set.
    """

    source: str
    target: str
    run_at: datetime
    load_id: str | None = None
    records_fetched: int = 0
    records_stored: int = 0
    errors: list[str] = field(default_factory=list)
    changes: list[Change] = field(default_factory=list, repr=False, compare=False)

    @property
    def stored_rows(self) -> DataFrame:
        """The rows submitted to `target`."""
        return union_all(
            change.rows for change in self.changes if change.table == self.target
        )

    def recorded(self, spark: SparkSession) -> Append:
        return Append(
            INGEST_RUNS.name, create_small_df(spark, [vars(self)], INGEST_RUNS.schema)
        )


# A hook that inspects a source's changes before they are applied and returns an extra change to commit with them.
Audit = Callable[[Source, Sequence[Change]], Change]


class LoadFailed(RuntimeError):
    """Raised when a load stage fails. The run is recorded, but no other changes are committed."""

    def __init__(self, report: RunReport):
        super().__init__(f"{report.source}: {report.errors[0]}")
        self.report = report


@contextmanager
def _stage(name: str, report: RunReport) -> Iterator[None]:
    try:
        yield
    except LoadFailed:
        raise
    except Exception as error:
        report.records_stored = 0
        report.errors.append(f"{name}: {error}")
        raise LoadFailed(report) from error


def was_loaded(store: Store, source: Source) -> bool:
    return f"load:{source.name}" in store.pointer.progress


def read_loaded_rows(store: Store, source: Source) -> DataFrame:
    """Return the id of each raw row loaded for the source, with its `load_id` and `commit_number`."""
    loaded_df = store.read(LOADED_ROWS.name).where(F.col("source") == source.name)
    return loaded_df.select(
        F.col("raw_id").alias(source.locator[0]), "load_id", "commit_number"
    )


def load_in_transaction(
    transaction: Transaction,
    source: Source,
    report: RunReport,
    audit: Audit | None = None,
) -> list[Change]:
    """Run a source's load stages within a transaction, populate the report and return the source's changes."""
    store = transaction.store
    context = LoadContext(store, report.run_at, source.feed)
    with _stage("fetch", report):
        raw_df = source.read(store.spark)
        records, report.records_fetched = materialize_with_count(
            source.validate(raw_df), source.counts_as_fetched
        )
    with _stage("transform", report):
        changes = source.transform(context.sift(records, *source.locator), context)
    with _stage("store", report):
        loaded_df = raw_df.select(
            F.lit(source.name), F.lit(report.load_id), source.locator[0]
        ).distinct()
        metadata_changes = [
            context.quarantine(),
            Append(LOADED_ROWS.name, loaded_df.toDF("source", "load_id", "raw_id")),
        ]
        metadata_changes += [audit(source, changes)] if audit else []
        report.records_stored = transaction.apply(*changes, *metadata_changes).get(
            source.target, 0
        )
        transaction.apply(report.recorded(store.spark))
        progress_key = f"load:{source.name}"
        transaction.progress[progress_key] = report.load_id or transaction.progress.get(
            progress_key
        )
    return changes


@contextmanager
def record_load_failure(store: Store) -> Iterator[None]:
    """Record a load that fails within the block, after its transaction has been aborted, and re-raise."""
    try:
        yield
    except LoadFailed as failure:
        store.commit(failure.report.recorded(store.spark))
        raise


def load_source(
    source: Source,
    store: Store,
    run_at: datetime,
    load_id: str | None = None,
    progress: Mapping[str, Any] | None = None,
    keep_changes: bool = False,
    audit: Audit | None = None,
) -> RunReport:
    """Load one source, committing its tables, quarantined rows, run record and `progress` atomically.

    Intermediate results are released afterwards, unless `keep_changes` is set to keep the report's changes readable.
    """
    report = RunReport(source.name, source.target, run_at, load_id)
    scratch = nullcontext() if keep_changes else scratch_scope(store.spark)
    with scratch, record_load_failure(store), _stage(
        "store", report
    ), store.transaction() as transaction:
        changes = load_in_transaction(transaction, source, report, audit)
        transaction.progress.update(progress or {})
    report.changes = changes if keep_changes else []
    return report


def load_sources(
    sources: Iterable[Source],
    store: Store,
    run_at: datetime,
    load_id: str,
    audit: Audit | None = None,
) -> list[RunReport]:
    """Load sources in order, each seeing the earlier commits. A failed source does not stop the others.

    Rerunning with the same `load_id` resumes the load: sources that succeeded are reported but not reloaded.
    """
    reports = []
    for source in sources:
        try:
            if store.pointer.progress.get(f"load:{source.name}") == load_id:
                reports.append(_read_run_report(store, source, load_id))
            else:
                reports.append(load_source(source, store, run_at, load_id, audit=audit))
        except LoadFailed as failure:
            log.error("%s", failure)
            reports.append(failure.report)
    return reports


def _read_run_report(store: Store, source: Source, load_id: str) -> RunReport:
    runs = store.read(INGEST_RUNS.name).where(
        (F.col("source") == source.name) & (F.col("load_id") == load_id)
    )
    return RunReport(**runs.where("size(errors) = 0").limit(1).toArrow().to_pylist()[0])
