"""Immutable Parquet folders for a table, in the `_write=.../_period=...` layout produced by `partitionBy`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.files import OwnedFolder
from matchweave.store.tables import PERIOD_COLUMN, Table
from matchweave.workspace import union_all, write_with_metrics

WRITE_COLUMN = "_write"


@dataclass(frozen=True)
class TableFolders:
    """A set of one table's partition folders. Names without the `_write` prefix are paths to attached files."""

    spark: SparkSession
    table: Table
    path: str
    names: frozenset[str]
    commit_number: int = 0
    written: list[OwnedFolder] = field(default_factory=list)

    def only(self, names: Iterable[str]) -> TableFolders:
        return replace(self, names=frozenset(names))

    def __or__(self, other: TableFolders) -> TableFolders:
        return self.only(self.names | other.names)

    def __sub__(self, other: TableFolders) -> TableFolders:
        return self.only(self.names - other.names)

    def __bool__(self) -> bool:
        return bool(self.names)

    def near(self, other: TableFolders) -> TableFolders:
        """Return the folders that may share a partition with `other`. Attached files may span any partition."""
        if not all(name.startswith(WRITE_COLUMN) for name in other.names):
            return self
        suffixes = tuple({f"/{name.rpartition('/')[2]}" for name in other.names})
        return self.only(
            name
            for name in self.names
            if not name.startswith(WRITE_COLUMN) or name.endswith(suffixes)
        )

    def scan(self) -> DataFrame:
        """Read the rows, including `PERIOD_COLUMN` and the source folder name in `_folder`."""
        managed = sorted(name for name in self.names if name.startswith(WRITE_COLUMN))
        dfs = []
        if managed:
            reader = self.spark.read.schema(
                f"{self.table.columns}, {WRITE_COLUMN} string, {PERIOD_COLUMN} bigint"
            )
            df = reader.option("basePath", self.path).parquet(
                *(f"{self.path}/{name}" for name in managed)
            )
            dfs.append(
                df.withColumn(
                    "_folder",
                    F.expr(
                        f"'{WRITE_COLUMN}=' || {WRITE_COLUMN} || '/{PERIOD_COLUMN}=' || {PERIOD_COLUMN}"
                    ),
                )
            )
        for path in self.names.difference(managed):
            df = self.spark.read.schema(self.table.columns).parquet(path)
            dfs.append(
                df.select("*", self.table.period_of(), F.lit(path).alias("_folder"))
            )
        if dfs:
            return union_all(df.drop(WRITE_COLUMN) for df in dfs)
        null_exprs = (
            f"cast(null as {column.dataType.simpleString()}) as {column.name}"
            for column in self.table.schema
        )
        return self.spark.sql(
            f"select {', '.join(null_exprs)}, 0L as {PERIOD_COLUMN}, '' as _folder where false"
        )

    def rows(self) -> DataFrame:
        return self.scan().drop(PERIOD_COLUMN, "_folder")

    def holding(self, keys_df: DataFrame, predicate: str = "true") -> TableFolders:
        """Return the folders containing any key in `keys_df`. Every key must satisfy the SQL `predicate`.

        Only key hashes are shuffled. A hash collision can cause a false positive, but never a false negative.
        """
        stored_df = (
            self.scan().where(predicate).select(self.table.key_hash(), "_folder")
        )
        matched_df = (
            stored_df.join(keys_df.select(self.table.key_hash()), "_key", "left_semi")
            .select("_folder")
            .distinct()
        )
        return self.only(name for (name,) in matched_df.collect()) if self else self

    def write(
        self, rows: DataFrame, is_gathered: bool = False, **metric_exprs: str
    ) -> tuple[TableFolders, dict[str, Any]]:
        """Write rows to new folders and return those folders with the value of each SQL aggregate.

        Set `is_gathered` to skip the shuffle when the rows are already partitioned by time.
        """
        folder = OwnedFolder(
            self.spark, self.path, f"{WRITE_COLUMN}={self.commit_number}"
        )
        columns = self.table.schema.names
        self.written.append(folder)
        if "commit_number" in columns:
            rows = rows.fillna({"commit_number": self.commit_number})
        metric_exprs["rows"] = "count(*)"
        if self.table.dated_by:
            with_period_df = (
                rows
                if PERIOD_COLUMN in rows.columns
                else rows.select("*", self.table.period_of())
            )
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            balanced_df = (
                with_period_df
                if is_gathered
                else with_period_df.hint("rebalance", PERIOD_COLUMN)
            )
            _, metrics = write_with_metrics(
                balanced_df,
                folder.path,
                metric_exprs,
                [*columns, PERIOD_COLUMN],
                [PERIOD_COLUMN],
            )
        else:
            _, metrics = write_with_metrics(
                rows, f"{folder.path}/{PERIOD_COLUMN}=0", metric_exprs, columns
            )
        return (
            self.only(
                f"{folder.name}/{partition}"
                for partition in folder.parts(PERIOD_COLUMN)
                if metrics["rows"]
            ),
            metrics,
        )
