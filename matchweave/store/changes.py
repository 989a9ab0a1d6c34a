"""Copy-on-write table operations. Batches go to new folders; only those with updated or deleted rows are rewritten."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchweave.functions.codes import first_violated_rule
from matchweave.operators.picking import latest_per_key
from matchweave.store.folders import TableFolders
from matchweave.store.tables import RefusedBatch, Table


@dataclass(frozen=True)
class Change:
    table: str
    rows: DataFrame

    def batch(self, table: Table) -> DataFrame:
        """Return the rows to write, each with its input row count (`_copies`) and first violated rule (`_breach`)."""
        metric_columns = {
            "_copies": F.lit(1),
            "_breach": first_violated_rule(table.all_rules),
        }
        return table.conform(self.rows).withColumns(metric_columns)

    def gathers(self, table: Table) -> bool:
        """Return whether the output of `batch` is already partitioned by time."""
        return False

    def settle(
        self, conflicting: TableFolders, added: TableFolders
    ) -> tuple[TableFolders, int]:
        """Resolve key conflicts with existing folders; return the resulting folders and the skipped row count."""
        return (
            conflicting.write(
                added.table.by_key(conflicting.scan(), added.scan(), "left_anti")
            )[0]
            | added,
            0,
        )

    def apply(self, existing: TableFolders) -> tuple[TableFolders, int]:
        """Write the change and return the table's resulting folders and the accepted row count."""
        table = existing.table
        metric_exprs = {"copies": "zeroifnull(sum(_copies))", "breach": "min(_breach)"}
        last_key = table.schema[table.identity[-1]]
        if last_key.dataType == LongType() and not last_key.nullable:
            # Ids increase with arrival order, so a range filter lets the lookup of existing keys skip most files.
            metric_exprs["id_range"] = (
                f"'{last_key.name} between ' || min({last_key.name}) || ' and ' || max({last_key.name})"
            )
        added, metrics = existing.write(
            self.batch(table), self.gathers(table), **metric_exprs
        )
        if metrics["breach"]:
            raise RefusedBatch(
                f"{table.name}: a row breaks the rule {metrics['breach']}"
            )
        candidates = existing.near(added) if table.is_keyed_by_time else existing
        overlapping = added.near(candidates) if table.is_keyed_by_time else added
        conflicting = (
            table.keys
            and overlapping
            and candidates
            and candidates.holding(overlapping.scan(), metrics.get("id_range", "true"))
        )
        if not conflicting:
            return existing | added, metrics["copies"]
        resolved, skipped_count = self.settle(conflicting, added)
        return (existing - conflicting) | resolved, metrics["copies"] - skipped_count


class Append(Change):
    """Append rows to a table that has no key, without reading existing files."""

    def batch(self, table: Table) -> DataFrame:
        if table.keys:
            raise RefusedBatch(f"{self.table} has a key; upsert or insert into it")
        return super().batch(table)


class Replace(Change):
    """Overwrite the whole table. The new rows must have unique keys."""

    def apply(self, existing: TableFolders) -> tuple[TableFolders, int]:
        return super().apply(existing.only([]))


class Delete(Change):
    """Delete existing rows that match `rows` by key, or on all columns if the table has no key."""

    def apply(self, existing: TableFolders) -> tuple[TableFolders, int]:
        if not (affected := existing.holding(self.rows)):
            return existing, 0
        return (existing - affected) | existing.write(
            existing.table.by_key(affected.scan(), self.rows, "left_anti")
        )[0], 0


class Insert(Change):
    """Insert and count only rows with new keys. Batch keys must be unique. Existing files are not rewritten."""

    def settle(
        self, conflicting: TableFolders, added: TableFolders
    ) -> tuple[TableFolders, int]:
        matched_df = added.table.by_key(conflicting.scan(), added.scan(), "left_semi")
        inserted, metrics = added.write(
            added.table.by_key(added.scan(), matched_df, "left_anti")
        )
        return conflicting | inserted, added.scan().count() - metrics["rows"]


@dataclass(frozen=True)
class Upsert(Change):
    """Insert rows or overwrite existing rows with the same key. Nulls also overwrite existing values.

    The batch is deduplicated to the last row per key by `order`, whose columns need not belong to the table. Set
    `unique_keys` to skip that shuffle when keys are already unique. Dropped duplicates are still validated and counted.
    """

    order: Sequence[str] = ()
    unique_keys: bool = False

    def batch(self, table: Table) -> DataFrame:
        if not table.keys:
            raise RefusedBatch(f"{self.table} has no key; append to it")
        if self.unique_keys:
            return super().batch(table)
        aggregates = {
            "_copies": F.count("*"),
            "_breach": F.min(first_violated_rule(table.all_rules)),
        }
        partitioned_df = table.gathered(table.conform(self.rows, self.order))
        return latest_per_key(
            partitioned_df, table.keys, self.order or table.schema.names, **aggregates
        )

    def gathers(self, table: Table) -> bool:
        return table.is_keyed_by_time and not self.unique_keys

    def settle(
        self, conflicting: TableFolders, added: TableFolders
    ) -> tuple[TableFolders, int]:
        if not (table := added.table).is_keyed_by_time:
            return super().settle(conflicting, added)
        overlapping = added.near(conflicting)
        union_df = (
            conflicting.rows()
            .withColumn("_turn", F.lit(0))
            .unionByName(overlapping.rows().withColumn("_turn", F.lit(1)))
        )
        resolved, _ = added.write(
            latest_per_key(table.gathered(union_df), table.keys, ["_turn"]),
            is_gathered=True,
        )
        return resolved | (added - overlapping), 0


@dataclass(frozen=True)
class Merge(Change):
    """Merge new and existing rows using `combine`, which reduces any rows of the table to one per key.

    `combine` receives the rows and the table's keys. If it is insensitive to order and duplicates, late and
    replayed batches are safe. The batch's rows are counted after they are combined.
    """

    combine: Callable[[DataFrame, Sequence[str]], DataFrame]

    def batch(self, table: Table) -> DataFrame:
        return Change(
            self.table, self.combine(table.gathered(self.rows), table.keys)
        ).batch(table)

    def gathers(self, table: Table) -> bool:
        return table.is_keyed_by_time

    def settle(
        self, conflicting: TableFolders, added: TableFolders
    ) -> tuple[TableFolders, int]:
        table = added.table
        overlapping = added.near(conflicting) if table.is_keyed_by_time else added
        merged_df = self.combine(
            table.gathered((conflicting | overlapping).rows()), table.keys
        )
        return added.write(merged_df, self.gathers(table))[0] | (added - overlapping), 0
