"""Running totals and lag values that scale to skewed keys.

A window function sends all rows of a key to one task. Here the rows are range-partitioned by key and sort order,
so a large key spans many consecutive chunks. Window functions run within each chunk, and the values carried over
from earlier chunks come from one summary row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchweave.workspace import materialize


@dataclass(frozen=True)
class Timeline:
    """Range-partitioned rows with a total order within each key. Keys must be non-null."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        num_chunks: int | None = None,
    ) -> Timeline:
        """Range-partition `df` into `num_chunks` chunks, or let Spark choose the number if it is omitted."""
        partition_args = [num_chunks] if num_chunks else []
        partitioned = df.repartitionByRange(*partition_args, *keys, *order)
        # Range bounds are sampled, so the chunk ids must be materialized before two branches read them.
        return cls(
            materialize(partitioned.withColumn("_chunk", F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop("_chunk")

    def with_running_totals(self, **amounts: Column) -> Timeline:
        """Add a running total of each amount per key, including the current row."""
        running_window = self._within_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window)
            + F.zeroifnull(f"_inherited.{name}")
            for name, amount in amounts.items()
        }
        return replace(
            self,
            chunked=self._inherit(F.sum, amounts)
            .withColumns(totals)
            .drop("_inherited"),
        )

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add column `name` with `value` from the key's previous row. `value` must never be null."""
        chunk_window = self._within_chunk()
        is_last_in_chunk = F.lead(F.lit(True)).over(chunk_window).isNull()
        lagged = self.chunked.withColumns(
            {
                name: F.lag(value).over(chunk_window),
                "_last": F.when(is_last_in_chunk, value),
            }
        )
        joined = replace(self, chunked=lagged)._inherit(
            lambda col: F.last(col, True), {name: F.col("_last")}
        )
        filled = joined.withColumn(name, F.coalesce(name, f"_inherited.{name}"))
        return replace(self, chunked=filled.drop("_inherited", "_last"))

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(*self.order)

    def _inherit(
        self, agg_func: Callable[[Column], Column], values: dict[str, Column]
    ) -> DataFrame:
        """Add `_inherited`: each value aggregated over the key's earlier chunks, or null in its first chunk."""
        chunk_keys = [*self.keys, "_chunk"]
        summaries = self.chunked.groupBy(*chunk_keys).agg(
            *(agg_func(value).alias(name) for name, value in values.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_chunk")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        aggregates = F.struct(
            *(
                agg_func(F.col(name)).over(preceding_window).alias(name)
                for name in values
            )
        )
        carryover = summaries.select(
            *chunk_keys,
            F.when(F.row_number().over(key_window) > 1, aggregates).alias("_inherited"),
        )
        # Only a chunk's first key can start in an earlier chunk, so this broadcasts at most one row per chunk.
        return self.chunked.join(
            F.broadcast(carryover.where("_inherited is not null")), chunk_keys, "left"
        )
