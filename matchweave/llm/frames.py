"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.llm.texts import length_sort_key, sanitize_text
from matchweave.operators.components import connected_components
from matchweave.session import override_settings, enable_skew_join_optimization
from matchweave.workspace import rebalance_for_write, materialize_with_count

# Broadcast threshold. With a few numeric columns per row, the hash table takes tens of megabytes.
BROADCAST_ROWS = 1_000_000
COPIES_PER_CHUNK = 1000

Made = TypeVar("Made")


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few small columns. Joins broadcast it up to `BROADCAST_ROWS` rows, else shuffle."""
    enable_skew_join_optimization(df.sparkSession)
    materialized_df, row_count = materialize_with_count(rebalance_for_write(df))
    return (
        F.broadcast(materialized_df) if row_count <= BROADCAST_ROWS else materialized_df
    )


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return the `size` rows with the lowest key hashes, a uniform sample that is independent of partitioning."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(rows: DataFrame, id_expr: Column, rank: Column) -> DataFrame:
    """Keep the row with the highest `rank` for each id, breaking ties by a hash of the whole row.

    Duplicates are found by scanning only the ids, and only duplicate rows are shuffled. Null-id rows are all kept.
    """
    key_column = temp_column_name()
    best_row_column = temp_column_name()
    duplicate_ids_df = prepare_join_side(
        rows.groupBy(id_expr.alias(key_column))
        .count()
        .where("count > 1")
        .select(key_column)
        .dropna()
    )
    if duplicate_ids_df.isEmpty():
        return rows
    join_condition = id_expr == F.col(key_column)
    row_struct = F.struct("*")
    duplicates_by_id = rows.join(duplicate_ids_df, join_condition, "left_semi").groupBy(
        id_expr.alias(key_column)
    )
    deduplicated_df = duplicates_by_id.agg(
        F.max_by(
            row_struct, F.struct(rank, F.xxhash64(row_struct.cast("string")))
        ).alias(best_row_column)
    )
    return rows.join(duplicate_ids_df, join_condition, "left_anti").union(
        deduplicated_df.select(f"{best_row_column}.*")
    )


def keep_longest_text_per_id(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return deduplicate_by_id(
        docs_df, F.col(id_column), length_sort_key(sanitize_text(text_column))
    )


def number_duplicates(rows: DataFrame, output: str = "copy") -> DataFrame:
    """Number identical rows from 1, counting them before the shuffle and repartitioning large groups to avoid skew."""
    count_column = temp_column_name()
    start_column = temp_column_name()
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias(count_column))
    chunks_df = counts_df.withColumn(
        start_column,
        F.explode(F.sequence(F.lit(1), count_column, F.lit(COPIES_PER_CHUNK))),
    )
    balanced_df = chunks_df.where(F.col(start_column) == 1).union(
        chunks_df.where(F.col(start_column) > 1).repartition(
            *rows.columns, start_column
        )
    )
    copy_numbers = F.sequence(
        start_column, F.least(F.col(start_column) + COPIES_PER_CHUNK - 1, count_column)
    )
    return balanced_df.select(*rows.columns, F.explode(copy_numbers).alias(output))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each query. Use for steps that write their result."""
    return override_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def cache_per_worker(
    spark: SparkSession, make: Callable[..., Made], *arguments
) -> Callable[[], Made]:
    """Broadcast `arguments` and return a getter that caches `make(*arguments)` across tasks in each Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> Made:
        if "made" not in broadcast_state.value:
            broadcast_state.value["made"] = make(*broadcast_state.value["arguments"])
        return broadcast_state.value["made"]

    return get_or_create


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each vertex `id` in the edge list (`a`, `b`) with the smallest id in its component as `component_id`."""
    return connected_components(links).toDF("id", "component_id")
