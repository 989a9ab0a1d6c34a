"""Partition sizing and read parallelism for highly compressed inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from matchweave.files import Folder
from matchweave.session import set_defaults

# Both are compressed sizes. Feeds compress about 100x, so a file too small to split can still be expensive to parse.
MIN_SPLIT_BYTES = 4 * 2**20
MIN_TASK_BYTES = 16 * 2**10

# Spark's size settings refer to file and shuffle bytes, but price data is about 30x larger in task memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# AQE can only coalesce an aggregation's partitions, so the initial partition count must be high enough.
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE_BYTES_PER_PARTITION = 4 * 2**20


def configure_partition_sizes(spark: SparkSession, file_bytes: int) -> None:
    """Scale the partition count with the input size, preserving any partition sizes already set on the session."""
    set_defaults(spark, PARTITION_SIZE_SETTINGS)
    required_partitions = math.ceil(file_bytes / FILE_BYTES_PER_PARTITION)
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def read_spread(
    spark: SparkSession, path: str, schema: str | None, *by: str
) -> DataFrame:
    """Read Parquet with bounded partition sizes, repartitioning if the input splits would leave most cores idle."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    file_bytes = Folder(spark, path).size()
    configure_partition_sizes(spark, file_bytes)
    num_partitions = min(
        math.ceil(file_bytes / MIN_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, *by)
        if 2 * math.ceil(file_bytes / MIN_SPLIT_BYTES) < num_partitions
        else df
    )
