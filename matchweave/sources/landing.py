"""Landing zone that stores raw feeds exactly as fetched, so loads can be replayed without refetching."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.times import utc_date
from matchweave.operators.lookup import lookup
from matchweave.sources.inputs import RAW_SCHEMAS, raw_id
from matchweave.store import Store, Table, Upsert
from matchweave.workspace import run_concurrently, union_all

PARTITION_COLUMNS = ("source", "fetch_day")
LANDED_DAYS = Table(
    "landed_days",
    """feed string not null, source string not null, fetch_day date not null, landing string not null,
    rows_delivered bigint not null""",
    ("feed", *PARTITION_COLUMNS),
)


class LandingZone:
    """Stores each feed under `raw_<feed>/source=<source>/fetch_day=<date>`.

    Every row is tagged with the id of the landing that wrote it, and an index tracks each partition's current
    landing id. Landing a partition again therefore replaces it atomically without deleting any raw data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._index = Store(spark, path, [LANDED_DAYS])

    def _folder(self, feed: str) -> str:
        return f"{self._index.path}/raw_{feed}"

    def land(self, batches: Mapping[str, DataFrame]) -> None:
        """Deduplicate and write each feed's raw rows, replacing the partitions they belong to."""
        landing_id = uuid.uuid4().hex

        def write_feed(feed: str) -> DataFrame:
            rows = batches[feed].withColumns(
                {"fetch_day": utc_date("fetched_at"), "landing": F.lit(landing_id)}
            )
            # Range partitioning writes a small day to one file, splits a large one across tasks, and co-locates duplicates.
            deduplicated = rows.repartitionByRange(
                *PARTITION_COLUMNS, raw_id(feed)
            ).dropDuplicates([*PARTITION_COLUMNS, raw_id(feed)])
            deduplicated.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
                self._folder(feed)
            )
            return rows.groupBy(
                F.lit(feed).alias("feed"), *PARTITION_COLUMNS, "landing"
            ).agg(F.count("*").alias("rows_delivered"))

        partitions = union_all(run_concurrently(self._spark, write_feed, batches))
        self._index.commit(Upsert(LANDED_DAYS.name, partitions, unique_keys=True))

    def _current(self, feed: str) -> DataFrame:
        schema = f"{RAW_SCHEMAS[feed]}, landing string, fetch_day date"
        # Partition paths do not distinguish an empty string from null, and `source` is never null.
        all_rows = (
            self._spark.read.schema(schema)
            .parquet(self._folder(feed))
            .fillna("", "source")
        )
        partitions = self._index.read(LANDED_DAYS.name).where(F.col("feed") == feed)
        # Broadcast the index (one row per source and day). Shuffling by day would limit parsing to one task per day.
        return lookup(
            all_rows, F.broadcast(partitions), [*PARTITION_COLUMNS, "landing"], "inner"
        )

    def read(self, feed: str) -> DataFrame:
        """Read a feed's rows with their `fetch_day`. Filtering on it or on `source` enables partition pruning."""
        return self._current(feed).select(
            *Table(feed, RAW_SCHEMAS[feed]).schema.names, "fetch_day"
        )

    def manifest(self, feed: str) -> DataFrame:
        """Return each partition's readable row count, number of duplicates dropped and id range."""
        return (
            self._current(feed)
            .groupBy("feed", *PARTITION_COLUMNS)
            .agg(
                F.expr("count(*) as rows_landed"),
                F.expr("max(rows_delivered) - count(*) as repeats_dropped"),
                F.min(raw_id(feed)).alias("first_id"),
                F.max(raw_id(feed)).alias("last_id"),
            )
        )
