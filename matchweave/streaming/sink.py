"""An exactly-once streaming sink for the store."""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchweave.session import override_settings, enable_skew_join_optimization
from matchweave.store import Change, Store
from matchweave.workspace import new_scratch_path, scratch_scope

# For streams whose state exceeds executor memory. Only each batch's changelog is copied to the checkpoint.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Without this lock, streams starting concurrently could restore each other's overrides and leak them into the session.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    number: int
    run_at: datetime


@dataclass(frozen=True)
class StoreSink:
    """Starts streaming queries that write their output and checkpoints to `store`.

    every: the trigger interval, such as "1 minute"; if unset, the query processes the available data and stops.
    run_at: a fixed run timestamp for backfills; if unset, each batch uses the current time.
    settings: Spark config overrides for these queries only, such as the state store count and provider.
    grace_batches: the number of batches to retain replaced folders for, so that in-flight reads can finish.
    """

    store: Store
    every: str | None = None
    run_at: datetime | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    grace_batches: int = 60

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        build_changes: Callable[[Batch], Sequence[Change]],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits each batch's changes atomically with its id, so replayed batches are skipped.

        Set `mode` to `update` for aggregations. Intermediate results are deleted after each batch.
        """
        store, progress_key = self.store, f"stream:{name}"
        retained_pointers = deque([store.pointer], self.grace_batches)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(store.spark):
                if mode == "update":
                    # Spark commits state as a batch is consumed, so evaluate it exactly once, even on replay.
                    batch_df.write.parquet(
                        path := new_scratch_path(store.spark, "updates")
                    )
                    batch_df = store.spark.read.schema(batch_df.schema).parquet(path)
                if store.pointer.progress.get(progress_key, -1) >= batch_id:
                    return
                with store.transaction() as transaction:
                    transaction.apply(
                        *build_changes(
                            Batch(
                                batch_df,
                                batch_id,
                                self.run_at or datetime.now(timezone.utc),
                            )
                        )
                    )
                    transaction.progress[progress_key] = batch_id
            if len(retained_pointers) == self.grace_batches:
                store.remove_replaced(*retained_pointers)
            retained_pointers.append(store.pointer)

        return self._start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def start_appending(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to `folder(name)` as Parquet, using Spark's built-in exactly-once file sink."""
        return self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", self.folder(name)),
        )

    def folder(self, name: str) -> str:
        return f"{self.store.path}/{name}"

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A streaming query copies the session config at startup.
        enable_skew_join_optimization(self.store.spark)
        with _start_lock, override_settings(self.store.spark, self.settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.folder(f"_streams/{name}"))
                .start()
            )
