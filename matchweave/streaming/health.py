"""Streaming data quality checks and gap detection for the price feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchweave.functions.times import epoch_hour, hours_between, utc_date
from matchweave.operators.lookup import lookup
from matchweave.quality.checks import Check, null_rate, row_rule, value_range
from matchweave.quality.runner import evaluate_checks, recorded, run_isolated
from matchweave.store import Append, Change, Replace, Table
from matchweave.store.catalog import PLAUSIBLE_PRICE, QUALITY_CHECK_RESULTS
from matchweave.streaming.prices import TIMELY_HOURS
from matchweave.streaming.sink import Batch, StoreSink
from matchweave.workspace import materialize

MAX_GAP_HOURS = 6
DELIVERY_KEY = ("source", "received_day")
FEED_KEY = ("source", "bookmaker")

# Check history for a stream, with each result tagged by micro-batch, source and arrival date.
BATCH_CHECK_RESULTS = Table(
    "batch_check_results",
    f"batch bigint, source string, received_day date, {QUALITY_CHECK_RESULTS.columns}",
)
FEED_LAST_SEEN = Table(
    "feed_last_heard",
    "source string not null, bookmaker string not null, received_at timestamp",
    FEED_KEY,
)
FEED_GAPS = Table(
    "feed_silences",
    "source string, bookmaker string, silent_from timestamp, silent_until timestamp",
)


def build_price_checks() -> list[Check]:
    is_late = hours_between("captured_at", "received_at") > TIMELY_HOURS
    return [
        null_rate("odds_log", "price_decimal"),
        value_range("odds_log", "price_decimal", *PLAUSIBLE_PRICE),
        row_rule(
            "late:captured_at",
            "odds_log",
            is_late,
            problem=f"took over {TIMELY_HOURS} hours to arrive",
        ),
    ]


def check_batches(
    prices_df: DataFrame, sink: StoreSink, checks: Sequence[Check] | None = None
) -> StreamingQuery:
    """Check each micro-batch by source and arrival date and append the results. Checks never fail the stream."""
    sink.store.declare(BATCH_CHECK_RESULTS)
    checks = build_price_checks() if checks is None else checks

    def build_changes(batch: Batch) -> list[Change]:
        def evaluate(check_group: Sequence[Check]) -> DataFrame:
            return materialize(
                evaluate_checks(
                    lambda _: batch.rows, check_group, batch.run_at, by=DELIVERY_KEY
                )
            )

        outcome_dfs, errors = run_isolated(sink.store.spark, checks, evaluate)
        results_df = recorded(sink.store, errors, batch.run_at).rows
        for outcome_df in outcome_dfs:
            results_df = outcome_df.unionByName(results_df, allowMissingColumns=True)
        batch_results_df = results_df.withColumns(
            {"batch": F.lit(batch.number).cast("bigint"), "run_at": F.lit(batch.run_at)}
        )
        return [Append(BATCH_CHECK_RESULTS.name, batch_results_df)]

    return sink.start(
        "check_batches",
        prices_df.withColumn("received_day", utc_date("received_at")),
        build_changes,
    )


def aggregate_daily_results(batch_results_df: DataFrame) -> DataFrame:
    """Aggregate micro-batch results by source, day and check."""
    return batch_results_df.groupBy(*DELIVERY_KEY, "check_name").agg(
        F.expr("every(passed) as passed"),
        F.expr("sum(rows_checked) as rows_checked"),
        F.expr("sum(rows_failed) as rows_failed"),
    )


def report_feed_gaps(
    prices_df: DataFrame, sink: StoreSink, max_gap_hours: int = MAX_GAP_HOURS
) -> StreamingQuery:
    """Append each gap longer than `max_gap_hours` in a bookmaker's feed. Rows must arrive in order.

    A reportable gap cannot fit within a time bucket of `max_gap_hours`, so each bucket is aggregated to its first
    and last arrival before sorting. Each feed's latest arrival is carried to the next batch as a high-water mark.
    Rows at or before it, such as redeliveries, are ignored.
    """
    sink.store.declare(FEED_LAST_SEEN, FEED_GAPS)

    def build_changes(batch: Batch) -> list[Change]:
        last_seen_df = sink.store.read(FEED_LAST_SEEN.name)
        joined_df = lookup(
            batch.rows,
            last_seen_df.withColumnRenamed("received_at", "heard_at"),
            FEED_KEY,
        )
        buckets_df = materialize(
            last_seen_df.union(
                joined_df.where("heard_at is null or received_at > heard_at").drop(
                    "heard_at"
                )
            )
            .groupBy(
                *FEED_KEY,
                F.floor(epoch_hour("received_at") / max_gap_hours).alias("slot"),
            )
            .agg(
                F.min("received_at").alias("first_heard"),
                F.max("received_at").alias("last_heard"),
            )
        )
        previous_arrival = F.lag("last_heard").over(
            Window.partitionBy(*FEED_KEY).orderBy("slot")
        )
        gaps_df = buckets_df.select(
            *FEED_KEY,
            previous_arrival.alias("silent_from"),
            F.col("first_heard").alias("silent_until"),
        )
        return [
            Append(
                FEED_GAPS.name,
                gaps_df.where(
                    hours_between("silent_from", "silent_until") > max_gap_hours
                ),
            ),
            Replace(
                FEED_LAST_SEEN.name,
                buckets_df.groupBy(*FEED_KEY).agg(
                    F.max("last_heard").alias("received_at")
                ),
            ),
        ]

    return sink.start(
        "report_silences", prices_df.select(*FEED_KEY, "received_at"), build_changes
    )
