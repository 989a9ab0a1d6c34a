"""Backfill quality check results for past dates, reconstructed from row arrival times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.times import utc_midnight, utc_month
from matchweave.store import Append, Store
from matchweave.store.catalog import PLAUSIBLE_PRICE, QUALITY_CHECK_RESULTS
from matchweave.workspace import materialize


def monthly_price_checks(
    odds_log: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the odds log's null, range and duplicate check results as of the first day of each month.

    To avoid rescanning the log for every run, each row is counted in the first run after its arrival, and the
    monthly counts are then summed cumulatively.
    """
    start, end = F.lit(first_month), F.lit(last_month)
    first_run_month = F.greatest(
        F.add_months(utc_month("received_at"), 1), start
    ).alias("month")
    received_df = odds_log.where(F.col("received_at") < utc_midnight(end))
    row_counts = received_df.groupBy("row_id", first_run_month, "price_decimal").count()
    calendar = odds_log.sparkSession.sql("select 1").select(
        F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month")
    )
    metrics = {
        "received": F.col("count"),
        "priced": F.when(F.isnotnull("price_decimal"), F.col("count")),
        "implausible": F.when(
            ~F.col("price_decimal").between(*PLAUSIBLE_PRICE), F.col("count")
        ),
        "repeated": F.expr("bigint(count > 1)"),
    }
    monthly_counts = (
        row_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
        .selectExpr(
            "month",
            """stack(3,
                'null_rate:price_decimal', received, received - priced,
                'range:price_decimal', priced, implausible,
                'duplicates:row_id', received, repeated
            ) as (check_name, checked, failed)""",
        )
    )
    cumulative_window = Window.partitionBy("check_name").orderBy("month")
    rows_failed = F.sum("failed").over(cumulative_window)
    return monthly_counts.select(
        utc_midnight("month").alias("run_at"),
        "check_name",
        (rows_failed == 0).alias("passed"),
        F.sum("checked").over(cumulative_window).alias("rows_checked"),
        rows_failed.alias("rows_failed"),
        F.when(F.col("month") > start, F.col("failed")).alias("new_failures"),
    )


def backfill_price_checks(
    store: Store, odds_log: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Append missing monthly results to the store's check history and return the results for the full range."""
    history = materialize(monthly_price_checks(odds_log, first_month, last_month))
    results = history.selectExpr(
        "* except (new_failures)", "'odds_log' as table_name", "'backfilled' as details"
    )
    missing = results.join(
        store.read(QUALITY_CHECK_RESULTS.name),
        ["table_name", "check_name", "run_at"],
        "left_anti",
    )
    store.commit(Append(QUALITY_CHECK_RESULTS.name, missing))
    return history
