"""As-of join that finds the nearest row in time, in either direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.times import epoch_hour, count_hour_boundaries

PERIOD_HOURS = 24 * 14


def nearest_within(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], max_hours: int
) -> DataFrame:
    """Find the `target` nearest in time for each distinct key and timestamp `at` in `probes`.

    Only targets with the same key and at most `max_hours` hour boundaries away qualify, and ties go to the
    smallest target. Returns the keys, `at`, `target` and `hours_apart`; unmatched probes are dropped.

    To avoid a range join, probes and targets are sorted together, and each probe checks the previous and next
    target. Both are first deduplicated by timestamp and then partitioned into two-week periods, which bounds
    the size of a window partition however many rows its key has.
    """
    keys = list(keys)
    hour = epoch_hour("at")
    periods = F.sequence(
        F.floor((hour - max_hours) / PERIOD_HOURS),
        F.floor((hour + max_hours) / PERIOD_HOURS),
    )
    target_rows = targets.select(
        *keys, "at", "target", F.explode(periods).alias("period")
    )
    probe_rows = probes.select(
        *keys,
        "at",
        F.floor(hour / PERIOD_HOURS).alias("period"),
        F.lit(True).alias("asked"),
    )
    timeline = (
        target_rows.unionByName(probe_rows, allowMissingColumns=True)
        .dropna(subset=[*keys, "at"])
        .groupBy("at", *keys, "period")
        .agg(F.min("target").alias("target"), F.max("asked").alias("asked"))
    )

    def find_adjacent_target(sort_order):
        window = Window.partitionBy(*keys, "period").orderBy(sort_order("at"))
        last_target = F.last(
            F.expr("if(target is null, null, struct(at, target))"), ignorenulls=True
        )
        return last_target.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def build_candidate(side):
        hours_apart = count_hour_boundaries("at", f"{side}.at")
        distance = F.expr(f"abs(unix_micros({side}.at) - unix_micros(at)) as distance")
        return F.when(
            hours_apart <= max_hours,
            F.struct(distance, f"{side}.target", hours_apart.alias("hours_apart")),
        )

    return (
        timeline.withColumns(
            {
                "before": find_adjacent_target(F.asc),
                "after": find_adjacent_target(F.desc),
            }
        )
        .where("asked")
        .select(
            *keys,
            "at",
            F.least(build_candidate("before"), build_candidate("after")).alias(
                "nearest"
            ),
        )
        .where("nearest is not null")
        .select(*keys, "at", "nearest.target", "nearest.hours_apart")
    )
