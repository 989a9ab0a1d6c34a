"""Point-in-time join of timestamps to the validity intervals that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.operators.lookup import lookup
from matchweave.workspace import materialize


def spans_at(
    timestamps: DataFrame, intervals: DataFrame, keys: Sequence[str], bin_size: int
) -> DataFrame:
    """Join each row of `intervals` to every distinct timestamp `at` with the same key and `start <= at < end`.

    `at`, `start` and `end` are integers in the same unit, and a null `end` is open-ended. Each interval is first
    joined to the bins of `bin_size` units that contain a timestamp for its key, then to the timestamps in those
    bins. The cost of an open-ended interval thus depends on how many timestamps it covers, not on their range.
    """
    keys = list(keys)
    timestamps = materialize(timestamps.select(*keys, "at").distinct())
    timestamps = timestamps.withColumn("_period", F.expr(f"at - pmod(at, {bin_size})"))
    bins = materialize(timestamps.select(*keys, "_period").distinct())
    overlapping = lookup(intervals, bins, keys, "inner").where(
        f"start < _period + {bin_size} and (end is null or end > _period)"
    )
    matched = overlapping.join(timestamps, [*keys, "_period"]).where(
        "start <= at and (end is null or at < end)"
    )
    return matched.drop("_period")
