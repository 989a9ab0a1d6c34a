"""Dry-run load validation to detect declining feed quality before it causes missing data in the store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.sources.runner import Source
from matchweave.workspace import union_all


def rejection_rates(spark: SparkSession, sources: Iterable[Source]) -> DataFrame:
    """Count the records a load would reject per feed, source and reason, with their share of the source's total."""
    counts = union_all(
        source.validate(source.read(spark))
        .groupBy(F.lit(source.feed).alias("feed"), "source", "reason")
        .agg(F.count("*").alias("rejected"))
        for source in sources
    )
    rates = counts.selectExpr(
        "*", "rejected / sum(rejected) over (partition by feed, source) as share"
    )
    return rates.where("reason is not null")
