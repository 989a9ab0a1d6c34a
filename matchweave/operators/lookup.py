"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.session import enable_skew_join_optimization
from matchweave.workspace import materialize_with_count

# Broadcasting this many ids takes a few tens of megabytes.
BROADCAST_IDS = 250_000


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per key; `how` is left, inner, left_semi or left_anti.

    With the facts on the left, adaptive query execution can split skewed shuffle partitions for any of these join
    types, whatever share of the rows they hold. No job is run to detect hot keys beforehand.
    """
    enable_skew_join_optimization(facts.sparkSession)
    return facts.join(dimension, list(keys), how)


def prepare_join_ids(ids: DataFrame) -> DataFrame:
    """Deduplicate ids for the right side of a join, hinting broadcast up to `BROADCAST_IDS` and sort-merge above."""
    distinct_ids, count = materialize_with_count(ids.distinct())
    return (
        F.broadcast(distinct_ids)
        if count <= BROADCAST_IDS
        else distinct_ids.hint("merge")
    )
