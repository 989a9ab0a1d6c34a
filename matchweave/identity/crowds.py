"""Detect dense clusters: large groups of distinct but similar names, such as many misspellings of one club.

Self-joining a dense cluster produces a quadratic number of pairs, so jobs that do not need every pair split
such clusters first. Sampling only determines whether and where they split; results remain exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.scoring import MatchRules, assign_blocks, similar_items

# Inputs up to this row count are compared directly, without checking for dense clusters.
FEW_ROWS = 5_000
# An input is dense if its rows are similar to more than this many other names on average.
CROWDED_PARTNERS = 100
SQRT_SAMPLE_FACTOR = 10


def sample_dense_cluster_members(
    rows: DataFrame,
    row_count: int,
    rules: MatchRules,
    min_score: float,
    member: str,
    limit: int,
) -> DataFrame | None:
    """Return the `member` column of the sampled rows with the most neighbours, or None if the input is not dense.

    The sample size grows with the square root of the row count, so the number of sampled pairs is at most linear.
    """
    if row_count <= FEW_ROWS:
        return None
    fraction = min(SQRT_SAMPLE_FACTOR / math.sqrt(row_count), 1.0)
    sample = rows.sample(fraction, seed=1)
    pairs = similar_items(
        *(
            assign_blocks(sample, rules, min_score, side, member)
            for side in ("probe", "offer")
        )
    )
    pairs = pairs.where("item != offered_item")
    if pairs.count() / fraction**2 <= CROWDED_PARTNERS * row_count:
        return None
    neighbour_counts = pairs.groupBy(F.col("leader").alias(member)).count()
    return neighbour_counts.orderBy(F.desc("count"), member).limit(limit).select(member)
