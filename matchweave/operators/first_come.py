"""First-come, first-served conflict resolution, equivalent to processing the candidates sequentially."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.operators.lookup import lookup
from matchweave.workspace import materialize, materialize_with_count

CONFLICTS_PER_TASK = 100_000


def _resolve_conflicts_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per rejected candidate. Input must be sorted by turn, with requests before claims."""
    claimed_items = set()
    last_rejected_turn = None
    for batch in batches:
        rejected_mask = []
        for turn, item, is_claim in zip(
            *(batch[name].to_pylist() for name in ("turn", "item", "holds"))
        ):
            rejected_mask.append(
                turn != last_rejected_turn and not is_claim and item in claimed_items
            )
            if rejected_mask[-1]:
                last_rejected_turn = turn
            elif is_claim and turn != last_rejected_turn:
                claimed_items.add(item)
        yield batch.filter(pa.array(rejected_mask, pa.bool_()))


def _conflicting_requests(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the requests for items claimed by an earlier turn."""
    first_claims = materialize(
        claims.groupBy("item").agg(F.min("turn").alias("first_turn"))
    )
    return (
        lookup(requests, first_claims, ["item"], "inner")
        .where("first_turn < turn")
        .drop("first_turn")
    )


def _earliest_losers(conflicts: DataFrame, conflicts_per_task: int) -> DataFrame:
    """Return the rejected turns among the first `conflicts_per_task` conflicts; later turns cannot affect them."""
    earliest = (
        conflicts.select("turn", "item", "holds")
        .orderBy("turn", "holds")
        .limit(conflicts_per_task)
    )
    sorted_conflicts = earliest.coalesce(1).sortWithinPartitions("turn", "holds")
    return sorted_conflicts.mapInArrow(
        _resolve_conflicts_in_order, earliest.schema
    ).select("turn")


def first_come_winners(
    requests: DataFrame, claims: DataFrame, conflicts_per_task: int = CONFLICTS_PER_TASK
) -> DataFrame:
    """Return the rows of `claims` whose candidate requests no item claimed by an earlier winner.

    Both inputs have a `turn` column, unique to a candidate, and a string `item` column. The winners are the
    lexicographically first maximal independent set, found in parallel passes (Blelloch, Fineman and Shun,
    2012): candidates with no earlier conflict win, and those requesting their items are rejected. In each pass one
    task also resolves a bounded number of the earliest conflicts, so a long chain does not need a pass per conflict.
    """
    columns = claims.columns
    while True:
        requested_items = requests.selectExpr("item", "true as contested").distinct()
        combined, conflict_count = materialize_with_count(
            lookup(claims, requested_items, ["item"])
            .withColumn("holds", F.lit(True))
            .unionByName(
                requests.selectExpr("turn", "item", "true contested", "false holds"),
                allowMissingColumns=True,
            ),
            "contested",
        )
        requests = combined.where("not holds").select("turn", "item")
        claims = combined.where("holds").select(columns)
        if not conflict_count:
            return claims
        rejected = _earliest_losers(combined.where("contested"), conflicts_per_task)
        if conflict_count <= conflicts_per_task:
            return claims.join(rejected, "turn", "left_anti")

        accepted = claims.join(
            _conflicting_requests(requests, claims), "turn", "left_anti"
        )
        rejected = materialize(
            rejected.union(
                _conflicting_requests(requests, accepted).select("turn")
            ).distinct()
        )
        claims = claims.join(rejected, "turn", "left_anti")
        requests = materialize(
            _conflicting_requests(requests, claims).join(rejected, "turn", "left_anti")
        )
