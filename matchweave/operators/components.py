"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.operators.lookup import lookup
from matchweave.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_count,
)

EDGES_PER_TASK = 500_000


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, mapping each node to the lowest-ranked node in its local component."""
    parents: dict[tuple, tuple] = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for rank_a, a, rank_b, b in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            lower, higher = sorted((find_root((rank_a, a)), find_root((rank_b, b))))
            parents[higher] = lower
    if parents:
        ranks, roots = zip(*map(find_root, list(parents)))
        nodes, roots = (
            pa.array(ids, batch["a"].type)
            for ids in ([node_id for _, node_id in parents], roots)
        )
        yield pa.record_batch({"node": nodes, "root": roots, "rank": ranks})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges `a`-`b` (strings or integers) with the smallest node of its `component`.

    Each iteration partitions by edge rather than by node, so high-degree nodes cause no skew. Each task finds
    its local components, each node joins the lowest-ranked root that any task found for it, and the graph
    is contracted accordingly. Ranks are rehashed in each iteration, which shrinks even a long chain by a
    constant factor (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    levels = []
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, rank bigint"
    for seed in itertools.count():
        edges, edge_count = materialize_with_count(
            rebalance_for_write(edges.select("a", "b").distinct())
        )
        if edge_count <= edges_per_task:
            unranked = edges.coalesce(1).selectExpr(
                "0 as rank_a", "a", "0 as rank_b", "b"
            )
            labels = materialize(
                unranked.mapInArrow(_local_union_find, schema).selectExpr(
                    "node", "root as component"
                )
            )
            break
        ranked = edges.repartition(
            math.ceil(edge_count / edges_per_task), "a", "b"
        ).selectExpr(
            f"xxhash64({seed}, a) as rank_a", "a", f"xxhash64({seed}, b) as rank_b", "b"
        )
        local_roots = materialize(ranked.mapInArrow(_local_union_find, schema))
        min_roots = local_roots.groupBy("node").agg(
            F.expr("min(struct(rank, root)).root as root")
        )
        # Label each contracted group with its smallest node, so the last iteration finds the component's minimum.
        root_labels = min_roots.groupBy("root").agg(F.min("node").alias("component"))
        levels.append(
            materialize(
                lookup(min_roots, root_labels, ["root"]).select("node", "component")
            )
        )
        with_node_label = lookup(local_roots, levels[-1].toDF("node", "a"), ["node"])
        with_both_labels = lookup(
            with_node_label, levels[-1].toDF("root", "b"), ["root"]
        )
        edges = with_both_labels.where("a != b").selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )

    for level in reversed(levels):
        merged = lookup(level, labels.toDF("component", "merged"), ["component"])
        labels = materialize(
            merged.selectExpr("node", "coalesce(merged, component) as component")
        )
    return labels
