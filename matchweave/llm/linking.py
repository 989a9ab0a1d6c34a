"""Link all matching members within groups of any size, without materializing all candidate pairs.

A large group is partitioned into blocks, and a few of its members are replicated to every block as anchors. Each
block is linked within one task, skipping pairs that are already connected. Members connected to the largest anchor
cluster form the group's core and need no further comparison with each other, so a group of duplicates takes linear
time. Non-core members are then compared with all others, one pair of blocks per task, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.frames import prepare_join_side
from matchweave.workspace import materialize_with_count

ANCHORS = 16
TILE_KEY = ("group", "low", "high")

# Takes a row index and candidate row indices, and returns the candidates that match that row.
Matches = Callable[[int, np.ndarray], np.ndarray]
# Builds a `Matches` function from the payloads of one task's rows.
Matcher = Callable[[Sequence[bytes]], Matches]


def merge_labels(labels: np.ndarray, row: int, matched_rows: np.ndarray) -> None:
    """Merge the clusters of `matched_rows` into the cluster of `row`. A label is the index of a row in the cluster."""
    should_merge = np.zeros(len(labels), bool)
    should_merge[labels[matched_rows]] = True
    labels[should_merge[labels]] = labels[row]


def _link_rows(
    labels: np.ndarray, matches: Matches, num_rows: int, first_candidate: int = 0
) -> None:
    """Link each of the first `num_rows` rows to later matches in other clusters, starting at `first_candidate`."""
    for row in range(num_rows):
        start = max(row + 1, first_candidate)
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(matched_rows := matches(row, candidates)):
            merge_labels(labels, row, matched_rows)


def _link_block(
    labels: np.ndarray, matches: Matches, anchors: int
) -> np.ndarray | bool:
    """Link a block whose first rows are the anchors. Return a mask of core rows, or False if there are no anchors."""
    _link_rows(labels[:anchors], matches, anchors)
    core_root = np.bincount(labels[:anchors], minlength=1).argmax()
    _link_rows(labels, matches, len(labels), anchors)
    return anchors > 0 and labels == labels[core_root]


def _link_across(labels: np.ndarray, matches: Matches, lower_rows: int) -> bool:
    """Link the first `lower_rows` rows to the remaining rows, or to each other if there are no remaining rows."""
    _link_rows(labels, matches, lower_rows, lower_rows % len(labels))
    return False


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign sorted batches to tile boundaries and yield each batch with its tile offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEY])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield batch[: starts[-1]], starts
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, [0, len(batch)]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, link: Callable
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in _rebatch_by_tile(batches):
        ids, is_leading, payloads = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "leads", "payload")
        )
        roots = ids.copy()
        in_core = np.zeros(len(batch), bool)
        for start, end in pairwise(offsets):
            labels = np.arange(end - start)
            in_core[start:end] = link(
                labels, matcher(payloads[start:end]), int(is_leading[start:end].sum())
            )
            roots[start:end] = ids[start + labels]
        yield batch.append_column("root", pa.array(roots)).append_column(
            "in_core", pa.array(in_core)
        )


def _shuffle_and_link_tiles(
    tiles: DataFrame, matcher: Matcher, link: Callable
) -> DataFrame:
    """Repartition by tile with `leads` rows sorted first, then link each tile and add `root` and `in_core`."""
    schema = tiles.withColumns(
        {"root": F.col("id"), "in_core": F.lit(False)}
    ).schema.toNullable()
    partitioned = tiles.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, F.desc("leads"), "id"
    )
    return partitioned.mapInArrow(
        partial(_link_tiles, matcher=matcher, link=link), schema
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Number the non-core blocks first, then pair each of them with itself and with every later block."""
    block_counts = members.groupBy("group").agg(
        F.expr("ceil(count_if(not in_core) * max(blocks / members)) as outside"),
        F.expr("ceil(count_if(in_core) * max(blocks / members)) as inside"),
    )
    block = F.when(
        F.col("in_core"), F.col("outside") + _assign_block("inside")
    ).otherwise(_assign_block("outside"))
    blocked = members.join(
        prepare_join_side(block_counts.where("outside > 0")), "group"
    ).withColumn("block", block)
    paired = blocked.withColumn(
        "other",
        F.expr("explode(sequence(0, if(in_core, outside, outside + inside) - 1))"),
    )
    tile_exprs = "least(block, other) as low", "greatest(block, other) as high"
    return paired.selectExpr(
        "group", *tile_exprs, "block <= other as leads", "id", "payload"
    )


def find_spanning_links(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges (`a`, `b`) that connect two ids if and only if a chain of within-group matches connects them.

    Each input row has a `group`, an `id`, the `payload` that the matcher compares, the group size in `members`,
    and the number of `blocks` the group must be split into so that any two blocks fit in one task.
    """
    is_anchor = (F.col("blocks") > 1) & (
        F.pmod(F.xxhash64("id", "group"), "members") < ANCHORS
    )
    block_ids = F.when(is_anchor, F.expr("sequence(0L, blocks - 1)")).otherwise(
        F.array(_assign_block("blocks"))
    )
    blocked = members.withColumn("low", F.explode(block_ids)).withColumns(
        {"high": F.col("low"), "leads": is_anchor}
    )
    is_pending = (F.col("blocks") > 1) & (F.col("low") == _assign_block("blocks"))
    linked = _shuffle_and_link_tiles(blocked, matcher, _link_block).withColumn(
        "payload", F.when(is_pending, F.col("payload"))
    )
    linked, num_pending = materialize_with_count(linked, "payload is not null")
    roots = linked.select("id", "root")
    if num_pending:
        cross_linked = _shuffle_and_link_tiles(
            _build_non_core_tiles(linked.where("payload is not null")),
            matcher,
            _link_across,
        )
        roots = roots.unionByName(cross_linked.select("id", "root"))
    return roots.where("id != root").toDF("a", "b")
