"""Near-duplicate embedding detection using an exact metric range join (Das Sarma, He and Chaudhuri, 2014).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance r. Each vector is assigned to the
cell of its nearest pivot. By the triangle inequality, it can be within r of a vector in another cell only if it is
within r of the hyperplane bisecting the two pivots. It is replicated to just those cells, and each cell is joined
independently. More pivots mean smaller cells but more replication, so the pivot count is tuned on a sample.

Identical vectors are deduplicated and weighted by their count. Large cells are split into tiles of two blocks each,
and a tile emits one row per matched vector rather than one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.llm.arrays import to_list_array, lengths_to_offsets
from matchweave.llm.frames import prepare_join_side, find_connected_components
from matchweave.llm.linking import merge_labels
from matchweave.llm.vectors import (
    as_matrix,
    normalize_rows,
    farthest_first,
    rescale_rows,
    sample_unit_vectors,
    select_valid_vectors,
)
from matchweave.workspace import materialize, materialize_with_metrics

BATCH_ROWS = 256
SAMPLE_PER_PIVOT = 4
MIN_SAMPLE_ROWS = 2048
MAX_CELLS_PER_BLOCK = 32
# Per-tile overhead, as a fraction of the cost of shuffling one block.
TILE_COST = 1 / 128
# These exceed the rounding error of a distance between nearly equal unit vectors and of a cosine, respectively.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-12


def _place(
    unit_vectors: np.ndarray, pivots: np.ndarray, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the cells it is replicated to.

    For each pair of cells, boundary vectors are replicated in one direction only. The direction alternates to
    balance the load.
    """
    cosines = unit_vectors @ pivots.T
    cells = np.arange(len(pivots), dtype=np.int32)
    home_cells = cells[cosines.argmax(axis=1, keepdims=True)]
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * pivots[home_cells[:, 0]] @ pivots.T, 0))
        + DISTANCE_TOLERANCE
    )
    radius = math.sqrt(2 - 2 * least_cosine) + DISTANCE_TOLERANCE
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines <= radius * pivot_distances
    )
    return home_cells[:, 0], near_boundary & (cells != home_cells) & (
        (cells > home_cells) == ((cells + home_cells) % 2 == 0)
    )


def _estimate_shuffle_rows(
    sample: np.ndarray,
    num_vectors: int,
    pivots: np.ndarray,
    least_cosine: float,
    block_rows: int,
) -> float:
    """Estimate the total rows across all tiles, plus tile overhead, by scaling the sample to `num_vectors`."""
    home_rows, replica_rows = np.zeros((2, len(pivots)))
    for start in range(0, len(sample), BATCH_ROWS):
        home_cells, replica_mask = _place(
            sample[start : start + BATCH_ROWS], pivots, least_cosine
        )
        home_rows += (
            np.bincount(home_cells, minlength=len(pivots)) * num_vectors / len(sample)
        )
        replica_rows += replica_mask.sum(axis=0) * num_vectors / len(sample)
    home_blocks = np.ceil(home_rows / block_rows)
    replica_blocks = np.ceil(replica_rows / block_rows)
    return (home_rows + TILE_COST * block_rows * home_blocks) @ (
        home_blocks + replica_blocks
    ) + replica_rows @ home_blocks


def select_pivots(
    sample: np.ndarray,
    num_vectors: int,
    max_pivots: int,
    least_cosine: float,
    block_rows: int,
) -> np.ndarray:
    """Select the first 2, 4, 8, ... or `max_pivots` pivots from the sample, minimizing the estimated shuffle size."""
    pivots = farthest_first(sample, max_pivots)
    candidates = [
        pivots[: 2**exponent] for exponent in range(1, len(pivots).bit_length() + 1)
    ]
    return min(
        candidates,
        key=lambda subset: _estimate_shuffle_rows(
            sample, num_vectors, subset, least_cosine, block_rows
        ),
        default=pivots,
    )


def assign_cells(
    vectors_df: DataFrame, pivots: np.ndarray, least_cosine: float
) -> DataFrame:
    """Add the columns `home` (the nearest pivot's cell) and `visits` (the cells the vector is replicated to)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                chunk = batch[start : start + BATCH_ROWS]
                home_cells, replica_mask = _place(
                    normalize_rows(as_matrix(chunk["vector"], pivots.shape[1])),
                    pivots,
                    least_cosine,
                )
                replica_cells = to_list_array(
                    replica_mask.nonzero()[1].astype(np.int32),
                    lengths_to_offsets(replica_mask.sum(axis=1)),
                )
                yield chunk.append_column("home", pa.array(home_cells)).append_column(
                    "visits", replica_cells
                )

    return vectors_df.mapInArrow(
        assign_batches,
        vectors_df.selectExpr(
            "*", "0 as home", "array(0) as visits"
        ).schema.toNullable(),
    )


def _build_tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Pair each of a cell's home blocks with itself, every later home block and every replica block."""
    exploded_df = assigned_df.selectExpr(
        "*", "explode(array_append(visits, home)) as cell"
    )
    block_counts_df = exploded_df.groupBy("cell").agg(
        F.ceil(F.expr("count_if(cell = home)") / block_rows).alias("own"),
        F.ceil(F.expr("count_if(cell != home)") / block_rows).alias("guests"),
    )
    blocks_df = exploded_df.join(prepare_join_side(block_counts_df), "cell").selectExpr(
        "*",
        "if(cell = home, pmod(xxhash64(id), own), own + pmod(xxhash64(id), guests)) as block",
        "explode(sequence(0, if(cell = home, own + guests, own) - 1)) as other",
    )
    tile_keys = "cell", "least(block, other) as low", "greatest(block, other) as high"
    return blocks_df.selectExpr(*tile_keys, "block", "id", "copies", "vector")


def _join_tile(tile: pa.Table, dimensions: int, least_cosine: float) -> pa.Table:
    """Return the match count and local component root of each vector that has a match within the tile."""
    ids, copies, blocks, low, high = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    vectors = rescale_rows(as_matrix(tile["vector"], dimensions))
    squared_norms = (vectors * vectors).sum(axis=1)
    unit_vectors = normalize_rows(vectors)
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    right_unit_vectors = unit_vectors[right_rows].T
    match_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for start in range(0, len(left_rows), BATCH_ROWS):
        rows = left_rows[start : start + BATCH_ROWS]
        cosines = unit_vectors[rows] @ right_unit_vectors
        is_candidate = cosines >= least_cosine - COSINE_TOLERANCE
        if low[0] == high[0]:
            is_candidate &= rows[:, None] < right_rows
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            row = rows[i]
            neighbors = right_rows[is_candidate[i]]
            # Recompute borderline cosines with the direct formula, whose rounding does not depend on the tile.
            is_match = cosines[i, is_candidate[i]] >= least_cosine + COSINE_TOLERANCE
            borderline = neighbors[~is_match]
            dot_products = (vectors[borderline] * vectors[row]).sum(axis=1)
            is_match[~is_match] = (
                dot_products / np.sqrt(squared_norms[borderline] * squared_norms[row])
                >= least_cosine
            )
            neighbors = neighbors[is_match]
            match_counts[row] += copies[neighbors].sum()
            match_counts[neighbors] += copies[row]
            merge_labels(labels, row, neighbors)
    return pa.table({"id": ids, "links": match_counts, "root": ids[labels]}).filter(
        match_counts > 0
    )


def near_duplicate_vectors(
    df: DataFrame,
    least_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
    max_pivots: int = 4096,
) -> DataFrame:
    """Match vectors with double-precision cosine similarity of at least `least_cosine` and find connected components.

    Returns one row per integer id, with `n_links` (the number of other vectors it matches), `component_id` (the
    smallest id in its component) and `kept` (whether the id equals `component_id`). Each task holds about
    2 * `block_rows` vectors, and there are at most `max_pivots` cells; neither setting affects the result.

    Null vectors, zero vectors and vectors with non-finite values never match. Shorter vectors are zero-padded.
    Duplicate rows count once, and if an id has several valid vectors, the one that sorts last is used.
    Rows with a null id and all other columns are ignored. Empty input produces an empty result.
    """
    if not -1 <= least_cosine <= 1:
        raise ValueError("least_cosine must be between -1 and 1")
    vectors_df = materialize(select_valid_vectors(df, id_column, vector_column))
    distinct_df, metrics = materialize_with_metrics(
        vectors_df.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        ),
        count="count(*)",
        dimensions="coalesce(max(size(vector)), 0)",
    )
    num_vectors = metrics["count"]
    dimensions = metrics["dimensions"]
    pivot_limit = min(
        max_pivots, math.ceil(MAX_CELLS_PER_BLOCK * num_vectors / block_rows)
    )
    sample = sample_unit_vectors(
        distinct_df, dimensions, max(MIN_SAMPLE_ROWS, SAMPLE_PER_PIVOT * pivot_limit)
    )
    pivots = select_pivots(sample, num_vectors, pivot_limit, least_cosine, block_rows)
    tiles_df = _build_tiles(
        materialize(assign_cells(distinct_df, pivots, least_cosine)), block_rows
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, dimensions, least_cosine)

    matches_df = materialize(
        tiles_df.groupBy("cell", "low", "high").applyInArrow(
            join_tile, "id long, links long, root long"
        )
    )
    components_df = find_connected_components(
        matches_df.where("id != root").selectExpr("id as a", "root as b")
    )
    match_counts_df = distinct_df.join(
        matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    vector_stats_df = match_counts_df.join(components_df, "id", "left").where(
        "copies > 1 or links > 0"
    )
    vector_stats_df = vector_stats_df.selectExpr(
        "vector",
        "coalesce(links, 0) + copies - 1 as n_links",
        "coalesce(component_id, id) as component_id",
    )
    matched_ids_df = vectors_df.join(vector_stats_df, "vector").drop("vector")
    all_ids_df = (
        df.select(F.col(id_column).cast("long").alias("id")).dropna().distinct()
    )
    component_id = F.coalesce("component_id", "id")
    return all_ids_df.join(matched_ids_df, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )
