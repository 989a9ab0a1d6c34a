"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots, so similar vectors have similar rankings. A vector is
stored in the posting list of its nearest pivot. Lists of nearby pivots are laid out contiguously and split into
shards of bounded size, which prevents task skew from duplicate vectors or hot pivots. A query is routed only to the
shards holding the lists of its nearest pivots. In each shard, the search reads the inverted files for all of the
query's pivots, ranks vectors by Spearman's footrule and scores the top candidates exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from matchweave.llm.frames import hash_sample, prepare_join_side
from matchweave.llm.vectors import (
    as_matrix,
    normalize_rows,
    farthest_first,
    sample_unit_vectors,
    select_valid_vectors,
)
from matchweave.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ROWS_PER_BATCH = 1024
PIVOT_TYPE = np.dtype("<u2")
CANDIDATES_PER_NEIGHBOUR = 12
# The footrule cannot rank near-duplicates, so also score every vector whose approximate score reaches this
# fraction of the k-th best.
NEAR_TIE = 0.8
# Number of sample queries searched exhaustively to calibrate the routing margin for the target recall.
TRIAL_QUERIES = 256
TARGET_RECALL = 0.99


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index whose `rows` hold each vector's `id`, `vector`, `permutation` and posting `list`."""

    pivots: np.ndarray
    prefix: int
    rows: DataFrame
    list_sizes: np.ndarray


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    def find_nearest_pivots(column: pa.Array) -> pa.Array:
        permutations = np.zeros((len(column), prefix), PIVOT_TYPE)
        for start in range(0, len(column), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            cosines = (
                normalize_rows(as_matrix(column[rows], pivots.shape[1])) @ pivots.T
            )
            permutations[rows] = np.argsort(-cosines, axis=1)[:, :prefix]
        return to_binary_array(permutations, np.arange(len(column) + 1) * prefix)

    return vectors.withColumn(
        "permutation", F.arrow_udf(find_nearest_pivots, "binary")("vector")
    )


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily so that each is followed by its nearest unvisited neighbour."""
    order = []
    is_unvisited = np.ones(len(pivots), bool)
    cosines = np.zeros(len(pivots))
    while is_unvisited.any():
        order.append(np.where(is_unvisited, cosines, -np.inf).argmax())
        is_unvisited[order[-1]], cosines = False, pivots @ pivots[order[-1]]
    return pivots[order]


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 1024,
    prefix: int = 96,
    sample_rows: int = 4096,
) -> PermutationIndex:
    """Index each valid row by its `prefix` nearest pivots, choosing pivots from at most `sample_rows` vectors.

    Rows are skipped if they have no integer id, or if the vector is null, zero or contains non-finite values.
    Shorter vectors are zero-padded, and other columns are ignored. Duplicate ids are deduplicated to the valid
    vector that sorts last. Empty input produces an empty index.
    """
    if not 0 < prefix <= pivots <= np.iinfo(PIVOT_TYPE).max:
        raise ValueError("0 < prefix <= pivots <= 65535 must hold")
    vectors, metrics = materialize_with_metrics(
        select_valid_vectors(df, id_column, vector_column),
        size="count(*)",
        dimensions="coalesce(max(size(vector)), 0)",
    )
    sample = sample_unit_vectors(vectors, metrics["dimensions"], sample_rows)
    # Cap the pivot count at half the vectors so that selection can skip clusters of near-duplicates.
    pivot_vectors = _order_by_nearest_neighbour(
        farthest_first(sample, min(pivots, math.ceil(metrics["size"] / 2)))
    )
    prefix = min(prefix, len(pivot_vectors))
    first_pivot = "int(conv(hex(substr(permutation, 2, 1) || substr(permutation, 1, 1)), 16, 10)) as list"
    indexed = materialize(
        _with_permutations(vectors, pivot_vectors, prefix).selectExpr("*", first_pivot)
    )
    sizes = dict(indexed.groupBy("list").count().collect())
    return PermutationIndex(
        pivot_vectors,
        prefix,
        indexed,
        np.array([sizes.get(i, 0) for i in range(len(pivot_vectors))], int),
    )


class InvertedFiles:
    """Per-shard inverted index from each pivot to the rows containing it and its lead (`prefix - position`) in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self.size, self.prefix = permutations.shape
        rows, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self.prefix
        )
        leads = (self.prefix - positions).astype(np.float64)
        self.lengths = np.bincount(permutations.ravel(), minlength=pivots)
        bounds = list(pairwise(lengths_to_offsets(self.lengths)))
        self.rows = [rows[start:end] for start, end in bounds]
        self.leads = [leads[start:end] for start, end in bounds]

    @property
    def farthest(self) -> int:
        return self.prefix * (self.prefix + 1)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to `permutation`, placing missing pivots at position `prefix`.

        Starting from the distance between disjoint permutations, each shared pivot subtracts twice its smaller lead.
        """
        pivots = permutation.tolist()
        leads = np.concatenate([self.leads[pivot] for pivot in pivots])
        np.minimum(
            leads,
            np.repeat(np.arange(self.prefix, 0.0, -1), self.lengths[permutation]),
            out=leads,
        )
        return self.farthest - 2 * np.bincount(
            np.concatenate([self.rows[pivot] for pivot in pivots]), leads, self.size
        )


def _unpack(
    rows: pa.Table, dimensions: int, prefix: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    permutations = (
        to_byte_buffers(rows["permutation"].combine_chunks())[0]
        .view(PIVOT_TYPE)
        .reshape(len(rows), prefix)
    )
    return rows["id"].to_numpy(), as_matrix(rows["vector"], dimensions), permutations


def _search_shard(
    tile: pa.Table,
    shape: tuple[int, int],
    prefix: int,
    top_k: int,
    candidate_share: float,
) -> pa.Table:
    """Return the `top_k` matches in one shard for each query in one block."""
    n_pivots, dimensions = shape
    ids, vectors, permutations = _unpack(
        tile.filter(~pc.field("asks")).sort_by("id"), dimensions, prefix
    )
    results = [(ids[:0], ids[:0], np.zeros(0))]
    if len(ids):
        inverted_files = InvertedFiles(permutations, n_pivots)
        squared_norms = np.square(vectors / np.abs(vectors).max()).sum(axis=1)
        n_candidates = max(
            CANDIDATES_PER_NEIGHBOUR * top_k, math.ceil(candidate_share * len(ids))
        )
        cutoff_indices = np.maximum(len(ids) - np.array([n_candidates, top_k]), 0)
        for query_id, query, permutation in zip(
            *_unpack(tile.filter(pc.field("asks")), dimensions, prefix)
        ):
            # Permutation overlap grows roughly as the squared cosine, so this approximates ranking by inner product.
            approx_scores = (
                inverted_files.farthest + 1 - inverted_files.footrule(permutation)
            ) * squared_norms
            candidate_cutoff, neighbour_cutoff = np.sort(approx_scores)[cutoff_indices]
            candidates = np.flatnonzero(
                approx_scores >= min(candidate_cutoff, NEAR_TIE * neighbour_cutoff)
            )
            scores = (vectors[candidates] * query).sum(axis=1)
            top_indices = np.argsort(-scores, kind="stable")[:top_k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[candidates[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_neighbours(
    scored: DataFrame, neighbours: int, skip_own_id: bool
) -> DataFrame:
    candidates = scored.where("query_id != vec_id") if skip_own_id else scored
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= neighbours)


def _estimate_margin(
    index: PermutationIndex, queries: DataFrame, neighbours: int, skip_own_id: bool
) -> float:
    """Estimate the cosine margin below the nearest pivot that sampled queries need to reach `TARGET_RECALL`."""
    sample = hash_sample(queries, "id", TRIAL_QUERIES).toArrow().sort_by("id")
    dimensions = index.pivots.shape[1]
    query_ids = sample["id"].to_numpy()
    query_vectors = as_matrix(sample["vector"], dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            scores = query_vectors @ as_matrix(batch["vector"], dimensions).T
            top_indices = np.argsort(-scores, axis=1, kind="stable")[
                :, : neighbours + skip_own_id
            ]
            matches = batch.select(["vec_id", "list"]).take(top_indices.ravel())
            matches = matches.append_column(
                "query_id", pa.array(np.repeat(query_ids, top_indices.shape[1]))
            )
            yield matches.append_column(
                "score", pa.array(np.take_along_axis(scores, top_indices, 1).ravel())
            )

    indexed = index.rows.selectExpr("id as vec_id", "list", "vector")
    scored = indexed.mapInArrow(
        score_batches, "vec_id long, list int, query_id long, score double"
    )
    ground_truth = (
        _select_top_neighbours(scored, neighbours, skip_own_id)
        .select("query_id", "list")
        .toArrow()
    )
    if not len(ground_truth):
        return math.inf
    cosines = normalize_rows(query_vectors) @ index.pivots.T
    query_indices = np.searchsorted(query_ids, ground_truth["query_id"])
    return float(
        np.quantile(
            cosines.max(axis=1)[query_indices]
            - cosines[query_indices, ground_truth["list"].to_numpy()],
            TARGET_RECALL,
        )
    )


def _route_queries(
    index: PermutationIndex,
    queries: DataFrame,
    margin: float,
    min_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Replicate each query to every `shard` that holds part of a posting list it probes.

    A query probes the pivots within `margin` of its nearest, plus more if their lists total fewer than `min_rows`.
    """
    pivots = index.pivots
    sizes = index.list_sizes
    offsets = lengths_to_offsets(index.list_sizes)
    first_shards = offsets[:-1] // shard_rows
    shard_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows + 1 - first_shards, 0
    )

    def select_shards(cosines: np.ndarray) -> np.ndarray:
        order = np.argsort(-cosines)
        list_ids = order[
            (cosines[order] >= cosines.max(initial=-1) - margin)
            | (lengths_to_offsets(sizes[order])[:-1] < min_rows)
        ]
        return np.unique(concat_ranges(first_shards[list_ids], shard_counts[list_ids]))

    def route_batch(column: pa.Array) -> pa.Array:
        query_shards = []
        for start in range(0, len(column), ROWS_PER_BATCH):
            unit_vectors = normalize_rows(
                as_matrix(column[start : start + ROWS_PER_BATCH], pivots.shape[1])
            )
            query_shards += map(select_shards, unit_vectors @ pivots.T)
        return to_list_array(
            np.concatenate(query_shards),
            lengths_to_offsets(list(map(len, query_shards))),
        )

    return queries.withColumn(
        "shard", F.explode(F.arrow_udf(route_batch, "array<long>")("vector"))
    )


def _assign_shards(index: PermutationIndex, shard_rows: int) -> DataFrame:
    """Assign each indexed row a `shard`, hashing ids within each posting list so that long lists split evenly."""
    sizes = index.list_sizes
    starts = lengths_to_offsets(index.list_sizes)

    def compute_shard_ids(list_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            (starts[list_ids] + hashes.to_numpy() % sizes[list_ids]) // shard_rows
        )

    return index.rows.withColumn(
        "shard", F.arrow_udf(compute_shard_ids, "long")("list", F.hash("id"))
    ).drop("list")


def search(
    index: PermutationIndex,
    queries: DataFrame,
    neighbours: int = 20,
    candidate_share: float = 0.08,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 8192,
    margin: float | None = None,
) -> DataFrame:
    """Find the approximate top `neighbours` indexed vectors by inner product for each query.

    Returns `query_id`, 1-based `rank`, `vec_id` and the exact double-precision `score`; ties go to the smaller id.
    A query probes the posting lists of pivots whose cosine similarity is within `margin` of its nearest pivot's.
    By default, the margin is estimated from a sample of the queries. At least `candidate_share` of each probed
    shard is scored exactly; a value of 1 probes every shard and makes the search exhaustive. Each task holds one
    shard and one block of queries, each of about `block_rows` vectors. Queries are validated and deduplicated as
    in `build_index`. Invalid queries and empty indexes produce no results.
    """
    valid_queries = select_valid_vectors(queries, id_column, vector_column)
    encoded_queries = materialize(
        _with_permutations(valid_queries, index.pivots, index.prefix)
    )
    if candidate_share >= 1 or index.list_sizes.sum() <= block_rows:
        margin = math.inf
    elif margin is None:
        margin = _estimate_margin(index, encoded_queries, neighbours, skip_own_id)
    routed_queries = _route_queries(
        index, encoded_queries, margin, neighbours + skip_own_id, block_rows
    )
    block_counts = prepare_join_side(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
    )
    indexed = _assign_shards(index, block_rows).join(block_counts, "shard")
    indexed = indexed.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) as block", "false as asks"
    )
    routed_queries = routed_queries.join(block_counts, "shard").selectExpr(
        "*", "pmod(hash(id), blocks) as block", "true as asks"
    )
    tiles = indexed.unionByName(routed_queries)
    shape, prefix = index.pivots.shape, index.prefix

    def search_shard(tile: pa.Table) -> pa.Table:
        return _search_shard(
            tile, shape, prefix, neighbours + skip_own_id, candidate_share
        )

    scored = tiles.groupBy("shard", "block").applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return _select_top_neighbours(scored, neighbours, skip_own_id).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(index: PermutationIndex, queries: DataFrame, **options) -> float:
    """Return the recall of `search` with `options` against exhaustive search, or 1 if there are no true neighbours."""
    retrieved = search(index, queries, **options).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    ground_truth = search(index, queries, **{**options, "candidate_share": 1.0})
    hits, total = (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(F.count("found"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


def mean_shard_fanout(
    index: PermutationIndex,
    queries: DataFrame,
    neighbours: int = 20,
    block_rows: int = 8192,
) -> float:
    """Return the mean fraction of shards that `search` probes per query."""
    valid_queries, query_count = materialize_with_count(
        select_valid_vectors(queries, "vec_id", "embedding")
    )
    margin = _estimate_margin(index, valid_queries, neighbours, skip_own_id=True)
    probe_count = _route_queries(
        index, valid_queries, margin, neighbours + 1, block_rows
    ).count()
    return probe_count / max(
        1, query_count * math.ceil(index.list_sizes.sum() / block_rows)
    )
