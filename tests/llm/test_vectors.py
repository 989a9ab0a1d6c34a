"""Test the range join and the permutation index against brute-force results."""

import math

import numpy as np
import pytest

from matchweave.llm import jobs, statements
from matchweave.llm.permutation_index import (
    InvertedFiles,
    build_index,
    mean_shard_fanout,
    measure_recall,
    search,
)
from matchweave.llm.range_join import (
    assign_cells,
    select_pivots,
    near_duplicate_vectors,
)
from matchweave.llm.vectors import normalize_rows
from tests.brute_force import find_connected_components
from tests.llm.corpora import write_corpus
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_tuples,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, id string"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [math.nan, 1.0, 0.0, 0.0],
    [-math.inf, 1.0, 0.0, 0.0],
]


def make_clustered_vectors(
    count: int, num_clusters: int = 64, noise_std: float = 0.35
) -> np.ndarray:
    rng = np.random.default_rng(5)
    return (
        rng.choice(rng.normal(size=(num_clusters, 64)), count)
        + rng.normal(size=(count, 64)) * noise_std
    )


def test_range_join_finds_all_pairs_across_cells_tiles_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    dense_cluster = [1, 2, 3, 4] + rng.normal(size=(100, 4)) * 0.2
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(300, 4)), dense_cluster, [[4, 3, 2, 1]] * 100])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    component_ids = {
        node: min(component)
        for component in find_connected_components(np.argwhere(adjacency).tolist())
        for node in component
    }
    result_df = near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())),
        0.98,
        block_rows=40,
    )
    assert set(collect_tuples(result_df)) == {
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(500)
    }


def test_only_boundary_vectors_are_replicated_to_other_cells(spark):
    vectors_df = create_df(
        spark,
        "id long, vector array<double>",
        [(1, [0.0, 1.0]), (2, [0.9, 1.0]), (3, [1.0, 0.9])],
    )
    assigned_df = assign_cells(vectors_df, np.eye(2), 0.99)
    assert collect_tuples(assigned_df, "id", "home", "visits") == [
        (1, 1, []),
        (2, 1, [0]),
        (3, 0, []),
    ]


def test_pivot_selection_separates_clusters_and_skips_ineffective_pivots(spark):
    vectors = make_clustered_vectors(2000)
    unit_vectors = normalize_rows(vectors)
    uniform_vectors = normalize_rows(np.random.default_rng(6).normal(size=(2000, 64)))
    pivots = select_pivots(unit_vectors, 100_000, 256, 0.9, block_rows=2000)
    assert (
        len(pivots) >= 64
        and len(select_pivots(uniform_vectors, 100_000, 256, 0.9, block_rows=2000)) <= 8
    )
    vectors_df = create_df(
        spark, "id long, vector array<double>", enumerate(vectors.tolist())
    )
    assert (
        assign_cells(vectors_df, pivots, 0.9).selectExpr("avg(size(visits))").first()[0]
        < 1
    )
    result_df = near_duplicate_vectors(vectors_df, 0.9, "id", "vector", block_rows=200)
    assert dict(collect_tuples(result_df, "id", "n_links")) == dict(
        enumerate((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)
    )


def test_range_join_handles_edge_case_vectors_and_inclusive_threshold(spark):
    vectors = [
        [1.0],
        [9.0, 3.0, 3.0, 1.0],
        [1e300, 0.0],
        [1e-300],
        [9.0, -3.0, -3.0, -1.0000001],
        *INVALID_VECTORS,
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(vectors), (0, [1.0], "repeated"), (None, [1.0])],
    )
    singletons = {(vec_id, 0, vec_id, True) for vec_id in range(4, 11)}
    assert (
        set(collect_tuples(near_duplicate_vectors(vectors_df)))
        == {(vec_id, 3, 0, vec_id == 0) for vec_id in range(4)} | singletons
    )


def test_embedding_duplicates_job_matches_reference_sql(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(80, 4)).tolist()
    data_dir = write_corpus(
        tmp_path, embeddings=list(enumerate([*vectors, *vectors[:3], *INVALID_VECTORS]))
    )
    assert_same_rows(
        jobs.embedding_duplicates(spark, data_dir),
        query_duckdb(data_dir, statements.EMBEDDING_DUPLICATES),
    )


def test_inverted_files_compute_footrule_distance():
    permutations = np.random.default_rng(3).random((30, 12)).argsort(axis=1)
    ranks = np.minimum(permutations.argsort(axis=1), 5)
    inverted_files = InvertedFiles(permutations[:, :5].astype(np.uint16), 12)
    assert (
        inverted_files.footrule(permutations[0, :5]).tolist()
        == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    )


def test_recall_with_varying_norms_and_many_near_duplicates(spark):
    rng = np.random.default_rng(4)
    scattered_vectors = rng.normal(size=(4000, 32)) * rng.uniform(
        0.5, 2, size=(4000, 1)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                scattered_vectors,
                rng.normal(size=32) + rng.normal(size=(2000, 32)) * 0.05,
            ]
        )
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    hits = 0
    results = collect_dicts(search(index, queries_df, block_rows=3000))
    for row in results:
        dot_products = (
            np.delete(vectors, row["query_id"], axis=0) @ vectors[row["query_id"]]
        )
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]], rel=1e-12
        )
        hits += (dot_products > row["score"] + 1e-9).sum() < 20
    assert len(results) == 120 * 20 and hits / len(results) >= 0.95
    assert measure_recall(index, queries_df, block_rows=3000) == pytest.approx(
        hits / len(results)
    )


def test_shard_fanout_decreases_as_clusters_grow(spark):
    fanout = {}
    for count in (2000, 20_000):
        vectors_df = create_df(
            spark, VECTOR_SCHEMA, enumerate(make_clustered_vectors(count).tolist())
        )
        index = build_index(vectors_df, pivots=256, prefix=32)
        queries_df = vectors_df.where("vec_id % 200 = 0")
        fanout[count] = mean_shard_fanout(
            index, queries_df, neighbours=10, block_rows=500
        )
    assert fanout[20_000] < min(0.1, fanout[2000] / 2)
    assert measure_recall(index, queries_df, neighbours=10, block_rows=500) >= 0.9


def test_nearest_neighbours_job_queries_every_twentieth_row(spark, tmp_path):
    vectors = (
        np.random.default_rng(7).normal(size=(90, 8)).astype(np.float32).astype(float)
    )
    result_df = jobs.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist())))
    )
    dot_products = vectors @ vectors.T - np.diag([np.inf] * 90)
    neighbours = {
        query_id: np.argsort(-dot_products[query_id])[:20]
        for query_id in range(0, 90, 20)
    }
    expected = {
        (query_id, rank, vec_id)
        for query_id in neighbours
        for rank, vec_id in enumerate(neighbours[query_id], 1)
    }
    assert set(collect_tuples(result_df, "query_id", "rank", "vec_id")) == expected


def test_small_index_search_ranks_all_other_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -5.0],
        [3.0],
        [-1.0, 0.0],
        *INVALID_VECTORS,
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(vectors), (3, [3.0], "repeated"), (None, [9.0, 0.0])],
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("vec_id = 0 or vec_id > 4"),
        block_rows=2,
    )
    assert collect_tuples(result_df) == [
        (0, 1, 3, 3.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 4, -1.0),
    ]
