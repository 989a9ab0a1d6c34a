"""Utilities for reading embedding columns and selecting pivot vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.frames import hash_sample


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, with no null or non-finite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a valid vector.

    Rows are deduplicated by id, keeping the vector that sorts last.
    """
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    valid_df = vectors_df.where(
        F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `dimensions` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and prevents overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def sample_unit_vectors(
    vectors: DataFrame, dimensions: int, sample_rows: int
) -> np.ndarray:
    sample = hash_sample(vectors.select("id", "vector"), "id", sample_rows).toArrow()
    return normalize_rows(as_matrix(sample["vector"], dimensions))


def farthest_first(candidates: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select at most `max_pivots` of the unit vectors by farthest-first traversal (Gonzalez, 1985).

    A cluster of near-duplicates, however large, gets only one pivot until all other directions are covered.
    """
    max_similarity = np.full(len(candidates), -np.inf)
    pivot_indices = []
    while len(pivot_indices) < max_pivots and max_similarity.min(initial=1) < 1 - 1e-9:
        pivot_indices.append(max_similarity.argmin())
        np.maximum(
            max_similarity,
            candidates @ candidates[pivot_indices[-1]],
            out=max_similarity,
        )
    return candidates[pivot_indices]
