"""Materialized intermediate results that survive executor loss.

Lineage is truncated by writing Parquet to the shared folder configured in `spark.checkpoint.dir`.
Unlike caching, this also gives the optimizer accurate size statistics and allows column pruning in later
steps. Results are kept until the enclosing `scratch_scope` exits or, outside a scope, until the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchweave.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _create_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="matchweave-")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _create_local_scratch_folder()


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_path := _scope.get():
        return scope_path
    shared_path = _shared_folder(spark)
    if shared_path not in _run_folders:
        _run_folders[shared_path] = OwnedFolder(
            spark, shared_path, "matchweave"
        ).make_until_exit()
    return _run_folders[shared_path]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: OwnedFolder) -> Iterator[None]:
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must not be used afterwards."""
    folder = OwnedFolder(spark, _get_scratch_folder(spark), "scope")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


def iterate_until_converged(
    spark: SparkSession,
    step: Callable[[Item], tuple[Item, bool]],
    state: Item,
    at_most: int,
) -> Item | None:
    """Run `step` up to `at_most` times and return the converged state, or None if it does not converge.

    Only the last two iterations' results are retained, so the state returned by `step` must read only data
    written in that iteration.
    """
    previous_folder = None
    for _ in range(at_most):
        folder = OwnedFolder(spark, _get_scratch_folder(spark), "scope")
        with _use_scratch_folder(folder):
            state, has_converged = step(state)
        if previous_folder:
            previous_folder.remove()
        if has_converged:
            return state
        previous_folder = folder
    return None


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    columns: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame | None, dict[str, Any]]:
    """Write `columns` to a new Parquet folder, computing SQL aggregates in the same pass.

    Return a DataFrame over the output and the metric values. For partitioned output the DataFrame is None,
    which avoids a file listing.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(F.expr(f"{expr} as {name}") for name, expr in metric_exprs.items()),
    )
    output_df = observed_df.select(*columns) if columns else observed_df
    output_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        None
        if partition_by
        else rows.sparkSession.read.schema(output_df.schema).parquet(path)
    ), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of `compute`, then delete its intermediate results."""
    path = new_scratch_path(spark, "step")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute SQL aggregates over them in the same pass."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "step"), metric_exprs
    )


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching the SQL `condition` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, counted=f"count_if({condition})"
    )
    return materialized_df, metrics["counted"]


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance narrow rows to avoid small output files without reducing upstream parallelism."""
    return df.hint("rebalance")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item concurrently, so that small jobs don't leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        bound_jobs = (partial(copy_context().run, job, item) for item in items)
        futures = [
            pool.submit(inheritable_thread_target(spark)(bound_job))
            for bound_job in bound_jobs
        ]
        return [future.result() for future in futures]
