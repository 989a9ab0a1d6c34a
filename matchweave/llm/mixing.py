"""Mix sources to target weights by hash-threshold sampling, using only built-in DataFrame functions.

Each source's target is split into full passes over the source plus a remainder. The remainder is filled with the
documents whose id hashes below a threshold. The threshold comes from a histogram of sizes by hash bucket, refining
only the bucket where the cumulative size crosses the budget. Documents are never sorted, and map-side aggregation
handles skewed sources. Hashes are deterministic, so the mix for a smaller budget is always a subset of the mix for
a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchweave.llm.frames import prepare_join_side, temp_column_name
from matchweave.llm.texts import WORD_PATTERN, sanitize_text
from matchweave.workspace import materialize, union_all

HASH_BITS = 60
BUCKET_BITS = 12


def measure_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (word count) for each row in one scan. Null text has size 0."""
    size = F.regexp_count(sanitize_text(text_column), F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.select(id_column, source_column, size).toDF("doc_id", "source", "size")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using `default` for unlisted and null sources."""
    cases = (
        F.when(F.col("source") == source, float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def repeating_weights(pattern: Sequence[float]) -> Column:
    """Deal the pattern again and again to the sources in code point order, the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in pattern])[source_index % len(pattern)]


def _hash(id_column: str, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, id_column), 64 - HASH_BITS)


def _allocate_budgets(
    sizes: DataFrame, weight: Column, shares: Sequence[float], most_passes: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing whatever exceeds a source's capacity (water-filling).

    Sources saturate in order of capacity per unit weight. For each source, compute the remaining budget per unit
    weight assuming all earlier sources are saturated; the maximum is the true allocation rate. The windows run
    over just one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    capacity = most_passes * F.col("source_size")
    sources = sources.withColumns(
        {"weight": F.greatest(weight, F.lit(0.0)), "room": capacity}
    )
    mix_window = Window.partitionBy("share")
    saturation_window = mix_window.orderBy(
        F.try_divide("room", "weight").asc_nulls_last(), "source"
    )
    capacity_before = F.sum("room").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("room")
    weight_before = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    remaining = F.col("share") * F.sum("source_size").over(mix_window) - capacity_before
    rate = F.when(
        F.col("weight") > 0,
        F.try_divide(remaining, F.sum("weight").over(mix_window) - weight_before),
    )
    target = F.least(
        F.col("room").cast("double"),
        F.coalesce(F.max("amount").over(mix_window), F.lit(0.0)) * F.col("weight"),
    )
    budgets = sources.withColumn(
        "share", F.explode(F.lit(sorted({float(share) for share in shares})))
    )
    return budgets.withColumn("amount", rate).select(
        "share", "source", "source_size", target.alias("target")
    )


def _compute_hash_thresholds(hashed: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each `share` and `source`, find the hash threshold whose cumulative size is closest to `wanted`."""
    pending = prepare_join_side(budgets.withColumn("bucket", F.lit(0).cast("long")))
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        in_boundary = F.shiftright("hash", shift + BUCKET_BITS) == pending["bucket"]
        candidates = hashed.join(
            pending, F.col("of_source").eqNullSafe(F.col("source")) & in_boundary
        )
        histogram = candidates.groupBy(
            "share", "source", "wanted", F.shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        size_before = F.sum("size").over(
            Window.partitionBy("share", "source").orderBy("bucket")
        ) - F.col("size")
        remaining = histogram.withColumn("wanted", F.col("wanted") - size_before)
        boundaries = prepare_join_side(remaining.where("0 <= wanted and wanted < size"))
        threshold = "lowest + if(2 * wanted >= size, 1, 0) as threshold"
        resolved.append(
            boundaries.where("lowest = highest").selectExpr(
                "share", "source", threshold
            )
        )
        pending = boundaries.where("lowest < highest").select(
            "share", "source", "wanted", "bucket"
        )
        if pending.isEmpty():
            break
    return union_all(resolved)


def plan_mixes(
    sizes: DataFrame,
    weight: Column,
    shares: Sequence[float],
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan one mix for each budget in `shares`, given as fractions of the total size.

    `sizes` has the schema returned by `measure_sizes`, with sizes in any unit. `weight` is an expression over
    `source` and `source_size`, such as `named_weights(...)` or `pow("source_size", 0.7)`; null is treated as 0.
    Each source's target is capped at `most_passes` times its size. The plan has one row per `share` and `source`,
    with `source_size`, `target`, and the `passes`, `threshold` and `seed` that meet the target to within half a
    document.

    A null source is treated as its own source. Rows with the same id, including null, are sampled together.
    """
    targets = materialize(_allocate_budgets(sizes, weight, shares, most_passes))
    rounded_target = "cast(round(target) as long)"
    divisor = "greatest(source_size, 1)"
    budgets = targets.selectExpr(
        "share", "source", f"{rounded_target} % {divisor} as wanted"
    ).where("wanted > 0")
    hashed = sizes.select(
        F.col("source").alias("of_source"),
        "size",
        _hash("doc_id", F.lit(seed)).alias("hash"),
    )
    passes = targets.selectExpr(
        "*", f"{rounded_target} div {divisor} as passes", "0L as threshold"
    )
    grouped = passes.unionByName(
        _compute_hash_thresholds(hashed, budgets), allowMissingColumns=True
    ).groupBy("share", "source")
    aggregations = (
        F.max(name).alias(name)
        for name in ("source_size", "target", "passes", "threshold")
    )
    return grouped.agg(*aggregations, F.lit(seed).alias("seed"))


def _with_plan(
    docs: DataFrame, plan: DataFrame, id_column: str, source_column: str
) -> tuple[DataFrame, str, Column]:
    """Join the plan by source as a struct; return the result, the struct's name and a copy count expression."""
    plan_column = temp_column_name()
    plan_struct = F.col(plan_column)
    join_condition = F.col(source_column).eqNullSafe(plan_struct["source"])
    copies = plan_struct["passes"] + (
        _hash(id_column, plan_struct["seed"]) < plan_struct["threshold"]
    ).cast("long")
    return (
        docs.join(
            prepare_join_side(plan.select(F.struct("*").alias(plan_column))),
            join_condition,
        ),
        plan_column,
        copies,
    )


def count_copies(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per document and mix, adding `share`, `source_size`, `target` and the number of `copies`.

    Existing columns with those names are overwritten. Documents whose source is not in the plan are dropped.
    """
    joined, plan_column, copies = _with_plan(docs, plan, id_column, source_column)
    plan_fields = {
        column: F.col(plan_column)[column]
        for column in ("share", "source_size", "target")
    }
    return joined.withColumns({**plan_fields, "copies": copies}).drop(plan_column)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Apply a single-mix plan, emitting one row per sampled copy of each document with all columns preserved."""
    joined, plan_column, copies = _with_plan(docs, plan, id_column, source_column)
    return joined.withColumn(
        plan_column, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    ).drop(plan_column)
