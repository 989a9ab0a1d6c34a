"""Similarity search in dense clusters: many distinct texts near one centre, such as misspellings of a club name.

Indel distance is a metric, so a cluster's members are bucketed by length and distance from the centre. A probe is
first compared with the centre only, and the triangle inequality then prunes every bucket that is too close to or
too far from the centre.

A probe inside the cluster is near most buckets. If only its nearest member is needed, members within two deletions
on either side are found first, by an equi-join on deletion variants in which members that share a variant are
deduplicated. The best match then narrows the search radius, usually enough to prune every remaining bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.subsequences import WORD_BITS, indel_distances
from matchweave.operators.lookup import lookup
from matchweave.workspace import materialize, materialize_with_count

SAMPLED_TEXTS = 512
MAX_CENTRES = 16
# Minimum similarity ratios: between a member and its centre, and between most pairs of members.
MEMBER_RATIO, FELLOW_RATIO = 75, 60
_MAX_DELETIONS = 2
_DISTANCE_BUCKET_KEY = ["block", "centre", "offered_length", "offered_distance"]


def _similarity_ratios(firsts: Sequence[str], seconds: Sequence[str]) -> np.ndarray:
    totals = np.add.outer(
        *(np.array([len(text) for text in texts]) for texts in (firsts, seconds))
    )
    return np.where(
        totals > 0,
        100 * (totals - indel_distances(firsts, seconds)) / np.maximum(totals, 1),
        100,
    )


def _approximate_median_string(seed: str, neighbours: Sequence[str]) -> str:
    """Greedily insert or delete single characters while that reduces the total distance to `neighbours`."""
    alphabet = sorted(set("".join(neighbours)))
    while True:
        deletions = [seed[:pos] + seed[pos + 1 :] for pos in range(len(seed))]
        insertions = [
            seed[:pos] + char + seed[pos:]
            for pos in range(len(seed) + 1)
            for char in alphabet
        ]
        candidates = [seed, *deletions, *(insertions if len(seed) < WORD_BITS else [])]
        if not (
            best_index := indel_distances(neighbours, candidates).sum(axis=0).argmin()
        ):
            return seed
        seed = candidates[best_index]


def _find_cluster_centres(
    offered: DataFrame, offered_count: int, min_cluster_size: int
) -> list[str]:
    """Estimate cluster centres from a sample. Sampling only affects which search strategy is used for a text."""
    sample = [
        row.text for row in offered.orderBy("id").select("text").take(SAMPLED_TEXTS)
    ]
    min_samples = max(3, min_cluster_size * len(sample) / offered_count)
    centres = []
    ratios = _similarity_ratios(sample, sample)
    is_unassigned = np.ones(len(sample), bool)
    for _ in range(MAX_CENTRES):
        is_neighbour = (ratios >= FELLOW_RATIO) & is_unassigned & is_unassigned[:, None]
        if (counts := is_neighbour.sum(axis=1)).max(initial=0) < min_samples:
            break
        seed = counts.argmax()
        # Use only the nearest half of the neighbours, as the rest may belong to an adjacent cluster.
        nearest_indices = np.argsort(-ratios[seed] * is_neighbour[seed])[
            : counts[seed] // 2 + 1
        ]
        centre = _approximate_median_string(
            sample[seed], [sample[index] for index in nearest_indices]
        )
        is_member = is_unassigned & (
            _similarity_ratios(sample, [centre])[:, 0] >= MEMBER_RATIO
        )
        centres += [centre] if is_member.sum() >= min_samples else []
        is_unassigned &= ~(
            is_member if is_member.sum() >= min_samples else is_neighbour[seed]
        )
    return centres


def _with_centre_distances(texts: DataFrame, centres: Sequence[str]) -> DataFrame:
    """Return one row per text and `centre`, with the text's `length` and its `distance` from that centre."""

    def compute_distances(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(indel_distances(batch.to_pylist(), centres)), pa.list_(pa.int64())
        )

    centre_distances = F.posexplode(
        F.arrow_udf(compute_distances, "array<long>")("text")
    ).alias("number", "distance")
    with_distances = texts.select(
        "*", F.length("text").alias("length"), centre_distances
    )
    return with_distances.withColumn("centre", F.lit(centres)[F.col("number")]).drop(
        "number"
    )


def find_crowds(
    offered: DataFrame, offered_count: int, min_cluster_size: int
) -> DataFrame | None:
    """Return the `offered` texts in clusters of roughly `min_cluster_size` or more, or None if there are none.

    Each row has its distance bucket and `seniority`, a tie-break rank ordered by `offered_leader`.
    """
    short_texts = offered.where(F.length("text") <= WORD_BITS)
    if not (
        centres := _find_cluster_centres(short_texts, offered_count, min_cluster_size)
    ):
        return None
    is_member = f"100 * distance <= {100 - MEMBER_RATIO} * (length + length(centre))"
    grouped = (
        _with_centre_distances(short_texts, centres)
        .where(is_member)
        .groupBy("id", "block", "text", "offered_leader")
    )
    members = materialize(
        grouped.agg(F.expr("min((distance, centre)) as nearest")).selectExpr(
            "* except (nearest)",
            "nearest.centre",
            "length(text) offered_length",
            "nearest.distance offered_distance",
        )
    )
    large_clusters = (
        members.groupBy("block", "centre")
        .count()
        .where(10 * F.col("count") >= min_cluster_size)
    )
    sorted_members = lookup(
        members, large_clusters, ["block", "centre"], "left_semi"
    ).orderBy("offered_leader")
    ranked, count = materialize_with_count(
        sorted_members.withColumn("seniority", F.monotonically_increasing_id())
    )
    return ranked if count else None


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Explode each text into its variants with up to two characters deleted; positions past the end delete nothing."""
    repartitioned = texts.repartition(
        4 * texts.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return (
        repartitioned.selectExpr(
            "*", f"explode(sequence(2, length(text) + {_MAX_DELETIONS})) as later"
        )
        .selectExpr("*", "explode(sequence(1, later - 1)) as earlier")
        .withColumn(
            "text", F.expr("overlay(overlay(text, '', later, 1), '', earlier, 1)")
        )
        .selectExpr("*", "xxhash64(block, text) as remainder", "length(text) as common")
    )


def _nearest_by_deletions(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Find each probe's best match within two deletions on either side, breaking ties by lowest `seniority`."""
    variant_index = (
        _deletion_variants(members)
        .groupBy("remainder", "offered_length")
        .agg(F.min("seniority").alias("seniority"))
    )
    ratio = "coalesce(try_divide(200 * common, length + offered_length), 100)"
    shared_variants = lookup(
        _deletion_variants(probes), variant_index.hint("merge"), ["remainder"], "inner"
    )
    by_ratio = shared_variants.groupBy("id", F.expr(ratio).alias("ratio")).agg(
        F.min("seniority").alias("seniority")
    )
    return by_ratio.groupBy("id").agg(
        F.max("ratio").alias("ratio"), F.max_by("seniority", "ratio").alias("seniority")
    )


def _compare_tiles(
    tiles: Iterator[pa.RecordBatch], only_nearest: bool
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for probes, members in zip(batch["probes"], batch["members"]):
            (ids, probe_texts, min_ratios), (ranks, member_texts) = (
                probes.values.flatten(),
                members.values.flatten(),
            )
            ratios = _similarity_ratios(
                probe_texts.to_pylist(), member_texts.to_pylist()
            )
            is_match = ratios >= min_ratios.to_numpy()[:, None]
            if only_nearest:
                is_match &= (
                    np.arange(len(member_texts)) == ratios.argmax(axis=1)[:, None]
                )
            rows, columns = np.nonzero(is_match)
            yield pa.record_batch(
                {"id": ids.take(rows), "seniority": ranks.take(columns)}
            )


def _ratio_bound_sql(min_distance: str) -> str:
    return f"100 * ({min_distance}) <= (100 - min_ratio) * (length + offered_length) + 1e-6"


def open_visits(
    asking: DataFrame, members: DataFrame, only_nearest: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the probe-bucket pairs left after pruning and, if `only_nearest`, the best deletion-variant matches."""
    buckets = materialize(
        members.groupBy(*_DISTANCE_BUCKET_KEY).agg(F.count("*").alias("shell_size"))
    )
    centres = sorted(
        centre for (centre,) in buckets.select("centre").distinct().collect()
    )
    block_probes = lookup(
        asking, buckets.select("block").distinct(), ["block"], "left_semi"
    )
    probes = block_probes.where(
        f"min_ratio * (length(text) + {WORD_BITS}) <= 200 * {WORD_BITS} + 1e-6"
    )
    triangle_filter = _ratio_bound_sql(
        "greatest(abs(distance - offered_distance), abs(length - offered_length))"
    )
    pairs = lookup(
        _with_centre_distances(probes, centres), buckets, ["block", "centre"], "inner"
    ).where(triangle_filter)
    if not only_nearest:
        return pairs, None
    pairs = materialize(pairs)
    variant_matches = materialize(
        _nearest_by_deletions(
            pairs.select("id", "block", "text", "length").distinct(), members
        )
    )
    narrowed = pairs.join(variant_matches, "id", "left").withColumn(
        "min_ratio", F.greatest("min_ratio", "ratio")
    )
    min_unseen_distance = f"{2 * _MAX_DELETIONS + 2} - abs(length - offered_length)"
    may_have_matches = f"distance + offered_distance >= {min_unseen_distance} and {_ratio_bound_sql(min_unseen_distance)}"
    return narrowed.where(triangle_filter).where(
        may_have_matches
    ), variant_matches.select("id", "seniority")


def cluster_candidates(
    asking: DataFrame,
    probe_count: int,
    members: DataFrame,
    only_nearest: bool,
    texts_per_tile: int,
) -> DataFrame:
    """Return `id` and `offered_id` for every probe-member pair that meets the probe's `min_ratio`.

    With `only_nearest`, return just a few candidates per probe, including its nearest match.
    """
    probe_buckets, variant_matches = open_visits(
        asking.select("id", "block", "text", "min_ratio"), members, only_nearest
    )
    probe_slices = probe_buckets.groupBy(
        *_DISTANCE_BUCKET_KEY, F.pmod("id", probe_count // texts_per_tile + 1)
    )
    probe_arrays = probe_slices.agg(
        F.expr("collect_list((id, text, min_ratio)) as probes")
    )
    with_counts = lookup(
        members, members.groupBy(*_DISTANCE_BUCKET_KEY).count(), _DISTANCE_BUCKET_KEY
    )
    member_slices = with_counts.groupBy(
        *_DISTANCE_BUCKET_KEY, F.expr(f"pmod(id, count div {texts_per_tile} + 1)")
    )
    member_arrays = member_slices.agg(
        F.expr("sort_array(collect_list((seniority, text))) as members")
    )
    tiles = probe_arrays.join(member_arrays, _DISTANCE_BUCKET_KEY).select(
        "probes", "members"
    )
    repartitioned = tiles.repartition(
        4 * asking.sparkSession.sparkContext.defaultParallelism
    )
    pairs = repartitioned.mapInArrow(
        partial(_compare_tiles, only_nearest=only_nearest), "id long, seniority long"
    )
    member_ids = members.selectExpr("seniority", "id as offered_id")
    return lookup(
        pairs.union(variant_matches).distinct() if variant_matches else pairs,
        member_ids,
        ["seniority"],
    ).drop("seniority")
