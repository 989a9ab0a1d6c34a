"""Exact similarity join on the longest common subsequence (LCS) ratio, as an equi-join on text windows (n-grams).

Why there are no false negatives: treat both texts as circular strings with the same terminator, and step through
their LCS. At a ratio of `t` (as a fraction), fewer than `2 (1 - t) / t` characters are skipped per
step on average. By the cycle lemma there is a start position from which no prefix exceeds that average (the
pigeonring principle; Qin and Xiao, 2018). From there, `t / (1 - t)` steps skip at most one character, in
one of the two texts, and the first half of those steps skip none. So similar texts share a window, either
exactly or with one character deleted from its second half on one side.

Not every start position is needed. Each skipped character invalidates a bounded number of them, so probing one more
than all skips can invalidate guarantees a valid one. A large search probes only that many per text, choosing the
positions with the rarest windows.

Texts that share a window must also pass length and character-count filters, which are applied inside the join.
About two candidate pairs per true match remain to be scored. Clusters of near-duplicates are searched separately;
see `crowds`.

A text has dozens of windows, and shuffling them costs more than comparing it with every text in a small block. A
large search therefore joins small blocks on the blocking key alone, with the same filters. The other blocks can also
be shuffled as texts rather than windows, unless they are very large; see `packs`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.subsequences import subsequence_ratio
from matchweave.operators.crowds import cluster_candidates, find_crowds
from matchweave.operators.lookup import lookup
from matchweave.operators.packs import (
    MAX_WINDOW_WIDTH,
    packed_matches,
    with_pack_counts,
)
from matchweave.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    union_all,
)

TEXTS_PER_TASK = 50_000
# To limit skew, a window shared by more texts than this, such as one inside "united", is split into tiles with this
# many texts per side.
TEXTS_PER_TILE = 1_000
_SAMPLED_PER_TILE = 25
_MIN_TILES_FOR_SKEW_CHECK = 40
# Each character yields at most seven windows, so this limit keeps the broadcast to tens of megabytes.
BROADCAST_CHARACTERS = 50_000
# Maximum number of frequent windows used to choose start positions and tiles. The rest are treated as rare.
BROADCAST_WINDOWS = 500_000
# A block is small if its pairs fit in this many tiles and its texts fit in one task.
_SMALL_BLOCK_TILES = 4
# Packs have less overhead than shuffled windows, so they are worthwhile above this fraction of a tile.
_UNPACKED_BLOCK_TILES = 0.05

TEXT_KEY = ("block", "text", "min_ratio")
INDEX_COLUMNS = "window long, id long, min_ratio double, length int, slack double, once long, twice long, thrice long"

# Three bitmasks: the characters (modulo 64) that occur at least once, twice and three times in a text. Inserting or
# deleting a character flips at most one bit.
_LETTER_SETS = """
    aggregate(
        transform(split(text, ''), letter -> if(letter = '', 0L, shiftleft(1L, ascii(letter) % 64))),
        struct(0L as once, 0L as twice, 0L as thrice),
        (seen, bit) -> struct(
            seen.once | bit as once,
            seen.twice | (seen.once & bit) as twice,
            seen.thrice | (seen.twice & bit) as thrice
        )
    )"""
_TEXT_SIGNATURE_EXPRS = (
    "length(text) as length",
    "length(text) * (1 - min_ratio / 100) as slack",
    f"{_LETTER_SETS} as letters",
)
_CANDIDATE_FILTER_SQL = """
    greatest(
        abs(probe.length - offer.length),
        bit_count(probe.once ^ offer.once) + bit_count(probe.twice ^ offer.twice)
            + bit_count(probe.thrice ^ offer.thrice)
    ) <= probe.slack + offer.slack + 1e-6"""
# A match that deletes `lost` of the probe's characters may insert as many as the remaining slack allows. Each edit
# invalidates at most `spoils` start positions on average, and a deletion also invalidates its own position.
_STARTS_NEEDED = """
    1 + array_max(transform(
        sequence(0, int((200 * slack + 1e-6) / (200 - min_ratio))),
        lost -> lost + floor(spoils * (lost + floor(
            (200 * slack + 1e-6 - (200 - min_ratio) * lost) / greatest(min_ratio, 1)
        )))
    ))"""


def _windows(texts: DataFrame, probing: bool) -> DataFrame:
    """Return one row per text and `window`, a hash that also encodes whether the deletion is on the probe side.

    A window is a span of `width + 1` characters with one deleted; deleting the first or last gives a plain substring.
    """
    cuts_sql = (
        "sequence(first_cut, width + 1)"
        if probing
        else "array_append(sequence(first_cut, width + 1), 1)"
    )
    probe_is_cut_sql = "cut <= width" if probing else "cut = 1"
    steps_sql = "min_ratio / greatest(100 - min_ratio, 1)"
    return (
        texts.selectExpr(
            "id",
            "block",
            "min_ratio",
            *_TEXT_SIGNATURE_EXPRS,
            f"int(least({steps_sql} + 1, {MAX_WINDOW_WIDTH})) as width",
            f"int(least({steps_sql} / 2 + 1, {MAX_WINDOW_WIDTH})) + 1 as first_cut",
            f"repeat(text || '$', int({MAX_WINDOW_WIDTH} / (length(text) + 1)) + 2) as ring",
        )
        .selectExpr("*", "greatest(first_cut - 2, (width - 1) / 2) as spoils")
        .selectExpr("*", f"{_STARTS_NEEDED} as starts_needed")
        .selectExpr(
            "*",
            "explode(array_distinct(transform(sequence(1, length + 1), at -> substr(ring, at, width + 1)))) span",
        )
        .selectExpr("*", f"explode({cuts_sql}) as cut")
        .selectExpr(
            f"xxhash64(block, overlay(span, '', cut, 1), {probe_is_cut_sql}) as window",
            "id",
            "min_ratio",
            "length",
            "slack",
            "letters.*",
            *(["span", "starts_needed"] if probing else []),
        )
    )


@dataclass(frozen=True)
class WindowIndex:
    """Precomputed windows of offer texts, with schema `INDEX_COLUMNS`. Each text also has a null-window marker row.

    A search that is given the index reads these instead of recomputing them, and records any unindexed texts.
    """

    rows: DataFrame
    _lacking: list[DataFrame] = field(default_factory=list)

    @staticmethod
    def rows_for(texts: DataFrame) -> DataFrame:
        keyed = texts.select(F.xxhash64("block", "text").alias("id"), *TEXT_KEY)
        distinct = keyed.repartition(
            texts.sparkSession.sparkContext.defaultParallelism, "id"
        ).distinct()
        return _windows(distinct, probing=False).unionByName(
            distinct.select("id"), allowMissingColumns=True
        )

    def marked(self, texts: DataFrame) -> DataFrame:
        indexed_ids = self.rows.where("window is null").selectExpr(
            "id", "true as is_indexed"
        )
        return texts.join(indexed_ids.distinct(), "id", "left")

    def windows(self, offered: DataFrame, min_ratios: list[float]) -> DataFrame:
        """Return the windows of `offered` (output of `marked`) and of any other text indexed at one of `min_ratios`."""
        self._lacking.append(unindexed := offered.where("is_indexed is null"))
        return _windows(unindexed, probing=False).union(
            self.rows.where(F.col("min_ratio").isin(min_ratios))
        )

    def lacking(self) -> DataFrame | None:
        return union_all(self._lacking) if self._lacking else None


def _large_blocks(
    asking: DataFrame,
    offered: DataFrame,
    texts_per_tile: int,
    pack_characters: int | None,
) -> DataFrame:
    """Return the blocks that need windows, with their `pairs` count. Each has hundreds of texts, so there are few."""
    combined = asking.selectExpr("block", "length(text) + 1 as probe").unionByName(
        offered.selectExpr("block", "length(text) + 1 as offer"),
        allowMissingColumns=True,
    )
    block_sizes = combined.groupBy("block").agg(
        F.expr("count(probe) * count(offer) as pairs"),
        F.expr("count(*) as texts"),
        *(
            F.expr(f"zeroifnull(sum({side})) as {side}_characters")
            for side in ("probe", "offer")
        ),
    )
    tile_threshold = _UNPACKED_BLOCK_TILES if pack_characters else _SMALL_BLOCK_TILES
    large = block_sizes.where(
        f"pairs > {tile_threshold * texts_per_tile**2} or texts > {TEXTS_PER_TASK}"
    )
    return (
        with_pack_counts(large, pack_characters)
        if pack_characters
        else large.selectExpr("*", "0 copied", "false packed")
    )


def _pairs_within_blocks(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Join probes to offers on `block`, keeping the pairs that pass the length and character-count filters."""
    probes = asking.selectExpr(
        "block", "text", "leader", "min_ratio", *_TEXT_SIGNATURE_EXPRS
    )
    offers = offered.selectExpr(
        "block", "text as offered_text", "offered_leader", *_TEXT_SIGNATURE_EXPRS
    )
    probes, offers = (
        side.selectExpr("* except (letters)", "letters.*") for side in (probes, offers)
    )
    pairs = (
        probes.alias("probe")
        .hint("merge")
        .join(offers.alias("offer"), "block")
        .where(_CANDIDATE_FILTER_SQL)
    )
    return pairs.select(
        "block", "text", "leader", "min_ratio", "offered_text", "offered_leader"
    )


def _common_windows(
    asking: DataFrame, offered: DataFrame, texts_per_tile: int
) -> DataFrame:
    """Return frequent windows with their `offered` count and slices per side. A sample is accurate enough for both."""
    sample_fraction = min(1.0, _SAMPLED_PER_TILE / texts_per_tile)
    probes = _windows(asking.sample(sample_fraction, seed=1), probing=True).selectExpr(
        "window", "true as probes"
    )
    offers = _windows(
        offered.sample(sample_fraction, seed=1), probing=False
    ).selectExpr("window", "false")
    samples_per_slice = sample_fraction * texts_per_tile
    return (
        probes.union(offers)
        .groupBy("window")
        .agg(
            F.expr("count_if(not probes) as offered"),
            F.expr(f"int(count_if(probes) / {samples_per_slice}) + 1 as probe_slices"),
            F.expr(
                f"int(count_if(not probes) / {samples_per_slice}) + 1 as offer_slices"
            ),
        )
        .where("probe_slices > 1 or offer_slices > 1 or offered > 1")
    )


def _rarest_starts(probe_windows: DataFrame, common: DataFrame) -> DataFrame:
    """Keep the windows of each probe's `starts_needed` most selective spans, those matching the fewest offers."""
    offer_count = F.sum(F.zeroifnull("offered")).over(Window.partitionBy("id", "span"))
    with_counts = lookup(
        probe_windows, common.select("window", "offered"), ["window"]
    ).withColumn("met", offer_count)
    ranked = with_counts.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("id").orderBy("met", "span"))
    )
    return ranked.where("rank <= starts_needed").select(probe_windows.columns)


def _assign_tiles(
    windows: DataFrame, slice_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt the join key: assign each row to one slice of `side` and replicate it for every slice of `other_side`."""
    salted = windows.join(slice_counts, "window", "left").selectExpr(
        "*",
        f"int(pmod(id, coalesce({side}_slices, 1))) as {side}_slice",
        f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) as {other_side}_slice",
    )
    return salted.withColumn(
        "window", F.xxhash64("window", "probe_slice", "offer_slice")
    ).select(windows.columns)


def _window_candidates(
    probing: DataFrame,
    offered: DataFrame,
    text_stats: Mapping[str, Any],
    index: WindowIndex | None,
    cluster_members: DataFrame | None,
    texts_per_tile: int | None,
) -> DataFrame:
    """Return `id` and `offered_id` for each shared window that passes the candidate filters.

    Frequent windows are split into tiles if `texts_per_tile` is set.
    """
    num_partitions = max(
        probing.sparkSession.sparkContext.defaultParallelism,
        text_stats["texts"] // TEXTS_PER_TASK,
    )
    probe_windows = _windows(probing.repartition(num_partitions, "id"), probing=True)
    offers = offered.repartition(num_partitions, "id")
    offer_windows = (
        index.windows(offers, text_stats["min_ratios"])
        if index
        else _windows(offers, probing=False)
    )
    if index and cluster_members:
        offer_windows = offer_windows.join(cluster_members, "id", "left_anti")
    # Spark cannot estimate the size of the exploded windows, so hint the join strategy explicitly.
    strategy = (
        "broadcast" if text_stats["characters"] <= BROADCAST_CHARACTERS else "merge"
    )
    if texts_per_tile:
        common, common_count = materialize_with_count(
            _common_windows(probing, offered, texts_per_tile)
        )
        if common_count > BROADCAST_WINDOWS:
            frequency_order = F.greatest("probe_slices", "offer_slices").desc(), F.desc(
                "offered"
            )
            common = materialize(
                common.orderBy(*frequency_order).limit(BROADCAST_WINDOWS)
            )
        if common_count:
            common = F.broadcast(common)
            probe_windows = _assign_tiles(
                _rarest_starts(probe_windows, common), common, "probe", "offer"
            )
            offer_windows = _assign_tiles(offer_windows, common, "offer", "probe")
            strategy = "merge"
    joined = (
        probe_windows.alias("probe")
        .hint(strategy)
        .join(offer_windows.alias("offer"), "window")
    )
    return joined.where(_CANDIDATE_FILTER_SQL).selectExpr(
        "probe.id", "offer.id as offered_id"
    )


def similar_texts(
    probes: DataFrame,
    offers: DataFrame,
    texts_per_tile: int = TEXTS_PER_TILE,
    index: WindowIndex | None = None,
    nearest_of: str | None = None,
    pack_characters: int | None = None,
) -> DataFrame:
    """Return every pair of probe and offer texts in the same block whose ratio is at least the block's `min_ratio`.

    Both inputs have the non-null columns `block`, `text` and `min_ratio` (0 to 100, one value per block), and
    a `member` of any orderable type. Duplicate texts are compared once, with their smallest member as the leader.
    Returns `block`, `text`, `leader`, `offered_text`, `offered_leader` and `ratio`.

    `nearest_of` is a SQL predicate on `offered_leader`. Among the offers that satisfy it, only each probe's best
    match is guaranteed to be returned, with ties broken by the smallest leader.

    With `pack_characters`, a large search batches its texts into packs of that size, which suits short texts. Packed
    blocks neither read nor update the `index`.
    """
    key_exprs = ["block", "text", "double(min_ratio) as min_ratio"]
    combined = probes.selectExpr(
        *key_exprs, "true as probes", "member as leader"
    ).unionByName(
        offers.selectExpr(*key_exprs, "true as offers", "member as offered_leader"),
        allowMissingColumns=True,
    )
    texts = combined.groupBy(F.xxhash64("block", "text").alias("id"), *TEXT_KEY).agg(
        *(
            F.min(name).alias(name)
            for name in ("probes", "offers", "leader", "offered_leader")
        )
    )
    texts, text_stats = materialize_with_metrics(
        index.marked(texts) if index else texts,
        texts="count(*)",
        asking="count(probes)",
        offered=f"count_if(offers and {nearest_of or 'true'})",
        characters="zeroifnull(sum(if(probes, length(text) + 1, 0)))",
        min_ratios="collect_set(if(probes, min_ratio, null))",
    )
    probe_df = texts.where("probes")
    cluster_members = None
    offer_df = lookup(
        texts.where("offers"),
        probe_df.select("block").distinct(),
        ["block"],
        "left_semi",
    )
    if min(text_stats["asking"], text_stats["offered"]) > texts_per_tile:
        cluster_members = find_crowds(
            offer_df.where(nearest_of or "true"), text_stats["offered"], texts_per_tile
        )
    is_large = (
        text_stats["asking"] > texts_per_tile
        and text_stats["texts"] > _MIN_TILES_FOR_SKEW_CHECK * texts_per_tile
    )
    offer_df = texts.where("offers") if is_large else offer_df
    offer_df = (
        offer_df.join(cluster_members, "id", "left_anti")
        if cluster_members
        else offer_df
    )
    id_pairs, small_block_pairs = [], []
    if is_large:
        large_blocks, block_stats = materialize_with_metrics(
            _large_blocks(probe_df, offer_df, texts_per_tile, pack_characters),
            copied="sum(if(packed, copied, 0))",
            unpacked="count_if(pairs > 0 and not packed)",
        )

        def join_large_blocks(condition: str, how: str) -> list[DataFrame]:
            return [
                side.join(F.broadcast(large_blocks.where(condition)), "block", how)
                for side in (probe_df, offer_df)
            ]

        small_block_pairs.append(
            _pairs_within_blocks(*join_large_blocks("true", "left_anti"))
        )
        if block_stats["copied"]:
            packed_probes, packed_offers = join_large_blocks(
                "pairs > 0 and packed", "inner"
            )
            packed_offers = packed_offers.selectExpr(
                "*", f"({nearest_of or 'false'}) <=> true as only_nearest"
            )
            id_pairs.append(
                packed_matches(
                    packed_probes,
                    packed_offers,
                    block_stats["copied"] / pack_characters,
                )
            )
        if block_stats["unpacked"]:
            unpacked = join_large_blocks("pairs > 0 and not packed", "left_semi")
            id_pairs.append(
                _window_candidates(
                    *unpacked, text_stats, index, cluster_members, texts_per_tile
                )
            )
    else:
        id_pairs.append(
            _window_candidates(
                probe_df, offer_df, text_stats, index, cluster_members, None
            )
        )
    id_pairs = [union_all(id_pairs).distinct()] if id_pairs else []
    if cluster_members:
        id_pairs.append(
            cluster_candidates(
                probe_df,
                text_stats["asking"],
                cluster_members,
                nearest_of is not None,
                texts_per_tile,
            )
        )
    probe_texts = probe_df.select("id", "block", "text", "leader", "min_ratio")
    offer_texts = texts.where("offers").selectExpr(
        "id offered_id", "block", "text offered_text", "offered_leader"
    )
    text_pairs = (
        ids.join(probe_texts, "id").join(offer_texts, ["offered_id", "block"])
        for ids in id_pairs
    )
    candidates = union_all(
        [*(pairs.drop("id", "offered_id") for pairs in text_pairs), *small_block_pairs]
    )
    # Use explode so the ratio is evaluated once; a plain column would be evaluated again for the filter.
    scored = candidates.withColumn(
        "ratio", F.explode(F.array(subsequence_ratio("text", "offered_text")))
    )
    return scored.where("ratio >= min_ratio").drop("min_ratio")
