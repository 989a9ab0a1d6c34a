"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Sketch every text and keep one representative per distinct shingle set.
2. Bucket the sketches by bands of register values (LSH banding).
3. Within each bucket, link sketches whose estimated similarity may reach the threshold into candidate components.
   This separates documents that only share a common passage.
4. Re-read only the documents in candidate components and verify their links against the full shingle sets.

Neither linking step enumerates all pairs in a bucket or component; see `linking` for how large groups are handled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm import set_sketch
from matchweave.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from matchweave.llm.frames import (
    prepare_join_side,
    deduplicate_by_id,
    find_connected_components,
    temp_column_name,
)
from matchweave.llm.linking import Matches, find_spanning_links
from matchweave.llm.texts import (
    length_sort_key,
    limit_arrow_batch_size,
    slice_by_bytes,
    split_words,
    sanitize_text,
)
from matchweave.workspace import rebalance_for_write, materialize

SKETCH_DTYPE = np.dtype(
    [("registers", set_sketch.REGISTER_TYPE, set_sketch.REGISTERS), ("size", "<i8")]
)
# Blocks of full sets are sized by shingle count, with a budget of this many shingles per document.
SHINGLES_PER_ROW = 512


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.diff(words.offsets)
    # Zero-pad texts with fewer than `width` words so that they produce a single shingle.
    starts = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes[words.index]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[position : position + len(rolling_hashes)]
        )
    counts = np.minimum(word_counts, np.diff(starts) - width + 1)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _sketch_text(text: Column, width: int, whole_set: bool) -> Column:
    """Build a struct of the shingle set's `size`, `sketch` and `content` (the full set or a 128-bit digest)."""

    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        sketches = np.zeros(len(texts), SKETCH_DTYPE)
        sketches["registers"], sketches["size"] = set_sketch.sketch_sets(
            shingles, offsets
        ), np.diff(offsets)
        packed = to_binary_array(
            sketches.view(np.uint8), np.arange(len(texts) + 1) * SKETCH_DTYPE.itemsize
        )
        content = to_binary_array(shingles, offsets)
        if not whole_set:
            content = pa.array(
                map(xxhash.xxh3_128_digest, content.to_numpy(zero_copy_only=False)),
                pa.binary(),
            )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), packed, content], ["size", "sketch", "content"]
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_slice(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    return F.arrow_udf(sketch_batch, "size long, sketch binary, content binary")(text)


def _build_sketch_matcher(payloads: Sequence[bytes], similarity: Fraction) -> Matches:
    """Build a matcher that accepts payloads whose sketch prefixes indicate they may reach `similarity`."""
    sketches = np.frombuffer(
        b"".join(payload[: SKETCH_DTYPE.itemsize] for payload in payloads), SKETCH_DTYPE
    )
    registers = sketches["registers"]
    sizes = sketches["size"]
    min_estimate = set_sketch.min_similarity_estimate(float(similarity))

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        estimates = set_sketch.estimate_similarity(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        return candidates[estimates >= min_estimate]

    return find_matches


def _build_exact_matcher(payloads: Sequence[bytes], similarity: Fraction) -> Matches:
    """Build a matcher that prefilters by sketch, then checks exact similarity on the set stored after each sketch."""
    prefilter = _build_sketch_matcher(payloads, similarity)
    sets = [
        np.frombuffer(payload, np.int64, offset=SKETCH_DTYPE.itemsize)
        for payload in payloads
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := prefilter(row, candidates)):
            return candidates
        last_seen_row[shingle_ids[starts[row] : starts[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            overlap * similarity.denominator
            >= (sizes[row] + sizes[candidates] - overlap) * similarity.numerator
        ]

    return find_matches


def _get_bucket_members(
    sketches: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Return the sketches in each LSH bucket with multiple members, deduplicating buckets with identical members."""
    width = set_sketch.band_width(similarity)
    band_bytes = width * set_sketch.REGISTER_TYPE.itemsize
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(set_sketch.REGISTERS // width)
    ]
    banded = sketches.select("id", F.explode(F.array(*band_keys)).alias("group"))
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("roll")
    )
    candidate_buckets = (
        buckets.where("members > 1")
        .groupBy("members", "roll")
        .agg(F.min("group").alias("group"))
        .drop("roll")
    )
    memberships = prepare_join_side(
        banded.join(prepare_join_side(candidate_buckets), "group")
    )
    members = sketches.select("id", F.col("sketch").alias("payload")).join(
        memberships, "id"
    )
    return members.withColumn("blocks", F.ceil(F.col("members") / block_rows))


def _get_component_members(
    texts: DataFrame, sizes: DataFrame, links: DataFrame, width: int, block_rows: int
) -> DataFrame:
    """Return the sketch and full shingle set of each linked document, with its connected component as `group`."""
    components = materialize(
        rebalance_for_write(
            find_connected_components(links).toDF("id", "group").join(sizes, "id")
        )
    )
    blocks_needed = F.sum(F.greatest("size", F.lit(SHINGLES_PER_ROW))) / (
        SHINGLES_PER_ROW * block_rows
    )
    component_stats = components.groupBy("group").agg(
        F.count("*").alias("members"),
        F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks"),
    )
    memberships = prepare_join_side(
        components.join(prepare_join_side(component_stats), "group").drop("size")
    )
    member_texts = texts.join(memberships, "id").dropDuplicates(["id"])
    sets = member_texts.withColumn(
        "text", _sketch_text(F.col("text"), width, whole_set=True)
    )
    return sets.withColumn("payload", F.concat("text.sketch", "text.content")).drop(
        "text"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 1024,
) -> DataFrame:
    """Group documents by linking those whose `width`-word shingle sets have Jaccard similarity >= `similarity`.

    Returns one row per integer id with `n_shingles`, `component_id` (the smallest id in its connected component)
    and `kept` (whether the id equals `component_id`). There are no false positive links, and the false negative
    rate at the threshold is at most about 1 in 100,000. Each task holds two blocks of at most about `block_rows`
    documents.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width` words produces
    one shingle; null or blank text produces none and never matches. Duplicate ids are deduplicated to their
    longest text. Rows with a null id are ignored, as are all other columns.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and similarity above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = deduplicate_by_id(
        limit_arrow_batch_size(texts).where("id is not null"),
        F.col("id"),
        length_sort_key(F.col("text")),
    )
    sketched = texts.select(
        "id", _sketch_text(F.col("text"), width, whole_set=False).alias("set")
    )
    sketched = materialize(sketched.select("id", "set.*"))
    aggregations = (
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
        F.first("sketch").alias("sketch"),
    )
    distinct_sets = materialize(
        sketched.where("size > 0").groupBy("content", "size").agg(*aggregations)
    )
    duplicated_sets = prepare_join_side(
        distinct_sets.where("id < last_id").select("content", F.col("id").alias("b"))
    )
    duplicate_links = (
        sketched.join(duplicated_sets, "content")
        .where("id != b")
        .select(F.col("id").alias("a"), "b")
    )

    bucket_members = _get_bucket_members(distinct_sets, similarity, block_rows)
    candidate_links = find_spanning_links(
        bucket_members, partial(_build_sketch_matcher, similarity=threshold)
    )
    component_members = _get_component_members(
        texts, distinct_sets.select("id", "size"), candidate_links, width, block_rows
    )
    verified_links = find_spanning_links(
        component_members, partial(_build_exact_matcher, similarity=threshold)
    )

    shingle_counts = sketched.select("id", F.col("size").alias("n_shingles"))
    component_id = F.coalesce("component_id", "id")
    return shingle_counts.join(
        find_connected_components(verified_links.unionByName(duplicate_links)),
        "id",
        "left",
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicate_groups` group, preserving all columns.

    Duplicate ids are deduplicated to one row with the longest text. Rows with a null id are kept without comparison.
    """
    join_key = temp_column_name()
    doc_id = F.col(id_column).cast("long")
    groups = find_near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    ids_to_drop = prepare_join_side(
        groups.where("not kept").select(F.col(id_column).alias(join_key))
    )
    deduplicated = deduplicate_by_id(
        docs, doc_id, length_sort_key(sanitize_text(text_column))
    )
    return deduplicated.join(ids_to_drop, doc_id == F.col(join_key), "left_anti")
