"""Ranked search with integer BM25 scores over a document-partitioned inverted index.

Queries are evaluated with the hybrid strategy of Fontoura et al. (2011). Short posting lists are summed
term-at-a-time into accumulators. The accumulators then act as one more posting list, bounded by their exact maximum,
in a document-at-a-time MaxScore traversal (Turtle and Flood, 1995) that skips through the long posting lists.
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.llm.arrays import to_binary_array, lengths_to_offsets, owners
from matchweave.llm.frames import prepare_join_side, keep_longest_text_per_id
from matchweave.llm.texts import (
    BATCH_BYTES,
    LETTER_OR_DIGIT,
    ascii_terms,
    length_sort_key,
    split_batches,
    limit_arrow_batch_size,
    split_words,
    sanitize_text,
)
from matchweave.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

QUERIES_PER_BLOCK = 1_000
SEGMENTS_PER_TILE = 8
# A posting list is short if it contains at most this fraction of its segment's documents.
SHORT_LIST_FRACTION = 0.05
HIT_COLUMNS = ("rank", "doc_id", "score")
_TILE_HITS_SCHEMA = "query long, doc_id long, score long"
_END_SENTINEL = sys.maxsize


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one posting list per `segment` and `term` in `lists`.

    Each row holds the list's `size`, plus its `documents` and their term `counts` as packed integers. Documents are
    numbered from 0 within each segment. The row for the empty term stores their ids and lengths instead.
    """

    lists: DataFrame
    segments: int
    documents: int
    terms: int


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment, batch in enumerate(
        split_batches(batches, segment_bytes),
        start=TaskContext.get().partitionId() << 32,
    ):
        words = split_words(pc.ascii_lower(batch["text"]), LETTER_OR_DIGIT)
        postings, counts = np.unique(
            words.index.astype(np.int64) << 32 | owners(words.offsets),
            return_counts=True,
        )
        sizes, lengths = np.bincount(postings >> 32), np.diff(words.offsets)
        packed = [
            to_binary_array(values.astype(np.uint32), lengths_to_offsets(sizes))
            for values in (postings, counts)
        ]
        doc_metadata = [
            to_binary_array(values, np.array([0, len(batch)]))
            for values in (batch["id"].to_numpy(), lengths)
        ]
        names = ["segment", "term", "size", "documents", "counts", "terms"]
        yield pa.record_batch(
            [
                [segment],
                [""],
                [np.count_nonzero(lengths)],
                *doc_metadata,
                [lengths.sum()],
            ],
            names,
        )
        terms = words.distinct.cast(pa.string())
        yield pa.record_batch(
            [np.full(len(sizes), segment), terms, sizes, *packed, np.zeros_like(sizes)],
            names,
        )


def build_lexical_index(
    docs: DataFrame,
    segment_bytes: int = BATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LexicalIndex:
    """Index every term of each full text. Segments hold about `segment_bytes` of text and are built without a shuffle.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Ids must be integers.
    Rows with a null id or no terms are ignored. Rows are deduplicated by id, keeping the longest text.
    """
    docs = keep_longest_text_per_id(
        limit_arrow_batch_size(docs), id_column, text_column
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).dropna()
    schema = "segment long, term string, size long, documents binary, counts binary, terms long"
    postings, metrics = materialize_with_metrics(
        texts.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), schema
        ),
        segments="count_if(term = '')",
        documents="zeroifnull(sum(if(term = '', size, 0)))",
        terms="zeroifnull(sum(terms))",
    )
    return LexicalIndex(postings.drop("terms"), **metrics)


@dataclass(slots=True)
class PostingCursor:
    """A posting list cursor. `documents` ends with a sentinel, and `bound` is the maximum score contribution."""

    documents: list[int]
    impacts: list[int]
    weight: int
    bound: int
    at: int = 0

    def gain(self, document: int) -> int:
        """Advance past `document` and return its score contribution, or 0 if it is not in the list."""
        self.at = bisect_left(self.documents, document, self.at)
        if self.documents[self.at] != document:
            return 0
        self.at += 1
        return self.weight * self.impacts[self.at - 1]


def accumulate_postings(
    posting_lists: Sequence[tuple[np.ndarray, np.ndarray, int]], size: int
) -> PostingCursor:
    """Sum weighted posting lists term-at-a-time and return a cursor over the accumulated scores."""
    scores = np.zeros(size, np.int64)
    for documents, impacts, weight in posting_lists:
        scores[documents] += weight * impacts
    matched = np.flatnonzero(scores)
    return PostingCursor(
        [*matched.tolist(), _END_SENTINEL],
        scores[matched].tolist(),
        1,
        int(scores.max(initial=0)),
    )


def walk(
    cursors: Sequence[PostingCursor],
    ids: Sequence[int],
    heap: list[tuple[int, int]],
    wanted: int,
) -> int:
    """Run MaxScore on a segment, updating the top-k `heap` of (score, negated id). Return the number of candidates.

    Lists whose combined upper bound is below the heap's minimum score are non-essential and generate no candidates.
    They are only probed for candidates from the other lists, and only while the candidate can still reach that score.
    """
    cursors = sorted(cursors, key=lambda cursor: cursor.bound)
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    num_evaluated = 0
    while True:
        threshold = heap[0][0] if len(heap) == wanted else 1
        pivot = bisect_left(cumulative_bounds, threshold)
        document = min(
            [cursor.documents[cursor.at] for cursor in cursors[pivot:]],
            default=_END_SENTINEL,
        )
        if document == _END_SENTINEL:
            return num_evaluated
        num_evaluated += 1
        score = sum([cursor.gain(document) for cursor in cursors[pivot:]])
        while pivot and score + cumulative_bounds[pivot - 1] >= threshold:
            pivot -= 1
            score += cursors[pivot].gain(document)
        if score >= threshold:
            (heapq.heappushpop if len(heap) == wanted else heapq.heappush)(
                heap, (score, -ids[document])
            )


def _search_segment(
    rows: list[dict],
    index_size: tuple[int, int],
    wanted: int,
    short_list_fraction: float,
    heaps: dict[int, list],
) -> None:
    (doc_metadata,), (num_docs, num_terms) = (
        row for row in rows if not row["term"]
    ), index_size
    ids, lengths = (
        np.frombuffer(doc_metadata[name], np.int64).tolist()
        for name in ("documents", "counts")
    )
    # BM25 with k1 = 1.2 and b = 0.25: normalize document length by the mean, scaled by 100.
    norms = np.array(
        [75 + 25 * length * num_docs // max(num_terms, 1) for length in lengths]
    )
    short_lists = defaultdict(list)
    long_cursors = defaultdict(list)
    for row in (row for row in rows if row["term"]):
        documents, counts = (
            np.frombuffer(row[name], np.uint32).astype(np.int64)
            for name in ("documents", "counts")
        )
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * norms[documents])
        if len(documents) <= short_list_fraction * len(ids):
            for query_term in row["askers"]:
                short_lists[query_term["query"]].append(
                    (documents, impacts, query_term["weight"])
                )
        else:
            postings = ([*documents.tolist(), _END_SENTINEL], impacts.tolist())
            max_impact = int(impacts.max())
            for query_term in row["askers"]:
                long_cursors[query_term["query"]].append(
                    PostingCursor(
                        *postings,
                        query_term["weight"],
                        query_term["weight"] * max_impact,
                    )
                )
    for query in short_lists.keys() | long_cursors.keys():
        walk(
            [accumulate_postings(short_lists[query], len(ids)), *long_cursors[query]],
            ids,
            heaps[query],
            wanted,
        )


def _search_tile(
    tile: pa.Table, index_size: tuple[int, int], wanted: int, short_list_fraction: float
) -> pa.Table:
    """Search a tile's segments for a block of queries. Each query reuses its heap, so later segments prune more."""
    heaps = defaultdict(list)
    for segment in tile["segment"].unique():
        rows = tile.filter(pc.equal(tile["segment"], segment)).select(
            ["term", "documents", "counts", "askers"]
        )
        _search_segment(
            rows.to_pylist(), index_size, wanted, short_list_fraction, heaps
        )
    hits = [
        (query, -negated_id, score)
        for query, heap in heaps.items()
        for score, negated_id in heap
    ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 3).T.copy()),
        ["query", "doc_id", "score"],
    )


def search_lexically(
    index: LexicalIndex,
    queries: DataFrame,
    results: int = 20,
    short_list_fraction: float = SHORT_LIST_FRACTION,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top documents per `query_id`, breaking ties by ascending id.

    Only positive scores are returned. A term found in `df` of `N` documents has weight
    floor(1000 ln((2N + 2) / (2 df + 1))), multiplied by its count in the query. Results are exact for any
    `short_list_fraction`. Queries are deduplicated by id (including null), keeping the longest text, and other
    columns are dropped. A query with no indexed terms, or an empty index, produces no rows.
    """
    if results < 1:
        raise ValueError("results must be positive")
    longest_text = F.max(length_sort_key(sanitize_text(text_column)))["text"].alias(
        "text"
    )
    unique_queries = queries.groupBy(F.col(id_column).alias("name")).agg(longest_text)
    unique_queries, num_queries = materialize_with_count(
        unique_queries.withColumn("query", F.monotonically_increasing_id())
    )
    # Add the empty term to every query so the join includes each segment's document ids and lengths in its tile.
    terms = unique_queries.select(
        "query", F.explode(F.array_append(ascii_terms(F.col("text")), "")).alias("term")
    )
    postings = materialize(
        index.lists.join(
            prepare_join_side(terms.select("term").distinct()), "term", "left_semi"
        )
    )

    idf = F.floor(
        1000 * F.log((2 * index.documents + 2) / (2 * F.sum("size") + 1))
    ).alias("weight")
    weighted_terms = (
        terms.groupBy("query", "term")
        .count()
        .join(postings.groupBy("term").agg(idf), "term")
    )
    num_blocks = num_queries // QUERIES_PER_BLOCK + 1
    num_shards = index.segments // SEGMENTS_PER_TILE + 1
    query_term = F.struct("query", (F.col("weight") * F.col("count")).alias("weight"))
    by_term = weighted_terms.groupBy(
        "term", F.pmod(F.xxhash64("query"), num_blocks).alias("block")
    )
    queries_by_term = materialize(
        by_term.agg(F.collect_list(query_term).alias("askers"))
    )

    index_size = (index.documents, index.terms)
    tile_key = ["block", "lane"]
    tiles = postings.join(queries_by_term, "term").withColumn(
        "lane", F.pmod(F.xxhash64("segment"), num_shards)
    )
    num_partitions = min(
        num_blocks * num_shards,
        32 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    by_tile = tiles.repartition(num_partitions, *tile_key).groupBy(*tile_key)
    hits = by_tile.applyInArrow(
        lambda rows: _search_tile(rows, index_size, results, short_list_fraction),
        _TILE_HITS_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    top_hits = (
        hits.withColumn("rank", rank)
        .where(F.col("rank") <= results)
        .join(unique_queries.select("query", "name"), "query")
    )
    return top_hits.select(F.col("name").alias("query_id"), *HIT_COLUMNS)
