"""Score documents by how much better a target language model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis (2010). The two bigram models share a vocabulary, built from
the target corpus, and use the same smoothing, so differences in loss reflect only the contents of the corpora.

With interpolated absolute discounting, P(w | v) = max(c(v, w) - D, 0) / c(v) + backoff(v) * P(w). Each word ends one
bigram and starts another, so a text's loss is the sum of -log(backoff(w) * P(w)) over its words, minus a correction
for each bigram retained in the model. The vocabulary and counts grow with the corpus, so they remain DataFrames.
Each text is encoded as token ids once, and its n-grams are shuffled in packed batches to look up their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    owners,
    splitmix64,
)
from matchweave.llm.frames import shuffle_cleanup, cache_per_worker
from matchweave.llm.parcels import (
    PACKED_SCHEMA,
    choose_bucket_count,
    pack_by_bucket,
    build_entries,
    unpack_all,
)
from matchweave.llm.texts import (
    BATCH_BYTES,
    split_batches,
    limit_arrow_batch_size,
    split_unicode_words,
    sanitize_text,
)
from matchweave.operators.lookup import lookup
from matchweave.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

CORPORA = ("target", "background")
# Reserved token ids for document boundaries and out-of-vocabulary words. Vocabulary ids start at FIRST_WORD.
EDGE, UNKNOWN, FIRST_WORD = 0, 1, 2
WORD_BYTES = 64
# Number of hash groups used to assign rare word ids in parallel.
ID_GROUPS = 4096
SLICE_BYTES = 2**21
# Sample one in this many scored texts to choose which n-grams to broadcast.
SAMPLE_ONE_IN = 32
NGRAM_COUNT_DTYPE = np.dtype([("ngram", "i8"), ("target", "u4"), ("background", "u4")])
NGRAM_LOOKUP_DTYPE = np.dtype([("ngram", "i8"), ("row", "i8")])


@dataclass(frozen=True)
class Vocabulary:
    """Word-to-id mapping. `common` words are broadcast and numbered in order; `rare` has every other `word` and `id`."""

    common: pa.Array
    rare: DataFrame
    id_bound: int

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return each row's `id`, a unique `row` number, and `text` as packed token ids led by a boundary token."""
        common_words = self.common
        id_type = texts.schema["id"].dataType.simpleString()

        def encode_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SLICE_BYTES):
                words = split_unicode_words(batch["text"], WORD_BYTES)
                vocab_indices = pc.index_in(words.distinct, common_words).fill_null(
                    UNKNOWN - FIRST_WORD
                )
                ids = (vocab_indices.to_numpy() + FIRST_WORD).astype(np.uint32)[
                    words.index
                ]
                is_missing = ids == UNKNOWN
                offsets = words.offsets
                missing = to_list_array(
                    words.distinct.take(words.index[is_missing]),
                    lengths_to_offsets(is_missing)[offsets],
                )
                packed = to_binary_array(
                    np.insert(ids, offsets[:-1], EDGE),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {"id": batch["id"], "text": packed, "missing": missing}
                )

        def encode_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SLICE_BYTES):
                (ids, offsets), matches = (
                    _unpack_token_ids(batch),
                    batch["found"].flatten().to_numpy(),
                )
                ids, unknown_positions = ids.copy(), np.flatnonzero(ids == UNKNOWN)
                unknown_offsets = np.repeat(
                    np.searchsorted(unknown_positions, offsets[:-1]),
                    batch["found"].value_lengths().fill_null(0),
                )
                ids[unknown_positions[unknown_offsets + (matches >> 32)]] = (
                    matches & 0xFFFFFFFF
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "row": batch["row"],
                        "text": to_binary_array(ids, offsets),
                    }
                )

        def encode_texts() -> DataFrame:
            rows = texts.mapInArrow(
                encode_common_words, f"id {id_type}, text binary, missing array<binary>"
            )
            rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
            rare_words = lookup(
                rows.selectExpr("row", "posexplode(missing) as (gap, word)"),
                self.rare,
                ["word"],
                "inner",
            )
            matches = rare_words.selectExpr(
                "row", "shiftleft(bigint(gap), 32) + id as found"
            ).repartition("row")
            matches_by_row = matches.groupBy("row").agg(
                F.collect_list("found").alias("found")
            )
            joined = rows.drop("missing").join(matches_by_row, "row", "left")
            return joined.mapInArrow(
                encode_rare_words, f"id {id_type}, row long, text binary"
            )

        return materialize_with_cleanup(texts.sparkSession, encode_texts)


@dataclass(frozen=True)
class MatchedModels:
    """Target and background bigram models with a shared vocabulary.

    `bits` holds each retained `ngram`'s loss contribution per corpus. `background` is the encoded background corpus.
    """

    vocabulary: Vocabulary
    bits: DataFrame
    background: DataFrame


def _unpack_token_ids(encoded: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(encoded["text"])
    return data.view(np.uint32), offsets // 4


def _extract_ngrams(
    encoded: pa.RecordBatch, id_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer key and row index of each unigram and bigram. A unigram's key is the bitwise NOT of its id."""
    ids, offsets = _unpack_token_ids(encoded)
    ids = ids.astype(np.int64)
    # The boundary token that starts a text also ends the previous one.
    return np.concatenate([~ids, ids * id_bound + np.roll(ids, -1)]), np.tile(
        owners(offsets), 2
    )


def _count_tokens(encoded: DataFrame) -> int:
    return encoded.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0] // 4


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = F.col(id_column) if id_column in docs.columns else F.lit(0)
    return limit_arrow_batch_size(docs).select(
        doc_id.alias("id"), sanitize_text(text_column).alias("text")
    )


def _build_shared_vocabulary(
    target: DataFrame, broadcast_words: int, min_count: int
) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            words = split_unicode_words(batch["text"], WORD_BYTES)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )

    counts = (
        target.mapInArrow(count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(counts.where(F.col("count") >= min_count))
    top_words = counts.orderBy(F.desc("count"), "word").limit(broadcast_words)
    common_words = top_words.toArrow()["word"].combine_chunks().cast(pa.binary())
    first_rare_id = len(common_words) + FIRST_WORD
    group = F.pmod(F.xxhash64("word"), F.lit(ID_GROUPS))
    index_in_group = (
        F.row_number().over(Window.partitionBy(group).orderBy("word")).cast("long") - 1
    )
    rare_words = counts.join(F.broadcast(top_words), "word", "left_anti")
    rare_words = rare_words.select(
        "word", (first_rare_id + index_in_group * ID_GROUPS + group).alias("id")
    )
    rare_words, metrics = materialize_with_metrics(
        rare_words, id_bound=f"coalesce(max(id) + 1, {first_rare_id})"
    )
    return Vocabulary(common_words, rare_words, metrics["id_bound"])


def _count_ngrams(
    target: DataFrame, background: DataFrame, id_bound: int, discount: float
) -> DataFrame:
    """Count n-grams per corpus, keeping all unigrams and any bigram whose count exceeds `discount` in either corpus."""
    num_buckets = choose_bucket_count(
        _count_tokens(target.select("text").union(background.select("text")))
    )

    def count_per_batch(
        batches: Iterator[pa.RecordBatch], corpus: str
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            ngrams, counts = np.unique(
                _extract_ngrams(batch, id_bound)[0], return_counts=True
            )
            yield pack_by_bucket(
                build_entries(NGRAM_COUNT_DTYPE, ngram=ngrams, **{corpus: counts}),
                splitmix64(ngrams) % num_buckets,
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = unpack_all(bucket, NGRAM_COUNT_DTYPE)
        ngram_codes, ngrams = pd.factorize(partial_counts["ngram"])
        totals = np.array(
            [np.bincount(ngram_codes, partial_counts[corpus]) for corpus in CORPORA],
            np.int64,
        )
        keep_mask = (ngrams < 0) | (totals.max(axis=0) > discount)
        return pa.table(
            [ngrams[keep_mask], *(total[keep_mask] for total in totals)],
            ["ngram", *CORPORA],
        )

    packed_counts = target.mapInArrow(
        partial(count_per_batch, corpus="target"), PACKED_SCHEMA
    )
    packed_counts = packed_counts.union(
        background.mapInArrow(
            partial(count_per_batch, corpus="background"), PACKED_SCHEMA
        )
    )
    return packed_counts.groupBy("bucket").applyInArrow(
        merge_counts, "ngram long, target long, background long"
    )


def _build_unigram_table(
    ngram_counts: DataFrame, id_bound: int, discount: float
) -> DataFrame:
    """Compute unigram statistics with add-0.5 smoothing, including the boundary and unknown tokens even if unseen."""
    is_unigram = F.col("ngram") < 0

    def aggregate_counts(corpus: str) -> Column:
        count = F.sum(F.when(is_unigram, F.col(corpus)).otherwise(0))
        discounted_count = F.sum(
            F.when(is_unigram, 0).otherwise(
                F.greatest(F.col(corpus) - discount, F.lit(0))
            )
        )
        return F.struct(count.alias("count"), discounted_count.alias("kept")).alias(
            corpus
        )

    def apply_smoothing(corpus: str) -> Column:
        count = F.greatest(F.col(corpus)["count"], F.lit(1))
        backoff_mass = count - F.col(corpus)["kept"]
        unigram_prob = (F.col(corpus)["count"] + 0.5) / (
            metrics[corpus] + metrics["size"] / 2
        )
        return F.struct(
            count.alias("count"),
            backoff_mass.alias("spare"),
            unigram_prob.alias("unigram"),
        ).alias(corpus)

    special_tokens = ngram_counts.sparkSession.range(
        FIRST_WORD, numPartitions=1
    ).selectExpr("~id", *("0" for _ in CORPORA))
    word_id = F.when(is_unigram, F.bitwise_not("ngram")).otherwise(
        F.expr(f"ngram div {id_bound}")
    )
    unigrams = (
        ngram_counts.union(special_tokens)
        .groupBy(word_id.alias("word"))
        .agg(*map(aggregate_counts, CORPORA))
    )
    unigrams, metrics = materialize_with_metrics(
        unigrams, size="count(*)", **{name: f"sum({name}.count)" for name in CORPORA}
    )
    return unigrams.select("word", *map(apply_smoothing, CORPORA))


def _compute_ngram_bits(
    ngram_counts: DataFrame, id_bound: int, discount: float
) -> DataFrame:
    """Compute each n-gram's loss contribution in bits per corpus. Bigram contributions are zero or negative."""
    unigrams = _build_unigram_table(ngram_counts, id_bound, discount)
    bigrams = ngram_counts.where("ngram >= 0")
    for word_sql, field in (
        (f"ngram div {id_bound}", "spare"),
        (f"ngram % {id_bound}", "unigram"),
    ):
        word_stats = unigrams.selectExpr(
            "word", *(f"{corpus}.{field} as {corpus}_{field}" for corpus in CORPORA)
        )
        bigrams = lookup(
            bigrams.withColumn("word", F.expr(word_sql)), word_stats, ["word"]
        ).drop("word")
    bigram_template = f"-log2(1 + greatest({{0}} - double({discount}), 0) / ({{0}}_spare * {{0}}_unigram)) as {{0}}"
    unigram_template = "-log2({0}.spare / {0}.count * {0}.unigram)"
    unigram_bits = unigrams.selectExpr("~word", *map(unigram_template.format, CORPORA))
    return bigrams.selectExpr("ngram", *map(bigram_template.format, CORPORA)).union(
        unigram_bits
    )


def fit_matched_models(
    target: DataFrame,
    background: DataFrame,
    broadcast_words: int = 65_000,
    min_count: int = 2,
    discount: float = 1.0,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> MatchedModels:
    """Fit bigram models on both full corpora, with a vocabulary of words seen at least `min_count` times in `target`.

    Words are lowercased runs of letters and digits; runs longer than 64 bytes are split. Both models map words below
    `min_count` to the same unknown token. With a `discount` of 1, bigrams seen once contribute nothing, so a document
    gets no credit for its own bigram occurrences alone. Duplicate rows are counted each time, null text is treated
    as empty, and an empty corpus yields a uniform model. At most `broadcast_words` words are broadcast and the rest
    are joined; this limit does not affect scores. The id column is required only for `score_background`.
    """
    if discount <= 0:
        raise ValueError("discount must be positive")
    spark = target.sparkSession
    corpora = [
        _select_texts(docs, id_column, text_column) for docs in (target, background)
    ]

    def compute_bits() -> DataFrame:
        ngram_counts = materialize(
            _count_ngrams(
                vocabulary.encode(corpora[0]),
                encoded_background,
                vocabulary.id_bound,
                discount,
            )
        )
        return _compute_ngram_bits(ngram_counts, vocabulary.id_bound, discount)

    with shuffle_cleanup(spark):
        vocabulary = _build_shared_vocabulary(corpora[0], broadcast_words, min_count)
        encoded_background = vocabulary.encode(corpora[1])
        return MatchedModels(
            vocabulary,
            materialize_with_cleanup(spark, compute_bits),
            encoded_background,
        )


def _collect_frequent_ngram_bits(
    encoded: DataFrame, models: MatchedModels, max_ngrams: int
) -> pa.Table:
    """Collect loss contributions for the most frequent n-grams in a sample, using zero for those not in the models."""
    id_bound = models.vocabulary.id_bound

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                list(
                    np.unique(_extract_ngrams(batch, id_bound)[0], return_counts=True)
                ),
                ["ngram", "count"],
            )

    sample = encoded.where(F.xxhash64("row") % SAMPLE_ONE_IN == 0).mapInArrow(
        count_per_batch, "ngram long, count long"
    )
    counts = (
        sample.groupBy("ngram").agg(F.sum("count").alias("count")).where("count > 1")
    )
    top_ngrams = materialize(
        counts.orderBy(F.desc("count"), "ngram").limit(max_ngrams).select("ngram")
    )
    top_ngram_bits = models.bits.join(F.broadcast(top_ngrams), "ngram", "left_semi")
    return top_ngrams.join(top_ngram_bits, "ngram", "left").fillna(0).toArrow()


def _build_ngram_index(bits: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Build an n-gram hash index and a per-corpus loss matrix, with a trailing zero column for lookup misses."""
    bits_by_corpus = np.array([bits[corpus].to_numpy() for corpus in CORPORA])
    return pd.Index(bits["ngram"].to_numpy()), np.pad(bits_by_corpus, ((0, 0), (0, 1)))


def _sum_bucket_bits(parcels: pa.Table, bits: pa.Table) -> pa.Table:
    """Look up a bucket's packed n-grams and sum their loss contributions per text, omitting texts with no matches."""
    requests, (index, bits_by_corpus) = unpack_all(
        parcels, NGRAM_LOOKUP_DTYPE
    ), _build_ngram_index(bits)
    positions = index.get_indexer(requests["ngram"])
    row_codes, rows = pd.factorize(requests["row"][positions >= 0])
    sums = (
        np.bincount(row_codes, weights).astype(float)
        for weights in bits_by_corpus[:, positions[positions >= 0]]
    )
    return pa.table([rows, *sums], ["row", *CORPORA])


def _score_encoded_texts(
    encoded: DataFrame, models: MatchedModels, id_column: str, broadcast_ngrams: int
) -> DataFrame:
    id_bound = models.vocabulary.id_bound
    id_type = encoded.schema["id"].dataType.simpleString()
    get_ngram_index = cache_per_worker(
        encoded.sparkSession,
        _build_ngram_index,
        _collect_frequent_ngram_bits(encoded, models, broadcast_ngrams),
    )
    num_buckets = choose_bucket_count(_count_tokens(encoded) + models.bits.count())
    bits_schema = "target double, background double"

    def score_common_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, bits_by_corpus = get_ngram_index()
        for batch in split_batches(batches, SLICE_BYTES):
            ngrams, row_indices = _extract_ngrams(batch, id_bound)
            sums = (
                np.bincount(row_indices, weights)
                for weights in bits_by_corpus.take(index.get_indexer(ngrams), axis=1)
            )
            columns = [batch["row"], batch["id"], np.bincount(row_indices) // 2, *sums]
            yield pa.record_batch(columns, ["row", "id", "n_tokens", *CORPORA])

    def pack_rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            ngrams, row_indices = _extract_ngrams(batch, id_bound)
            rare_indices = np.flatnonzero(get_ngram_index()[0].get_indexer(ngrams) < 0)
            requests = build_entries(
                NGRAM_LOOKUP_DTYPE,
                ngram=ngrams[rare_indices],
                row=batch["row"].to_numpy()[row_indices[rare_indices]],
            )
            yield pack_by_bucket(
                requests, splitmix64(ngrams[rare_indices]) % num_buckets
            )

    def hash_to_bucket(ngrams: pa.Array) -> pa.Array:
        return pa.array(splitmix64(ngrams.to_numpy()) % num_buckets)

    bits_by_bucket = models.bits.withColumn(
        "bucket", F.arrow_udf(hash_to_bucket, "long")("ngram")
    ).groupBy("bucket")
    requests_by_bucket = encoded.mapInArrow(pack_rare_ngrams, PACKED_SCHEMA).groupBy(
        "bucket"
    )
    rare_bits = requests_by_bucket.cogroup(bits_by_bucket).applyInArrow(
        _sum_bucket_bits, f"row long, {bits_schema}"
    )
    common_sums = encoded.mapInArrow(
        score_common_ngrams, f"row long, id {id_type}, n_tokens long, {bits_schema}"
    )
    rare_sums = rare_bits.groupBy("row").agg(
        *(F.sum(corpus).alias(f"rare_{corpus}") for corpus in CORPORA)
    )
    entropies = (
        F.expr(f"sum({name} + zeroifnull(rare_{name})) / sum(n_tokens) {name}_entropy")
        for name in CORPORA
    )
    by_id = common_sums.join(rare_sums, "row", "left").groupBy(
        F.col("id").alias(id_column)
    )
    scored = by_id.agg(F.sum("n_tokens").alias("n_tokens"), *entropies)
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def score_cross_entropy(
    docs: DataFrame,
    models: MatchedModels,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bigrams: int = 1_000_000,
) -> DataFrame:
    """Return `n_tokens`, each model's bits per token over the full text, and their difference as `score` for each id.

    Lower scores indicate documents closer to the target corpus. The closing boundary counts as a token, so null or
    empty text has one token. Rows with the same id, including null, are scored together. Other columns are dropped,
    and empty input returns no rows. At most `broadcast_bigrams` model rows are broadcast; this limit does not affect
    the result.
    """
    with shuffle_cleanup(docs.sparkSession):
        encoded = models.vocabulary.encode(
            _select_texts(docs.select(id_column, text_column), id_column, text_column)
        )
    return _score_encoded_texts(encoded, models, id_column, broadcast_bigrams)


def score_background(
    models: MatchedModels, id_column: str = "doc_id", broadcast_bigrams: int = 1_000_000
) -> DataFrame:
    """Score the background corpus as `score_cross_entropy` would, reusing its encoded texts instead of rereading it."""
    return _score_encoded_texts(models.background, models, id_column, broadcast_bigrams)
