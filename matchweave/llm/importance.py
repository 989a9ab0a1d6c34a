"""Select documents similar to a target by importance resampling on hashed unigrams and bigrams (Xie et al., 2023).

Duplicate lines are far more common than duplicate documents, so features are computed once per distinct line and
weighted by its frequency. Only bigrams that cross a line boundary are computed per document.
All row processing runs in the JVM.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.frames import shuffle_cleanup, keep_longest_text_per_id
from matchweave.llm.texts import TERM_PATTERN, ascii_lower, ascii_terms, sanitize_text
from matchweave.operators.lookup import lookup
from matchweave.operators.timeline import Timeline
from matchweave.workspace import materialize, materialize_with_cleanup

BUCKETS = 10_000


def _hash_bucket(feature: Column, num_buckets: int) -> Column:
    return (F.crc32(feature) % num_buckets).cast("int")


def _build_bigrams(left: Column, right: Column) -> Column:
    """Join `left[i]` and `right[i + 1]` with a space, for every element of `left` except the last."""
    count = F.greatest(F.size(left) - 1, F.lit(0))
    return F.zip_with(
        F.slice(left, 1, count),
        F.slice(right, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


@dataclass(frozen=True)
class SegmentedCorpus:
    """A corpus as distinct `lines` (`line`, `occurrences`, `buckets`) and `documents` (`id`, `lines`, `buckets`).

    Lines are keyed by digest. A document's `buckets` cover only the bigrams that cross line boundaries.
    """

    lines: DataFrame
    documents: DataFrame
    buckets: int

    @classmethod
    def of(cls, texts_df: DataFrame, num_buckets: int) -> SegmentedCorpus:
        """Build a corpus from `id` and `text` columns. Lines without words are dropped, so bigrams span them."""

        def extract_first_word(line: Column) -> Column:
            return F.regexp_extract(line, TERM_PATTERN, 0)

        def hash_features(features: Column) -> Column:
            return F.transform(
                features, lambda feature: _hash_bucket(feature, num_buckets)
            ).alias("buckets")

        split_df = texts_df.select(
            "id",
            F.filter(
                F.split("text", "\n"), lambda line: line.rlike(TERM_PATTERN)
            ).alias("lines"),
        )
        line_counts_df = (
            split_df.select(F.explode_outer("lines").alias("text"))
            .dropna()
            .groupBy("text")
            .count()
        )
        tokenized_df = line_counts_df.withColumns(
            {"line": _digest(F.col("text")), "words": ascii_terms(F.col("text"))}
        )
        features = F.concat("words", _build_bigrams(F.col("words"), F.col("words")))
        lines_df = tokenized_df.select(
            "line", F.col("count").alias("occurrences"), hash_features(features)
        )

        last_words = F.transform(
            "lines", lambda line: F.reverse(extract_first_word(F.reverse(line)))
        )
        boundaries_df = split_df.select(
            "*",
            last_words.alias("last"),
            F.transform("lines", extract_first_word).alias("first"),
        )
        cross_line_buckets = hash_features(
            F.transform(_build_bigrams(F.col("last"), F.col("first")), ascii_lower)
        )
        docs_df = boundaries_df.select(
            "id", F.transform("lines", _digest).alias("lines"), cross_line_buckets
        )
        return cls(materialize(lines_df), materialize(docs_df), num_buckets)

    def bucket_counts(self) -> list[int]:
        combined_df = self.lines.select("buckets", "occurrences").union(
            self.documents.select("buckets", F.lit(1))
        )
        counts = dict(
            combined_df.select(F.explode("buckets"), "occurrences")
            .groupBy("col")
            .sum("occurrences")
            .collect()
        )
        return [counts.get(bucket, 0) for bucket in range(self.buckets)]

    def total_gains(self, log_ratios: Sequence[int]) -> DataFrame:
        """Return `n_features` and `gain`, the sum of the features' bucket `log_ratios`, for each `id`."""
        ratio_lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<long>")
        gain = F.aggregate(
            "buckets",
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + ratio_lookup[bucket],
        )
        subtotals = [F.size("buckets").alias("n_features"), gain.alias("gain")]
        doc_lines_df = self.documents.select("id", F.explode("lines").alias("line"))
        line_totals_df = lookup(
            doc_lines_df, self.lines.select("line", *subtotals), ["line"]
        ).drop("line")
        by_id = line_totals_df.union(self.documents.select("id", *subtotals)).groupBy(
            "id"
        )
        return by_id.agg(
            F.sum("n_features").alias("n_features"), F.sum("gain").alias("gain")
        )


def compute_bucket_log_ratios(
    corpus: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Compute each bucket's target-to-corpus log probability ratio, in thousandths, with add-one smoothing."""
    corpus_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (corpus, target)
    )
    ratios = (
        (n_target + 1) * corpus_total / ((n_corpus + 1) * target_total)
        for n_corpus, n_target in zip(corpus, target)
    )
    return [math.floor(1000 * math.log(ratio)) for ratio in ratios]


def compute_importance_weights(
    docs_df: DataFrame,
    target_df: DataFrame,
    num_buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `n_features` and `weight` per id. The weight is the floored mean bucket log ratio, or 0 without features.

    Features are the word unigrams and bigrams of the whole text. Words are sequences of ASCII letters, digits and
    non-ASCII characters, with only A-Z lowercased; null text has no words. Every row of `target_df` is used, and an
    empty target gives a uniform distribution. `docs_df` is deduplicated by id, keeping the longest text. Rows with
    a null id and all other columns are dropped. Empty input returns no rows.
    """

    def compute_totals() -> DataFrame:
        corpus = SegmentedCorpus.of(
            docs_df.select(F.col(id_column).alias("id"), text).dropna(), num_buckets
        )
        target_corpus = SegmentedCorpus.of(
            target_df.select(F.lit(0).alias("id"), text), num_buckets
        )
        return corpus.total_gains(
            compute_bucket_log_ratios(
                corpus.bucket_counts(), target_corpus.bucket_counts()
            )
        )

    docs_df, text = keep_longest_text_per_id(
        docs_df, id_column, text_column
    ), sanitize_text(text_column).alias("text")
    with shuffle_cleanup(docs_df.sparkSession):
        totals_df = materialize_with_cleanup(docs_df.sparkSession, compute_totals)
    mean_gain = F.expr(
        "if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features)"
    )
    return totals_df.select(
        F.col("id").alias(id_column), "n_features", mean_gain.alias("weight")
    )


def sample_by_importance(
    weights_df: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample the output of `compute_importance_weights` without replacement, using Gumbel top-k sampling.

    Adds `score` to every row and a 1-based `rank` to the sampled rows. The sample size is `percent` percent of the
    documents with at least `least_words` words, rounded down. Ties go to the smaller id. The noise is derived from
    `seed` and the id, so the result is deterministic.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored_df = weights_df.drop("rank").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    )
    # A text of n words has n - 1 bigrams, so n_features = 2n - 1.
    has_min_words = F.expr("(n_features + 1) div 2") >= least_words
    eligible_df = scored_df.where(has_min_words).select(
        F.col(id_column).alias("id"), "score", F.lit(0).alias("draw")
    )
    ranked_df = (
        Timeline.of(eligible_df, ["draw"], [F.desc("score"), "id"])
        .with_running_totals(rank=F.lit(1))
        .rows
    )
    sampled_df = ranked_df.where(F.col("rank") <= percent * eligible_df.count() // 100)
    return scored_df.join(
        sampled_df.select(F.col("id").alias(id_column), "rank"), id_column, "left"
    )
