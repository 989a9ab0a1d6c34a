"""Pipeline stages that transform a raw corpus into training tokens.

Each stage takes the Spark session, the previous stage's output and the directory containing the tables described in
`jobs`. The two classifiers are trained on the labeled documents in that directory and score the input documents.
In every stage, null text is treated as empty, text is never truncated, and empty input produces an empty result.
All stages except the last preserve every input column, regardless of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.llm import jobs, mixing
from matchweave.llm.frames import number_duplicates, temp_column_name
from matchweave.llm.near_duplicates import drop_near_duplicates
from matchweave.llm.quality_rules import fit_quality_rules, score_quality
from matchweave.llm.segmentations import sample_segmentations
from matchweave.llm.texts import read_tokenizer_file
from matchweave.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Duplicate rows are kept or dropped together."""
    model = fit_toxicity(*jobs.load_training_data(spark, data_dir, "toxic"))
    score_column = temp_column_name()
    return (
        score_toxicity(docs, model, output=score_column)
        .where(F.col(score_column) < jobs.TOXICITY_THRESHOLD)
        .drop(score_column)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a quality probability of at least 0.3. Duplicate rows are kept or dropped together."""
    model = fit_quality_rules(*jobs.load_training_data(spark, data_dir, "quality"))
    score_column = temp_column_name()
    return (
        score_quality(docs, model, output=score_column)
        .where(F.col(score_column) >= jobs.GOOD_FROM)
        .drop(score_column)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target weight."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(mixing.measure_sizes(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each row. Duplicate rows get a `copy` number and are sampled independently."""
    numbered_df = number_duplicates(docs.select("doc_id", "text"))
    return sample_segmentations(
        numbered_df, read_tokenizer_file(jobs.PIECE_MODEL), copy_column="copy"
    )
