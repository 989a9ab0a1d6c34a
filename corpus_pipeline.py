"""Pipeline that filters, deduplicates, mixes and tokenizes a raw corpus for training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchweave.llm import jobs, stages
from matchweave.workspace import materialize_with_cleanup

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_copies),
    ("source_mix", stages.mix_sources),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
