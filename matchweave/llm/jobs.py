"""Predefined corpus jobs. Each applies one operator, with its production settings, to a full table in `data_dir`.

The directory contains `documents` (doc_id, text, source, ...), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding), `pages` (page_id, url, html) and `benchmark` (item_id, text), each as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.llm import mixing, permutation_index
from matchweave.llm.cross_entropy import fit_matched_models, score_background
from matchweave.llm.extraction import extract_main_text, fit_extractor
from matchweave.llm.frames import prepare_join_side
from matchweave.llm.importance import sample_by_importance, compute_importance_weights
from matchweave.llm.layouts import generate_example_pages
from matchweave.llm.lexical_search import build_lexical_index, search_lexically
from matchweave.llm.near_duplicates import find_near_duplicate_groups
from matchweave.llm.quality_rules import fit_quality_rules, score_quality
from matchweave.llm.range_join import near_duplicate_vectors
from matchweave.llm.repeats import remove_repeats
from matchweave.llm.segmentations import sample_segmentations
from matchweave.llm.texts import read_tokenizer_file, sanitize_text
from matchweave.llm.token_files import read_token_files, write_token_files
from matchweave.llm.tokenizing import id_type, tokenize
from matchweave.llm.toxicity import fit_toxicity, score_toxicity
from matchweave.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.5
GOOD_FROM = 0.3
EXAMPLE_PAGES = 1500


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_data(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    """Load all documents and the training labels, computed by the SQL expression `label`, without holdout labels."""
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return read_table(spark, data_dir, "documents"), labels_df.selectExpr(
        "doc_id", f"{label} as label"
    )


def plan_source_mix(sizes_df: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, cycling source weights through 3, 1, 2, with at most two passes each."""
    return mixing.plan_mixes(
        sizes_df, mixing.repeating_weights([3, 1, 2]), shares=[1.5], most_passes=2
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in three distinct sampled SentencePiece segmentations, and decode them again."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), read_tokenizer_file(PIECE_MODEL)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking pairs with a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), least_cosine=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity by compression distance."""
    docs_df, labels_df = load_training_data(spark, data_dir, "toxic")
    return _select_predictions(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), TOXICITY_THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extractor = fit_extractor(generate_example_pages(spark, EXAMPLE_PAGES))
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"), extractor)
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes when sources are mixed to their target weights."""
    sizes_df = mixing.measure_sizes(read_table(spark, data_dir, "documents"))
    copies_df = mixing.count_copies(sizes_df, plan_source_mix(sizes_df))
    return copies_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to entropy-coded token files, read them back, and return their offsets and checksums."""
    tokenizer = read_tokenizer_file(WORD_TOKENIZER)
    path = output_path or new_scratch_path(spark, "token-files")
    tokens_df = tokenize(
        read_table(spark, data_dir, "documents"), tokenizer, END_ID, by_words=True
    )
    write_token_files(tokens_df, id_type(tokenizer, END_ID), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.85
    )


def cross_entropy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality, non-toxic subset and the corpus."""
    docs_df, labels_df = load_training_data(
        spark, data_dir, "quality = 1 and toxic = 0"
    )
    target_df = docs_df.join(
        prepare_join_side(labels_df.where("label").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return score_background(fit_matched_models(target_df, background=docs_df))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a sparse ensemble of rules."""
    docs_df, labels_df = load_training_data(spark, data_dir, "quality")
    return _select_predictions(
        score_quality(docs_df, fit_quality_rules(docs_df, labels_df)), GOOD_FROM
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(embeddings_df)
    return permutation_index.search(
        index, embeddings_df.where("vec_id % 20 = 0"), neighbours=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and return size metrics and the kept text's digest."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), length=50
    )
    original_bytes = F.octet_length(sanitize_text("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        original_bytes.alias("n_bytes"),
        (original_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_lexical_index(read_table(spark, data_dir, "documents"))
    hits_df = search_lexically(
        index, read_table(spark, data_dir, "benchmark"), results=20
    )
    return hits_df.withColumnRenamed("query_id", "item_id")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark, and sample 25% of those with at least 20 words."""
    docs_df, target_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return sample_by_importance(
        compute_importance_weights(docs_df, target_df),
        percent=25,
        least_words=20,
        seed=7,
    )
