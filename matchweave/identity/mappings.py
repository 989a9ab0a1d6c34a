"""Resolve source ids to canonical ids using the id mappings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.ids import generate_id, generated_id_label, is_generated_id
from matchweave.operators.lookup import lookup
from matchweave.store import Insert
from matchweave.store.catalog import SOURCE_KEY


def filter_mappings(mappings: DataFrame, entity_type: str) -> DataFrame:
    """Return `source`, `source_id` and `canonical_id` for one entity type."""
    return mappings.where(F.col("entity_type") == entity_type).select(
        *SOURCE_KEY, "canonical_id"
    )


def lookup_canonical_id(
    mappings: DataFrame, entity_type: str, source: str, source_id: str
) -> str | None:
    """Look up a single canonical id. Intended for interactive use; jobs should use `with_canonical_ids`."""
    key_filter = (F.col("source") == source) & (F.col("source_id") == source_id)
    mapping = filter_mappings(mappings, entity_type).where(key_filter).first()
    return mapping.canonical_id if mapping else None


def with_canonical_ids(
    rows: DataFrame, known_ids: DataFrame, **source_id_columns: str
) -> DataFrame:
    """Add one column per keyword: the canonical id for the row's `source` and given id column, or null if unmapped."""
    id_lookup = known_ids.select(*SOURCE_KEY, "canonical_id")
    for output_column, source_id_column in source_id_columns.items():
        rows = lookup(
            rows,
            id_lookup.toDF("source", source_id_column, output_column),
            ["source", source_id_column],
        )
    return rows


def with_team_ids(matches: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the canonical `home_team_id` and `away_team_id` to stored matches."""
    teams = filter_mappings(mappings, "team")
    return with_canonical_ids(
        matches,
        teams,
        home_team_id="home_team_source_id",
        away_team_id="away_team_source_id",
    )


def resolve_match_ids(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Resolve each row's `source` and `source_id` to a match id; matches are never compared by name.

    Adds `mapped_id` from the existing mapping, and `canonical_id`, which falls back to a generated id if that is null.
    """
    mapped = with_canonical_ids(
        rows, filter_mappings(mappings, "match"), mapped_id="source_id"
    )
    return mapped.withColumn(
        "canonical_id", F.coalesce("mapped_id", generate_id("match", *SOURCE_KEY))
    )


def build_match_mapping_insert(resolved: DataFrame, run_at: datetime) -> Insert:
    """Build the insert that stores mappings for the ids generated by `resolve_match_ids`."""
    new_mappings = resolved.where("mapped_id is null").selectExpr(
        "'match' as entity_type", *SOURCE_KEY, "canonical_id"
    )
    return Insert(
        "id_mappings", new_mappings.distinct().withColumn("mapped_at", F.lit(run_at))
    )


def with_labels(rows: DataFrame, mappings: DataFrame, **id_columns: str) -> DataFrame:
    """Add one display label column per keyword: `new:SOURCE:SOURCE_ID` for generated ids, otherwise the id itself."""
    generated_mappings = mappings.where(
        is_generated_id("canonical_id", F.col("entity_type"), *SOURCE_KEY)
    )
    labels = generated_mappings.select("canonical_id", generated_id_label(*SOURCE_KEY))
    labelled = rows
    for output_column, id_column in id_columns.items():
        joined = lookup(labelled, labels.toDF(id_column, output_column), [id_column])
        labelled = joined.withColumn(
            output_column, F.coalesce(output_column, id_column)
        )
    return labelled
