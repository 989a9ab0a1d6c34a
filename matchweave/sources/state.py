"""Import tables exported from an existing store into a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchweave.functions.names import normalize_name
from matchweave.store import Upsert
from matchweave.store.catalog import CANONICAL_TABLES, MATCHES, REVIEW_QUEUE

STATE_SCHEMAS = {
    "stored_matches": MATCHES.columns,
    "id_mappings": """
        entity_type string, source string, source_id string, canonical_id string, confidence double,
        mapped_at timestamp""",
    "review_queue": REVIEW_QUEUE.columns,
    "canonical_entities": """
        canonical_id string, entity_type string, display_name string, country string, league string,
        date_of_birth date, created_at timestamp""",
}


def with_normalized_names(entities: DataFrame) -> DataFrame:
    return entities.withColumn("normalized_name", normalize_name("display_name"))


def build_entity_upsert(entities: DataFrame, entity_type: str) -> Upsert:
    """Build the upsert that loads the exported canonical entities of one type into their table."""
    table = CANONICAL_TABLES[entity_type]
    normalized_df = with_normalized_names(
        entities.where(f"entity_type = '{entity_type}'")
    )
    exported_columns = [
        name for name in table.schema.names if name in normalized_df.columns
    ]
    return Upsert(table.name, normalized_df.select(exported_columns), unique_keys=True)
