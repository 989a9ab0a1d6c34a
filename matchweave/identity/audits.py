"""Coverage and data quality reports for the id mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.store.catalog import MAPPING_KEY, SOURCE_KEY


def compute_mapping_coverage(
    team_records: DataFrame,
    player_records: DataFrame,
    mappings: DataFrame,
    queue: DataFrame,
) -> DataFrame:
    """Count the ids that are mapped, pending review or unprocessed, per entity type and source."""
    source_keys = (
        team_records.selectExpr("'team' as entity_type", *SOURCE_KEY)
        .union(player_records.selectExpr("'player'", *SOURCE_KEY))
        .where("source_id is not null")
        .distinct()
    )
    mapped = mappings.where("entity_type in ('team', 'player')").select(
        *MAPPING_KEY, "canonical_id", "confidence"
    )
    pending = (
        queue.where("status = 'pending'")
        .selectExpr(*MAPPING_KEY, "true as waits")
        .distinct()
    )
    return (
        source_keys.join(mapped, list(MAPPING_KEY), "left")
        .join(pending, list(MAPPING_KEY), "left")
        .groupBy("entity_type", "source")
        .agg(
            F.expr("count(*) as source_ids"),
            F.expr("count(canonical_id) as mapped"),
            F.expr("count_if(confidence < 1) as below_full_confidence"),
            F.expr("count_if(canonical_id is null and waits) as pending"),
            F.expr("count_if(canonical_id is null and waits is null) as untouched"),
        )
    )


def find_suspect_merges(mappings: DataFrame, player_records: DataFrame) -> DataFrame:
    """Find canonical entities with multiple ids from one source, and players with conflicting birth dates."""
    birth_dates = (
        player_records.where("date_of_birth is not null")
        .groupBy(F.lit("player").alias("entity_type"), *SOURCE_KEY)
        .agg(F.max_by("date_of_birth", "record_id").alias("date_of_birth"))
    )
    # `collect_set` is safe here because its size is bounded by the number of distinct calendar dates.
    per_source = (
        mappings.where("entity_type in ('team', 'player')")
        .join(birth_dates, list(MAPPING_KEY), "left")
        .groupBy("entity_type", "canonical_id", "source")
        .agg(
            F.expr("count(*) as ids"),
            F.expr("collect_set(date_of_birth) as dates"),
            F.expr("min(confidence) as confidence"),
        )
    )
    return (
        per_source.groupBy("entity_type", "canonical_id")
        .agg(
            F.expr("sum(ids) as mappings"),
            F.expr("count_if(ids > 1) as colliding_sources"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(dates))))) as birth_dates"
            ),
            F.expr("min(confidence) as lowest_confidence"),
        )
        .where("colliding_sources > 0 or birth_dates > 1")
    )
