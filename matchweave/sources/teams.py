"""Team records, each a snapshot of a team's profile from one source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule
from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.sources.runner import LoadContext, Source
from matchweave.store import Change, Upsert

PROFILE_RULES = {"missing_id": "source_id is null", "missing_name": "name is null"}


class TeamFeed(Source):
    """Upserts the latest record per source and team, with its canonical id where a mapping exists."""

    name = "teams"
    feed = "team_records"
    target = "teams"
    locator = ("record_id",)

    def validate(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.dropDuplicates(["record_id"]).withColumn(
            "reason", first_violated_rule(PROFILE_RULES)
        )

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        team_ids = filter_mappings(context.mappings, "team")
        return [
            Upsert(
                self.target,
                with_canonical_ids(records, team_ids, canonical_id="source_id"),
                ["record_id"],
            )
        ]


def merge_team_profiles(team_records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one profile per canonical team, using the latest non-empty value of each field across sources."""

    def latest_value_sql(column: str, predicate: str) -> str:
        return f"max_by({column}, (ingested_at, record_id)) filter (where {predicate}) as {column}"

    agg_exprs = [
        *(
            latest_value_sql(column, f"{column} != ''")
            for column in ("name", "country", "league", "venue_name")
        ),
        latest_value_sql("founded_year", "founded_year is not null"),
        *(
            latest_value_sql(column, "venue_lat is not null and venue_lon is not null")
            for column in ("venue_lat", "venue_lon")
        ),
    ]
    return (
        with_canonical_ids(
            team_records, filter_mappings(mappings, "team"), canonical_id="source_id"
        )
        .where("canonical_id is not null")
        .groupBy("canonical_id")
        .agg(
            F.expr("sort_array(collect_set(source)) as sources"),
            *map(F.expr, agg_exprs),
        )
    )
