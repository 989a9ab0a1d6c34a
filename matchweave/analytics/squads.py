"""Point-in-time squad market values and player absences, as of kickoff.

A valuation or injury report is valid until the player's next one, regardless of team. Records are converted to
validity intervals, which are then range-joined to their team's kickoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.times import MICROS_PER_DAY, utc_date
from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.operators.picking import earliest_per_key
from matchweave.operators.spans import spans_at
from matchweave.operators.timeline import Timeline
from matchweave.workspace import materialize

PERIOD_DAYS = 32
_TEAM_ID = "team_canonical_id"
_PLAYER_ID = "player_canonical_id"


def _explode_sides(matches: DataFrame, mappings: DataFrame, as_of: Column) -> DataFrame:
    """Return one row per match side that has a canonical team, with the `as_of` time in column `at`."""
    sides = matches.select(
        F.col("canonical_id").alias("match_canonical_id"),
        "source",
        as_of.alias("at"),
        F.expr(
            "stack(2, 'home', home_team_source_id, 'away', away_team_source_id) as (side, team_source_id)"
        ),
    )
    mapped = with_canonical_ids(
        sides, filter_mappings(mappings, "team"), team_canonical_id="team_source_id"
    )
    return materialize(
        mapped.select("match_canonical_id", "side", _TEAM_ID, "at").dropna()
    )


def compute_squad_values(
    matches: DataFrame, mappings: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Compute squad size and value per side and currency from each player's latest positive valuation before match day."""
    daily_valuations = earliest_per_key(
        valuations.where("market_value > 0"), ["valuation_date", _PLAYER_ID], ["source"]
    )
    # Deduplication leaves one row per player and day, so the date range bounds the window partition size.
    intervals = (
        daily_valuations.withColumn("start", F.unix_date("valuation_date") + 1)
        .withColumn(
            "end", F.lead("start").over(Window.partitionBy(_PLAYER_ID).orderBy("start"))
        )
        .groupBy(_TEAM_ID, "currency", "start", "end")
        .agg(F.count("*").alias("players"), F.sum("market_value").alias("squad_value"))
    )
    sides = _explode_sides(matches, mappings, F.unix_date(utc_date("kickoff_utc")))
    totals = (
        spans_at(sides, materialize(intervals), [_TEAM_ID], PERIOD_DAYS)
        .groupBy(_TEAM_ID, "at", "currency")
        .agg(
            F.sum("players").alias("players"), F.sum("squad_value").alias("squad_value")
        )
    )
    return sides.join(totals, [_TEAM_ID, "at"]).drop(_TEAM_ID, "at")


def compute_absences(
    matches: DataFrame, mappings: DataFrame, injuries: DataFrame
) -> DataFrame:
    """Return each side's players whose latest pre-kickoff report lists them as unavailable and not due back by match day."""
    reports = materialize(
        earliest_per_key(
            injuries.drop("description", "start_date"),
            [_PLAYER_ID, "reported_at"],
            ["source"],
        )
    )
    reports = reports.withColumn("start", F.unix_micros("reported_at") + 1)
    reverse_timeline = Timeline.of(reports, [_PLAYER_ID], [F.desc("start")])
    intervals = (
        reverse_timeline.with_previous("superseded", F.col("start"))
        .rows.where("status != 'returned'")
        .withColumn(
            "end",
            F.expr(
                f"least(superseded, bigint(unix_date(expected_return)) * {MICROS_PER_DAY})"
            ),
        )
        .select(_TEAM_ID, "start", "end", _PLAYER_ID, "status", "reported_at")
    )
    sides = _explode_sides(matches, mappings, F.unix_micros("kickoff_utc"))
    absences = spans_at(
        sides, materialize(intervals), [_TEAM_ID], PERIOD_DAYS * MICROS_PER_DAY
    )
    return sides.join(absences, [_TEAM_ID, "at"]).select(
        "match_canonical_id", "side", _PLAYER_ID, "status", "reported_at"
    )
