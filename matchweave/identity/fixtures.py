"""Link events from other sources to stored fixtures by canonical team pair and kickoff time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.ids import generated_id_label, is_generated_id
from matchweave.functions.times import SECONDS_PER_HOUR
from matchweave.identity.mappings import (
    filter_mappings,
    build_match_mapping_insert,
    resolve_match_ids,
    with_canonical_ids,
    with_team_ids,
)
from matchweave.operators.lookup import lookup
from matchweave.operators.nearest import nearest_within
from matchweave.operators.picking import earliest_per_key
from matchweave.store import Insert, Store
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize, materialize_with_metrics

TEAM_PAIR = ("home_team_id", "away_team_id")
# An event is a match as reported by one source; `source_id`, `home_id` and `away_id` are that source's own ids.
EVENT_COLUMNS = (*SOURCE_KEY, "home_id", "away_id", "starts_at")
SEARCH_HOURS = 14 * 24


def deduplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Keep the record with the earliest kickoff per canonical id; records can share an id after a merge."""
    return earliest_per_key(
        matches.dropna(subset="canonical_id"),
        ["canonical_id"],
        ["kickoff_utc", *SOURCE_KEY],
    )


def get_earliest_kickoffs(matches: DataFrame) -> DataFrame:
    """Each `match_canonical_id` once, with the first `kickoff_utc` that any of its listings gives."""
    fixtures = matches.groupBy(F.col("canonical_id").alias("match_canonical_id"))
    return fixtures.agg(F.min("kickoff_utc").alias("kickoff_utc"))


def _fixtures(matches: DataFrame, mappings: DataFrame) -> DataFrame:
    """Prepare stored matches as `nearest_within` targets. Generated ids break ties by label, not by hash."""
    is_generated = is_generated_id("canonical_id", "match", *SOURCE_KEY)
    label = (
        F.when(is_generated, generated_id_label(*SOURCE_KEY))
        .otherwise(F.col("canonical_id"))
        .alias("label")
    )
    return with_team_ids(matches.where("canonical_id is not null"), mappings).select(
        *TEAM_PAIR,
        F.col("kickoff_utc").alias("at"),
        F.struct(label, "canonical_id").alias("target"),
    )


def _join_nearest_fixture(
    events_with_teams: DataFrame,
    matches: DataFrame | Store,
    mappings: DataFrame,
    max_hours: int,
) -> DataFrame:
    """Join each event to its team pair's nearest fixture, reading only the weeks around the events' time range."""
    events, epoch_range = materialize_with_metrics(
        events_with_teams,
        first="zeroifnull(unix_seconds(min(starts_at)))",
        last="zeroifnull(unix_seconds(max(starts_at)))",
    )
    margin_seconds = (max_hours + 1) * SECONDS_PER_HOUR
    bounds = [
        F.timestamp_seconds(F.lit(seconds))
        for seconds in (
            epoch_range["first"] - margin_seconds,
            epoch_range["last"] + margin_seconds,
        )
    ]
    stored_matches = (
        matches.read("matches", between=bounds)
        if isinstance(matches, Store)
        else matches
    )
    matches_in_range = stored_matches.where(F.col("kickoff_utc").between(*bounds))
    event_times = events.withColumnRenamed("starts_at", "at")
    nearest = nearest_within(
        event_times, _fixtures(matches_in_range, mappings), TEAM_PAIR, max_hours
    )
    links = nearest.selectExpr(
        *TEAM_PAIR,
        "at starts_at",
        "target.canonical_id match_canonical_id",
        "hours_apart",
    )
    return lookup(events, links, [*TEAM_PAIR, "starts_at"])


def link_events(
    events: DataFrame,
    team_ids: DataFrame,
    matches: DataFrame | Store,
    mappings: DataFrame,
    max_hours: int,
) -> DataFrame:
    """Add each event's canonical teams, and the `match_canonical_id` and `hours_apart` of its fixture.

    `team_ids` translates the events' teams, and `mappings` those of the stored `matches`. A fixture needs the
    same home and away team, in that order, and a kickoff within `max_hours` full-hour marks. The nearest wins,
    and then the smallest id.
    """
    events_with_teams = with_canonical_ids(
        events, team_ids, home_team_id="home_id", away_team_id="away_id"
    )
    return _join_nearest_fixture(events_with_teams, matches, mappings, max_hours)


def classify_link_outcomes(
    events: DataFrame, matches: DataFrame, mappings: DataFrame, max_hours: int
) -> DataFrame:
    """Link events using only existing mappings, and record success or the failure reason in `outcome`."""
    return link_events(
        events, filter_mappings(mappings, "team"), matches, mappings, max_hours
    ).selectExpr(
        "*",
        """case
            when home_team_id is null or away_team_id is null then 'unmapped_team'
            when match_canonical_id is null then 'no_fixture'
            else 'linked' end as outcome""",
    )


def explain_failed_links(
    outcomes: DataFrame, matches: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the likely `cause` and the most probable match for each event with no fixture.

    The probable match is the nearest one between the same teams within 14 days. The cause is `kickoff_moved` if
    home and away agree, `sides_swapped` if they are reversed, and `fixture_missing` if there is no such match.
    """
    failed = outcomes.where("outcome = 'no_fixture'").drop(
        "outcome", "match_canonical_id", "hours_apart"
    )
    event_columns = [name for name in failed.columns if name not in TEAM_PAIR]
    candidate_causes = failed.selectExpr(
        *event_columns,
        """stack(2,
            'kickoff_moved', home_team_id, away_team_id,
            'sides_swapped', away_team_id, home_team_id
        ) as (cause, home_team_id, away_team_id)""",
    )
    return (
        _join_nearest_fixture(candidate_causes, matches, mappings, SEARCH_HOURS)
        .groupBy(*event_columns)
        .agg(
            F.expr(
                "min((hours_apart, cause, match_canonical_id)) filter (where hours_apart is not null) as best"
            )
        )
        .selectExpr(
            *event_columns,
            "coalesce(best.cause, 'fixture_missing') cause",
            "best.match_canonical_id",
            "best.hours_apart",
        )
    )


@dataclass(frozen=True)
class EventAssignment:
    """Events with the `match_canonical_id` their facts go under, and the mappings that this needs."""

    placed: DataFrame
    new_mappings: Insert


def assign_event_match_ids(
    events: DataFrame,
    team_ids: DataFrame,
    store: Store,
    mappings: DataFrame,
    max_hours: int,
    run_at: datetime,
) -> EventAssignment:
    """Assign a match id to each event whose teams are both mapped.

    Uses the linked fixture's id, falling back to the event's existing mapping and then to a generated placeholder,
    so that facts which arrive before their fixture are retained and can be reassigned to it later.
    """
    linked = link_events(events, team_ids, store, mappings, max_hours)
    resolved = materialize(resolve_match_ids(linked.dropna(subset=TEAM_PAIR), mappings))
    assigned = resolved.withColumn(
        "match_canonical_id", F.coalesce("match_canonical_id", "canonical_id")
    )
    return EventAssignment(
        assigned,
        build_match_mapping_insert(
            resolved.where("match_canonical_id is null"), run_at
        ),
    )


def find_superseded_placeholders(
    linked_events: DataFrame, matches: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Each stand-in (`shadow_id`) whose event now links to a real fixture (`match_canonical_id`)."""
    match_mappings = filter_mappings(mappings, "match").toDF(*SOURCE_KEY, "shadow_id")
    return (
        linked_events.where("match_canonical_id is not null")
        .join(match_mappings, list(SOURCE_KEY))
        .groupBy("shadow_id")
        .agg(F.min("match_canonical_id").alias("match_canonical_id"))
        .join(matches.selectExpr("canonical_id as shadow_id"), "shadow_id", "left_anti")
    )
