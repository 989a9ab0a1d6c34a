"""Reporting jobs for results, squads and match-level facts.

Standings, form, ratings and squad reports read the store at `store_path`, or the inputs if no path is given.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchweave.analytics import combined, elo, results, squads
from matchweave.plans.identities import get_linked_xg
from matchweave.plans.inputs import FIXTURE_STATE, Inputs
from matchweave.sources import players
from matchweave.sources.weather import match_weather
from matchweave.store import Replace

HEAD_TO_HEAD = f"""
    with meetings as (
        select
            least(home.canonical_id, away.canonical_id) as team_a,
            greatest(home.canonical_id, away.canonical_id) as team_b,
            if(home.canonical_id < away.canonical_id, home_score, away_score) as a_score,
            if(home.canonical_id < away.canonical_id, away_score, home_score) as b_score
        from matches
        join id_mappings home
            on home.entity_type = 'team' and home.source = :source and home.source_id = home_team_source_id
        join id_mappings away
            on away.entity_type = 'team' and away.source = :source and away.source_id = away_team_source_id
        where matches.source = :source and kickoff_utc >= :since and kickoff_utc < :before
            and {results.IS_PLAYED} and home.canonical_id != away.canonical_id
    )
    select
        team_a,
        team_b,
        count(*) as meetings,
        count_if(a_score > b_score) as a_wins,
        count_if(a_score = b_score) as draws,
        count_if(a_score < b_score) as b_wins,
        sum(a_score) as a_goals,
        sum(b_score) as b_goals
    from meetings
    group by team_a, team_b
    having count(*) >= :min_meetings"""


def sql_head_to_head(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    source: str = "match_api",
    since: datetime = datetime(2024, 9, 1, tzinfo=timezone.utc),
    before: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
    min_meetings: int = 2,
) -> DataFrame:
    """Query the store for head-to-head records of canonical teams using parameterized SQL."""
    parameters = {
        "source": source,
        "since": since,
        "before": before,
        "min_meetings": min_meetings,
    }
    return (
        Inputs(spark, data_dir)
        .store(store_path, FIXTURE_STATE)
        .sql(HEAD_TO_HEAD, parameters)
    )


def league_standings(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute standings per competition and season from stored results."""
    return results.compute_standings(
        *Inputs(spark, data_dir).analysed(store_path, "matches")
    )


def team_form(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute both teams' form for each fixture from their last five results before kickoff."""
    return results.compute_recent_form(
        *Inputs(spark, data_dir).analysed(store_path, "matches")
    )


def elo_ratings(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute team Elo ratings match by match."""
    return elo.compute_elo_ratings(
        *Inputs(spark, data_dir).analysed(store_path, "matches")
    )


def team_xg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's goals with its expected goals, for and against, per season."""
    inputs = Inputs(spark, data_dir)
    return combined.compare_goals_to_xg(
        inputs.read("stored_matches"), get_linked_xg(inputs)
    )


def match_features(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write one wide row per match with its odds, expected goals, weather and ratings."""
    inputs = Inputs(spark, data_dir)
    features = combined.build_match_features(
        *map(inputs.read, ("stored_matches", "id_mappings", "odds_log")),
        get_linked_xg(inputs),
        match_weather(inputs.read_spread("weather_payloads")),
        players.RATINGS.current(
            inputs.read("player_records"), inputs.read("id_mappings")
        ),
    )
    store = inputs.store(store_path)
    store.declare(combined.MATCH_FEATURES)
    store.commit(Replace(combined.MATCH_FEATURES.name, features))
    return store.read(combined.MATCH_FEATURES.name)


def fixture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report odds, expected goals and weather coverage of finished matches to expose gaps in linking."""
    inputs = Inputs(spark, data_dir)
    weather = match_weather(inputs.read_spread("weather_payloads"))
    return combined.compute_coverage(
        inputs.read("stored_matches"),
        inputs.read("odds_log"),
        get_linked_xg(inputs),
        weather,
    )


def squad_value_at_kickoff(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute each team's total pre-match squad value, grouped by currency."""
    return squads.compute_squad_values(
        *Inputs(spark, data_dir).analysed(
            store_path, *FIXTURE_STATE, "squad_valuations"
        )
    )


def absences_at_kickoff(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """List each team's players known to be injured, suspended or doubtful as of kickoff."""
    return squads.compute_absences(
        *Inputs(spark, data_dir).analysed(store_path, *FIXTURE_STATE, "injury_reports")
    )


def player_season_ratings(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute each player's season rating, weighted by minutes played."""
    return combined.compute_season_ratings(
        *Inputs(spark, data_dir).analysed(store_path, "matches", "player_ratings")
    )
