"""Join fact tables from multiple sources on the canonical match id.

Each fact table is reduced to one row per match before the join, so it cannot drop or duplicate matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.analytics.prices import (
    summarize_closing_prices,
    compute_consensus,
    filter_plausible_prices,
)
from matchweave.analytics.results import IS_PLAYED
from matchweave.identity.fixtures import TEAM_PAIR, deduplicate_fixtures
from matchweave.identity.mappings import with_team_ids
from matchweave.operators.lookup import lookup
from matchweave.operators.picking import earliest_per_key, latest_per_key
from matchweave.store import Replace, Store, Table
from matchweave.store.catalog import PLAUSIBLE_RATING, PLAUSIBLE_XG, SOURCE_KEY
from matchweave.workspace import materialize

_MATCH_ID = "match_canonical_id"

MATCH_FEATURES = Table(
    "match_features",
    """match_canonical_id string not null, kickoff_utc timestamp, home_team_id string, away_team_id string,
    home_score int, away_score int, p_home double, p_draw double, p_away double, home_xg double, away_xg double,
    temp_c double, condition string, mean_rating double""",
    (_MATCH_ID,),
)
MATCH_OVERVIEW = Table(
    "match_overview",
    """source string not null, source_id string not null, match_canonical_id string, kickoff_utc timestamp,
    status string, home_score int, away_score int, closing_prices bigint, p_home double, p_draw double, p_away double,
    home_xg double, away_xg double, temp_c double, condition string""",
    SOURCE_KEY,
)


def _deduplicate_by_source(
    df: DataFrame, keys: list[str], *value_columns: str
) -> DataFrame:
    return earliest_per_key(
        df.select(*keys, "source", *value_columns), keys, ["source"]
    ).drop("source")


def _get_latest_xg(linked_results: DataFrame) -> DataFrame:
    linked = linked_results.select(
        _MATCH_ID, *TEAM_PAIR, "home_xg", "away_xg", "page_id", "pos"
    ).dropna(subset=_MATCH_ID)
    return latest_per_key(linked, [_MATCH_ID], ["page_id", "pos"])


def build_match_features(
    matches: DataFrame,
    mappings: DataFrame,
    prices: DataFrame,
    linked_results: DataFrame,
    weather: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Build a wide feature table with one row per match. Missing features are null."""
    fact_tables = [
        compute_consensus(prices, matches),
        _get_latest_xg(linked_results).drop(*TEAM_PAIR),
        _deduplicate_by_source(weather, [_MATCH_ID], "temp_c", "condition"),
        ratings.groupBy(_MATCH_ID).agg(F.avg("rating").alias("mean_rating")),
    ]
    features = with_team_ids(deduplicate_fixtures(matches), mappings).withColumnRenamed(
        "canonical_id", _MATCH_ID
    )
    for fact_table in fact_tables:
        features = features.join(fact_table, _MATCH_ID, "left")
    return features.select(MATCH_FEATURES.schema.names)


def write_overview(store: Store) -> DataFrame:
    """Enrich each stored match record with closing prices, expected goals and weather, and write the overview table.

    Reads only from the store and leaves the input tables unchanged. Facts for placeholder matches produce no rows.
    """
    matches = store.read("matches")
    overview = with_team_ids(matches, store.read("id_mappings")).withColumnRenamed(
        "canonical_id", _MATCH_ID
    )
    overview = lookup(
        overview,
        summarize_closing_prices(store.read("odds_snapshots"), matches),
        [_MATCH_ID, "kickoff_utc"],
    )
    overview = lookup(
        overview,
        _deduplicate_by_source(
            store.read("weather_records"), [_MATCH_ID], "temp_c", "condition"
        ),
        [_MATCH_ID],
    )
    expected_goals = _deduplicate_by_source(
        store.read("xg_records"), [_MATCH_ID, "team_canonical_id"], "xg"
    )
    for team_column, xg_column in zip(TEAM_PAIR, ("home_xg", "away_xg")):
        overview = lookup(
            overview,
            expected_goals.toDF(_MATCH_ID, team_column, xg_column),
            [_MATCH_ID, team_column],
        )
    store.declare(MATCH_OVERVIEW)
    store.commit(
        Replace(
            MATCH_OVERVIEW.name,
            overview.fillna(0, "closing_prices").select(MATCH_OVERVIEW.schema.names),
        )
    )
    return store.read(MATCH_OVERVIEW.name)


def compute_coverage(
    matches: DataFrame, prices: DataFrame, linked_results: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count the finished matches that have odds, expected goals and weather, per source, competition and season."""
    fact_tables = {
        "odds": filter_plausible_prices(prices),
        "xg": linked_results.dropna(subset=["home_xg", "away_xg"]),
        "weather": weather,
    }
    finished = matches.where("status = 'finished'").withColumnRenamed(
        "canonical_id", _MATCH_ID
    )
    for name, df in fact_tables.items():
        finished = finished.join(
            df.select(_MATCH_ID).distinct().withColumn(name, F.lit(True)),
            _MATCH_ID,
            "left",
        )
    return finished.groupBy("source", "competition", "season").agg(
        F.expr("count(*) as finished"),
        *(F.expr(f"count({name}) as with_{name}") for name in fact_tables),
        F.expr(f"count_if({' and '.join(fact_tables)}) as with_all"),
    )


def compare_goals_to_xg(matches: DataFrame, linked_results: DataFrame) -> DataFrame:
    """Sum actual and expected goals per canonical team and season, over matches that have both."""
    has_plausible_xg = F.col("home_xg").between(*PLAUSIBLE_XG) & F.col(
        "away_xg"
    ).between(*PLAUSIBLE_XG)
    played = deduplicate_fixtures(matches.where(IS_PLAYED)).withColumnRenamed(
        "canonical_id", _MATCH_ID
    )
    # Results only link to matches with the same canonical teams, so a result's team ids also apply to its match.
    return (
        played.join(_get_latest_xg(linked_results.where(has_plausible_xg)), _MATCH_ID)
        .selectExpr(
            "season",
            """stack(2,
                home_team_id, home_score, away_score, home_xg, away_xg,
                away_team_id, away_score, home_score, away_xg, home_xg
            ) as (team_canonical_id, goals_for, goals_against, xg_for, xg_against)""",
        )
        .groupBy("team_canonical_id", "season")
        .agg(
            F.count("*").alias("games"),
            *(
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", "xg_for", "xg_against")
            ),
        )
    )


def compute_season_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Average the plausible ratings per source, player and season, weighted by minutes played."""
    valid_ratings = materialize(
        ratings.where(F.col("rating").between(*PLAUSIBLE_RATING)).where(
            "minutes_played > 0"
        )
    )
    return (
        lookup(
            valid_ratings,
            deduplicate_fixtures(matches).selectExpr(
                f"canonical_id as {_MATCH_ID}", "season"
            ),
            [_MATCH_ID],
            "inner",
        )
        .groupBy("source", "player_canonical_id", "season")
        .agg(
            F.expr("count(*) as appearances"),
            F.expr("sum(minutes_played) as minutes"),
            F.expr(
                "sum(rating * minutes_played) / sum(minutes_played) as weighted_rating"
            ),
            F.expr("max(rating) as best_rating"),
        )
    )
