"""Explicit schemas for the input tables. Schemas are never inferred, so schema drift in a feed fails loudly.

The first column of every raw table is an id assigned in load order. Rows with the same id are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "match_pages": "page_id bigint, source string, fetched_at timestamp, competition_code string, body string",
    "odds_polls": """
        poll_id bigint, source string, fetched_at timestamp, sport_key string, event_id string,
        commence_time string, home_team string, away_team string,
        bookmakers array<struct<key: string, last_update: string,
            markets: array<struct<key: string,
                outcomes: array<struct<name: string, price: double, point: double>>>>>>""",
    "xg_pages": """
        page_id bigint, source string, fetched_at timestamp, league string, season string, status_code int,
        url string, html string""",
    "weather_payloads": """
        payload_id bigint, source string, fetched_at timestamp, match_canonical_id string, lat double,
        lon double, kickoff_utc timestamp,
        hourly struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>,
            wind_speed_10m: array<double>, relative_humidity_2m: array<double>, weather_code: array<int>,
            weathercode: array<int>>""",
    "team_records": """
        record_id bigint, source string, ingested_at timestamp, source_id string, name string,
        short_name string, country string, league string, founded_year int, venue_name string,
        venue_lat double, venue_lon double""",
    "player_records": """
        record_id bigint, source string, ingested_at timestamp, source_id string, name string,
        team_source_id string, position string, nationality string, date_of_birth date, height_cm double,
        preferred_foot string,
        valuations array<struct<valuation_date: date, market_value: double, currency: string,
            team_source_id: string>>,
        ratings array<struct<match_source_id: string, rating: double, minutes_played: int>>,
        injuries array<struct<reported_at: timestamp, status: string, description: string, start_date: date,
            expected_return: date, team_source_id: string>>""",
    "odds_log": """
        row_id bigint, source string, received_at timestamp, match_canonical_id string, bookmaker string,
        market string, selection string, line double, price_decimal double, captured_at timestamp,
        is_opening boolean, is_closing boolean""",
    "curator_actions": """
        action_id bigint, acted_at timestamp, action string, review_id string, create_new boolean,
        entity_type string, source string, source_id string, canonical_id string""",
}


def raw_id(feed: str) -> str:
    """Return the name of a raw table's id column."""
    return RAW_SCHEMAS[feed].split()[0]


def read_raw(
    spark: SparkSession, feed: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a raw table from any file format Spark supports, such as `json` for JSON Lines."""
    return (
        spark.read.schema(RAW_SCHEMAS[feed])
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )
