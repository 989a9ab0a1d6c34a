"""Table definitions for the football store."""

from __future__ import annotations

from dataclasses import replace

from matchweave.store.tables import Table, build_allowed_values_rule

# Allowed values for enumerated columns.
MATCH_STATUSES = ("scheduled", "live", "finished", "postponed", "cancelled")
MARKETS = (
    "1x2",
    "over_under",
    "btts",
    "asian_handicap",
    "double_chance",
    "correct_score",
)
INJURY_STATUSES = ("injured", "suspended", "doubtful", "returned")
ENTITY_TYPES = ("team", "player", "match")
REVIEW_STATUSES = ("pending", "approved", "rejected")

# Inclusive bounds for plausible values. Only prices below the minimum are rejected; other outliers are stored,
# reported by the quality checks and excluded from analyses.
PLAUSIBLE_PRICE = (1.01, 1000)
PLAUSIBLE_GOALS = (0, 20)
PLAUSIBLE_XG = (0, 15)
PLAUSIBLE_TEMPERATURE = (-50, 60)
PLAUSIBLE_RATING = (0, 10)

PRICE_RULES = {
    "missing_price": "price_decimal is null",
    "low_price": f"price_decimal < {PLAUSIBLE_PRICE[0]}",
}
ODDS_RULES = {"bad_market": build_allowed_values_rule("market", MARKETS), **PRICE_RULES}

SOURCE_KEY = ("source", "source_id")
MAPPING_KEY = ("entity_type", *SOURCE_KEY)

_NOW = "current_timestamp()"
_INGESTED_AT_OPTIONS = {"defaults": {"ingested_at": _NOW}, "dated_by": "ingested_at"}
_ENTITY_RULES = {
    "bad_entity_type": build_allowed_values_rule("entity_type", ENTITY_TYPES)
}

TEAMS = Table(
    "teams",
    """canonical_id string, source string not null, source_id string not null, name string not null,
    short_name string, country string, league string, founded_year int, venue_name string, venue_lat double,
    venue_lon double, ingested_at timestamp""",
    SOURCE_KEY,
    **_INGESTED_AT_OPTIONS,
)
PLAYERS = Table(
    "players",
    """canonical_id string, source string not null, source_id string not null, name string not null,
    team_source_id string, team_canonical_id string, position string, nationality string, date_of_birth date,
    height_cm double, preferred_foot string, ingested_at timestamp""",
    SOURCE_KEY,
    **_INGESTED_AT_OPTIONS,
)
MATCHES = Table(
    "matches",
    """canonical_id string, source string not null, source_id string not null, competition string not null,
    season string not null, kickoff_utc timestamp not null, status string not null,
    home_team_source_id string not null, away_team_source_id string not null, home_score int, away_score int,
    venue_name string, referee string, matchday int, ingested_at timestamp""",
    SOURCE_KEY,
    rules={
        "bad_status": build_allowed_values_rule("status", MATCH_STATUSES),
        "bad_season": "not contains(season, '/')",
    },
    defaults={"ingested_at": _NOW},
    dated_by="kickoff_utc",
    period="week",
)
# The xG and weather loads partition their rows by match month instead of by ingested_at.
XG_RECORDS = Table(
    "xg_records",
    """source string not null, match_canonical_id string not null, team_canonical_id string not null, xg double,
    npxg double, xga double, shots int, shots_on_target int, possession_pct double, ingested_at timestamp""",
    ("source", "match_canonical_id", "team_canonical_id"),
    **_INGESTED_AT_OPTIONS,
)
# row_id is the id of the raw row or poll that supplied the price.
ODDS_SNAPSHOTS = Table(
    "odds_snapshots",
    """source string not null, match_canonical_id string not null, bookmaker string not null,
    market string not null, selection string not null, captured_at timestamp not null, line double,
    price_decimal double not null, is_opening boolean, is_closing boolean, row_id bigint""",
    ("source", "match_canonical_id", "bookmaker", "market", "selection", "captured_at"),
    rules=ODDS_RULES,
    defaults={"is_opening": "false", "is_closing": "false"},
    dated_by="captured_at",
    period="week",
)
# Declare this variant in a store to keep every betting line of a snapshot; the default key keeps only the last.
ODDS_SNAPSHOTS_BY_LINE = replace(
    ODDS_SNAPSHOTS, keys=(*ODDS_SNAPSHOTS.keys[:-1], "line", "captured_at")
)
SQUAD_VALUATIONS = Table(
    "squad_valuations",
    """source string not null, player_canonical_id string not null, valuation_date date not null,
    team_canonical_id string, market_value double not null, currency string not null, ingested_at timestamp""",
    ("source", "player_canonical_id", "valuation_date"),
    defaults={"currency": "'EUR'", "ingested_at": _NOW},
    dated_by="valuation_date",
)
PLAYER_RATINGS = Table(
    "player_ratings",
    """source string not null, player_canonical_id string not null, match_canonical_id string not null,
    rating double not null, minutes_played int, ingested_at timestamp""",
    ("source", "player_canonical_id", "match_canonical_id"),
    **_INGESTED_AT_OPTIONS,
)
INJURY_REPORTS = Table(
    "injury_reports",
    """source string not null, player_canonical_id string not null, reported_at timestamp not null,
    team_canonical_id string, status string not null, description string, start_date date, expected_return date""",
    ("source", "player_canonical_id", "reported_at"),
    rules={"bad_status": build_allowed_values_rule("status", INJURY_STATUSES)},
    defaults={"reported_at": _NOW},
    dated_by="reported_at",
)
WEATHER_RECORDS = Table(
    "weather_records",
    """source string not null, match_canonical_id string not null, temp_c double, precipitation_mm double,
    wind_kph double, humidity_pct double, condition string, ingested_at timestamp""",
    ("source", "match_canonical_id"),
    **_INGESTED_AT_OPTIONS,
)
# confidence is the match score divided by 100; bonuses can raise it above 1.
ID_MAPPINGS = Table(
    "id_mappings",
    """entity_type string not null, source string not null, source_id string not null,
    canonical_id string not null, confidence double, mapped_at timestamp, commit_number bigint""",
    MAPPING_KEY,
    rules=_ENTITY_RULES,
    defaults={"confidence": "1", "mapped_at": _NOW},
    dated_by="mapped_at",
)
QUALITY_CHECK_RESULTS = Table(
    "quality_check_results",
    """table_name string not null, check_name string not null, passed boolean not null, rows_checked bigint,
    rows_failed bigint, measure double, details string, run_at timestamp not null""",
    defaults={"rows_failed": "0", "run_at": _NOW},
)
# minted_turn records the order in which the resolver created entities; it is null for entities created elsewhere.
CANONICAL_TEAMS = Table(
    "canonical_teams",
    """canonical_id string not null, display_name string not null, normalized_name string not null,
    country string, league string, created_at timestamp, minted_turn array<bigint>""",
    ("canonical_id",),
    defaults={"created_at": _NOW},
)
CANONICAL_PLAYERS = Table(
    "canonical_players",
    """canonical_id string not null, display_name string not null, normalized_name string not null,
    date_of_birth date, created_at timestamp, minted_turn array<bigint>""",
    ("canonical_id",),
    defaults={"created_at": _NOW},
)
MANUAL_OVERRIDES = Table(
    "manual_overrides",
    "entity_type string not null, source string not null, source_id string not null, canonical_id string not null",
    MAPPING_KEY,
)
# candidate_name is the incoming name; the other two candidate columns describe the proposed entity.
REVIEW_QUEUE = Table(
    "entity_review_queue",
    """review_id string not null, entity_type string not null, source string not null, source_id string not null,
    candidate_name string not null, candidate_canonical_id string not null, candidate_display_name string not null,
    match_score double not null, status string not null, created_at timestamp""",
    ("review_id",),
    rules={
        **_ENTITY_RULES,
        "bad_status": build_allowed_values_rule("status", REVIEW_STATUSES),
    },
    defaults={"status": "'pending'", "created_at": _NOW},
    dated_by="created_at",
)

CANONICAL_TABLES = {"team": CANONICAL_TEAMS, "player": CANONICAL_PLAYERS}

CORE_TABLES = (
    TEAMS,
    PLAYERS,
    MATCHES,
    XG_RECORDS,
    ODDS_SNAPSHOTS,
    SQUAD_VALUATIONS,
    PLAYER_RATINGS,
    INJURY_REPORTS,
    WEATHER_RECORDS,
    ID_MAPPINGS,
    QUALITY_CHECK_RESULTS,
    CANONICAL_TEAMS,
    CANONICAL_PLAYERS,
    MANUAL_OVERRIDES,
    REVIEW_QUEUE,
)

# raw_id identifies a row in the raw table `feed`, and path a nested element within it, such as `ratings.2`.
# An empty path refers to the whole row.
QUARANTINE = Table(
    "quarantine",
    """feed string not null, path string not null, raw_id bigint not null, source string, reason string not null,
    quarantined_at timestamp""",
    ("feed", "path", "raw_id"),
)
INGEST_RUNS = Table(
    "ingest_runs",
    """source string not null, target string not null, load_id string, records_fetched bigint,
    records_stored bigint, errors array<string>, run_at timestamp not null""",
)
# Tracks the raw rows processed by each load.
LOADED_ROWS = Table(
    "loaded_rows",
    "source string not null, load_id string, raw_id bigint, commit_number bigint",
)

METADATA_TABLES = (QUARANTINE, INGEST_RUNS, LOADED_ROWS)
