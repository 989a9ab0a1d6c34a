"""Tie-breaking and boundary tests for the analysis jobs, with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from matchweave.plans import feeds, identities, loads, prices, reports
from tests.awkward_tables import write_tables
from tests.rows import (
    KICKOFF,
    RUN_AT,
    listed,
    make_mapping,
    make_match,
    page,
    make_poll,
    make_price,
)
from tests.support import collect_tuples, utc

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SQUAD_IDS = [
    *(
        make_mapping("team", source, team, f"team_{team}")
        for source in ("feed", "a", "b")
        for team in "12"
    ),
    *(
        make_mapping("player", source, str(player_id), f"player_{player_id}")
        for source in "ab"
        for player_id in range(9)
    ),
]
ONE_MATCH = {"id_mappings": SQUAD_IDS, "stored_matches": [make_match()]}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def make_scored_match(match_id, home, away, home_score, away_score, **overrides):
    team_ids = {"home_team_source_id": home, "away_team_source_id": away}
    return make_match(
        match_id, **team_ids, home_score=home_score, away_score=away_score, **overrides
    )


def make_player_records(column, *record_specs):
    """Build one player record per (source, player, *entries) tuple, storing the entries in `column`."""
    return [
        {
            "record_id": record_id,
            "source": source,
            "source_id": str(player),
            "ingested_at": RUN_AT,
            column: entries,
        }
        for record_id, (source, player, *entries) in enumerate(record_specs)
    ]


def test_team_form_uses_latest_five_results_strictly_before_kickoff(run):
    matches = [
        make_scored_match(1, "t", "x", 9, 0, kickoff_utc=KICKOFF - 5 * DAY),
        make_scored_match(2, "x", "t", 2, 1, kickoff_utc=KICKOFF - 5 * DAY),
        *(
            make_scored_match(
                2 + days_before, "t", "y", 1, 1, kickoff_utc=KICKOFF - days_before * DAY
            )
            for days_before in (1, 2, 3)
        ),
        make_scored_match(6, "t", "y", 20, 0, kickoff_utc=KICKOFF - SECOND),
        make_scored_match(7, "t", "y", 21, 0, kickoff_utc=KICKOFF - SECOND),
        make_scored_match(8, "t", "z", 5, 0),
        make_scored_match(9, "t", "z", None, None, status="scheduled"),
    ]
    form_df = run(reports.team_form, stored_matches=matches).where(
        "match_canonical_id = 'match_9'"
    )
    assert collect_tuples(form_df) == [
        ("match_9", "away", 0, 0, 0, 0),
        ("match_9", "home", 5, 6, 24, 5),
    ]


def test_standings_break_ties_by_goal_difference_then_goals_and_allow_shared_ranks(run):
    results = [
        ("a", "w", 2, 0),
        ("b", "x", 3, 2),
        ("c", "y", 1, 0),
        ("d", "z", 1, 0),
        ("w", "a", -1, 0),
    ]
    standings_df = run(
        reports.league_standings,
        stored_matches=[
            make_scored_match(n, *result) for n, result in enumerate(results)
        ],
    )
    assert dict(collect_tuples(standings_df, "team_source_id", "place")) == dict(
        a=1, b=2, c=3, d=3, x=5, y=6, z=6, w=8
    )
    assert collect_tuples(standings_df.where("team_source_id = 'a'"))[0][4:] == (
        1,
        1,
        0,
        0,
        2,
        0,
        3,
        1,
    )


def test_lead_time_buckets_start_at_exactly_1_and_24_hours(run):
    quotes = [
        (24 * HOUR, 4.0),
        (24 * HOUR - SECOND, 1.5),
        (HOUR, 9.0),
        (HOUR, 3.0),
        (HOUR - SECOND, 2.0),
    ]
    quotes += [(0 * HOUR, 2.0), (-SECOND, 7.0), (2 * HOUR, 1000.5)]
    odds_log = [
        make_price(row_id=n, captured_at=KICKOFF - lead_time, price_decimal=odds)
        for n, (lead_time, odds) in enumerate(quotes)
    ]
    assert collect_tuples(
        run(prices.closing_line_value, odds_log=odds_log, stored_matches=[make_match()])
    ) == [
        ("alpha", "1x2", "1h_to_24h", 2, 1, 1.125),
        ("alpha", "1x2", "from_24h", 1, 1, 2.0),
        ("alpha", "1x2", "under_1h", 1, 0, 1.0),
    ]


def test_odds_before_kickoff_excludes_prices_received_after_cutoff(run):
    day_before = {"captured_at": KICKOFF - DAY, "received_at": KICKOFF - DAY}
    odds_log = [
        make_price(row_id=1, bookmaker="beta", price_decimal=9.0, **day_before),
        make_price(row_id=2, bookmaker="beta", **day_before),
        make_price(row_id=3, bookmaker="Zeta", **day_before),
        make_price(
            row_id=4,
            price_decimal=3.0,
            captured_at=KICKOFF - DAY,
            received_at=KICKOFF - 6 * HOUR + SECOND,
        ),
    ]
    assert collect_tuples(
        run(
            prices.odds_before_kickoff, odds_log=odds_log, stored_matches=[make_match()]
        )
    ) == [
        ("match_1", 1, "home", 3, 3.0, "alpha"),
        ("match_1", 24, "home", 2, 2.0, "Zeta"),
        ("match_1", 6, "home", 2, 2.0, "Zeta"),
    ]


def test_squad_value_uses_valuations_as_of_day_before_match(run):
    def make_valuation(days_before, value, team, currency=None):
        return (KICKOFF.date() - days_before * DAY, value, currency, team)

    records = make_player_records(
        "valuations",
        ("a", 1, make_valuation(1, 10.0, "1"), make_valuation(0, 99.0, "1")),
        ("a", 2, make_valuation(9, 20.0, "1"), make_valuation(1, 0.0, "2")),
        ("a", 3, make_valuation(9, 40.0, "1"), make_valuation(1, 40.0, None)),
        ("a", 4, make_valuation(1, 5.0, "2", "GBP")),
        ("b", 4, make_valuation(1, 80.0, "1")),
    )
    squad_values_df = run(
        reports.squad_value_at_kickoff, player_records=records, **ONE_MATCH
    )
    assert collect_tuples(squad_values_df) == [
        ("match_1", "away", "GBP", 1, 5.0),
        ("match_1", "home", "EUR", 2, 30.0),
    ]


def test_absence_requires_report_before_kickoff_and_return_after_match_day(run):
    def make_injury_report(lead_time, status, expected_return=None, team="1"):
        return (KICKOFF - lead_time, status, None, None, expected_return, team)

    records = make_player_records(
        "injuries",
        (
            "a",
            1,
            make_injury_report(SECOND, "injured", date(2026, 3, 2)),
            make_injury_report(0 * SECOND, "returned"),
        ),
        ("a", 2, make_injury_report(DAY, "injured", date(2026, 3, 1))),
        (
            "a",
            3,
            make_injury_report(DAY, "injured"),
            make_injury_report(HOUR, "returned"),
        ),
        ("a", 4, make_injury_report(DAY, "suspended", team="2")),
        ("b", 4, make_injury_report(DAY, "returned", team="2")),
    )
    absences_df = run(reports.absences_at_kickoff, player_records=records, **ONE_MATCH)
    assert collect_tuples(absences_df) == [
        ("match_1", "away", "player_4", "suspended", KICKOFF - DAY),
        ("match_1", "home", "player_1", "injured", KICKOFF - SECOND),
    ]


def test_fixture_deduplication_groups_listings_transitively_by_whole_hour_gaps(run):
    matches = [
        make_match(1, kickoff_utc=utc("2026-03-01 02:01")),
        make_match(2, kickoff_utc=utc("2026-03-01 14:59"), source="a", home_score=2),
        make_match(3, kickoff_utc=utc("2026-03-02 02:59"), status="live"),
        make_match(4, kickoff_utc=utc("2026-03-02 15:00")),
        make_scored_match(5, "2", "1", 1, 0),
    ]
    assert collect_tuples(
        run(identities.dedupe_fixtures, stored_matches=matches, id_mappings=SQUAD_IDS)
    ) == [
        *((f"match_{match_id}", "match_1", 3, 2, True) for match_id in (1, 2, 3)),
        *(
            (f"match_{match_id}", f"match_{match_id}", 1, 1, False)
            for match_id in (4, 5)
        ),
    ]


def test_change_history_orders_late_arriving_pages_chronologically(run):
    pages = [
        page(1, "2026-03-01", listed(1, "TIMED"), listed(1, "SCHEDULED")),
        page(2, "2026-03-03", listed(1, "TIMED"), listed(1, "FINISHED")),
        page(3, "2026-03-02", listed(1, "POSTPONED")),
    ]
    march_1, march_2, march_3 = (utc(f"2026-03-0{day}") for day in (1, 2, 3))
    history_df = run(feeds.match_change_history, match_pages=pages)
    assert collect_tuples(
        history_df, "version", "status", "valid_from", "valid_to", "sightings"
    ) == [
        (1, "scheduled", march_1, march_2, 2),
        (2, "postponed", march_2, march_3, 1),
        (3, "scheduled", march_3, march_3, 1),
        (4, "finished", march_3, None, 1),
    ]


def test_weather_uses_kickoff_hour_or_falls_back_to_first_nearest_hour(run):
    def make_payload(payload_id, match_id, minute, hours, **hourly_metrics):
        times = [hour and f"2026-03-01T{hour}:00" for hour in hours]
        hourly = {"time": times, "temperature_2m": [0.0, 1.0, 2.0], **hourly_metrics}
        request = {
            "match_canonical_id": match_id,
            "kickoff_utc": KICKOFF.replace(minute=minute),
        }
        return {"payload_id": payload_id, "source": "sky", **request, "hourly": hourly}

    payloads = [
        make_payload(
            1, "own hour", 59, [16, 15, 15], weather_code=[0, None], weathercode=[0, 81]
        ),
        make_payload(2, "own hour", 59, [None]),
        make_payload(
            3,
            "tie",
            0,
            [None, 16, 14],
            precipitation=[9.0],
            weather_code=[0, 7],
            weathercode=[0, 0],
        ),
    ]
    weather_df = run(loads.ingest_weather, weather_payloads=payloads)
    assert collect_tuples(
        weather_df, "match_canonical_id", "temp_c", "precipitation_mm", "condition"
    ) == [
        ("own hour", 1.0, None, "rain showers"),
        ("tie", 1.0, None, "code_7"),
    ]


def test_flatten_odds_polls_maps_selections_and_infers_closing_within_one_hour(run):
    markets = [
        (
            None,
            [("Zobrak", 1.01, None), ("Plovny", 1.009, None), ("plovny", 3.0, None)],
        ),
        ("corners", [("Over", 2.0, 9.5)]),
        ("spreads", [(None, 2.0, -1.5)]),
        ("totals", [(" Over", 2.0, 2.5)]),
    ]
    polls = [
        make_poll(
            1,
            fetched_at=KICKOFF + HOUR,
            bookmakers=[{"key": None, "last_update": "", "markets": []}],
        )
    ] * 2
    polls[0]["bookmakers"][0]["markets"] = [
        {
            "key": key,
            "outcomes": [
                dict(zip(("name", "price", "point"), outcome)) for outcome in outcomes
            ],
        }
        for key, outcomes in markets
    ]
    flattened_df = run(
        feeds.flatten_odds_polls,
        odds_polls=[*polls, make_poll(2, fetched_at=KICKOFF - HOUR - SECOND)],
    )
    assert collect_tuples(flattened_df.drop("book_pos", "source", "event_id")) == [
        (1, 0, 0, "unknown", "1x2", "home", None, 1.01, KICKOFF + HOUR, True),
        (1, 0, 2, "unknown", "1x2", "draw", None, 3.0, KICKOFF + HOUR, True),
        (1, 2, 0, "unknown", "asian_handicap", "away", -1.5, 2.0, KICKOFF + HOUR, True),
        (1, 3, 0, "unknown", "over_under", " over", 2.5, 2.0, KICKOFF + HOUR, True),
        (2, 0, 0, "alpha", "1x2", "home", None, 2.0, KICKOFF - 3 * HOUR, False),
    ]
