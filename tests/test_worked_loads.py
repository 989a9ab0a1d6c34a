"""Tie-breaking and boundary tests for linking, loads and downstream reports, with hand-calculated expected results."""

import json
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
    make_xg_page,
)
from tests.support import collect_tuples, utc

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MAPPINGS = [
    *(
        make_mapping("team", source, team, f"team_{team}")
        for source in ("feed", "site", "scout")
        for team in "12"
    ),
    make_mapping("team", "odds", "Zobrak", "team_1"),
    make_mapping("team", "odds", "Plovny", "team_2"),
    *(
        make_mapping("player", "scout", player, f"player_{player[0]}")
        for player in ("a", "a again", "b")
    ),
    make_mapping("match", "scout", "m", "match_1"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_tables(tmp_path, {"id_mappings": MAPPINGS, **tables})
    )


def make_xg_result(
    result_id,
    when="2026-03-01 15:00:00",
    xg=("1.5", "0.5"),
    home="1",
    away="2",
    **overrides,
):
    """Build an xG result in the format used by the scraped pages."""
    team_fields = {
        "h": {"id": home, "title": "Zobrak"},
        "a": {"id": away},
        "xG": dict(zip("ha", xg)),
    }
    return {
        "id": result_id,
        "isResult": True,
        "datetime": when,
        **team_fields,
        **overrides,
    }


def make_results_page(page_id, *results):
    escaped_json = json.dumps(results, ensure_ascii=False).replace('"', r"\x22")
    html = f"<p>var datesData = ('[]')<script>var datesData = JSON.parse('{escaped_json}')</script>"
    return {**make_xg_page(page_id), "html": html}


def make_player_record(record_id, player, **array_columns):
    return {
        "record_id": record_id,
        "source": "scout",
        "source_id": player,
        "ingested_at": RUN_AT,
        **array_columns,
    }


def make_market_prices(first_row_id, odds, **overrides):
    selections = enumerate(zip(("home", "draw", "away"), odds), first_row_id)
    return [
        make_price(row_id=n, selection=selection, price_decimal=price, **overrides)
        for n, (selection, price) in selections
    ]


def test_odds_event_links_to_nearest_fixture_within_12_whole_hours(run):
    start_times = {
        "early": "03-01T02:59Z",
        "edge": "03-01T03:00Z",
        "tie": "03-01T16:00Z",
        "late": "03-02T07:59+02:00",
    }
    polls = [
        make_poll(n, event_id=event_id, commence_time=f"2026-{start_time}")
        for n, (event_id, start_time) in enumerate(start_times.items())
    ]
    polls += [
        make_poll(10, event_id="swapped"),
        make_poll(11, event_id="swapped", home_team="Plovny", away_team="Zobrak"),
        make_poll(12, event_id="swapped", commence_time="TBD"),
        make_poll(13, event_id="misspelt", home_team="zobrak"),
    ]
    fixtures = [make_match(2), make_match(1, kickoff_utc=KICKOFF + 2 * HOUR)]
    assert [
        row[1:]
        for row in collect_tuples(
            run(identities.link_odds_events, odds_polls=polls, stored_matches=fixtures)
        )
    ] == [
        ("early", "no_fixture", None, None),
        ("edge", "linked", "match_2", 12),
        ("late", "linked", "match_1", 12),
        ("misspelt", "unmapped_team", None, None),
        ("swapped", "no_fixture", None, None),
        ("tie", "linked", "match_1", 1),
    ]


def test_xg_extraction_keeps_only_finished_parseable_results_and_preserves_positions(
    run,
):
    invalid_results = (
        make_xg_result("a", isResult=False),
        make_xg_result("b", when="2026-02-30 15:00:00"),
        make_xg_result("c", xg=("n/a", "1")),
    )
    results_page = make_results_page(
        1,
        *invalid_results,
        make_xg_result("d", xg=(17.5, None), h={"id": 7, "title": "Łódź"}),
    )
    assert collect_tuples(
        run(
            feeds.extract_xg_results,
            xg_pages=[results_page, results_page, {**make_xg_page(2), "html": None}],
        )
    ) == [(1, 3, "site", "d", KICKOFF, "7", "Łódź", "2", "", 17.5, None)]


def test_xg_result_links_within_36_whole_hours_using_latest_page(run):
    first_page = make_results_page(
        1,
        make_xg_result("revised", "2026-01-01 15:00:00"),
        make_xg_result("far", "2026-03-03 04:00:00"),
    )
    latest_page = make_results_page(
        2,
        make_xg_result("stranger", away="9"),
        make_xg_result("revised", "2026-03-03 03:59:59", ("2.5", "0.25")),
    )
    assert collect_tuples(
        run(
            identities.link_xg_results,
            xg_pages=[first_page, latest_page],
            stored_matches=[make_match()],
        ).drop("source")
    ) == [
        ("far", 1, 1, "no_fixture", None, None, 1.5, 0.5),
        ("revised", 2, 1, "linked", "match_1", 36, 2.5, 0.25),
        ("stranger", 2, 0, "unmapped_team", None, None, 1.5, 0.5),
    ]


def test_xg_balance_counts_each_played_match_once_using_latest_valid_result(run):
    results = (
        make_xg_result("a"),
        make_xg_result("b", xg=("15", "0")),
        make_xg_result("c", xg=("15.5", "1")),
        make_xg_result("d", "2026-03-08 15:00"),
    )
    fixtures = [
        make_match(1, home_score=3, away_score=1),
        make_match(2, kickoff_utc=KICKOFF + 7 * DAY, home_score=21),
    ]
    assert collect_tuples(
        run(
            reports.team_xg_balance,
            xg_pages=[make_results_page(1, *results)],
            stored_matches=fixtures,
        )
    ) == [
        ("team_1", "2025/2026", 1, 3, 1, 15.0, 0.0),
        ("team_2", "2025/2026", 1, 1, 3, 0.0, 15.0),
    ]


def test_match_features_has_one_row_per_match_with_duplicate_or_missing_facts(run):
    rating_records = [
        make_player_record(
            n, player, ratings=[{"match_source_id": "m", "rating": 6.0 + n}]
        )
        for n, player in enumerate("ab")
    ]
    request = {
        "fetched_at": RUN_AT,
        "match_canonical_id": "match_1",
        "lat": 0.0,
        "lon": 0.0,
        "kickoff_utc": KICKOFF,
    }
    hourly_data = [
        {"time": ["2026-03-01T15:00"], "temperature_2m": [temp_c], "weather_code": [42]}
        for temp_c in (4.0, 9.0)
    ]
    features_df = run(
        reports.match_features,
        stored_matches=[make_match(1), make_match(2, home_team_source_id="9")],
        odds_log=make_market_prices(1, (2.0, 4.0, 4.0)) * 2,
        xg_pages=[
            make_results_page(
                1, make_xg_result("a"), make_xg_result("b", xg=("2", "1"))
            )
        ],
        weather_payloads=[
            {"payload_id": n, "source": "ab"[n], "hourly": hourly_data[n], **request}
            for n in (0, 1)
        ],
        player_records=rating_records * 2,
    )
    assert collect_tuples(features_df) == [
        (
            "match_1",
            KICKOFF,
            "team_1",
            "team_2",
            1,
            0,
            0.5,
            0.25,
            0.25,
            2.0,
            1.0,
            4.0,
            "code_42",
            6.5,
        ),
        ("match_2", KICKOFF, None, "team_2", 1, 0, *[None] * 8),
    ]


def test_strict_ingest_fails_page_on_malformed_record_but_skips_record_without_id(run):
    pages = [
        page(1, "2026-03-02", listed(1), listed(1), listed(0), listed(2, utcDate="")),
        page(2, "2026-03-02", listed(3), listed(4, utcDate="TBD")),
        page(3, "2026-03-02", listed(5, awayTeam={"name": "Plovny"})),
        {**page(4, "2026-03-02"), "body": '{"matches": [{"id": 6'},
        {**page(5, "2026-03-02"), "body": "{}"},
    ]
    assert collect_tuples(
        run(loads.ingest_matches_strict, match_pages=pages + pages[:1]).drop("source")
    ) == [
        (1, 2, 2, None),
        (2, 2, 0, "transform"),
        (3, 1, 0, "transform"),
        (4, 0, 0, "fetch"),
        (5, 0, 0, None),
    ]


def test_quality_gate_fails_batch_only_when_over_five_percent_of_checked_prices_are_invalid(
    run,
):
    daily_batches = [[1.01] * 18 + [1000.0, 1.0], [2.0] * 18 + [None, 1000.5], [None]]
    odds_log = [
        make_price(
            row_id=100 * day + index,
            received_at=KICKOFF + day * DAY,
            price_decimal=odds,
        )
        for day, batch in enumerate(daily_batches)
        for index, odds in enumerate(batch)
    ]
    assert collect_tuples(
        run(prices.odds_quality_gate, odds_log=odds_log + odds_log[19:21])
    ) == [
        ("odds", date(2026, 3, 1), 20, 20, 1, True),
        ("odds", date(2026, 3, 2), 20, 19, 1, False),
        ("odds", date(2026, 3, 3), 1, 0, 0, True),
    ]


def test_margins_use_latest_valid_prices_from_complete_markets(run):
    odds_log = [
        *make_market_prices(1, (9.0, 4.0, 4.0)),
        *make_market_prices(4, (2.0, 1.0)),
        *make_market_prices(6, (4.0, 4.0, 4.0), captured_at=utc("2026-03-01")),
        *make_market_prices(9, (2.0, 2.0, 4.0), captured_at=utc("2026-03-01") - SECOND),
        *make_market_prices(12, (2.0, 2.0), bookmaker="beta"),
    ]
    assert collect_tuples(run(prices.bookmaker_margins, odds_log=odds_log)) == [
        ("alpha", date(2026, 2, 1), 1, 1.25, 1.25, 1.25, 0),
        ("alpha", date(2026, 3, 1), 2, 0.875, 0.75, 1.0, 1),
    ]


def test_keeps_latest_valuation_per_player_and_day_across_source_ids(run):
    def make_valuation(value, **overrides):
        return {"valuation_date": date(2026, 1, 1), "market_value": value, **overrides}

    records = [
        make_player_record(
            1, "a", valuations=[make_valuation(1.0, currency="GBP", team_source_id="1")]
        ),
        make_player_record(
            2,
            "a again",
            valuations=[
                make_valuation(2.0),
                make_valuation(-3.0, team_source_id="9"),
                make_valuation(None),
            ],
        ),
        make_player_record(
            3,
            "b",
            valuations=[
                make_valuation(4.0, currency="usd", team_source_id="2"),
                make_valuation(5.0, valuation_date=None),
            ],
        ),
        make_player_record(4, "unmapped", valuations=[make_valuation(6.0)]),
    ]
    assert collect_tuples(run(loads.load_squad_valuations, player_records=records)) == [
        ("scout", "player_a", date(2026, 1, 1), None, -3.0, "EUR"),
        ("scout", "player_b", date(2026, 1, 1), "team_2", 4.0, "usd"),
    ]


def test_later_rating_also_overwrites_minutes_played(run):
    def make_rating(rating, minutes=None, match_id="m"):
        return {
            "match_source_id": match_id,
            "rating": rating,
            "minutes_played": minutes,
        }

    later_record = make_player_record(
        2,
        "a",
        ratings=[
            make_rating(5.0, 45),
            make_rating(67.0),
            make_rating(None, 10),
            make_rating(8.0, 90, "unmapped"),
        ],
    )
    ratings_df = run(
        loads.load_player_ratings,
        player_records=[
            later_record,
            make_player_record(1, "a", ratings=[make_rating(7.0, 90)]),
        ],
    )
    assert collect_tuples(ratings_df) == [("scout", "player_a", "match_1", 67.0, None)]


def test_missing_injury_reported_at_defaults_to_ingested_at(run):
    injury_reports = [
        {"reported_at": RUN_AT, "status": "injured", "description": "knee"},
        {"status": "returned", "team_source_id": "1"},
        {"status": "Injured"},
        {
            "reported_at": KICKOFF,
            "status": "suspended",
            "expected_return": date(2026, 3, 9),
        },
    ]
    assert collect_tuples(
        run(
            loads.load_injury_reports,
            player_records=[make_player_record(1, "a", injuries=injury_reports)],
        )
    ) == [
        ("scout", "player_a", KICKOFF, None, "suspended", None, None, date(2026, 3, 9)),
        ("scout", "player_a", RUN_AT, "team_1", "returned", None, None, None),
    ]
