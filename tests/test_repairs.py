"""Integration tests that run loads and then repairs against the same persistent store."""

import pytest

from matchweave.analytics.combined import compute_season_ratings
from matchweave.identity.curation import add_override, decide_review
from matchweave.plans import identities, loads, prices
from matchweave.repairs.redirects import retire_ids
from matchweave.sources.selection import FeedFilter
from matchweave.store import Store
from matchweave.store.catalog import ID_MAPPINGS, PLAYER_RATINGS, WEATHER_RECORDS
from tests.awkward_tables import write_tables
from tests.rows import (
    RUN_AT,
    make_entity,
    listed,
    make_mapping,
    make_match,
    page,
    make_poll,
    make_price,
    make_xg_page,
)
from tests.support import collect_dicts, create_df, collect_tuples

TEAMS = [make_entity("team_a", "Zobrak"), make_entity("team_c", "Plovny")]
FEED_TEAMS = [
    make_mapping("team", "feed", "1", "team_a"),
    make_mapping("team", "feed", "2", "team_c"),
]


def collect_stored_strings(store):
    """Return the distinct string values in all tables except id_redirects."""
    reopened = Store(store.spark, store.path)
    tables = [
        name
        for name in reopened.tables
        if name != "id_redirects" and not reopened.is_empty(name)
    ]
    rows = (row for name in tables for row in collect_dicts(reopened.read(name)))
    return {value for row in rows for value in row.values() if isinstance(value, str)}


def test_early_arriving_facts_are_remapped_by_relink_and_merge(spark, store, tmp_path):
    # The "wire" source repeats the fixture under a duplicate Zobrak entity; the "late" odds source uses a third.
    duplicate_teams = [
        make_entity("team_b", "Zöbrak FC"),
        make_entity("team_d", "Zobrak AFC"),
    ]
    wire_mappings = [
        make_mapping("team", "wire", "1", "team_b"),
        make_mapping("team", "wire", "2", "team_c"),
    ]
    tables = {
        "canonical_entities": TEAMS + duplicate_teams,
        "id_mappings": [
            *FEED_TEAMS,
            *wire_mappings,
            make_mapping("team", "late", "Zobrak", "team_d"),
        ],
        "stored_matches": [make_match(0, source="wire")],
        "match_pages": [page(1, "2026-03-02", listed(7))],
        "odds_polls": [make_poll(1), make_poll(2, source="late")],
        "xg_pages": [make_xg_page()],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    for ingest in (loads.ingest_odds, loads.ingest_xg, loads.ingest_matches):
        ingest(spark, data_dir, store.path)
    relinked_ids = dict(
        collect_tuples(
            prices.relink_shadow_matches(spark, data_dir, store.path).drop("rows_moved")
        )
    )
    (match_id,) = set(relinked_ids.values())
    assert len(relinked_ids) == 2 and not relinked_ids.keys() & collect_stored_strings(
        store
    )

    rating = {
        "source": "feed",
        "player_canonical_id": "p",
        "match_canonical_id": match_id,
        "rating": 7.0,
    }
    store.write(
        "player_ratings",
        create_df(spark, PLAYER_RATINGS.columns, [{**rating, "minutes_played": 90}]),
    )
    store.write(
        "odds_log",
        create_df(
            spark,
            store.tables["odds_log"].columns,
            [make_price(match_canonical_id=match_id)] * 2,
        ),
    )
    identities.rewrite_merged_ids(spark, data_dir, store.path)
    pointer_after_merge = store.pointer
    assert (
        identities.rewrite_merged_ids(spark, data_dir, store.path).isEmpty()
        and store.pointer == pointer_after_merge
    )
    redirects = dict(collect_tuples(store.read("id_redirects"), "old_id", "new_id"))
    assert sorted(redirects.values()) == ["match_0"] * 4 + ["team_a"] * 2
    assert not redirects.keys() & collect_stored_strings(store)
    assert (
        collect_tuples(store.read("odds_log"), "match_canonical_id")
        == [("match_0",)] * 2
    )
    assert collect_tuples(store.read("xg_records"), "match_canonical_id", "xg") == [
        ("match_0", 1.5),
        ("match_0", 0.5),
    ]
    assert collect_tuples(
        prices.closing_lines(spark, "no inputs", store.path), "source"
    ) == [("late",), ("odds",)]
    assert collect_tuples(
        compute_season_ratings(store.read("matches"), store.read("player_ratings")),
        "appearances",
    ) == [(1,)]


def test_relink_keeps_later_poll_when_snapshot_keys_collide(spark, store, tmp_path):
    polls = [
        make_poll(1, 2.0),
        make_poll(2, 3.0, commence_time="2026-03-09T15:00Z"),
        make_poll(3, bookmakers=[]),
    ]
    tables = {
        "canonical_entities": TEAMS,
        "id_mappings": FEED_TEAMS,
        "stored_matches": [make_match(1)],
        "odds_polls": polls,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    assert loads.ingest_odds(spark, data_dir, store.path).count() == 2
    prices.relink_shadow_matches(spark, data_dir, store.path)
    assert collect_tuples(
        store.read("odds_snapshots"), "match_canonical_id", "price_decimal"
    ) == [("match_1", 3.0)]


def test_retire_ids_resolves_redirect_chains_and_rejects_cycles(spark, store):
    def create_redirects_df(*pairs):
        return create_df(
            spark,
            "old_id string, new_id string, entity_type string",
            [(*pair, "match") for pair in pairs],
        )

    store.write(
        "weather_records", create_df(spark, WEATHER_RECORDS.columns, [("sky", "a")])
    )
    retire_ids(store, create_redirects_df("ab", "bc"), RUN_AT)
    assert collect_tuples(store.read("weather_records"), "match_canonical_id") == [
        ("c",)
    ]
    with pytest.raises(ValueError, match="circle"):
        retire_ids(store, create_redirects_df("xy", "yz", "zx"), RUN_AT)


def test_correction_restores_rows_overwritten_by_incorrect_merge(
    spark, store, tmp_path
):
    def make_player_record(record_id, market_value):
        valuation = {"valuation_date": RUN_AT.date(), "market_value": market_value}
        return {
            "record_id": record_id,
            "source": "a",
            "source_id": str(record_id),
            "name": "Wufo",
            "valuations": [valuation],
        }

    merged_mappings = [
        make_mapping("player", "a", source_id, "player_1") for source_id in "12"
    ]
    records = [make_player_record(1, 5.0), make_player_record(2, 9.0)]
    data_dir = write_tables(
        tmp_path / "data", {"player_records": records, "id_mappings": merged_mappings}
    )
    add_override(store, "player", "a", "2", "player_2")
    assert collect_tuples(
        loads.correct_wrong_mappings(spark, data_dir, store.path)
    ) == [
        ("squad_valuations", "player_1", 0, 0, 1, 1),
        ("squad_valuations", "player_2", 0, 1, 0, 1),
    ]
    valuations = collect_tuples(
        store.read("squad_valuations"), "player_canonical_id", "market_value"
    )
    assert valuations == [("player_1", 5.0), ("player_2", 9.0)]
    assert collect_tuples(store.read("players"), "canonical_id") == collect_tuples(
        store.read("id_mappings"), "canonical_id"
    )
    pointer_after_correction = store.pointer
    assert (
        loads.correct_wrong_mappings(spark, data_dir, store.path).isEmpty()
        and store.pointer == pointer_after_correction
    )


def test_correction_after_filtered_loads_matches_same_loads_with_correct_mappings(
    spark, tmp_path
):
    def run_filtered_loads(name, home_team_id):
        odds_mappings = [
            make_mapping("team", "odds", "Zobrak", home_team_id),
            make_mapping("team", "odds", "Plovny", "team_c"),
        ]
        tables = {
            "canonical_entities": TEAMS,
            "stored_matches": [make_match(1)],
            "odds_polls": polls,
        }
        data_dir = write_tables(
            tmp_path / name, {**tables, "id_mappings": FEED_TEAMS + odds_mappings}
        )
        store = Store(spark, str(tmp_path / f"{name} store"))
        for sport_key in ("north", "east"):
            loads.ingest_odds(
                spark, data_dir, store.path, only=FeedFilter(sport_keys=[sport_key])
            )
        return data_dir, store

    # The "east" poll is loaded last, so it takes precedence despite its lower ID. The "south" polls are never loaded.
    polls = [
        make_poll(1, 5.0, sport_key="east"),
        make_poll(2, 2.0),
        make_poll(3, 3.0, sport_key="south"),
        make_poll(4, sport_key="south"),
    ]
    polls[3]["bookmakers"][0]["key"] = "beta"
    (data_dir, corrected_store), (_, expected_store) = run_filtered_loads(
        "wrong", "team_x"
    ), run_filtered_loads("right", "team_a")
    add_override(corrected_store, "team", "odds", "Zobrak", "team_a")
    loads.correct_wrong_mappings(spark, data_dir, corrected_store.path)
    assert collect_tuples(corrected_store.read("odds_snapshots")) == collect_tuples(
        expected_store.read("odds_snapshots")
    )
    assert collect_tuples(
        expected_store.read("odds_snapshots"), "match_canonical_id", "price_decimal"
    ) == [("match_1", 5.0)]


def test_correction_skips_facts_for_player_mapped_after_load(spark, store, tmp_path):
    valuation = {
        "valuation_date": RUN_AT.date(),
        "market_value": 1.0,
        "team_source_id": "t",
    }
    records = [
        {"record_id": n, "source": "a", "source_id": str(n), "valuations": [valuation]}
        for n in (1, 2)
    ]
    initial_mappings = [
        make_mapping("player", "a", "1", "player_1"),
        make_mapping("team", "a", "t", "team_x"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {"player_records": records, "id_mappings": initial_mappings}
    )
    loads.ingest_player_feed(spark, data_dir, store.path)
    store.write(
        "id_mappings",
        create_df(
            spark, ID_MAPPINGS.columns, [make_mapping("player", "a", "2", "player_2")]
        ),
    )
    add_override(store, "team", "a", "t", "team_a")
    loads.correct_wrong_mappings(spark, data_dir, store.path)
    player_team_ids = collect_tuples(
        store.read("squad_valuations"), "player_canonical_id", "team_canonical_id"
    )
    assert player_team_ids == [("player_1", "team_a")]


def test_merge_key_collision_prefers_existing_target_row_then_smallest_row(
    spark, store
):
    readings = [
        ("sky", "b", 1.0),
        ("sky", "z", 2.0),
        ("sun", "c", 3.0),
        ("sun", "b", 4.0),
        ("sun", "other", 5.0),
    ]
    store.write("weather_records", create_df(spark, WEATHER_RECORDS.columns, readings))
    redirects_df = create_df(
        spark,
        "old_id string, new_id string, entity_type string",
        [(old_id, "z", "match") for old_id in "bc"],
    )
    assert collect_tuples(retire_ids(store, redirects_df, RUN_AT)) == [
        ("weather_records", "b", "z", 1, 1, 2),
        ("weather_records", "c", "z", 0, 1, 2),
    ]
    remaining_rows = collect_tuples(
        store.read("weather_records"), "source", "match_canonical_id", "temp_c"
    )
    assert remaining_rows == [
        ("sky", "z", 2.0),
        ("sun", "other", 5.0),
        ("sun", "z", 4.0),
    ]
