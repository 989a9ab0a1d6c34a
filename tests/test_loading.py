"""Tests for the load runner's stages, restarts and side outputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule
from matchweave.plans import feeds, loads, prices
from matchweave.plans.inputs import Inputs
from matchweave.sources import odds_log
from matchweave.sources.landing import LandingZone
from matchweave.sources.matches import MatchFilter, load_pages_strictly
from matchweave.sources.odds import OddsFeed
from matchweave.sources.runner import LoadFailed, Source, load_source, load_sources
from matchweave.sources.xg import XgFeed
from matchweave.store import RefusedBatch, Upsert
from tests.awkward_tables import write_tables
from tests.rows import RUN_AT, listed, make_match, page, make_price
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_dicts,
    create_df,
    run_named_query,
    collect_tuples,
    utc,
)


class ScoutSource(Source):
    """Custom source that loads scout notes into the players and teams tables."""

    name = "scouts"
    feed = "scout_notes"
    target = "players"
    locator = ("note_id",)
    schema = "note_id bigint, source string, player string, team string"

    def validate(self, raw_df):
        return raw_df.distinct().withColumn(
            "reason", first_violated_rule({"no_player": "player is null"})
        )

    def transform(self, records_df, load):
        return [
            Upsert(
                f"{entity_type}s",
                load.stamp(
                    records_df.selectExpr(
                        "source", f"{entity_type} source_id", f"{entity_type} name"
                    )
                ),
            )
            for entity_type in ("player", "team")
        ]


def make_scout_source(spark, *notes, name="scouts", **stage_overrides):
    """Create a ScoutSource from the given notes, optionally overriding its stages."""
    source = ScoutSource(create_df(spark, ScoutSource.schema, notes))
    vars(source).update(name=name, **stage_overrides)
    return source


def make_failing_stage(error):
    def stage(*_):
        raise error

    return stage


def test_load_writes_tables_quarantine_and_run_log(spark, store, tmp_path):
    source = make_scout_source(
        spark,
        (1, "a", "Wufo", "Zobrak"),
        (2, "a", "Wufo", "Plovny"),
        (3, "a", None, "Grund"),
    )
    report = load_source(source, store, RUN_AT)
    assert (report.records_fetched, report.records_stored, report.errors) == (3, 2, [])
    assert collect_tuples(store.read("players"), "name", "ingested_at") == [
        ("Wufo", RUN_AT)
    ]
    assert collect_tuples(store.read("teams"), "name") == [("Plovny",), ("Zobrak",)]
    source.landed.write.parquet(str(tmp_path / "notes"))
    load_source(ScoutSource(str(tmp_path / "notes")), store, RUN_AT)
    assert collect_tuples(store.read("quarantine"), "feed", "raw_id", "reason") == [
        ("scout_notes", 3, "no_player")
    ]
    assert (
        collect_tuples(
            store.read("ingest_runs"), "source", "records_fetched", "records_stored"
        )
        == [("scouts", 3, 2)] * 2
    )


def test_failed_source_reports_stage_without_blocking_other_sources(
    spark, store, tmp_path
):
    sources = [
        OddsFeed(str(tmp_path / "never_landed")),
        make_scout_source(
            spark, name="buggy", transform=make_failing_stage(KeyError("team"))
        ),
        make_scout_source(spark, (1, "a", "Brelo", None), name="teamless"),
        make_scout_source(spark, (1, "a", "Wufo", "Zobrak")),
    ]
    reports = load_sources(sources, store, RUN_AT, "monday")
    assert [
        [error.partition(":")[0] for error in report.errors] for report in reports
    ] == [
        ["fetch"],
        ["transform"],
        ["store"],
        [],
    ]
    assert collect_tuples(store.read("players"), "name") == [("Wufo",)]
    assert store.read("ingest_runs").count() == 4
    with pytest.raises(LoadFailed, match="fetch"):
        load_source(sources[0], store, RUN_AT)


def test_restart_skips_completed_sources(spark, store):
    first = make_scout_source(spark, (1, "a", "Wufo", "Zobrak"), name="first")
    second = make_scout_source(spark, (1, "b", "Brelo", "Plovny"))
    with pytest.raises(KeyboardInterrupt):
        load_sources(
            [
                first,
                make_scout_source(
                    spark, transform=make_failing_stage(KeyboardInterrupt())
                ),
            ],
            store,
            RUN_AT,
            "monday",
        )
    first.transform = make_failing_stage(AssertionError("loaded twice"))
    reports = load_sources([first, second], store, RUN_AT, "monday")
    assert [
        (report.source, report.records_stored, report.errors) for report in reports
    ] == [("first", 1, []), ("scouts", 1, [])]
    assert store.read("ingest_runs").count() == 2


def test_ingest_all_sources_is_idempotent(spark, awkward_dir, store):
    first_result = collect_dicts(
        loads.ingest_all_sources(spark, awkward_dir, store.path)
    )
    pointer_after_load = store.pointer
    assert store.read("quality_check_results").count() == 12
    assert {
        feed for (feed,) in collect_tuples(store.read("quarantine"), "feed")
    } == set(feeds.FEEDS)
    known_ids_df = store.sql(
        "select canonical_id from id_mappings union select canonical_id from matches"
    ).toDF("match_canonical_id")
    assert all(
        store.read(table)
        .join(known_ids_df, known_ids_df.columns, "left_anti")
        .isEmpty()
        for table in ("xg_records", "odds_snapshots")
    )
    assert_same_rows(
        loads.ingest_all_sources(spark, awkward_dir, store.path), first_result
    )
    assert store.pointer == pointer_after_load


def test_weekly_loads_resume_after_interruption(spark, awkward_dir, store):
    assert (
        loads.resume_match_loads(spark, awkward_dir, store.path, stop_after=1).count()
        == 1
    )
    for _ in range(2):
        assert_same_rows(
            loads.resume_match_loads(spark, awkward_dir, store.path),
            run_named_query(awkward_dir, "resume_match_loads"),
        )
    assert store.sql(
        "select * from matches anti join id_mappings using (canonical_id) where length(canonical_id) > 32"
    ).isEmpty()


def test_late_page_in_completed_week_matches_uninterrupted_run(spark, store, tmp_path):
    early_pages = [
        page(2, "2026-03-02", listed(1, "IN_PLAY")),
        page(3, "2026-03-09", listed(1), listed(2)),
    ]
    late_pages = [page(1, "2026-03-03", listed(2, "TIMED"), listed(3))]
    for name, pages in (("early", early_pages), ("all", early_pages + late_pages)):
        data_dir = write_tables(
            tmp_path / name,
            {"match_pages": pages, "stored_matches": [make_match(1), make_match(9)]},
        )
        report_df = loads.resume_match_loads(spark, data_dir, store.path)
    assert collect_tuples(report_df) == [
        (date(2026, 3, 2), 3, 2, 1, 0, 4),
        (date(2026, 3, 9), 2, 0, 2, 0, 4),
    ]
    assert_same_rows(report_df, run_named_query(data_dir, "resume_match_loads"))
    assert collect_tuples(store.read("matches"), "source_id", "status") == [
        (source_id, "finished") for source_id in "1239"
    ]


def test_load_cleans_up_intermediate_results(spark, store, shared_folder):
    load_source(make_scout_source(spark, (1, "a", "Wufo", "Zobrak")), store, RUN_AT)
    assert shared_folder.exists() and not list(shared_folder.rglob("*.parquet"))


def test_failed_page_reports_error_and_writes_no_records(spark, store):
    # The second page has one valid record and one with missing teams.
    valid_template = '{"id": %d, "utcDate": "2026-03-01T15:00Z", "homeTeam": {"id": 1}, "awayTeam": {"id": 2}}'
    bodies = [
        valid_template % 1,
        valid_template % 2 + ', {"id": 3, "utcDate": "2026-03-01T15:00Z"}',
    ]
    rows = [
        (page_id, "feed", RUN_AT, "N", f'{{"matches": [{body}]}}')
        for page_id, body in enumerate(bodies)
    ]
    pages_df = create_df(
        spark,
        "page_id long, source string, fetched_at timestamp, competition_code string, body string",
        rows,
    )
    assert collect_tuples(
        load_pages_strictly(store, pages_df, RUN_AT), "page_id", "error"
    ) == [
        (0, None),
        (1, "record 1: missing_team"),
    ]
    assert (
        collect_tuples(store.read("matches"), "source_id")
        == collect_tuples(store.read("id_mappings"), "source_id")
        == [("1",)]
    )


def test_feeds_can_be_filtered(spark, awkward_dir):
    valid_records = [
        record
        for record in run_named_query(awkward_dir, "match_records")
        if not record["reason"]
    ]
    cases = [
        (MatchFilter(), valid_records),
        (
            MatchFilter(competitions=["N"], matchday=1),
            [
                r
                for r in valid_records
                if (r["competition_code"], r["matchday"]) == ("N", 1)
            ],
        ),
    ]
    for match_filter, expected in cases:
        actual = collect_tuples(
            feeds.filter_match_feed(spark, awkward_dir, match_filter),
            "source",
            "source_id",
        )
        assert set(actual) == {
            (record["source"], record["source_id"]) for record in expected
        }

    inputs = Inputs(spark, awkward_dir)
    assert set(
        collect_tuples(
            OddsFeed(inputs.path("odds_polls"), ["north"]).read(spark), "sport_key"
        )
    ) == {("north",)}
    pages_df = XgFeed(inputs.path("xg_pages"), league="epl", season=2025).read(spark)
    assert set(collect_tuples(pages_df, "league", "season")) == {
        ("EPL", "2025"),
        ("Premier_League", "2025"),
    }


def test_player_feed_loads_nested_arrays_and_records_quarantine_lineage(
    spark, awkward_dir, store
):
    loads.ingest_player_feed(spark, awkward_dir, store.path)
    for table in ("squad_valuations", "player_ratings", "injury_reports"):
        assert_same_rows(
            store.read(table).drop("ingested_at"),
            run_named_query(awkward_dir, f"load_{table}"),
        )
    raw_records = {
        record["record_id"]: record
        for record in query_duckdb(awkward_dir, "from player_records")
    }
    missing_ratings = collect_tuples(
        store.read("quarantine").where("reason = 'missing_rating'"), "raw_id", "path"
    )
    assert missing_ratings and all(
        raw_records[record_id]["ratings"][int(path.removeprefix("ratings."))]["rating"]
        is None
        for record_id, path in missing_ratings
    )


def test_landed_feeds_read_back_unchanged(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    zone = LandingZone(spark, str(tmp_path))
    zone.land({feed: inputs.read(feed) for feed in feeds.FEEDS})
    for feed in feeds.FEEDS:
        assert repr(collect_tuples(zone.read(feed).drop("fetch_day"))) == repr(
            collect_tuples(
                inputs.read(feed).dropDuplicates(inputs.read(feed).columns[:1])
            )
        )


def test_landing_overwrites_only_affected_partitions(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    schema = "page_id long, source string, fetched_at timestamp, competition_code string, body string"
    for pages in (
        [(1, "a", "2026-03-01"), (2, "a", "2026-03-02"), (3, "b", "2026-03-02")],
        [(4, "a", "2026-03-02")],
    ):
        zone.land(
            {
                "match_pages": create_df(
                    spark,
                    schema,
                    [
                        (page_id, source, utc(day), "N", None)
                        for page_id, source, day in pages
                    ],
                )
            }
        )
    assert collect_tuples(zone.read("match_pages"), "page_id") == [(1,), (3,), (4,)]
    assert collect_tuples(
        zone.read("match_pages").where(F.col("fetch_day") == date(2026, 3, 1)),
        "page_id",
    ) == [(1,)]


def test_validation_and_quality_gate_route_each_distinct_row_once(
    spark, awkward_dir, store
):
    odds_df = Inputs(spark, awkward_dir).read("odds_log")
    odds_log.split_by_validity(store, odds_df)
    gate_results = collect_dicts(odds_log.apply_delivery_quality_gate(store, odds_df))
    for tables in (
        ("valid_odds_rows", "rejected_odds_rows"),
        ("published_odds_rows", "held_odds_rows"),
    ):
        accepted_ids, rejected_ids = (
            collect_tuples(store.read(table), "row_id") for table in tables
        )
        assert (
            accepted_ids
            and rejected_ids
            and sorted(accepted_ids + rejected_ids)
            == sorted(set(collect_tuples(odds_df, "row_id")))
        )
    assert len(accepted_ids) == sum(
        delivery["rows_delivered"] for delivery in gate_results if delivery["published"]
    )
    with pytest.raises(RefusedBatch, match="unknown column stake"):
        odds_log.split_by_validity(store, odds_df.withColumn("stake", F.lit(5)))


def test_quality_gate_allows_exactly_five_percent_invalid_prices(spark, store):
    rows = [
        make_price(row_id=n, source="at", price_decimal=2.0 if n else 1.0)
        for n in range(20)
    ]
    rows += [
        make_price(row_id=-1 - n, source="over", price_decimal=2.0 if n else 1.0)
        for n in range(19)
    ]
    gate_results_df = odds_log.apply_delivery_quality_gate(
        store, create_df(spark, odds_log.ODDS_LOG.columns, rows)
    )
    assert collect_tuples(gate_results_df, "source", "published") == [
        ("at", True),
        ("over", False),
    ]


@pytest.mark.parametrize(
    "repair", [prices.reflag_opening_closing, prices.relink_shadow_matches]
)
def test_repair_is_idempotent(spark, awkward_dir, store, repair):
    assert not repair(spark, awkward_dir, store.path).isEmpty()
    pointer_after_repair = store.pointer
    assert repair(spark, awkward_dir, store.path).isEmpty()
    assert store.pointer == pointer_after_repair
