"""Jobs that load feeds into the store. Ids generated by a load appear in results as `new:SOURCE:SOURCE_ID`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.analytics import combined
from matchweave.identity.mappings import with_labels
from matchweave.operators.picking import earliest_per_key
from matchweave.plans.inputs import (
    FEED_STATE,
    FIXTURE_STATE,
    RUN_AT,
    TEAM_STATE,
    WHOLE_STATE,
    Inputs,
)
from matchweave.quality.runner import recorded, run_checks, summarize
from matchweave.repairs.corrections import (
    FACT_OWNER_COLUMNS,
    correct_mappings,
    fact_differences,
)
from matchweave.sources import matches, players
from matchweave.sources.landing import LandingZone
from matchweave.sources.match_history import load_weekly
from matchweave.sources.odds import OddsFeed
from matchweave.sources.runner import Source, load_source, load_sources, was_loaded
from matchweave.sources.schedule import RUN_CHANGES, run_loads
from matchweave.sources.selection import NO_FILTER, FeedFilter
from matchweave.sources.teams import TeamFeed
from matchweave.sources.weather import WeatherFeed
from matchweave.sources.xg import XgFeed
from matchweave.store import Store
from matchweave.store.catalog import CORE_TABLES, INGEST_RUNS, SOURCE_KEY
from matchweave.workspace import new_scratch_path, union_all

log = logging.getLogger(__name__)

# Load fixtures first because the other feeds link to them.
FEED_SOURCES = (matches.MatchFeed, XgFeed, OddsFeed, WeatherFeed)
MARCH_OVERSEAS = FeedFilter(
    season=2025,
    date_from=date(2026, 3, 1),
    date_to=date(2026, 3, 31),
    sport_keys=["football_overseas"],
)


def _load_into_store(
    inputs: Inputs,
    store_path: str | None,
    seed_tables: Sequence[str],
    run_at: datetime,
    source_cls: type[Source],
    *args,
) -> Store:
    store = inputs.store(store_path, seed_tables)
    load_source(source_cls(inputs.path(source_cls.feed), *args), store, run_at)
    return store


def labelled_snapshots(store: Store, *extra_cols: str) -> DataFrame:
    """Return the odds table with `match_ref` in place of the match id."""
    snapshots = with_labels(
        store.read("odds_snapshots"),
        store.read("id_mappings"),
        match_ref="match_canonical_id",
    )
    price_cols = ["line", "price_decimal", "is_opening", "is_closing"]
    return snapshots.select(
        "source",
        "match_ref",
        "bookmaker",
        "market",
        "selection",
        "captured_at",
        *extra_cols,
        *price_cols,
    )


def open_store(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Create the store, seed it from the inputs with table constraints enforced, and return row counts per table."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path)
    store.commit(*map(inputs.state, WHOLE_STATE))
    return Store(spark, store.path).row_counts(table.name for table in CORE_TABLES)


def ingest_matches(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    only: FeedFilter = NO_FILTER,
) -> DataFrame:
    """Load the match feed and return the matches table with each row's `change`: inserted, replaced or kept."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, FEED_STATE)
    existing_keys = (
        store.read("matches").selectExpr(*SOURCE_KEY, "true as was_stored").distinct()
    )
    report = load_source(
        only.source(matches.MatchFeed, inputs.path("match_pages")),
        store,
        run_at,
        keep_changes=True,
    )
    incoming_keys = report.stored_rows.selectExpr(
        *SOURCE_KEY, "true as in_feed"
    ).distinct()
    return (
        with_labels(
            store.read("matches"), store.read("id_mappings"), match_ref="canonical_id"
        )
        .join(
            incoming_keys.join(existing_keys, list(SOURCE_KEY), "left"),
            list(SOURCE_KEY),
            "left",
        )
        .withColumn(
            "change",
            F.expr("if(in_feed, if(was_stored, 'replaced', 'inserted'), 'kept')"),
        )
        .select(
            *SOURCE_KEY, "match_ref", "canonical_id", "change", *matches.MATCH_DETAILS
        )
    )


def ingest_match_teams(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Populate the teams table from the match feed and return the resolution of each team's first occurrence."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, TEAM_STATE)
    records = matches.match_records(inputs.read_spread("match_pages")).where(
        "reason is null"
    )
    teams = matches.resolve_match_teams(store, records)
    store.commit(*matches.build_team_changes(teams, run_at))
    labelled_df = with_labels(
        teams.decisions, store.read("id_mappings"), team_ref="canonical_id"
    )
    return labelled_df.select(
        *SOURCE_KEY, "name", "short_name", "league", "status", "score", "team_ref"
    )


def ingest_matches_strict(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load each match page atomically and report the stage at which any page failed."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, FIXTURE_STATE)
    return matches.load_pages_strictly(
        store, inputs.read_spread("match_pages"), run_at
    ).drop("error")


def resume_match_loads(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the match feed in weekly batches, resuming from the store's checkpoint, and return each load's changes."""
    inputs = Inputs(spark, data_dir)
    return load_weekly(
        inputs.store(store_path, FIXTURE_STATE),
        inputs.read_spread("match_pages"),
        run_at,
        stop_after,
    )


def ingest_odds(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    only: FeedFilter = NO_FILTER,
) -> DataFrame:
    """Load the odds polls: resolve team names, link events to fixtures, flatten, validate and upsert."""
    store = _load_into_store(
        Inputs(spark, data_dir),
        store_path,
        FEED_STATE,
        run_at,
        OddsFeed,
        only.sport_keys,
    )
    return labelled_snapshots(store)


def ingest_xg(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    only: FeedFilter = NO_FILTER,
) -> DataFrame:
    """Load expected goals from scraped pages: extract, resolve teams, link fixtures and upsert each team's xG."""
    store = _load_into_store(
        Inputs(spark, data_dir),
        store_path,
        FEED_STATE,
        run_at,
        XgFeed,
        only.league,
        only.season,
    )
    id_cols = {"match_ref": "match_canonical_id", "team_ref": "team_canonical_id"}
    return with_labels(
        store.read("xg_records"), store.read("id_mappings"), **id_cols
    ).select("source", *id_cols, "xg")


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load the weather at each match's kickoff from hourly payloads."""
    store = _load_into_store(
        Inputs(spark, data_dir), store_path, (), run_at, WeatherFeed
    )
    return store.read("weather_records").drop("ingested_at")


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    only: FeedFilter = NO_FILTER,
) -> DataFrame:
    """Load all four feeds in order, run the default quality checks, and return each load's outcome.

    A rerun with the same store, run time and filter skips completed steps.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, FEED_STATE)
    load_id = (
        run_at.isoformat() if only == NO_FILTER else f"{run_at.isoformat()} {only}"
    )
    load_sources(
        [only.source(cls, inputs.path(cls.feed)) for cls in FEED_SOURCES],
        store,
        run_at,
        load_id,
    )
    if store.pointer.progress.get("checks") != load_id:
        results = run_checks(store, run_at, persist=False)
        log.info("%s", summarize(results))
        with store.transaction() as transaction:
            transaction.apply(recorded(store, results, run_at))
            transaction.progress["checks"] = load_id

    attempts = store.read(INGEST_RUNS.name).where(F.col("load_id") == load_id)
    row_counts = store.row_counts(source.target for source in FEED_SOURCES).toDF(
        "target", "table_rows"
    )
    outcomes = earliest_per_key(attempts, ["source"], [F.size("errors")]).join(
        row_counts, "target"
    )
    return outcomes.selectExpr(
        "source as job", "records_fetched", "records_stored", "table_rows", "errors"
    )


def run_scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Incrementally load all four feeds and return change counts per run, table and match.

    With a `cutoff`, run once. Otherwise, catch up in three runs: up to two weeks before `run_at`, up to one week
    before it, and then all remaining data.
    """
    inputs = Inputs(spark, data_dir)
    for run_cutoff in (
        [cutoff]
        if cutoff
        else [run_at - timedelta(weeks=2), run_at - timedelta(weeks=1), None]
    ):
        store = inputs.store(store_path, FEED_STATE)
        run_loads(
            store,
            [cls(inputs.path(cls.feed)) for cls in FEED_SOURCES],
            run_at,
            run_cutoff,
        )
        store_path = store.path
    changes = with_labels(
        store.read(RUN_CHANGES.name),
        store.read("id_mappings"),
        match_ref="match_canonical_id",
    )
    return changes.select(
        "run_number",
        "table_name",
        "match_ref",
        "inserted",
        "changed",
        "unchanged",
        "rows_after",
    )


def analyse_loaded_store(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load all four feeds, then enrich each match with closing prices, expected goals and weather from the store."""
    store_path = store_path or Inputs(spark, data_dir).store(None, FEED_STATE).path
    ingest_all_sources(spark, data_dir, store_path, run_at)
    store = Store(spark, store_path)
    overview = with_labels(
        combined.write_overview(store),
        store.read("id_mappings"),
        match_ref="match_canonical_id",
    )
    return overview.selectExpr(
        *SOURCE_KEY,
        "match_ref",
        "* except (source, source_id, match_ref, match_canonical_id)",
    )


def backfill_from_landing(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
    only: FeedFilter = MARCH_OVERSEAS,
    landing_path: str | None = None,
) -> DataFrame:
    """Backfill filtered match, xG and odds feeds from the landing zone and return write counts per table and match.

    `landing_path` must have been populated by `land_raw_feeds`. If it is omitted, the inputs are landed first.
    """
    inputs = Inputs(spark, data_dir)
    source_classes = FEED_SOURCES[:3]
    store = inputs.store(store_path, FEED_STATE)
    zone = LandingZone(spark, landing_path or new_scratch_path(spark, "landing"))
    if not landing_path:
        zone.land({cls.feed: inputs.read(cls.feed) for cls in source_classes})
    write_counts = []
    for source_cls in source_classes:
        source = only.source(source_cls, zone.read(source_cls.feed).drop("fetch_day"))
        stored_df = load_source(source, store, run_at, keep_changes=True).stored_rows
        match_id = F.col(
            "canonical_id" if source_cls is matches.MatchFeed else "match_canonical_id"
        ).alias("match_id")
        key_counts = stored_df.groupBy(
            match_id, *store.tables[source_cls.target].keys
        ).count()
        write_counts.append(
            key_counts.select(
                F.lit(source_cls.target).alias("table_name"), "match_id", "count"
            )
        )
    by_match = union_all(write_counts).groupBy("table_name", "match_id")
    totals = by_match.agg(
        F.sum("count").alias("records_stored"), F.count("*").alias("keys_written")
    )
    labelled_df = with_labels(totals, store.read("id_mappings"), match_ref="match_id")
    return labelled_df.select(
        "table_name", "match_ref", "records_stored", "keys_written"
    )


def correct_wrong_mappings(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Replace mappings that conflict with manual overrides and return the fact changes per entity.

    The player, xG and odds feeds are each loaded first if they have never been loaded into the store.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, FEED_STATE)
    sources = [
        cls(inputs.path(cls.feed)) for cls in (players.PlayerFeed, XgFeed, OddsFeed)
    ]
    for source in sources:
        if not was_loaded(store, source):
            load_source(source, store, run_at)
    facts_before = store.read_together(FACT_OWNER_COLUMNS)
    correct_mappings(store, sources, run_at)
    return fact_differences(store, facts_before)


def upsert_teams(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert one current row per source team, with its canonical id where known."""
    teams = _load_into_store(
        Inputs(spark, data_dir), store_path, ["id_mappings"], run_at, TeamFeed
    ).read("teams")
    return teams.selectExpr(*SOURCE_KEY, "* except (source, source_id)")


def ingest_player_feed(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load players with their valuations, ratings and injuries in one run, and return the players table."""
    store = _load_into_store(
        Inputs(spark, data_dir), store_path, ["id_mappings"], run_at, players.PlayerFeed
    )
    return store.read("players").selectExpr(
        *SOURCE_KEY, "* except (source, source_id, ingested_at)"
    )


def _load_player_facts(
    inputs: Inputs, store_path: str | None, run_at: datetime, facts: players.FactList
) -> DataFrame:
    store = _load_into_store(
        inputs, store_path, ["id_mappings"], run_at, players.PlayerFactFeed, facts
    )
    return store.read(facts.table.name).drop("ingested_at")


def load_squad_valuations(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load player market values keyed by canonical id. Every valuation has a currency."""
    return _load_player_facts(
        Inputs(spark, data_dir), store_path, run_at, players.VALUATIONS
    )


def load_player_ratings(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load player match ratings keyed by canonical player and match ids."""
    return _load_player_facts(
        Inputs(spark, data_dir), store_path, run_at, players.RATINGS
    )


def load_injury_reports(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load injury and suspension reports keyed by canonical id."""
    return _load_player_facts(
        Inputs(spark, data_dir), store_path, run_at, players.INJURIES
    )
