"""Data quality jobs. The checks work on any table, so a few also cover business tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.times import hours_between
from matchweave.plans.inputs import FEED_STATE, RUN_AT, Inputs
from matchweave.plans.loads import FEED_SOURCES
from matchweave.quality.checks import (
    Check,
    TableReader,
    freshness,
    has_parent,
    no_duplicates,
    null_rate,
    row_count,
    row_rule,
    value_range,
    verdict,
)
from matchweave.quality.history import backfill_price_checks
from matchweave.quality.rejections import rejection_rates
from matchweave.quality.runner import (
    CheckResult,
    evaluate_checks,
    recorded,
    run_checks,
    summarize,
)
from matchweave.sources.teams import TeamFeed
from matchweave.sources.weather import WeatherFeed
from matchweave.sources.xg import XgFeed
from matchweave.store import Store
from matchweave.store.catalog import (
    ODDS_SNAPSHOTS,
    PLAUSIBLE_GOALS,
    PLAUSIBLE_PRICE,
    SOURCE_KEY,
)

log = logging.getLogger(__name__)

HISTORY_START = date(2024, 8, 1)


def _run_checks(
    spark: SparkSession,
    data_dir: str,
    checks: Iterable[Check],
    measure: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    results = evaluate_checks(Inputs(spark, data_dir).read, checks, run_at).drop(
        "details"
    )
    return (
        results.withColumnRenamed("measure", measure)
        if measure
        else results.drop("measure")
    )


def _record_and_report(
    store: Store, results: Iterable[CheckResult], run_at: datetime
) -> DataFrame:
    return recorded(store, results, run_at).rows.drop("measure", "run_at")


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of selected columns against a maximum."""
    checks = [
        null_rate("team_records", "name"),
        null_rate("team_records", "country", 0.25),
        null_rate("player_records", "date_of_birth", 0.05),
        null_rate("odds_log", "price_decimal", 0.01),
        null_rate("odds_log", "line", 0.5),
        null_rate("stored_matches", "referee", 0.5),
        null_rate("orders", "o_custkey"),
    ]
    return _run_checks(spark, data_dir, checks, measure="null_share")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values in selected numeric columns."""
    checks = [
        value_range("odds_log", "price_decimal", *PLAUSIBLE_PRICE),
        value_range("stored_matches", "home_score", *PLAUSIBLE_GOALS),
        value_range("stored_matches", "matchday", minimum=1),
        value_range("team_records", "venue_lat", -90, 90),
        value_range("player_records", "height_cm", 140, 220),
        value_range("id_mappings", "confidence", maximum=1),
        value_range("lineitem", "l_discount", 0, 1),
    ]
    return _run_checks(spark, data_dir, checks)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in raw tables, where no upsert enforces uniqueness."""
    checks = [
        no_duplicates("odds_log", ODDS_SNAPSHOTS.keys),
        no_duplicates("odds_log", ["row_id"]),
        *(
            no_duplicates(table, SOURCE_KEY)
            for table in ("team_records", "player_records", "stored_matches")
        ),
        no_duplicates("lineitem", ["l_orderkey", "l_linenumber"]),
    ]
    return _run_checks(spark, data_dir, checks)


def check_freshness(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check that each table's latest row is recent enough, to detect a stalled feed."""
    checks = [
        freshness("odds_log", "captured_at", 24),
        freshness("odds_polls", "fetched_at", 1),
        freshness("xg_pages", "fetched_at", 168),
        freshness("stored_matches", "ingested_at", 24),
        freshness("stored_matches", "kickoff_utc", 24),
        freshness("id_mappings", "mapped_at", 168),
        freshness("events", "ts", 24),
    ]
    return _run_checks(spark, data_dir, checks, measure="age_hours", run_at=run_at)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table meets its minimum row count."""
    min_row_counts = {
        "match_pages": 100,
        "odds_polls": 1_000,
        "xg_pages": 50,
        "weather_payloads": 500,
        "stored_matches": 1_000,
        "odds_log": 100_000,
        "lineitem": 10_000,
    }
    return _run_checks(
        spark,
        data_dir,
        [row_count(table, minimum) for table, minimum in min_row_counts.items()],
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting orphan rows, within one source or across sources."""
    checks = [
        has_parent("stored_matches", "home_team_source_id", "team_records"),
        has_parent("stored_matches", "away_team_source_id", "team_records"),
        has_parent("player_records", "team_source_id", "team_records"),
        has_parent(
            "odds_log",
            "match_canonical_id",
            "stored_matches",
            "canonical_id",
            same_source=False,
        ),
    ]
    return _run_checks(spark, data_dir, checks)


def _mapping_targets(read: TableReader) -> DataFrame:
    entity_key = ["entity_type", "canonical_id"]
    targets = (
        read("id_mappings")
        .where("entity_type in ('team', 'player')")
        .groupBy(*entity_key)
        .count()
    )
    return targets.join(
        read("canonical_entities").selectExpr(*entity_key, "true as known"),
        entity_key,
        "left",
    )


def _check_mapping_targets(_: datetime) -> Column:
    orphan_count = F.expr("zeroifnull(sum(count) filter (where known is null))")
    return verdict(
        F.expr("zeroifnull(sum(count))"),
        orphan_count,
        F.format_string("%d mappings lead nowhere", orphan_count),
    )


def custom_checks(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run custom business rules through the shared check runner.

    No feed provides attendance yet, so that check fails without affecting the others.
    """
    inputs = Inputs(spark, data_dir)
    missing_score_sql = "home_score is null or away_score is null"
    checks = [
        row_rule(
            "finished_has_score",
            "stored_matches",
            missing_score_sql,
            among="status = 'finished'",
        ),
        row_rule(
            "arrives_within_day",
            "odds_log",
            hours_between("captured_at", "received_at") > 24,
        ),
        Check(
            "mapping_target_exists",
            "id_mappings",
            _check_mapping_targets,
            _mapping_targets,
        ),
        row_rule(
            "attendance_range", "stored_matches", "attendance not between 0 and 200000"
        ),
    ]
    store = inputs.store(store_path)
    results = run_checks(store, run_at, checks, read=inputs.read)
    return _record_and_report(store, results, run_at).selectExpr(
        "check_name", "* except (check_name)"
    )


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the twelve default checks and persist their results; checked tables that are empty are loaded first."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, FEED_STATE)
    inputs.fill_empty_tables(
        store,
        [
            source_cls(inputs.path(source_cls.feed))
            for source_cls in (XgFeed, TeamFeed, WeatherFeed)
        ],
        run_at,
    )
    results = run_checks(store, run_at)
    log.info("%s", summarize(results))
    return _record_and_report(store, results, run_at)


def feed_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each feed's records that a load would quarantine, and why, without writing anything."""
    inputs = Inputs(spark, data_dir)
    return rejection_rates(
        spark, [source_cls(inputs.path(source_cls.feed)) for source_cls in FEED_SOURCES]
    )


def quality_history(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Backfill monthly check results for the odds log, to track data quality over time."""
    inputs = Inputs(spark, data_dir)
    end_month = run_at.date().replace(day=1)
    return backfill_price_checks(
        inputs.store(store_path), inputs.read("odds_log"), HISTORY_START, end_month
    )
