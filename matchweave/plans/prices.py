"""Jobs that maintain and analyse the odds table. Without a `store_path`, analyses read the input odds log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchweave.analytics import prices
from matchweave.plans.inputs import FIXTURE_STATE, RUN_AT, Inputs
from matchweave.repairs.stand_ins import relink_placeholder_matches
from matchweave.sizing import read_spread
from matchweave.sources import odds_log
from matchweave.store.catalog import ODDS_SNAPSHOTS_BY_LINE


def _read_odds_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read_spread("odds_log")


def validate_odds_rows(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Split the odds log into valid and rejected rows, and return the rejected rows with all their violations."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path)
    # Infer the schema from the files, since the declared schema would hide unexpected columns.
    odds_log.split_by_validity(
        store, read_spread(spark, inputs.path("odds_log"), None, "row_id")
    )
    return store.read(odds_log.REJECTED_ROWS.name).select(
        "row_id", "market", "price_decimal", "violations"
    )


def odds_quality_gate(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Quarantine daily deliveries with more than 5% of prices out of range, and publish the rest."""
    inputs = Inputs(spark, data_dir)
    odds_df = read_spread(
        spark, inputs.path("odds_log"), odds_log.ODDS_LOG.columns, "row_id"
    )
    return odds_log.apply_delivery_quality_gate(inputs.store(store_path), odds_df)


def upsert_odds_snapshots(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert on-time rows and then late-arriving rows into the odds table, and return the table."""
    store = Inputs(spark, data_dir).store(store_path)
    odds_log.upsert_by_arrival(store, _read_odds_log(spark, data_dir))
    return store.read("odds_snapshots")


def upsert_odds_by_line(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Add `line` to the odds table's key before upserting, so that different lines do not overwrite each other."""
    store = Inputs(spark, data_dir).store(store_path)
    store.declare(ODDS_SNAPSHOTS_BY_LINE)
    store.commit(odds_log.build_snapshot_upsert(_read_odds_log(spark, data_dir)))
    return store.read("odds_snapshots")


def reflag_opening_closing(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Recompute the odds table's opening and closing flags and return the snapshots whose flags changed."""
    store = Inputs(spark, data_dir).store(store_path, ["matches"])
    if store.is_empty("odds_snapshots"):
        store.commit(odds_log.build_snapshot_upsert(_read_odds_log(spark, data_dir)))
    return odds_log.recompute_snapshot_flags(store).drop(
        "line", "price_decimal", "row_id"
    )


def relink_shadow_matches(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Relink prices and expected goals from placeholder matches to late-arriving fixtures."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, [*FIXTURE_STATE, "odds_log"])
    xg_pages = None if store.is_empty("xg_records") else inputs.read_spread("xg_pages")
    return relink_placeholder_matches(
        store, inputs.read("odds_polls"), xg_pages, run_at
    )


def overwritten_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices overwritten because the odds table's key excludes `line`."""
    return prices.count_overwritten_lines(
        odds_log.filter_valid_rows(_read_odds_log(spark, data_dir))
    )


def closing_lines(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Find each bookmaker's last price at or before kickoff."""
    return prices.get_closing_lines(
        *Inputs(spark, data_dir).analysed(store_path, "prices", "matches")
    )


def closing_line_value(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compare earlier prices with the closing line, by bookmaker, market and time before kickoff."""
    return prices.compute_closing_line_value(
        *Inputs(spark, data_dir).analysed(store_path, "prices", "matches")
    )


def closing_consensus(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute margin-free consensus probabilities for each outcome from closing prices."""
    return prices.compute_consensus(
        *Inputs(spark, data_dir).analysed(store_path, "prices", "matches")
    )


def odds_before_kickoff(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Return the best prices as of 24, 6 and 1 hours before kickoff, for backtests without look-ahead bias."""
    return prices.get_best_known_prices(
        *Inputs(spark, data_dir).analysed(store_path, "prices", "matches")
    )


def bookmaker_margins(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute each bookmaker's monthly margin on the match result market, and count impossible books."""
    return prices.compute_monthly_margins(
        *Inputs(spark, data_dir).analysed(store_path, "prices")
    )


def approx_odds_profile(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Estimate distinct matches and snapshot keys per source and month for low-cost coverage monitoring."""
    return prices.profile_prices_by_month(
        *Inputs(spark, data_dir).analysed(store_path, "prices")
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Estimate price quantiles per bookmaker and market, to choose bounds for range checks."""
    return prices.compute_price_quantiles(
        *Inputs(spark, data_dir).analysed(store_path, "prices")
    )
