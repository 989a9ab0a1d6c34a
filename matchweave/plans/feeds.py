"""Jobs that land, parse and inspect the raw feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from matchweave.operators.picking import latest_per_key
from matchweave.plans.inputs import RUN_AT, Inputs
from matchweave.sources import match_history, matches, odds, weather, xg
from matchweave.sources.landing import LandingZone
from matchweave.sources.runner import LoadContext
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    union_all,
)

FEEDS = ("match_pages", "odds_polls", "xg_pages", "weather_payloads")
FEBRUARY_RESULTS = matches.MatchFilter(
    season=2025,
    status="FINISHED",
    date_from=date(2026, 2, 1),
    date_to=date(2026, 2, 28),
)


def land_raw_feeds(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write the four raw feeds to a landing zone by source and day, and return a manifest of the landed data."""
    inputs = Inputs(spark, data_dir)
    zone = LandingZone(spark, store_path or new_scratch_path(spark, "landing"))
    zone.land({feed: inputs.read(feed) for feed in FEEDS})
    return union_all(run_concurrently(spark, zone.manifest, FEEDS))


def parse_match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the match feed's JSON into flat, typed rows."""
    return matches.parse_valid_matches(
        Inputs(spark, data_dir).read_spread("match_pages")
    )


def quarantine_match_records(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Quarantine unparseable match pages and invalid match records, each with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    records = matches.match_records(inputs.read_spread("match_pages"))
    rejected = materialize(
        records.where("reason is not null").select(
            *matches.FEED_ORDER, "reason", *SOURCE_KEY
        )
    )
    context = LoadContext(inputs.store(store_path), run_at, "match_pages")
    context.sift(rejected, *matches.FEED_ORDER)
    context.store.commit(context.quarantine())
    return rejected.drop("source")


def filter_match_feed(
    spark: SparkSession, data_dir: str, only: matches.MatchFilter = FEBRUARY_RESULTS
) -> DataFrame:
    """Replay the match feed and return each match's latest valid record among those that pass the filter."""
    pages = only.of_pages(Inputs(spark, data_dir).read_spread("match_pages"))
    valid_records = only.of_records(matches.match_records(pages)).where(
        "reason is null"
    )
    output_columns = [
        *SOURCE_KEY,
        "competition_code",
        "kickoff_utc",
        "matchday",
        "home_score",
        "away_score",
    ]
    return latest_per_key(
        valid_records.select(*output_columns, *matches.FEED_ORDER),
        SOURCE_KEY,
        matches.FEED_ORDER,
    ).select(output_columns)


def match_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each match's status, kickoff and score from repeated fetches."""
    return match_history.build_change_history(parse_match_pages(spark, data_dir))


def flatten_odds_polls(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Flatten nested odds polls into one row per valid price, and quarantine the invalid polls and prices."""
    inputs = Inputs(spark, data_dir)
    context = LoadContext(inputs.store(store_path), run_at, "odds_polls")
    polls = context.sift(
        odds.parse_poll_records(inputs.read_spread("odds_polls")), "poll_id"
    )
    records = materialize(odds.parse_price_records(polls.dropDuplicates(["poll_id"])))
    prices = context.sift(records, "poll_id", *odds.LIST_ORDER)
    context.store.commit(context.quarantine())
    price_columns = [
        "bookmaker",
        "market",
        "selection",
        "line",
        "price_decimal",
        "captured_at",
        "is_closing",
    ]
    return prices.selectExpr(
        "poll_id", *odds.LIST_ORDER, "source", "source_id as event_id", *price_columns
    )


def extract_xg_results(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Extract finished results with expected goals from scraped pages, and quarantine unparseable records."""
    inputs = Inputs(spark, data_dir)
    context = LoadContext(inputs.store(store_path), run_at, "xg_pages")
    results = context.sift(
        materialize(xg.parse_result_records(inputs.read_spread("xg_pages"))),
        *xg.PAGE_ORDER,
    )
    context.store.commit(context.quarantine())
    return results.withColumnsRenamed(
        {"source_id": "match_source_id", "starts_at": "played_at"}
    )


def page_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scraped page's size, scripts and data variables, to debug extraction failures."""
    return xg.probe_pages(Inputs(spark, data_dir).read_spread("xg_pages"))


def plan_xg_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the league seasons whose latest scraped page is unusable."""
    return xg.plan_refetches(Inputs(spark, data_dir).read_spread("xg_pages"))


def plan_weather_requests(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """List the pending requests to the weather archive or forecast service."""
    inputs = Inputs(spark, data_dir)
    return weather.plan_requests(
        *map(inputs.read, ("stored_matches", "team_records", "weather_payloads")),
        run_at,
    )
