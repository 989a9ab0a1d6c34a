"""Closing lines, margins and best prices from the price log.

When several rows share a capture time, the one with the highest `row_id` is a correction and supersedes the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.functions.times import hours_between, utc_month
from matchweave.identity.fixtures import get_earliest_kickoffs
from matchweave.operators.lookup import lookup
from matchweave.store.catalog import ODDS_SNAPSHOTS, PLAUSIBLE_PRICE
from matchweave.workspace import materialize

LINE_KEY = ("source", "match_canonical_id", "bookmaker", "market", "selection", "line")
OUTCOMES = ("home", "draw", "away")

# A sketch with 2^14 entries is exact up to 16,384 distinct values and has a standard error of 0.8% above that.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000


def filter_plausible_prices(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("price_decimal").between(*PLAUSIBLE_PRICE))


def filter_pre_kickoff_prices(prices: DataFrame, matches: DataFrame) -> DataFrame:
    """Return plausible prices captured at or before a stored match's `kickoff_utc`, including late-arriving rows."""
    # A sort-merge join would buffer each task's prices in an extra sort. After a broadcast join, a task would aggregate
    # its whole file split, however large. A shuffle hash join buffers only kickoffs and gives each task one shuffle partition.
    with_kickoffs = lookup(
        filter_plausible_prices(prices),
        get_earliest_kickoffs(matches).hint("shuffle_hash"),
        ["match_canonical_id"],
        "inner",
    )
    return with_kickoffs.where("captured_at <= kickoff_utc")


def filter_match_result_prices(prices: DataFrame) -> DataFrame:
    return prices.where(f"market = '1x2' and selection in {OUTCOMES}")


def _get_complete_books(
    prices: DataFrame, keys: Sequence[str], order: str, pick: str = "max_by"
) -> DataFrame:
    """Return each outcome's latest implied probability and their sum (`overround`), for keys with all three outcomes."""
    implied_probabilities = (
        F.expr(
            f"1 / {pick}(price_decimal, {order}) filter (where selection = '{outcome}') as {outcome}"
        )
        for outcome in OUTCOMES
    )
    books = prices.groupBy(*keys).agg(*implied_probabilities)
    return books.selectExpr("*", "home + draw + away as overround").where(
        "overround is not null"
    )


def _mean_probabilities() -> list[Column]:
    return [
        F.expr(f"avg({outcome} / overround) as p_{outcome}") for outcome in OUTCOMES
    ]


def get_latest_prices(prices: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the latest captured price for each line, with its `captured_at` and `row_id`."""
    # Sort-based aggregation is fastest when the 8-byte sort prefix is distinct. Match ids share a prefix, so lead with a hash.
    latest = prices.groupBy(F.xxhash64(*keys), *keys).agg(
        F.expr("max((captured_at, row_id, price_decimal)) as last")
    )
    return latest.select(*keys, "last.price_decimal", "last.captured_at", "last.row_id")


def get_closing_lines(prices: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the latest price for each line at or before kickoff."""
    return get_latest_prices(filter_pre_kickoff_prices(prices, matches)).drop("row_id")


def compute_closing_line_value(prices: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare earlier prices with their closing line, per bookmaker, market and lead time before kickoff."""
    quotes = materialize(
        filter_pre_kickoff_prices(prices, matches)
        .groupBy(
            *LINE_KEY,
            "captured_at",
            hours_between("captured_at", "kickoff_utc").alias("lead_hours"),
        )
        .agg(F.max_by("price_decimal", "row_id").alias("price"))
    )
    # Join keys must be non-null, but `line` is null for markets such as the match result.
    quotes = quotes.withColumns(
        {"has_line": F.isnotnull("line"), "line": F.zeroifnull("line")}
    )
    join_keys = [*LINE_KEY, "has_line"]
    closing_prices = quotes.groupBy(*join_keys).agg(
        F.max_by("price", "captured_at").alias("closing_price"),
        F.max("captured_at").alias("closed_at"),
    )
    lead_time = "case when lead_hours < 1 then 'under_1h' when lead_hours < 24 then '1h_to_24h' else 'from_24h' end"
    return (
        lookup(quotes, closing_prices, join_keys, "inner")
        .where("captured_at < closed_at")
        .groupBy("bookmaker", "market", F.expr(lead_time).alias("lead_time"))
        .agg(
            F.expr("count(*) as quotes"),
            F.expr("count_if(price > closing_price) as beat_close"),
            F.expr("avg(price / closing_price) as mean_ratio"),
        )
    )


def compute_consensus(
    prices: DataFrame, matches: DataFrame, known_at_kickoff: bool = False
) -> DataFrame:
    """Average the margin-free closing probabilities of home win, draw and away win across bookmakers.

    If `known_at_kickoff` is set, rows received after kickoff are excluded to avoid look-ahead bias.
    """
    quotes = filter_pre_kickoff_prices(filter_match_result_prices(prices), matches)
    if known_at_kickoff:
        quotes = quotes.where("received_at <= kickoff_utc")
    return (
        _get_complete_books(
            quotes, ["match_canonical_id", "bookmaker"], "(captured_at, row_id)"
        )
        .groupBy("match_canonical_id")
        .agg(F.expr("count(*) as bookmakers"), *_mean_probabilities())
    )


def summarize_closing_prices(snapshots: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `closing_prices` count and the closing consensus per canonical match id and kickoff.

    Ties on capture time are broken by source, in ascending order.
    """
    match_keys = ["match_canonical_id", "kickoff_utc"]
    kickoffs = (
        matches.select("canonical_id", "kickoff_utc")
        .distinct()
        .toDF(*match_keys)
        .hint("shuffle_hash")
    )
    quotes = lookup(
        filter_plausible_prices(snapshots), kickoffs, match_keys[:1], "inner"
    ).where("captured_at <= kickoff_utc")
    closing_prices = materialize(get_latest_prices(quotes, (*LINE_KEY, "kickoff_utc")))
    order = "(-unix_micros(captured_at), source, -row_id)"
    books = _get_complete_books(
        filter_match_result_prices(closing_prices),
        [*match_keys, "bookmaker"],
        order,
        pick="min_by",
    )
    combined = closing_prices.select(*match_keys, "market").unionByName(
        books, allowMissingColumns=True
    )
    return combined.groupBy(*match_keys).agg(
        F.count("market").alias("closing_prices"), *_mean_probabilities()
    )


def compute_monthly_margins(prices: DataFrame) -> DataFrame:
    """Summarize match-result overround per bookmaker and month. Books below 0.999 are underround (negative margin)."""
    book_keys = ["captured_at", "source", "match_canonical_id", "bookmaker"]
    return (
        _get_complete_books(
            filter_match_result_prices(filter_plausible_prices(prices)),
            book_keys,
            "row_id",
        )
        .groupBy("bookmaker", utc_month("captured_at").alias("month_start"))
        .agg(
            F.expr("count(*) as books"),
            F.expr("avg(overround) as mean_overround"),
            F.expr("min(overround) as min_overround"),
            F.expr("max(overround) as max_overround"),
            F.expr("count_if(overround < 0.999) as underround_books"),
        )
    )


def get_best_known_prices(
    prices: DataFrame, matches: DataFrame, hours_before: Sequence[int] = (24, 6, 1)
) -> DataFrame:
    """Return the best of the bookmakers' latest match-result prices received as of each cutoff before kickoff."""
    group_keys = ["match_canonical_id", "hours_before", "selection"]
    lead_hours = hours_between(F.greatest("captured_at", "received_at"), "kickoff_utc")

    def price_at_cutoff(hours: int) -> Column:
        price = F.expr(
            f"max_by(price_decimal, (captured_at, row_id)) filter (where known_for >= {hours}) as price"
        )
        return F.struct(F.lit(hours).alias("hours_before"), price)

    # Aggregate all cutoffs in one pass, so each price is sorted once rather than once per cutoff.
    return (
        filter_pre_kickoff_prices(prices.where("market = '1x2'"), matches)
        .withColumn("known_for", lead_hours)
        .where(F.col("known_for") >= min(hours_before))
        .groupBy("match_canonical_id", "selection", "bookmaker")
        .agg(F.array(*map(price_at_cutoff, hours_before)).alias("cutoffs"))
        .selectExpr("*", "inline(cutoffs)")
        .where("price is not null")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) as bookmakers"),
            F.expr("max(price) as best_price"),
            F.expr("min_by(bookmaker, (-price, bookmaker)) as best_bookmaker"),
        )
    )


def count_overwritten_lines(storable_prices: DataFrame) -> DataFrame:
    """Count the prices lost to key collisions because the odds table's key does not include `line`."""
    return (
        storable_prices.select(*ODDS_SNAPSHOTS.keys, "line")
        .distinct()
        .groupBy(*ODDS_SNAPSHOTS.keys)
        .agg(F.count("*").alias("lines"))
        .groupBy("source", "bookmaker", "market")
        .agg(
            F.expr("count(*) as stored_keys"),
            F.expr("sum(lines) as keys_with_line"),
            F.expr("count_if(lines > 1) as colliding_keys"),
            F.expr("sum(lines - 1) as prices_lost"),
        )
    )


def profile_prices_by_month(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct matches and snapshot keys per source and month. Only sketches are shuffled."""

    def estimate_distinct(*columns: str):
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return prices.groupBy("source", utc_month("captured_at").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        estimate_distinct("match_canonical_id").alias("approx_matches"),
        estimate_distinct(*ODDS_SNAPSHOTS.keys).alias("approx_keys"),
    )


def compute_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of finite prices per bookmaker and market, within 0.05% rank error."""
    quantiles = F.percentile_approx(
        "price_decimal", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
    )
    return (
        prices.where(F.abs("price_decimal") < float("inf"))
        .groupBy("bookmaker", "market")
        .agg(F.count("*").alias("prices"), quantiles.alias("q"))
        .selectExpr(
            "bookmaker", "market", "prices", "q[0] as p01", "q[1] as p50", "q[2] as p99"
        )
    )
