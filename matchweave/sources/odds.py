"""Parse and load the odds feed: event polls with nested bookmakers, markets and outcomes. Teams have names but no ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule, translate_code
from matchweave.functions.times import hours_between, parse_timestamp
from matchweave.identity.fixtures import (
    EVENT_COLUMNS,
    classify_link_outcomes,
    assign_event_match_ids,
)
from matchweave.identity.resolver import Resolution, resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.operators.lookup import lookup
from matchweave.operators.picking import latest_per_key
from matchweave.sources.runner import LoadContext, Source
from matchweave.store import Change, Insert, Store, Upsert
from matchweave.store.catalog import ODDS_SNAPSHOTS, PRICE_RULES, SOURCE_KEY
from matchweave.workspace import materialize

LINK_HOURS = 12
CLOSING_HOURS = 1

# Maps feed market keys to store market names. A missing key defaults to the match result (1x2) market.
MARKET_KEYS = {
    "h2h": "1x2",
    "totals": "over_under",
    "spreads": "asian_handicap",
    "btts": "btts",
}
POLL_RULES = {
    "missing_event_id": "source_id is null",
    "missing_team": "home_id is null or away_id is null",
    "bad_commence_time": "starts_at is null",
}
LIST_ORDER = ("book_pos", "market_pos", "outcome_pos")


def parse_poll_records(polls: DataFrame) -> DataFrame:
    """Parse polls into events, using team names as ids, and add a rejection `reason` (null if valid)."""
    events = polls.withColumnsRenamed(
        {"event_id": "source_id", "home_team": "home_id", "away_team": "away_id"}
    )
    parsed = events.withColumn("starts_at", parse_timestamp("commence_time")).drop(
        "commence_time", "sport_key"
    )
    return parsed.withColumn("reason", first_violated_rule(POLL_RULES))


def parse_price_records(polls: DataFrame) -> DataFrame:
    """Flatten valid polls to one row per outcome of a known market, with a rejection `reason` (null if valid).

    `is_closing` is a heuristic: it is true if the poll was fetched within an hour before or after kickoff.
    """
    poll_columns = [name for name in polls.columns if name != "bookmakers"]
    updated_at = F.when(
        F.expr("book.last_update != ''"), parse_timestamp("book.last_update")
    )
    bookmakers = polls.selectExpr(
        *poll_columns, "posexplode(bookmakers) as (book_pos, book)"
    ).select(
        *poll_columns,
        "book_pos",
        F.expr("coalesce(book.key, 'unknown') as bookmaker"),
        updated_at.otherwise(F.col("fetched_at")).alias("captured_at"),
        (F.abs(hours_between("fetched_at", "starts_at")) <= CLOSING_HOURS).alias(
            "is_closing"
        ),
        "book.markets",
    )
    markets = (
        bookmakers.selectExpr(
            "* except (markets)", "posexplode(markets) as (market_pos, offer)"
        )
        .withColumn(
            "market", translate_code(F.expr("coalesce(offer.key, 'h2h')"), MARKET_KEYS)
        )
        .where("market is not null")
    )
    return (
        markets.selectExpr(
            "* except (offer)", "posexplode(offer.outcomes) as (outcome_pos, outcome)"
        )
        .selectExpr(
            "* except (outcome)",
            """case
                when market not in ('1x2', 'asian_handicap') then lower(coalesce(outcome.name, ''))
                when coalesce(outcome.name, '') = home_id then 'home'
                when coalesce(outcome.name, '') = away_id or market = 'asian_handicap' then 'away'
                else 'draw' end as selection""",
            "outcome.point as line",
            "outcome.price as price_decimal",
        )
        .withColumn(
            "reason",
            first_violated_rule(
                {"bad_last_update": "captured_at is null", **PRICE_RULES}
            ),
        )
    )


def link_polled_events(
    polls: DataFrame, matches: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Link each event to a stored fixture using its latest valid poll."""
    valid = (
        parse_poll_records(polls)
        .where("reason is null")
        .select(*EVENT_COLUMNS, "poll_id")
    )
    return classify_link_outcomes(
        latest_per_key(valid, SOURCE_KEY, ["poll_id"]), matches, mappings, LINK_HOURS
    )


def resolve_poll_teams(store: Store, polls: DataFrame) -> Resolution:
    team_names = polls.selectExpr(
        "poll_id", "source", "posexplode(array(home_id, away_id)) as (side, name)"
    )
    return resolve(
        store,
        team_names.withColumn("source_id", F.col("name")),
        TEAM_RULES,
        ["poll_id", "side"],
    )


def build_snapshots(
    polls: DataFrame, team_ids: DataFrame, context: LoadContext
) -> tuple[DataFrame, Insert]:
    """Build odds snapshots from valid polls, along with the insert for any new match mappings they require.

    Snapshots contain the valid prices with their match ids and `LIST_ORDER` columns. Polls with a team missing
    from `team_ids` are skipped.
    """
    events = polls.select(*EVENT_COLUMNS).distinct()
    assignment = assign_event_match_ids(
        events, team_ids, context.store, context.mappings, LINK_HOURS, context.run_at
    )
    linked_polls = lookup(
        polls,
        assignment.placed.select(*EVENT_COLUMNS, "match_canonical_id"),
        EVENT_COLUMNS,
    )
    records = materialize(
        parse_price_records(linked_polls).drop(*EVENT_COLUMNS[1:], "fetched_at")
    )
    prices = context.sift(records, "poll_id", *LIST_ORDER).where(
        "match_canonical_id is not null"
    )
    snapshots = prices.selectExpr(
        *ODDS_SNAPSHOTS.keys,
        "line",
        "price_decimal",
        "false is_opening",
        "is_closing",
        "poll_id row_id",
        *LIST_ORDER,
    )
    return snapshots, assignment.new_mappings


class OddsFeed(Source):
    """Loads the odds table. A poll's prices are skipped while either of its teams is pending review."""

    name = "odds"
    feed = "odds_polls"
    target = ODDS_SNAPSHOTS.name
    locator = ("poll_id",)

    def __init__(
        self, landed: DataFrame | str, sport_keys: Sequence[str] | None = None
    ):
        super().__init__(landed)
        self.sport_keys = sport_keys

    def read(self, spark: SparkSession) -> DataFrame:
        polls = super().read(spark)
        return (
            polls
            if self.sport_keys is None
            else polls.where(F.col("sport_key").isin(*self.sport_keys))
        )

    def validate(self, raw: DataFrame) -> DataFrame:
        return parse_poll_records(raw.dropDuplicates(["poll_id"]))

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        teams = resolve_poll_teams(context.store, records)
        return [
            *teams.changes(context.run_at),
            *self.translate(records, teams.decisions, context),
        ]

    def translate(
        self, records: DataFrame, team_ids: DataFrame, context: LoadContext
    ) -> list[Change]:
        snapshots, match_mappings = build_snapshots(records, team_ids, context)
        return [match_mappings, Upsert(self.target, snapshots, ["row_id", *LIST_ORDER])]
