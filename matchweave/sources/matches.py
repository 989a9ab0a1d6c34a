"""Parse and load the match feed: JSON pages of fixtures and results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule, translate_code
from matchweave.functions.markup import parse_json
from matchweave.functions.times import parse_timestamp, utc_date
from matchweave.identity.mappings import build_match_mapping_insert, resolve_match_ids
from matchweave.identity.resolver import Resolution, resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.operators.lookup import lookup
from matchweave.sources.runner import LoadContext, Source
from matchweave.store import Change, Store, Table, Upsert
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize

_TEAM_SCHEMA = "struct<id: bigint, name: string, shortName: string>"
PAGE_SCHEMA = f"""struct<matches: array<struct<
    id: bigint, utcDate: string, status: string, matchday: int, venue: string,
    competition: struct<name: string>,
    season: struct<startDate: string, endDate: string>,
    homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA},
    score: struct<fullTime: struct<home: int, away: int>>,
    referees: array<struct<name: string>>>>>"""

# Maps feed status codes to store statuses. Unknown codes default to scheduled.
STATUS_CODES = {
    "SCHEDULED": "scheduled",
    "TIMED": "scheduled",
    "IN_PLAY": "live",
    "PAUSED": "live",
    "FINISHED": "finished",
    "AWARDED": "finished",
    "POSTPONED": "postponed",
    "SUSPENDED": "postponed",
    "CANCELLED": "cancelled",
}
RECORD_RULES = {
    "unreadable_page": "pos < 0",
    "missing_id": "source_id is null or source_id = '0'",
    "missing_date": "coalesce(date_text, '') = ''",
    "bad_date": "kickoff_utc is null",
    "missing_team": "home_team_source_id is null or away_team_source_id is null",
}
# A record missing its id or date is treated as a placeholder, not as malformed.
MALFORMED_CONDITION = "reason in ('bad_date', 'missing_team')"
DELIVERED_CONDITION = f"reason is null or {MALFORMED_CONDITION}"

FEED_ORDER = ("page_id", "pos")
MATCH_DETAILS = (
    "competition",
    "season",
    "kickoff_utc",
    "status",
    "home_team_source_id",
    "away_team_source_id",
    "home_score",
    "away_score",
    "venue_name",
    "referee",
    "matchday",
)


def match_records(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and flatten them to one row per match record, with a rejection `reason` (null if valid).

    A page that is not a complete JSON object yields a single row with `pos` -1.
    """
    page_columns = ["page_id", "source", "fetched_at", "competition_code"]
    return (
        pages.select(
            *page_columns, parse_json(F.col("body"), PAGE_SCHEMA).alias("page")
        )
        .dropDuplicates(["page_id"])
        .selectExpr(*page_columns, "page is null as unreadable", "page.matches")
        .selectExpr(
            *page_columns, "unreadable", "posexplode_outer(matches) as (pos, match)"
        )
        .where("unreadable or pos is not null")
        .selectExpr(
            *page_columns,
            "coalesce(pos, -1) as pos",
            "string(match.id) as source_id",
            "coalesce(match.competition.name, 'Unknown') as competition",
            """if(match.season.startDate != '' and match.season.endDate != '',
                left(match.season.startDate, 4) || '/' || left(match.season.endDate, 4),
                'unknown/unknown') as season""",
            "string(match.homeTeam.id) as home_team_source_id",
            "string(match.awayTeam.id) as away_team_source_id",
            "match.score.fullTime.home as home_score",
            "match.score.fullTime.away as away_score",
            "match.venue as venue_name",
            "get(match.referees, 0).name as referee",
            "match.matchday",
            "array(match.homeTeam, match.awayTeam) as teams",
            "match.utcDate as date_text",
            "match.status as status_code",
            "match.season.startDate as season_start",
        )
        .withColumns(
            {
                "kickoff_utc": parse_timestamp("date_text"),
                "status": translate_code(
                    F.col("status_code"), STATUS_CODES, F.lit("scheduled")
                ),
            }
        )
        .withColumn("reason", first_violated_rule(RECORD_RULES))
        .drop("date_text")
    )


def parse_valid_matches(pages: DataFrame) -> DataFrame:
    """Parse pages and return the valid records as typed match rows."""
    valid = match_records(pages).where("reason is null")
    return valid.select(
        *FEED_ORDER, "source", "fetched_at", "source_id", *MATCH_DETAILS
    )


@dataclass(frozen=True)
class MatchFilter:
    """Filters expressed in the feed's own values. An unset filter keeps all rows; a set filter also drops nulls."""

    competitions: Sequence[str] | None = None
    season: int | str | None = None
    status: str | None = None
    matchday: int | None = None
    date_from: date | None = None
    date_to: date | None = None

    def of_pages(self, pages: DataFrame) -> DataFrame:
        """Filter pages by competition before any JSON is parsed."""
        return (
            pages
            if self.competitions is None
            else pages.where(F.col("competition_code").isin(*self.competitions))
        )

    def of_records(self, records: DataFrame) -> DataFrame:
        """Filter the valid records. Invalid records are always kept, since they cannot be filtered reliably."""
        filters = [
            (self.season, lambda year: F.col("season_start").startswith(str(year))),
            (self.status, lambda code: F.col("status_code") == code),
            (self.matchday, lambda matchday: F.col("matchday") == matchday),
            (self.date_from, lambda day: utc_date("kickoff_utc") >= day),
            (self.date_to, lambda day: utc_date("kickoff_utc") <= day),
        ]
        for value, predicate in filters:
            if value is not None:
                records = records.where(predicate(value) | F.expr("reason is not null"))
        return records


def extract_team_records(records: DataFrame) -> DataFrame:
    """Explode each record into its home and away teams, in that order. The competition is used as the league."""
    return records.selectExpr(
        *FEED_ORDER, "source", "competition", "posexplode(teams) as (side, team)"
    ).selectExpr(
        *FEED_ORDER,
        "side",
        "source",
        "string(team.id) as source_id",
        "coalesce(team.name, '') as name",
        "team.shortName as short_name",
        "string(null) as country",
        "competition as league",
    )


def build_match_changes(resolved: DataFrame, run_at: datetime) -> list[Change]:
    """Build the changes that upsert valid records from `resolve_match_ids`, keeping the latest record per match."""
    ingested_at = F.lit(run_at).alias("ingested_at")
    matches = resolved.select(
        *FEED_ORDER, "canonical_id", *SOURCE_KEY, *MATCH_DETAILS, ingested_at
    )
    return [
        Upsert("matches", matches, FEED_ORDER),
        build_match_mapping_insert(resolved, run_at),
    ]


class MatchFeed(Source):
    """Loads the matches and teams tables. A match is stored even if its teams are pending review."""

    name = "matches"
    feed = "match_pages"
    target = "matches"
    locator = FEED_ORDER
    counts_as_fetched = DELIVERED_CONDITION

    def __init__(self, landed: DataFrame | str, only: MatchFilter = MatchFilter()):
        super().__init__(landed)
        self.only = only

    def read(self, spark: SparkSession) -> DataFrame:
        return self.only.of_pages(super().read(spark))

    def validate(self, raw: DataFrame) -> DataFrame:
        return self.only.of_records(match_records(raw))

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        teams = resolve_match_teams(context.store, records)
        resolved = resolve_match_ids(records, context.mappings)
        return [
            *build_team_changes(teams, context.run_at),
            *build_match_changes(resolved, context.run_at),
        ]


def resolve_match_teams(store: Store, records: DataFrame) -> Resolution:
    return resolve(
        store, extract_team_records(records), TEAM_RULES, [*FEED_ORDER, "side"]
    )


def build_team_changes(teams: Resolution, run_at: datetime) -> list[Change]:
    """Build the changes that persist the resolution decisions and upsert each team's first-seen record.

    Teams queued for review have no canonical id.
    """
    rows = teams.decisions.select(
        "canonical_id", *SOURCE_KEY, "name", "short_name", "league"
    )
    return [
        *teams.changes(run_at),
        Upsert(
            "teams", rows.withColumn("ingested_at", F.lit(run_at)), unique_keys=True
        ),
    ]


PAGE_RUNS = Table(
    "match_page_runs",
    """page_id bigint not null, source string not null, records_fetched bigint, records_stored bigint,
    failed_stage string, error string, run_at timestamp""",
    ("page_id",),
)


def load_pages_strictly(store: Store, pages: DataFrame, run_at: datetime) -> DataFrame:
    """Load each page atomically: one malformed record rejects the whole page, and only the failure is recorded.

    Returns one row per page. These rows are also written to the `match_page_runs` table.
    """
    records = materialize(match_records(pages))
    page_stats = records.groupBy("page_id").agg(
        F.expr("any(pos < 0) as unreadable"),
        F.expr(f"count_if({DELIVERED_CONDITION}) as delivered"),
        F.expr(
            f"min(struct(pos, reason)) filter (where {MALFORMED_CONDITION}) as fault"
        ),
    )
    page_results = materialize(
        pages.select("page_id", "source")
        .distinct()
        .join(page_stats, "page_id", "left")
        .selectExpr(
            "page_id",
            "source",
            "coalesce(delivered, 0) as records_fetched",
            "if(fault is null, coalesce(delivered, 0), 0) as records_stored",
            "case when unreadable then 'fetch' when fault is not null then 'transform' end as failed_stage",
            "if(unreadable, 'no complete JSON object', 'record ' || fault.pos || ': ' || fault.reason) as error",
        )
    )
    failed_pages = page_results.where("failed_stage is not null").select("page_id")
    valid_records = lookup(
        records.where("reason is null"), failed_pages, ["page_id"], "left_anti"
    )
    store.declare(PAGE_RUNS)
    store.commit(
        *build_match_changes(
            resolve_match_ids(valid_records, store.read("id_mappings")), run_at
        ),
        Upsert(
            PAGE_RUNS.name,
            page_results.withColumn("run_at", F.lit(run_at)),
            unique_keys=True,
        ),
    )
    return page_results
