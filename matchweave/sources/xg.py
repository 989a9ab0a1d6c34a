"""Expected goals (xG), scraped from league pages that embed their data as escaped JSON in a script tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule, translate_code
from matchweave.functions.markup import (
    decode_hex_escapes,
    extract_embedded_text,
    extract_json_variables,
    parse_json,
    extract_script_texts,
)
from matchweave.functions.times import parse_timestamp
from matchweave.identity.fixtures import (
    EVENT_COLUMNS,
    classify_link_outcomes,
    assign_event_match_ids,
)
from matchweave.identity.resolver import resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.operators.picking import latest_per_key
from matchweave.sources.runner import LoadContext, Source
from matchweave.store import Change, Upsert
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize

# The tolerance is wide because the site's timestamps are in an unknown local time zone.
LINK_HOURS = 36
HEAD_LENGTH = 500

DATA_VARIABLE = "datesData"
RESULTS_SCHEMA = """array<struct<
    id: string, isResult: boolean, datetime: string,
    h: struct<id: string, title: string>, a: struct<id: string, title: string>,
    xG: struct<h: string, a: string>>>"""
DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Maps lower-case league aliases to the site's league codes.
LEAGUE_CODES = {
    "epl": "EPL",
    "premier_league": "EPL",
    "la_liga": "La_liga",
    "bundesliga": "Bundesliga",
    "serie_a": "Serie_A",
    "ligue_1": "Ligue_1",
    "rfpl": "RFPL",
}
RESULT_RULES = {
    "unreadable_page": "pos < 0",
    "missing_id": "source_id is null",
    "missing_team": "home_id is null or away_id is null",
    "bad_datetime": "starts_at is null",
    "bad_xg": f"xg.h not rlike r'{DECIMAL_NUMBER}' or xg.a not rlike r'{DECIMAL_NUMBER}'",
}
PAGE_ORDER = ("page_id", "pos")
SIDE_ORDER = (*PAGE_ORDER, "side")


def normalize_league_code(league: Column) -> Column:
    return translate_code(F.lower(league), LEAGUE_CODES, league)


def _parse_page_data() -> Column:
    """Parse the page's array of matches, returning null if it is missing or malformed."""
    return parse_json(
        decode_hex_escapes(
            extract_embedded_text(extract_script_texts("html"), DATA_VARIABLE)
        ),
        RESULTS_SCHEMA,
    )


def parse_result_records(pages: DataFrame) -> DataFrame:
    """Return one event per finished match on each distinct page, with a rejection `reason` (null if valid).

    An unparseable page yields one row with `pos` -1. Pages are parsed before deduplication, so only the
    extracted data is shuffled, never the HTML.
    """
    return (
        pages.select("page_id", "source", _parse_page_data().alias("entries"))
        .dropDuplicates(["page_id"])
        .selectExpr("page_id", "source", "entries is null as unreadable", "entries")
        .selectExpr(
            "page_id",
            "source",
            "unreadable",
            "posexplode_outer(entries) as (pos, entry)",
        )
        .where("unreadable or entry.isResult")
        .withColumn("starts_at", parse_timestamp("entry.datetime"))
        .selectExpr(
            "page_id",
            "coalesce(pos, -1) as pos",
            "source",
            "entry.id as source_id",
            "starts_at",
            "entry.h.id as home_id",
            "coalesce(entry.h.title, '') as home_name",
            "entry.a.id as away_id",
            "coalesce(entry.a.title, '') as away_name",
            "try_cast(entry.xG.h as double) as home_xg",
            "try_cast(entry.xG.a as double) as away_xg",
            "entry.xG as xg",
        )
        .withColumn("reason", first_violated_rule(RESULT_RULES))
        .drop("xg")
    )


def link_results(
    pages: DataFrame, matches: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Link the latest valid version of each result to a stored fixture."""
    valid_df = (
        parse_result_records(pages)
        .where("reason is null")
        .select(*EVENT_COLUMNS, *PAGE_ORDER, "home_xg", "away_xg")
    )
    return classify_link_outcomes(
        materialize(latest_per_key(valid_df, SOURCE_KEY, PAGE_ORDER)),
        matches,
        mappings,
        LINK_HOURS,
    )


def probe_pages(pages: DataFrame) -> DataFrame:
    """Return each distinct page's length, leading text, script count and JSON variables, to debug site changes."""
    return (
        pages.withColumn("scripts", extract_script_texts("html"))
        .select(
            "page_id",
            "status_code",
            "url",
            F.expr("bigint(length(html)) as content_length"),
            F.substring("html", 1, HEAD_LENGTH).alias("head"),
            F.size("scripts").alias("script_count"),
            extract_json_variables("scripts").alias("variables"),
        )
        .distinct()
    )


def plan_refetches(pages: DataFrame) -> DataFrame:
    """Summarize fetches per source, league and season, setting `refetch` if the latest page is unparseable."""
    fetches = pages.select(
        "page_id",
        "source",
        normalize_league_code(F.col("league")).alias("league_code"),
        "season",
        "fetched_at",
        _parse_page_data().isNotNull().alias("has_data"),
    )
    return (
        fetches.distinct()
        .groupBy("source", "league_code", "season")
        .agg(
            F.expr("count(*) as fetches"),
            F.expr("count_if(has_data) as readable"),
            F.expr("max_by(page_id, (fetched_at, page_id)) as newest_page_id"),
            F.expr("max_by(not has_data, (fetched_at, page_id)) as refetch"),
        )
    )


class XgFeed(Source):
    """Loads the xG table with one row per match and team. A result is skipped while either team is pending review.

    Load matches first: a result with no matching fixture is stored under a placeholder match id.
    """

    name = "xg"
    feed = "xg_pages"
    target = "xg_records"
    locator = PAGE_ORDER
    counts_as_fetched = "pos >= 0"

    def __init__(
        self,
        df_or_path: DataFrame | str,
        league: str | None = None,
        season: int | str | None = None,
    ):
        super().__init__(df_or_path)
        self.league = league
        self.season = season

    def read(self, spark: SparkSession) -> DataFrame:
        pages = super().read(spark)
        if self.league is not None:
            pages = pages.where(
                normalize_league_code(F.col("league"))
                == normalize_league_code(F.lit(self.league))
            )
        return (
            pages
            if self.season is None
            else pages.where(F.col("season") == str(self.season))
        )

    def validate(self, raw_df: DataFrame) -> DataFrame:
        return parse_result_records(raw_df)

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        team_mentions = records.selectExpr(
            *PAGE_ORDER,
            "source",
            "stack(2, 0, home_id, home_name, 1, away_id, away_name) as (side, source_id, name)",
        )
        resolution = resolve(context.store, team_mentions, TEAM_RULES, SIDE_ORDER)
        return [
            *resolution.changes(context.run_at),
            *self.translate(records, resolution.decisions, context),
        ]

    def translate(
        self, records: DataFrame, team_ids: DataFrame, context: LoadContext
    ) -> list[Change]:
        results = records.drop("home_name", "away_name")
        assignment = assign_event_match_ids(
            results,
            team_ids,
            context.store,
            context.mappings,
            LINK_HOURS,
            context.run_at,
        )
        team_xg_df = assignment.placed.selectExpr(
            *PAGE_ORDER,
            "source",
            "match_canonical_id",
            "starts_at",
            "stack(2, 0, home_team_id, home_xg, 1, away_team_id, away_xg) as (side, team_canonical_id, xg)",
        )
        return [
            assignment.new_mappings,
            Upsert(
                self.target,
                context.filed(team_xg_df, self.target, "starts_at"),
                SIDE_ORDER,
            ),
        ]
