"""Player records: a profile with arrays of valuations, match ratings and injury reports.

This module does no name matching. Facts are stored under canonical ids from the existing mappings; unmapped
facts are quarantined until their player or match is resolved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.codes import first_violated_rule
from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.operators.picking import latest_per_key
from matchweave.sources.runner import LoadContext, Source
from matchweave.sources.teams import PROFILE_RULES
from matchweave.store import Change, Table, Upsert
from matchweave.store.catalog import (
    INJURY_REPORTS,
    PLAYER_RATINGS,
    SOURCE_KEY,
    SQUAD_VALUATIONS,
)
from matchweave.workspace import run_concurrently, materialize

LIST_ORDER = ("record_id", "pos")


@dataclass(frozen=True)
class FactList:
    """Maps the elements of one array column of a player record to rows of `table`.

    Each element references a team or a match (`cites`) by source id. `fills` holds SQL defaults for null fields.
    """

    column: str
    table: Table
    cites: str
    fills: Mapping[str, str]

    def elements(self, records: DataFrame, mappings: DataFrame) -> DataFrame:
        """Explode the array into rows with canonical ids, `LIST_ORDER` and a rejection `reason` (null if valid)."""
        explode_expr = f"posexplode({self.column}) as (pos, element)"
        exploded_df = records.selectExpr(
            "record_id", *SOURCE_KEY, "ingested_at", explode_expr
        )
        flattened_df = exploded_df.selectExpr("* except (element)", "element.*")
        reference_columns = {f"{self.cites}_canonical_id": f"{self.cites}_source_id"}
        mapped_df = with_canonical_ids(
            flattened_df,
            filter_mappings(mappings, "player"),
            player_canonical_id="source_id",
        )
        mapped_df = with_canonical_ids(
            mapped_df, filter_mappings(mappings, self.cites), **reference_columns
        )
        filled_df = mapped_df.withColumns(
            {
                name: F.coalesce(name, F.expr(default))
                for name, default in self.fills.items()
            }
        )
        output_columns = [
            name for name in self.table.schema.names if name != "ingested_at"
        ]
        return filled_df.select(
            *output_columns,
            *LIST_ORDER,
            first_violated_rule(self.table.all_rules).alias("reason"),
        )

    def current(self, records: DataFrame, mappings: DataFrame) -> DataFrame:
        """Return the latest valid element per key, computing the table's contents without a store."""
        valid_df = (
            self.elements(records, mappings).where("reason is null").drop("reason")
        )
        return latest_per_key(valid_df, self.table.keys, LIST_ORDER).drop(*LIST_ORDER)


VALUATIONS = FactList(
    "valuations",
    SQUAD_VALUATIONS,
    "team",
    {"currency": SQUAD_VALUATIONS.defaults["currency"]},
)
RATINGS = FactList("ratings", PLAYER_RATINGS, "match", {})
INJURIES = FactList("injuries", INJURY_REPORTS, "team", {"reported_at": "ingested_at"})
FACT_LISTS = (VALUATIONS, RATINGS, INJURIES)


def _build_fact_changes(
    facts: Sequence[FactList], records: DataFrame, context: LoadContext
) -> list[Change]:
    changes = []
    exploded_dfs = (fact.elements(records, context.mappings) for fact in facts)
    for fact, exploded_df in zip(
        facts, run_concurrently(context.store.spark, materialize, exploded_dfs)
    ):
        valid_df = context.sift(exploded_df, "record_id", F.lit(fact.column), "pos")
        fact_df = (
            context.stamp(valid_df)
            if "ingested_at" in fact.table.schema.names
            else valid_df
        )
        changes.append(Upsert(fact.table.name, fact_df, LIST_ORDER))
    return changes


class PlayerFeed(Source):
    """Loads the players table and the three fact tables in one run."""

    name = "players"
    feed = "player_records"
    target = "players"
    locator = ("record_id",)

    def validate(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate records and flag missing ids. A missing name invalidates only the profile, not its facts."""
        rules = {"missing_id": PROFILE_RULES["missing_id"]}
        return raw_df.dropDuplicates(["record_id"]).withColumn(
            "reason", first_violated_rule(rules)
        )

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        mappings = context.mappings
        profiles = records.drop(*(fact.column for fact in FACT_LISTS))
        valid_profiles = context.sift(
            profiles.withColumn("reason", first_violated_rule(PROFILE_RULES)),
            "record_id",
        )
        players = with_canonical_ids(
            valid_profiles,
            filter_mappings(mappings, "player"),
            canonical_id="source_id",
        )
        players = with_canonical_ids(
            players,
            filter_mappings(mappings, "team"),
            team_canonical_id="team_source_id",
        )
        return [
            Upsert(self.target, players, ["record_id"]),
            *_build_fact_changes(FACT_LISTS, records, context),
        ]


class PlayerFactFeed(Source):
    """Loads a single fact table, pruning the other array columns on read."""

    feed = "player_records"
    locator = ("record_id",)

    def __init__(self, df_or_path: DataFrame | str, facts: FactList):
        super().__init__(df_or_path)
        self.facts = facts
        self.name = facts.column
        self.target = facts.table.name

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            super()
            .read(spark)
            .select("record_id", *SOURCE_KEY, "ingested_at", self.facts.column)
        )

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        return _build_fact_changes([self.facts], records, context)


def count_match_references(records: DataFrame) -> DataFrame:
    """Count the ratings that reference each match id as `mentions`, ignoring duplicate records."""
    references = records.selectExpr(
        "record_id", "source", "posexplode(ratings.match_source_id) as (pos, source_id)"
    )
    return (
        references.where("source_id is not null")
        .distinct()
        .groupBy(*SOURCE_KEY)
        .agg(F.count("*").alias("mentions"))
    )
