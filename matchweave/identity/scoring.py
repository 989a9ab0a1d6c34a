"""Score records against canonical entities using name similarity plus context bonuses and penalties.

The lower the context bonus, the more similar the names must be. Each record is therefore assigned to several
blocks, one per combination of context comparisons (same league, missing birth date, ...). Names are compared only
within a block, using that block's minimum similarity ratio. A pair's score is the maximum over its shared blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.names import normalize_name, sort_words
from matchweave.operators.lookup import lookup
from matchweave.operators.picking import earliest_per_key
from matchweave.operators.similarity import similar_texts
from matchweave.operators.timeline import Timeline
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import run_concurrently, materialize

# About 150,000 names, whose substring windows use a few hundred megabytes per task.
PACK_CHARACTERS = 3_000_000


class _Relation(NamedTuple):
    """A context feature comparison that applies when both sides' SQL expressions are equal and non-null."""

    points: float
    probe: str
    offer: str


@dataclass(frozen=True)
class ContextFeature:
    """A context column that adds `agree` (> 0) or `conflict` (<= 0) to the score when both sides have a value."""

    column: str
    agree: float
    conflict: float = 0

    def relations(self) -> Iterator[_Relation]:
        value_key = f"nullif(cast({self.column} as string), '')"
        missing_key = f"if({value_key} is null, '', null)"
        wildcard_key = "''"
        yield _Relation(self.agree, value_key, value_key)
        yield _Relation(self.conflict, wildcard_key, wildcard_key)
        if self.conflict:
            yield _Relation(0, missing_key, wildcard_key)
            yield _Relation(0, wildcard_key, missing_key)


@dataclass(frozen=True)
class MatchRules:
    """Minimum scores for automatic matching (`accept`) and manual review (`review`). Scores can exceed 100."""

    entity_type: str
    accept: float
    review: float
    clues: tuple[ContextFeature, ...]

    @property
    def context(self) -> list[str]:
        return [feature.column for feature in self.clues]


# Thresholds and bonuses. Player thresholds are stricter because different players often share a name.
TEAM_RULES = MatchRules(
    "team",
    accept=90,
    review=75,
    clues=(ContextFeature("country", 3), ContextFeature("league", 2)),
)
PLAYER_RULES = MatchRules(
    "player",
    accept=94,
    review=82,
    clues=(ContextFeature("date_of_birth", 10, conflict=-25),),
)


def assign_blocks(
    df: DataFrame, rules: MatchRules, min_score: float, side: str, member_sql: str
) -> DataFrame:
    """Assign each row to every block where it could reach `min_score` on the given `side` ("probe" or "offer").

    `df` has `normalized_name` and the context columns, and `member_sql` is the expression that represents a row.
    The `item` key groups all members with the same name in a block.
    """
    blocks = []
    for block_index, relations in enumerate(
        product(*(feature.relations() for feature in rules.clues))
    ):
        bonus = sum(relation.points for relation in relations)
        if min_score - bonus <= 100:
            key_parts = (getattr(relation, side) for relation in relations)
            key_sql = ", ".join(f"length({part}), ':', {part}" for part in key_parts)
            blocks.append(
                f"struct(concat('{min_score}:{block_index}:', {key_sql}) as block, double({bonus}) as bonus)"
            )
    return (
        df.withColumn("text", sort_words("normalized_name"))
        .selectExpr(
            f"{member_sql} as member", "text", f"inline(array({', '.join(blocks)}))"
        )
        .where("block is not null")
        .selectExpr("*", f"{min_score} - bonus as min_ratio", "block || text as item")
    )


def similar_items(probes: DataFrame, offers: DataFrame, **options) -> DataFrame:
    """Return `item`/`offered_item` pairs meeting their block's threshold, with representative members and `ratio`."""
    item_exprs = ["block || text as item", "block || offered_text as offered_item"]
    pairs = similar_texts(probes, offers, pack_characters=PACK_CHARACTERS, **options)
    return materialize(
        pairs.selectExpr(*item_exprs, "leader", "offered_leader", "ratio")
    )


def _block_both_sides(
    records: DataFrame, entities: DataFrame, rules: MatchRules, min_score: float
) -> tuple[DataFrame, DataFrame]:
    normalized_dfs = [
        records.select(
            *SOURCE_KEY, *rules.context, normalize_name("name").alias("normalized_name")
        ),
        entities.select(
            "canonical_id",
            *rules.context,
            normalize_name("display_name").alias("normalized_name"),
        ),
    ]
    records, entities = run_concurrently(
        records.sparkSession, materialize, normalized_dfs
    )
    probes = assign_blocks(
        records, rules, min_score, "probe", "struct(source, source_id)"
    )
    return probes, assign_blocks(entities, rules, min_score, "offer", "canonical_id")


def score_candidates(
    records: DataFrame, entities: DataFrame, rules: MatchRules, min_score: float
) -> DataFrame:
    """Return every (record, canonical entity) pair that scores at least `min_score`.

    `records` has one row per `source` and `source_id`, with `name`; `entities` has `canonical_id` and
    `display_name`. The result has `source`, `source_id`, `canonical_id`, `ratio` and `score`.
    """
    probes, offers = _block_both_sides(records, entities, rules, min_score)
    candidates = offers.selectExpr("item as offered_item", "member as canonical_id")
    return (
        lookup(
            probes,
            lookup(
                candidates, similar_items(probes, offers), ["offered_item"], "inner"
            ),
            ["item"],
            "inner",
        )
        .groupBy("member.source", "member.source_id", "canonical_id")
        .agg(F.expr("max(ratio) as ratio"), F.expr("max(ratio + bonus) as score"))
    )


def get_best_scores(
    records: DataFrame, entities: DataFrame, rules: MatchRules, min_score: float
) -> DataFrame:
    """Return each record's best candidate as scored by `score_candidates`, breaking ties by smallest id.

    Rows that share a name are compared as a group, never pairwise.
    """
    probes, offers = _block_both_sides(records, entities, rules, min_score)
    nearest_items = similar_items(probes, offers, nearest_of="true")
    best_per_item = earliest_per_key(
        nearest_items, ["item"], [F.expr("-ratio"), "offered_leader"]
    )
    scored = lookup(probes, best_per_item, ["item"], "inner")
    scored = scored.selectExpr(
        "member.*", "offered_leader as canonical_id", "ratio + bonus as score"
    )
    return earliest_per_key(scored, SOURCE_KEY, [F.expr("-score"), "canonical_id"])


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Rank each record's candidates by descending score, then by canonical id, starting at 1."""
    ranked = Timeline.of(
        scores, SOURCE_KEY, [F.desc("score"), "canonical_id"]
    ).with_running_totals(rank=F.lit(1))
    return ranked.rows.selectExpr(*scores.columns, "int(rank) as candidate_rank")
