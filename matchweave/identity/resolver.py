"""Resolve a batch of team or player source ids to canonical ids.

A false match silently corrupts every downstream join, while a missed match leaves a visible gap. The safest
rules therefore take precedence, and the first rule that applies sets the id's `status`:

- `exact`: the id is already mapped. Existing mappings are never re-evaluated.
- `manual`: a manual override specifies the entity.
- `fuzzy_auto`: the best candidate meets the threshold for linking automatically.
- `queued_for_review`: the best candidate meets the review threshold; the id stays unmapped pending review.
- `new`: no candidate qualifies, so an entity is created. It becomes a candidate for all subsequent ids.

The whole batch is resolved with joins, but the result is the same as processing the ids sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.ids import generate_id
from matchweave.functions.names import normalize_name
from matchweave.identity.mappings import filter_mappings
from matchweave.identity.minting import CANDIDATE_TYPE, find_best_candidates
from matchweave.identity.name_index import build_index_appends, open_index
from matchweave.identity.scoring import MatchRules
from matchweave.operators.picking import earliest_per_key
from matchweave.operators.similarity import WindowIndex
from matchweave.store import Change, Insert, Store
from matchweave.store.catalog import CANONICAL_TABLES, MAPPING_KEY, SOURCE_KEY
from matchweave.workspace import materialize, materialize_with_count

CERTAIN_MATCH_SCORE = 100
_IS_UNKNOWN = "mapped_id is null and override_id is null"


@dataclass(frozen=True)
class Resolution:
    """The uncommitted resolution results for a batch.

    `decisions` has one row per `source` and `source_id`: the columns of its first record, `status`, `score`,
    `canonical_id` (null if queued) and, for queued ids, `candidate_id` and `candidate_display_name`.
    """

    store: Store
    rules: MatchRules
    decisions: DataFrame
    index: WindowIndex

    def new_mappings(self) -> DataFrame:
        newly_resolved = self.decisions.where(
            "status != 'exact' and canonical_id is not null"
        )
        mappings = newly_resolved.withColumn(
            "entity_type", F.lit(self.rules.entity_type)
        )
        return mappings.selectExpr(
            *MAPPING_KEY, "canonical_id", f"score / {CERTAIN_MATCH_SCORE} as confidence"
        )

    def changes(self, run_at: datetime) -> list[Change]:
        """Build the mapping, entity, review queue and name index inserts to commit with the load's facts."""
        entity_table = CANONICAL_TABLES[self.rules.entity_type]
        decisions = self.decisions.withColumns(
            {"entity_type": F.lit(self.rules.entity_type), "now": F.lit(run_at)}
        )
        mappings = self.new_mappings().withColumn("mapped_at", F.lit(run_at))
        new_entities = decisions.where("status = 'new'").selectExpr(
            "canonical_id",
            "name as display_name",
            "normalized_name",
            *(
                column
                for column in self.rules.context
                if column in entity_table.schema.names
            ),
            "now as created_at",
            "turn as minted_turn",
        )
        pending_reviews = self.store.read("entity_review_queue").where(
            "status = 'pending'"
        )
        # Review ids are derived from the mapping key and candidate, so a rejected match is not queued again.
        new_reviews = (
            decisions.where("status = 'queued_for_review'")
            .join(pending_reviews, list(MAPPING_KEY), "left_anti")
            .withColumn(
                "review_id", generate_id("review", *MAPPING_KEY, "candidate_id")
            )
            .selectExpr(
                "review_id",
                *MAPPING_KEY,
                "name as candidate_name",
                "candidate_id as candidate_canonical_id",
                "candidate_display_name",
                "score as match_score",
                "now as created_at",
            )
        )
        return [
            Insert("id_mappings", mappings),
            Insert(entity_table.name, new_entities),
            Insert("entity_review_queue", new_reviews),
            *build_index_appends(
                self.index, self.rules, self.decisions.where("status = 'new'")
            ),
        ]


def get_first_records(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first record with a non-null id and name for each `source` and `source_id`."""
    return earliest_per_key(
        records.where("source_id is not null and name is not null"), SOURCE_KEY, order
    )


def _with_known_ids(
    store: Store, first_records: DataFrame, entity_type: str, order: Sequence[str]
) -> DataFrame:
    """Add each id's mapping, override and `turn` sort key, plus a normalized name and generated id for unknown ids."""
    for table, column in (
        ("id_mappings", "mapped_id"),
        ("manual_overrides", "override_id"),
    ):
        known_ids = filter_mappings(store.read(table), entity_type).toDF(
            *SOURCE_KEY, column
        )
        first_records = first_records.join(known_ids, list(SOURCE_KEY), "left")
    return first_records.select(
        "*",
        F.expr(
            f"cast(array({store.pointer.number}, {', '.join(order)}) as array<bigint>) as turn"
        ),
        normalize_name(F.expr(f"if({_IS_UNKNOWN}, name, null)")).alias(
            "normalized_name"
        ),
        F.when(F.expr(_IS_UNKNOWN), generate_id(entity_type, *SOURCE_KEY)).alias(
            "own_id"
        ),
    )


def resolve(
    store: Store,
    records: DataFrame,
    rules: MatchRules,
    order: Sequence[str],
    entities: DataFrame | None = None,
) -> Resolution:
    """Resolve each id in `records` using its first record, without writing to the store.

    `records` has `source`, `source_id`, `name`, any of the rules' context columns, and integer `order` columns
    that never tie across ids. Score ties go to the stored candidate with the smallest id, then to the one created
    first, in this batch or an earlier one. `entities` replaces the store's canonical table, so callers can add
    context columns or supply multiple rows per entity.
    """
    if entities is None:
        entities = store.read(CANONICAL_TABLES[rules.entity_type].name)
    missing_columns = [
        column for column in rules.context if column not in records.columns
    ]
    records = records.withColumns(
        {
            name: F.lit(None).cast(entities.schema[name].dataType)
            for name in missing_columns
        }
    )
    ids, unknown_count = materialize_with_count(
        _with_known_ids(
            store, get_first_records(records, order), rules.entity_type, order
        ),
        _IS_UNKNOWN,
    )
    index = open_index(store, rules.entity_type)
    if unknown_count:
        ids = ids.join(
            find_best_candidates(
                ids.where(_IS_UNKNOWN), unknown_count, entities, rules, index
            ),
            "turn",
            "left",
        )
    else:
        ids = ids.withColumn("candidate", F.lit(None).cast(CANDIDATE_TYPE))

    status_sql = f"""case
        when mapped_id is not null then 'exact'
        when override_id is not null then 'manual'
        when candidate is null then 'new'
        when candidate.score >= {rules.accept} then 'fuzzy_auto'
        else 'queued_for_review' end"""
    canonical_id_sql = "coalesce(mapped_id, override_id, candidate.id, own_id)"
    decisions = ids.selectExpr("*", f"{status_sql} as status").selectExpr(
        *records.columns,
        "turn",
        "normalized_name",
        "status",
        f"coalesce(candidate.score, {CERTAIN_MATCH_SCORE}) as score",
        f"if(status = 'queued_for_review', null, {canonical_id_sql}) as canonical_id",
        "if(status = 'queued_for_review', candidate.id, null) as candidate_id",
        "if(status = 'queued_for_review', candidate.name, null) as candidate_display_name",
    )
    return Resolution(store, rules, materialize(decisions), index)
