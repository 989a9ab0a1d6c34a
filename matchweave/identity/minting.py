"""Determine which unmapped ids become new entities, and find the best candidate entity for each of the rest.

An id is new if neither a stored entity nor an earlier new id matches it at the review threshold. Each input row has a
`turn` (processing order), `own_id` (its canonical id if new), `name`, `normalized_name` and the rules' context columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.crowds import sample_dense_cluster_members
from matchweave.identity.scoring import MatchRules, assign_blocks, similar_items
from matchweave.operators.first_come import first_come_winners
from matchweave.operators.lookup import lookup
from matchweave.operators.picking import earliest_per_key
from matchweave.operators.similarity import WindowIndex
from matchweave.workspace import materialize, materialize_with_count, union_all

CANDIDATE_TYPE = "struct<score: double, id: string, name: string>"
# Every search scans all stored names. Up to this many ids, an extra accept-threshold search costs more than it saves.
ONE_SEARCH_IDS = 2_000

# Entities sort by creation order, then by id. Externally created entities have an empty `turn`, which sorts first.
_STORED_ENTITY = "struct(coalesce(minted_turn, array()) turn, canonical_id id, display_name name, true is_stored)"
_INCOMING_ENTITY = "struct(turn, own_id id, name, false is_stored)"
_MAX_CLUSTER_MEMBERS_SAMPLED = 1_000
_MAX_CLUSTER_MEMBERS_RESOLVED = 16


def _build_probe_blocks(
    ids: DataFrame, rules: MatchRules, min_score: float | None = None
) -> DataFrame:
    return assign_blocks(
        ids, rules, min_score or rules.review, "probe", "turn"
    ).withColumn("turn", F.col("member"))


def _build_candidate_blocks(ids: DataFrame, rules: MatchRules) -> DataFrame:
    """Build candidate blocks for searches at both the review threshold and the accept (auto-link) threshold."""
    return union_all(
        assign_blocks(ids, rules, threshold, "offer", _INCOMING_ENTITY)
        for threshold in {rules.review, rules.accept}
    )


def _sample_dense_clusters(
    ids: DataFrame, id_count: int, rules: MatchRules
) -> DataFrame | None:
    return sample_dense_cluster_members(
        ids, id_count, rules, rules.review, "turn", _MAX_CLUSTER_MEMBERS_SAMPLED
    )


def _find_unmatched_ids(
    ids: DataFrame, pairs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return ids with no match in `pairs`, keeping the earliest per name and context since only it can be new."""
    matched = lookup(
        _build_probe_blocks(ids, rules), pairs.select("item"), ["item"], "left_semi"
    )
    return earliest_per_key(ids, [*rules.context, "normalized_name"], ["turn"]).join(
        matched, "turn", "left_anti"
    )


def _build_new_entity_blocks(
    unmatched_ids: DataFrame, pairs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the candidate blocks of the unmatched ids that become new entities, given the `pairs` among them."""
    earlier_matches = lookup(
        _build_probe_blocks(unmatched_ids, rules), pairs, ["item"], "inner"
    ).where("offered_leader.turn < turn")
    candidate_blocks = _build_candidate_blocks(unmatched_ids, rules).select(
        "member.turn", "item", "member"
    )
    return first_come_winners(
        earlier_matches.selectExpr("turn", "offered_item as item"), candidate_blocks
    )


def _possibly_new(ids: DataFrame, stored: DataFrame, rules: MatchRules) -> DataFrame:
    """Return a superset of the new ids, pruned until it contains no dense cluster.

    Ids with a stored candidate are dropped first. Then, while a dense cluster remains, the ids up to its first few
    members are resolved, and later ids that match one of the new entities are dropped too. The batch size doubles
    on each iteration, up to the sample limit.
    """
    new_id_batches = []
    candidate_blocks = stored
    batch_size = _MAX_CLUSTER_MEMBERS_RESOLVED
    while True:
        pairs = similar_items(
            _build_probe_blocks(ids, rules), candidate_blocks, nearest_of="true"
        )
        ids, id_count = materialize_with_count(_find_unmatched_ids(ids, pairs, rules))
        cluster_sample = _sample_dense_clusters(ids, id_count, rules)
        if cluster_sample is None:
            return union_all([*new_id_batches, ids])
        cutoff = cluster_sample.orderBy("turn").take(batch_size)[-1].turn
        is_in_batch = F.col("turn") <= F.lit(cutoff).cast("array<bigint>")
        batch = ids.where(is_in_batch)
        ids = ids.where(~is_in_batch)
        new_entity_blocks = _build_new_entity_blocks(
            batch,
            similar_items(
                _build_probe_blocks(batch, rules), _build_candidate_blocks(batch, rules)
            ),
            rules,
        )
        new_id_batches.append(
            materialize(batch.join(new_entity_blocks, "turn", "left_semi"))
        )
        candidate_blocks = _build_candidate_blocks(new_id_batches[-1], rules)
        batch_size = min(2 * batch_size, _MAX_CLUSTER_MEMBERS_SAMPLED)


def find_best_candidates(
    ids: DataFrame,
    id_count: int,
    entities: DataFrame,
    rules: MatchRules,
    index: WindowIndex,
) -> DataFrame:
    """Return the best `candidate` among stored and earlier new entities for each id that is not new, keyed by `turn`.

    A search at the review threshold compares far more names than one at the accept threshold. An id that matches a
    stored entity at the accept threshold is not new, and only a match at least as close can outrank that entity, so it
    skips the review-threshold search. Small batches run only the review-threshold search, with the same result.
    """
    stored = assign_blocks(entities, rules, rules.review, "offer", _STORED_ENTITY)
    search = partial(similar_items, index=index, nearest_of="offered_leader.is_stored")
    unresolved = ids
    unresolved_count = id_count
    probes = _build_probe_blocks(ids, rules)
    search_results = []
    if id_count > ONE_SEARCH_IDS:
        accept_probes = _build_probe_blocks(ids, rules, rules.accept)
        search_results.append(
            search(
                accept_probes,
                assign_blocks(entities, rules, rules.accept, "offer", _STORED_ENTITY),
            )
        )
        linked = (
            lookup(accept_probes, search_results[0], ["item"], "left_semi")
            .selectExpr("turn", "true as links")
            .distinct()
        )
        ids, unresolved_count = materialize_with_count(
            ids.join(linked, "turn", "left"), "links is null"
        )
        unresolved = ids.where("links is null")
        probes = _build_probe_blocks(unresolved, rules).union(
            _build_probe_blocks(ids.where("links"), rules, rules.accept)
        )
    possibly_new_ids = (
        unresolved
        if _sample_dense_clusters(unresolved, unresolved_count, rules) is None
        else _possibly_new(unresolved, stored, rules)
    )
    if unresolved_count:
        search_results.append(
            search(
                probes, stored.union(_build_candidate_blocks(possibly_new_ids, rules))
            )
        )
    pairs = union_all(search_results)
    stored_pairs = pairs.where("offered_leader.is_stored")
    incoming_pairs = pairs.where("not offered_leader.is_stored")

    new_entity_blocks = _build_new_entity_blocks(
        _find_unmatched_ids(possibly_new_ids, stored_pairs, rules),
        incoming_pairs,
        rules,
    )
    earliest_new_entities = new_entity_blocks.groupBy(
        F.col("item").alias("offered_item")
    ).agg(F.min("member").alias("entity"))
    stored_candidates = stored_pairs.selectExpr(
        "item", "ratio", "offered_leader as entity"
    )
    candidates = earliest_per_key(
        stored_candidates, ["item"], [F.expr("-ratio"), "entity"]
    ).union(
        incoming_pairs.join(earliest_new_entities, "offered_item").select(
            stored_candidates.columns
        )
    )
    return (
        lookup(probes, candidates, ["item"], "inner")
        .where("entity.turn < turn")
        .selectExpr("turn", "ratio + bonus as score", "entity")
        .groupBy("turn")
        .agg(
            F.expr(
                "min_by(struct(score, entity.id, entity.name), (-score, entity)) as candidate"
            )
        )
    )
