"""Window index of the canonical names, persisted in the store so that small loads do not have to recompute it.

Windows are keyed by name rather than by entity, so the index stays valid when entities are merged. Names written
outside the resolver are backfilled by the first load that searches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchweave.identity.scoring import MatchRules, assign_blocks
from matchweave.operators.similarity import INDEX_COLUMNS, TEXT_KEY, WindowIndex
from matchweave.store import Append, Store, Table
from matchweave.workspace import union_all

NAME_WINDOWS = {
    entity_type: Table(f"{entity_type}_name_windows", INDEX_COLUMNS)
    for entity_type in ("team", "player")
}


def open_index(store: Store, entity_type: str) -> WindowIndex:
    store.declare(NAME_WINDOWS[entity_type])
    return WindowIndex(store.read(NAME_WINDOWS[entity_type].name))


def build_index_appends(
    index: WindowIndex, rules: MatchRules, new_entities: DataFrame
) -> list[Append]:
    """Build appends that index the names of `new_entities` and any stored names a search found to be unindexed."""
    if (unindexed := index.lacking()) is None:
        return []
    candidate_blocks = [
        assign_blocks(new_entities, rules, threshold, "offer", "0")
        for threshold in {rules.review, rules.accept}
    ]
    texts = (
        rows.select(*TEXT_KEY)
        for rows in (*candidate_blocks, unindexed.where("offered_leader.is_stored"))
    )
    return [
        Append(
            NAME_WINDOWS[rules.entity_type].name, WindowIndex.rows_for(union_all(texts))
        )
    ]
