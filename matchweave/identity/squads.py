"""Resolve players using their team as an additional context feature.

Matching on name and birth date fails in two ways when the birth date is missing: an abbreviated name scores too
low to link, and a different player with the same name links too easily. A matching team adds a bonus. Conflicting
teams incur a penalty just large enough to send a name-only match to review, while a matching name and birth date
still link a player who has transferred.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.identity.resolver import Resolution, resolve
from matchweave.identity.scoring import PLAYER_RULES, ContextFeature
from matchweave.store import Store
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize

SQUAD_RULES = replace(
    PLAYER_RULES,
    clues=(*PLAYER_RULES.clues, ContextFeature("team_canonical_id", 6, conflict=-7)),
)


def resolve_by_squad(store: Store, player_records: DataFrame) -> Resolution:
    """Resolve player records, treating each canonical player as a candidate in every team their mapped ids appear in."""
    mappings = store.read("id_mappings")
    profiles = player_records.select(
        "record_id", *SOURCE_KEY, "name", "date_of_birth", "team_source_id"
    )
    records_with_team = materialize(
        with_canonical_ids(
            profiles,
            filter_mappings(mappings, "team"),
            team_canonical_id="team_source_id",
        )
    )
    player_teams = (
        with_canonical_ids(
            records_with_team,
            filter_mappings(mappings, "player"),
            canonical_id="source_id",
        )
        .select("canonical_id", "team_canonical_id")
        .dropna()
        .distinct()
    )
    entities = materialize(
        store.read("canonical_players").join(player_teams, "canonical_id", "left")
    )
    return resolve(store, records_with_team, SQUAD_RULES, ["record_id"], entities)
