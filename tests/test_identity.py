"""Test the store state produced by entity resolution, curation and merging."""

import random
from datetime import date
from itertools import combinations
from string import ascii_lowercase
from unittest import mock

import pytest

from matchweave.identity import crowds, curation, duplicates, minting
from matchweave.identity.mappings import lookup_canonical_id
from matchweave.identity.resolver import resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.plans import identities
from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.sources.state import STATE_SCHEMAS, with_normalized_names
from matchweave.store import Store
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.rows import (
    KICKOFF,
    RUN_AT,
    make_entity,
    make_mapping,
    make_match,
    make_price,
)
from tests.support import collect_dicts, create_df, collect_tuples


def records(*rows):
    return [
        {"record_id": record_id, "source": "wire", "source_id": str(record_id), **row}
        for record_id, row in enumerate(rows)
    ]


def test_each_decision_type_is_persisted_idempotently(spark, tmp_path, store):
    team_context = {"country": "England", "league": "Premier League"}
    names = (
        "Anything",
        "Anything Else",
        "Manchester United",
        "Man United",
        "Man Utd",
        "MAN-UTD",
    )
    tables = {
        "team_records": records(*({"name": name, **team_context} for name in names)),
        "canonical_entities": [
            make_entity("team_united", "Manchester United FC", **team_context)
        ],
        "id_mappings": [make_mapping("team", "wire", "0", "team_kept")],
        "curator_actions": [
            {
                "action_id": n,
                "action": "override",
                **make_mapping("team", "wire", str(n), "team_chosen"),
            }
            for n in (0, 1)
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    first_run = collect_tuples(
        identities.resolve_teams(spark, data_dir, store.path),
        "source_id",
        "status",
        "canonical_id",
    )
    generated_id = first_run[4][2]
    assert first_run == [
        ("0", "exact", "team_kept"),
        ("1", "manual", "team_chosen"),
        ("2", "fuzzy_auto", "team_united"),
        ("3", "queued_for_review", None),
        ("4", "new", generated_id),
        ("5", "fuzzy_auto", generated_id),
    ]
    confidences = collect_tuples(store.read("id_mappings"), "source_id", "confidence")
    assert confidences == [
        ("0", None),
        ("1", 1.0),
        ("2", 1.05),
        ("4", 1.0),
        ("5", 1.05),
    ]
    canonical_teams = collect_tuples(
        store.read("canonical_teams"),
        "canonical_id",
        "display_name",
        "normalized_name",
        "league",
    )
    assert (generated_id, "Man Utd", "man utd", "Premier League") in canonical_teams
    queued_reviews = collect_tuples(
        store.read("entity_review_queue"),
        "candidate_name",
        "candidate_display_name",
        "status",
        "created_at",
    )
    assert queued_reviews == [("Man United", "Manchester United FC", "pending", RUN_AT)]

    pointer_before = store.pointer
    second_run = collect_tuples(
        identities.resolve_teams(spark, data_dir, store.path),
        "source_id",
        "canonical_id",
    )
    assert second_run == [
        (source_id, canonical_id) for source_id, _, canonical_id in first_run
    ]
    assert store.pointer == pointer_before


def test_long_chain_of_similar_names_alternates_between_new_and_queued(spark, store):
    text = "".join(chr(ord("一") + offset) for offset in range(140))
    chain_df = create_df(
        spark,
        "n int, source string, source_id string, name string",
        [(n, "a", str(n), text[2 * n :][:10]) for n in range(60)],
    )
    decisions_df = resolve(store, chain_df, TEAM_RULES, ["n"]).decisions
    assert [
        status for _, status in sorted(collect_tuples(decisions_df, "n", "status"))
    ] == ["new", "queued_for_review"] * 30


def test_thousands_of_duplicate_names_create_one_team(spark, store, without_broadcast):
    duplicates_df = spark.range(3_000).selectExpr(
        "id",
        "'a' source",
        "string(id) source_id",
        "'United' name",
        "string(id % 500) league",
    )
    decisions_df = resolve(store, duplicates_df, TEAM_RULES, ["id"]).decisions
    assert collect_tuples(
        decisions_df.groupBy("status", "canonical_id").count(), "status", "count"
    ) == [("fuzzy_auto", 2_999), ("new", 1)]


@pytest.fixture
def crowded_teams(monkeypatch):
    """Return random names and two clusters of misspellings, lowering thresholds so the clusters count as dense."""
    monkeypatch.setattr(crowds, "FEW_ROWS", 50)
    monkeypatch.setattr(minting, "ONE_SEARCH_IDS", 50)
    monkeypatch.setattr(crowds, "CROWDED_PARTNERS", 10)
    rng = random.Random(1)

    def add_typos(name):
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            position = rng.randrange(1, len(name))
            name = (
                name[:position]
                + rng.choice(ascii_lowercase)
                + name[position + rng.randrange(2) :]
            )
        return name

    names = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(40)]
    names += [
        add_typos(base_name)
        for base_name in ["zobrakiawanderersclub"] * 150
        + ["plovnytowndockersunion"] * 100
    ]
    return records(
        *({"name": name, "country": rng.choice(["Norland", None])} for name in names)
    )


def test_dense_cluster_resolution_matches_sequential_reference(
    spark, tmp_path, store, crowded_teams, monkeypatch
):
    possibly_new_spy = mock.Mock(wraps=minting._possibly_new)
    monkeypatch.setattr(minting, "_possibly_new", possibly_new_spy)
    decisions_df = resolve(
        store,
        create_df(spark, RAW_SCHEMAS["team_records"], crowded_teams),
        TEAM_RULES,
        ["record_id"],
    ).decisions
    expected = brute_force.ReferenceStore(write_tables(tmp_path / "empty", {})).resolve(
        "team", crowded_teams
    )
    assert set(
        collect_tuples(decisions_df, "source", "source_id", "status", "score")
    ) == {(*key, *decision[:2]) for key, decision in expected.items()}
    assert possibly_new_spy.called


def test_dense_near_duplicate_clustering_matches_all_pairs_reference(
    spark, crowded_teams, monkeypatch
):
    edges_between_spy = mock.Mock(wraps=duplicates._edges_between)
    monkeypatch.setattr(duplicates, "_edges_between", edges_between_spy)
    entities = [
        make_entity(f"team_{team['source_id']}", team["name"], **team)
        for team in crowded_teams
    ]
    clusters_df = duplicates.cluster_entities(
        with_normalized_names(
            create_df(spark, STATE_SCHEMAS["canonical_entities"], entities)
        )
    )
    edges = [
        (a["canonical_id"], b["canonical_id"])
        for a, b in combinations(entities, 2)
        if brute_force.score("team", a, b) >= 90
    ]
    expected = {
        (member, min(component))
        for component in brute_force.find_connected_components(edges)
        for member in component
    }
    assert set(collect_tuples(clusters_df, "canonical_id", "cluster_id")) == expected
    assert edges_between_spy.call_count > 2


def test_squad_context_matches_abbreviated_name_and_queues_ambiguous_name(
    spark, tmp_path
):
    birth_date = date(1999, 1, 1)
    tables = {
        "player_records": records(
            {"name": "Jaskan Gryfoska", "team_source_id": "north"},
            {"name": "Jas. Gryfoska", "team_source_id": "north"},
            {"name": "Jaskan Gryfoska", "team_source_id": "south"},
            {
                "name": "Jaskan Gryfoska",
                "team_source_id": "south",
                "date_of_birth": birth_date,
            },
        ),
        "canonical_entities": [
            make_entity("player_1", "Jaskan Gryfoska", date_of_birth=birth_date)
        ],
        "id_mappings": [
            make_mapping("player", "wire", "0", "player_1"),
            *(
                make_mapping("team", "wire", team, f"team_{team}")
                for team in ("north", "south")
            ),
        ],
    }
    data_dir = write_tables(tmp_path, tables)

    def collect_statuses(job):
        return [
            status
            for _, status in collect_tuples(job(spark, data_dir), "source_id", "status")
        ]

    assert collect_statuses(identities.resolve_players) == [
        "exact",
        "queued_for_review",
        "fuzzy_auto",
        "fuzzy_auto",
    ]
    assert collect_statuses(identities.resolve_players_by_squad) == [
        "exact",
        "fuzzy_auto",
        "queued_for_review",
        "fuzzy_auto",
    ]


def test_rejections_create_entities_without_attributes_and_decisions_are_idempotent(
    spark, awkward_dir, store
):
    identities.apply_review_decisions(spark, awkward_dir, store.path)
    new_entities = collect_dicts(
        store.read("canonical_teams").unionByName(
            store.read("canonical_players"), allowMissingColumns=True
        )
    )
    assert {
        (row["country"], row["league"], row["date_of_birth"]) for row in new_entities
    } == {(None, None, None)}
    mapped_ids = {
        row["canonical_id"]
        for row in collect_dicts(
            store.read("id_mappings").where("length(canonical_id) > 32")
        )
    }
    assert mapped_ids and mapped_ids <= {row["canonical_id"] for row in new_entities}

    pointer_before = store.pointer
    identities.apply_review_decisions(spark, awkward_dir, store.path)
    assert store.pointer == pointer_before


def test_manual_overrides_and_review_decisions_are_persisted(spark, store):
    names = [
        "Newcastle United",
        "Newcastle Unit",
        "Newcastle Utd",
        "Newcastle Uni",
        "The Magpies",
    ]
    records_df = create_df(
        spark,
        "n int, source string, source_id string, name string",
        [(n, "a", name, name) for n, name in enumerate(names)],
    )
    curation.add_override(store, "team", "a", "The Magpies", "team_chosen")
    store.commit(*resolve(store, records_df, TEAM_RULES, ["n"]).changes(RUN_AT))
    pending_review_ids = dict(
        collect_tuples(
            curation.get_pending_reviews(store.read("entity_review_queue")),
            "source_id",
            "review_id",
        )
    )

    approved_id = curation.decide_review(
        store, pending_review_ids["Newcastle Utd"], True, RUN_AT
    )
    assert (
        curation.decide_review(
            store, pending_review_ids["Newcastle Utd"], False, RUN_AT
        )
        is None
    )
    assert (
        curation.decide_review(
            store, pending_review_ids["Newcastle Uni"], False, RUN_AT, create_new=False
        )
        is None
    )
    id_mappings = dict(
        collect_tuples(store.read("id_mappings"), "source_id", "canonical_id")
    )
    assert id_mappings == {
        **dict.fromkeys(names[:3], approved_id),
        "The Magpies": "team_chosen",
    }
    lookup_results = [
        lookup_canonical_id(store.read("id_mappings"), "team", source, "The Magpies")
        for source in "ab"
    ]
    assert lookup_results == ["team_chosen", None]

    store.commit(*resolve(store, records_df, TEAM_RULES, ["n"]).changes(RUN_AT))
    assert collect_tuples(store.read("entity_review_queue"), "status") == [
        ("approved",),
        ("rejected",),
    ]


def test_match_ids_are_generated_only_once(spark, awkward_dir, store):
    first_df, second_df = (
        identities.resolve_matches(spark, awkward_dir, store.path) for _ in range(2)
    )
    assert {status for (status,) in collect_tuples(first_df, "status")} == {
        "exact",
        "new",
    }
    assert {status for (status,) in collect_tuples(second_df, "status")} == {"exact"}
    assert collect_tuples(
        first_df, "source", "source_id", "canonical_id"
    ) == collect_tuples(second_df, "source", "source_id", "canonical_id")


def test_merging_teams_deduplicates_matches_and_remaps_fact_tables(spark, tmp_path):
    weather = {
        "payload_id": 1,
        "source": "sky",
        "kickoff_utc": KICKOFF,
        "hourly": {"time": ["2026-03-01T15:00"]},
    }
    tables = {
        "canonical_entities": [
            make_entity("team_a", "Zobrak"),
            make_entity("team_b", "Zöbrak FC"),
            make_entity("team_c", "Plovny"),
        ],
        "id_mappings": [
            *(
                make_mapping("team", source, "1", team)
                for source, team in (("feed", "team_a"), ("wire", "team_b"))
            ),
            *(
                make_mapping("team", source, "2", "team_c")
                for source in ("feed", "wire")
            ),
            make_mapping("match", "wire", "2", "match_2"),
        ],
        "curator_actions": [
            {
                "action_id": 1,
                "action": "override",
                **make_mapping("team", "other", "1", "team_b"),
            }
        ],
        "stored_matches": [make_match(1), make_match(2, source="wire")],
        "odds_log": [
            make_price(row_id=1),
            make_price(row_id=2, match_canonical_id="match_2"),
            make_price(row_id=3, match_canonical_id="match_2", selection="away"),
        ],
        "weather_payloads": [{**weather, "match_canonical_id": "match_2"}],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    store = Store(spark, str(tmp_path / "store"))
    assert collect_tuples(
        identities.rewrite_merged_ids(spark, data_dir, store.path)
    ) == [
        ("canonical_teams", "team_b", "team_a", 0, 1, 1),
        ("manual_overrides", "team_b", "team_a", 1, 0, 1),
        ("matches", "match_2", "match_1", 1, 0, 2),
        ("odds_snapshots", "match_2", "match_1", 2, 0, 2),
        ("weather_records", "match_2", "match_1", 1, 0, 1),
    ]
    assert collect_tuples(
        store.read("canonical_teams"), "canonical_id", "display_name"
    ) == [
        ("team_a", "Zobrak"),
        ("team_c", "Plovny"),
    ]
    # Rows 1 and 2 share a key after the merge, so deduplication keeps the later one.
    assert collect_tuples(
        store.read("odds_snapshots"), "match_canonical_id", "row_id"
    ) == [("match_1", 2), ("match_1", 3)]
    assert collect_tuples(store.read("weather_records"), "match_canonical_id") == [
        ("match_1",)
    ]
    assert collect_tuples(store.read("manual_overrides"), "canonical_id") == [
        ("team_a",)
    ]
    assert set(collect_tuples(store.read("id_mappings"), "canonical_id")) == {
        ("team_a",),
        ("team_c",),
        ("match_1",),
    }
    assert identities.rewrite_merged_ids(spark, data_dir, store.path).isEmpty()
