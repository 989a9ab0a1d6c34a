"""Check name-matching jobs against a sequential, all-pairs reference implementation."""

import itertools
import statistics
from collections import Counter, defaultdict
from datetime import date, timezone
from functools import partial
from operator import itemgetter

import pytest

from matchweave.plans import identities, loads
from matchweave.sources.matches import MATCH_DETAILS
from matchweave.sources.selection import FeedFilter
from matchweave.store.catalog import CORE_TABLES, INJURY_STATUSES
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.brute_force import (
    THRESHOLDS,
    ReferenceStore,
    read_first_records,
    read_stored_entities,
    apply_upserts,
)
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_dicts,
    run_named_query,
    utc,
)


def build_decision_rows(entity_type, decisions):
    columns = (
        "source",
        "source_id",
        "status",
        "score",
        f"{entity_type}_ref",
        "candidate_ref",
    )
    return [
        dict(zip(columns, (*key, *decision))) for key, decision in decisions.items()
    ]


def assert_resolved(rows, entity_type, decisions):
    ids = {(row[f"{entity_type}_ref"], row.pop("canonical_id")) for row in rows}
    assert_same_rows(rows, build_decision_rows(entity_type, decisions))
    assert (
        len(ids)
        == len({ref for ref, _ in ids})
        == len({canonical_id for _, canonical_id in ids})
    )
    assert all(
        ref == id_ or (ref.startswith("new:") and id_.startswith(f"{entity_type}_"))
        for ref, id_ in ids
    )


def candidates(data_dir, entity_type):
    reference = ReferenceStore(data_dir)
    for record in read_first_records(data_dir, entity_type):
        key = {"source": record["source"], "source_id": record["source_id"]}
        if (entity_type, *key.values()) not in reference.mappings:
            scored = [
                (brute_force.score(entity_type, record, entity), entity)
                for entity in reference.entities[entity_type]
            ]
            for rank, (score, entity) in enumerate(
                sorted(scored, key=lambda candidate: -candidate[0]), start=1
            ):
                if score >= THRESHOLDS[entity_type][1]:
                    ratio = brute_force.name_ratio(record["name"], entity["name"])
                    yield {
                        **key,
                        "canonical_id": entity["canonical_id"],
                        "ratio": ratio,
                        "score": score,
                        "candidate_rank": rank,
                    }


@pytest.mark.parametrize("job", [identities.normalize_names])
def test_normalize_names(data_dir, result):
    names_sql = """
        select name from team_records union select name from player_records
        union select display_name from canonical_entities"""
    rows = query_duckdb(data_dir, f"from ({names_sql}) where name is not null")
    expected = [
        {**row, "normalized_name": brute_force.normalize_name(row["name"])}
        for row in rows
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("entity_type", "job"),
    [
        ("team", identities.score_team_candidates),
        ("player", identities.score_player_candidates),
    ],
)
def test_candidate_scores(data_dir, entity_type, result):
    assert_same_rows(result, list(candidates(data_dir, entity_type)))


@pytest.mark.parametrize("job", [identities.approx_name_candidates])
def test_finds_all_candidates_meeting_accept_threshold(data_dir, result):
    expected = [
        {
            "entity_type": entity_type,
            **{
                name: row[name]
                for name in ("source", "source_id", "canonical_id", "score")
            },
        }
        for entity_type, (accept_threshold, _) in THRESHOLDS.items()
        for row in candidates(data_dir, entity_type)
        if row["score"] >= accept_threshold
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("entity_type", "job"),
    [("team", identities.resolve_teams), ("player", identities.resolve_players)],
)
def test_resolution(data_dir, entity_type, result):
    decisions = ReferenceStore(data_dir).resolve(
        entity_type, read_first_records(data_dir, entity_type)
    )
    assert_resolved(result, entity_type, decisions)


@pytest.mark.parametrize("job", [identities.resolve_players_by_squad])
def test_resolution_by_squad(data_dir, result):
    reference = ReferenceStore(data_dir)

    def with_squad(record):
        return {
            **record,
            "squad": reference.mappings.get(
                ("team", record["source"], record["team_source_id"])
            ),
        }

    squads = {}
    for record in map(
        with_squad,
        query_duckdb(
            data_dir, "select source, source_id, team_source_id from player_records"
        ),
    ):
        if record["squad"]:
            squads.setdefault(
                reference.mappings.get(
                    ("player", record["source"], record["source_id"])
                ),
                set(),
            ).add(record["squad"])
    reference.entities["player"] = [
        {**player, "squad": squad}
        for player in reference.entities["player"]
        for squad in squads.get(player["canonical_id"], [None])
    ]
    decisions = reference.resolve(
        "player", map(with_squad, read_first_records(data_dir, "player"))
    )
    assert_resolved(result, "player", decisions)


def group_connected_rows(rows, are_neighbours):
    pairs = (pair for pair in itertools.combinations(rows, 2) if are_neighbours(*pair))
    return brute_force.find_connected_components(
        (a["canonical_id"], b["canonical_id"]) for a, b in pairs
    )


def cluster_entities(data_dir, entity_type):
    accept_threshold, _ = THRESHOLDS[entity_type]
    return group_connected_rows(
        read_stored_entities(data_dir, entity_type),
        lambda a, b: brute_force.score(entity_type, a, b) >= accept_threshold,
    )


@pytest.mark.parametrize("job", [identities.cluster_canonical_entities])
def test_clusters(data_dir, result):
    expected = [
        {
            "canonical_id": member,
            "entity_type": entity_type,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
        }
        for entity_type in THRESHOLDS
        for cluster in cluster_entities(data_dir, entity_type)
        for member in cluster
    ]
    assert_same_rows(result, expected)


def relink_reference_placeholders(reference, xg, survivors, matches_by_teams):
    polls = {
        (poll["source"], poll["event_id"]): poll
        for poll in run_named_query(reference.data_dir, "valid_polls", "poll_id")
    }
    events = [
        (*key, row["home_team"], row["away_team"], row["starts_at"], 12)
        for key, row in polls.items()
    ]
    results = run_named_query(reference.data_dir, "extract_xg_results", "page_id, pos")
    results = {(row["source"], row["match_source_id"]): row for row in results}
    events += [
        (*key, row["home_id"], row["away_id"], row["played_at"], 36)
        for key, row in results.items()
    ]
    mapped_ids = {*reference.mappings.values(), *(row["match_ref"] for row in xg)}
    placeholder_ids = mapped_ids - {
        match["canonical_id"] for match in reference.matches.values()
    }
    for source, event_id, *team_keys, event_time, tolerance_hours in events:
        teams = tuple(
            survivors.get(team, team)
            for team in (
                reference.mappings.get(("team", source, key)) for key in team_keys
            )
        )
        nearby_matches = [
            (abs(match["kickoff_utc"] - event_time), match["canonical_id"])
            for match in matches_by_teams.get(teams, [])
            if all(teams)
            and abs(
                match["kickoff_utc"].timestamp() // 3600
                - event_time.timestamp() // 3600
            )
            <= tolerance_hours
        ]
        if nearby_matches and reference.match_ref(source, event_id) in placeholder_ids:
            yield reference.match_ref(source, event_id), survivors.get(
                min(nearby_matches)[1], min(nearby_matches)[1]
            )


def build_expected_merge_report(table_name, rows, survivors):
    def get_canonical_ids(row):
        return {row[column] for column in row if column.endswith("canonical_id")}

    rows_by_new_key = defaultdict(list)
    keys = next(table.keys for table in CORE_TABLES if table.name == table_name)
    for row in rows:
        old_key = tuple(row[key] for key in keys)
        new_key = tuple(
            (
                survivors.get(row[key], row[key])
                if key.endswith("canonical_id")
                else row[key]
            )
            for key in keys
        )
        rows_by_new_key[new_key].append(
            ((-row.get("row_id", 0), old_key != new_key, old_key), row)
        )
    deduplicated_rows = [
        min(ranked, key=itemgetter(0))[1] for ranked in rows_by_new_key.values()
    ]
    counts_before, counts_retained = (
        Counter(old_id for row in row_set for old_id in get_canonical_ids(row))
        for row_set in (rows, deduplicated_rows)
    )
    counts_after = Counter(
        new_id
        for row in deduplicated_rows
        for new_id in {
            survivors.get(old_id, old_id) for old_id in get_canonical_ids(row)
        }
    )
    for old_key in (
        old_id for old_id in counts_before if survivors.get(old_id, old_id) != old_id
    ):
        yield table_name, old_key, survivors[old_key], counts_retained[
            old_key
        ], counts_before[old_key] - counts_retained[old_key], counts_after[
            survivors[old_key]
        ]


FEEDS = ("match_pages", "xg_pages", "odds_polls", "weather_payloads")


def write_tables_across_weeks(data_dir, output_dir):
    """Copy the tables with feed fetch times spread across both sides of each cutoff, out of ID order."""
    state_tables = (
        "stored_matches",
        "id_mappings",
        "canonical_entities",
        "review_queue",
        "curator_actions",
    )
    tables = {
        name: query_duckdb(data_dir, f"from {name}") for name in FEEDS + state_tables
    }
    fetch_times = (
        "2026-03-25",
        "2026-03-17 23:59:59",
        "2026-03-24 23:59:59",
        "2026-03-01",
        "2026-03-18",
    )
    for row in itertools.chain.from_iterable(map(tables.get, FEEDS)):
        row["fetched_at"] = utc(
            fetch_times[next(iter(row.values())) % len(fetch_times)]
        )
    return write_tables(output_dir, tables)


def write_tables_fetched_between(data_dir, output_dir, since, until):
    tables = {}
    for feed in FEEDS:
        tables[feed] = [
            row
            for row in query_duckdb(data_dir, f"from {feed}")
            if utc(since) <= row["fetched_at"] < utc(until)
        ]
    return write_tables(output_dir, tables)


def test_scheduled_runs_upsert_incrementally(spark, data_dir, tmp_path):
    def index_matches(keys):
        rows = map(reference.matches.get, keys)
        return {
            key: (row["canonical_id"], itemgetter(*MATCH_DETAILS)(row))
            for key, row in zip(keys, rows)
        }

    def index_facts(writes, key_length):
        rows = (tuple(row.values()) for row in writes)
        return {
            row[:key_length]: (row[1], repr(row[key_length:]).replace("-0.0,", "0.0,"))
            for row in rows
        }

    data_dir = write_tables_across_weeks(data_dir, tmp_path / "landed")
    result = collect_dicts(loads.run_scheduled_loads(spark, data_dir))
    reference = ReferenceStore(data_dir)
    expected = []
    tables = defaultdict(dict, matches=index_matches(reference.matches))
    for run_number, date_range in enumerate(
        itertools.pairwise(["1000-01-01", "2026-03-18", "2026-03-25", "9000-01-01"]), 1
    ):
        reference.data_dir = write_tables_fetched_between(
            data_dir, tmp_path / str(run_number), *date_range
        )
        reference.load_matches()
        parsed = run_named_query(reference.data_dir, "parse_match_pages")
        for table_name, written in {
            "matches": index_matches(
                {(row["source"], row["source_id"]) for row in parsed}
            ),
            "xg_records": index_facts(reference.xg_writes(), 3),
            "odds_snapshots": index_facts(reference.odds_writes(), 6),
            "weather_records": index_facts(
                run_named_query(reference.data_dir, "ingest_weather"), 2
            ),
        }.items():
            stored = tables[table_name]
            outcome_counts = Counter(
                (row[0], stored.get(key) and stored[key] == row)
                for key, row in written.items()
            )
            stored |= written
            counts_after = Counter(ref for ref, _ in stored.values())
            for ref in {ref for ref, _ in outcome_counts}:
                expected.append(
                    (
                        run_number,
                        table_name,
                        ref,
                        *(
                            outcome_counts[ref, outcome]
                            for outcome in (None, False, True)
                        ),
                        counts_after[ref],
                    )
                )
    assert len({row[0] for row in expected}) > 1 and all(
        any(row[index] for row in expected) for index in (3, 4)
    )
    assert_same_rows(result, [dict(zip(result[0], row)) for row in expected])


@pytest.mark.parametrize("job", [loads.ingest_match_teams])
def test_match_teams_load(data_dir, result):
    assert_same_rows(result, ReferenceStore(data_dir).load_matches())


@pytest.mark.parametrize("job", [loads.ingest_odds])
def test_odds_load(data_dir, result):
    assert_same_rows(result, apply_upserts(ReferenceStore(data_dir).odds_writes(), 6))


@pytest.mark.parametrize("job", [loads.ingest_xg])
def test_xg_load(data_dir, result):
    assert_same_rows(result, apply_upserts(ReferenceStore(data_dir).xg_writes(), 3))


@pytest.mark.parametrize("job", [loads.ingest_all_sources])
def test_each_load_uses_state_from_previous_loads(data_dir, result):
    reference = ReferenceStore(data_dir)
    reference.load_matches()
    xg = reference.xg_writes()
    odds = reference.odds_writes()
    records = run_named_query(data_dir, "validated_records")

    def count_records(feed, *excluded_reasons):
        return sum(
            record["feed"] == feed and record["reason"] not in excluded_reasons
            for record in records
        )

    fetched_match_count = count_records(
        "match_pages", "unreadable_page", "missing_id", "missing_date"
    )
    usable_payload_count = count_records("weather_payloads", "no_readable_hour")
    outcomes = [
        (
            "matches",
            fetched_match_count,
            len(run_named_query(data_dir, "parse_match_pages")),
            len(reference.matches),
        ),
        (
            "xg",
            count_records("xg_pages", "unreadable_page"),
            len(xg),
            len(apply_upserts(xg, 3)),
        ),
        ("odds", count_records("odds_polls"), len(odds), len(apply_upserts(odds, 6))),
        (
            "weather",
            count_records("weather_payloads"),
            usable_payload_count,
            len(run_named_query(data_dir, "ingest_weather")),
        ),
    ]
    columns = ("job", "records_fetched", "records_stored", "table_rows", "errors")
    assert_same_rows(result, [dict(zip(columns, (*row, []))) for row in outcomes])


@pytest.mark.parametrize("job", [identities.evaluate_match_thresholds])
def test_threshold_accuracy(data_dir, result):
    reference, expected = ReferenceStore(data_dir), []
    for entity_type, max_score in (("team", 105), ("player", 110)):
        entities, best_matches = {
            entity["canonical_id"]: entity for entity in reference.entities[entity_type]
        }, []
        for record in read_first_records(data_dir, entity_type):
            key = (entity_type, record["source"], record["source_id"])
            if (
                true_id := reference.overrides.get(key, reference.mappings.get(key))
            ) in entities:
                negated_score, predicted_id = min(
                    (-brute_force.score(entity_type, record, entity), id_)
                    for id_, entity in entities.items()
                )
                best_matches.append((-negated_score, predicted_id == true_id))
        for threshold in range(THRESHOLDS[entity_type][1], max_score + 1):
            linked = [
                is_correct for score, is_correct in best_matches if score >= threshold
            ]
            precision_recall = (
                sum(linked) / len(population) if population else None
                for population in (linked, best_matches)
            )
            expected.append(
                dict(
                    zip(
                        result[0],
                        (
                            entity_type,
                            threshold,
                            len(best_matches),
                            len(linked),
                            sum(linked),
                            *precision_recall,
                        ),
                    )
                )
            )
    assert any(row["correct"] for row in expected)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", [loads.analyse_loaded_store])
def test_analyses_read_loaded_tables(data_dir, result):
    reference, expected = ReferenceStore(data_dir), []
    reference.load_matches()
    xg = sorted(
        apply_upserts(reference.xg_writes(), 3),
        key=lambda row: row["source"],
        reverse=True,
    )
    xg = {(row["match_ref"], row["team_ref"]): row["xg"] for row in xg}
    weather = {
        row["match_canonical_id"]: row
        for row in run_named_query(data_dir, "ingest_weather", "source desc")
    }
    prices = defaultdict(list)
    for price in sorted(
        apply_upserts(reference.odds_writes(), 6),
        key=lambda row: row["source"],
        reverse=True,
    ):
        prices[price["match_ref"]] += [price] if price["price_decimal"] <= 1000 else []
    for key, match in reference.matches.items():
        ref, implied_probs = match["canonical_id"], defaultdict(dict)
        quotes = [
            price
            for price in prices[ref]
            if price["captured_at"] <= match["kickoff_utc"]
        ]
        for quote in sorted(quotes, key=lambda row: row["captured_at"]):
            if quote["market"] == "1x2":
                implied_probs[quote["bookmaker"]][quote["selection"]] = (
                    1 / quote["price_decimal"]
                )
        fair_probs = [
            {name: prob / sum(book.values()) for name, prob in book.items()}
            for book in implied_probs.values()
        ]
        fair_probs = [book for book in fair_probs if len(book) == 3]
        teams = (
            reference.mappings.get(("team", key[0], match[f"{side}_team_source_id"]))
            for side in ("home", "away")
        )
        values = (
            *(
                match[name]
                for name in ("kickoff_utc", "status", "home_score", "away_score")
            ),
            len(
                set(
                    map(
                        itemgetter(
                            "source", "bookmaker", "market", "selection", "line"
                        ),
                        quotes,
                    )
                )
            ),
            *(
                (
                    statistics.fmean(book[name] for book in fair_probs)
                    if fair_probs
                    else None
                )
                for name in ("home", "draw", "away")
            ),
            *(xg.get((ref, team)) for team in teams),
            *map(weather.get(ref, {}).get, ("temp_c", "condition")),
        )
        expected.append(dict(zip(result[0], (*key, ref, *values))))
    assert all(
        any(row[name] for row in expected)
        for name in ("closing_prices", "home_xg", "temp_c")
    )
    assert_same_rows(result, expected)


NORTHERN_MARCH = FeedFilter(
    season=2025, date_from=date(2026, 3, 1), sport_keys=["north", "football_overseas"]
)


@pytest.mark.parametrize(
    "job", [partial(loads.backfill_from_landing, only=NORTHERN_MARCH)]
)
def test_backfill_writes_only_records_matching_filter(data_dir, result):
    def is_selected(record):
        in_season = not record["reason"] and (record["season_start"] or "").startswith(
            "2025"
        )
        return (
            in_season
            and record["kickoff_utc"].astimezone(timezone.utc).date()
            >= NORTHERN_MARCH.date_from
        )

    reference = ReferenceStore(data_dir)
    page_ids = {
        row["page_id"]
        for row in query_duckdb(data_dir, "from xg_pages where season = '2025'")
    }
    reference.load_matches(is_selected)
    keys = [
        (row["source"], row["source_id"])
        for row in filter(is_selected, run_named_query(data_dir, "match_records"))
    ]
    xg = reference.xg_writes(lambda result: result["page_id"] in page_ids)
    odds = reference.odds_writes(
        lambda poll: poll["sport_key"] in NORTHERN_MARCH.sport_keys
    )
    writes = [("matches", reference.match_ref(*key), *key) for key in keys]
    writes += [("xg_records", row["match_ref"], *list(row.values())[:3]) for row in xg]
    writes += [
        ("odds_snapshots", row["match_ref"], *list(row.values())[:6]) for row in odds
    ]
    write_counts, distinct_counts = (
        Counter(write[:2] for write in batch) for batch in (writes, set(writes))
    )
    assert keys and xg and odds
    expected = [
        dict(zip(result[0], (*group_key, count, distinct_counts[group_key])))
        for group_key, count in write_counts.items()
    ]
    assert_same_rows(result, expected)


def collect_loaded_facts(reference):
    """Return the row values of all five fact tables, keyed by table, owner and remaining key columns."""
    facts = {}
    for record in query_duckdb(
        reference.data_dir, "from player_records order by record_id"
    ):
        source = record["source"]
        player = reference.mappings.get(("player", source, record["source_id"]))
        for row in (record["valuations"] or []) if player else []:
            if row and row["valuation_date"] and row["market_value"] is not None:
                team = reference.mappings.get(("team", source, row["team_source_id"]))
                currency = "EUR" if row["currency"] is None else row["currency"]
                facts["squad_valuations", player, source, row["valuation_date"]] = (
                    team,
                    row["market_value"],
                    currency,
                )
        for row in (record["ratings"] or []) if player else []:
            match = row and reference.mappings.get(
                ("match", source, row["match_source_id"])
            )
            if match and row["rating"] is not None:
                facts["player_ratings", player, source, match] = (
                    row["rating"],
                    row["minutes_played"],
                )
        for row in (record["injuries"] or []) if player else []:
            if row and row["status"] in INJURY_STATUSES:
                team = reference.mappings.get(
                    ("team", source, row.pop("team_source_id"))
                )
                reported_at = row.pop("reported_at")
                facts[
                    "injury_reports",
                    player,
                    source,
                    reported_at or record["ingested_at"],
                ] = (team, *row.values())
    for table, get_writes, key_length in (
        ("xg_records", reference.xg_writes, 3),
        ("odds_snapshots", reference.odds_writes, 6),
    ):
        for values in (tuple(row.values()) for row in get_writes()):
            facts[table, values[1], *values[:key_length]] = values[key_length:]
    return {key: repr(values) for key, values in facts.items()}


@pytest.mark.parametrize("job", [loads.correct_wrong_mappings])
def test_corrections_match_load_with_correct_mappings(data_dir, result):
    corrected_store = ReferenceStore(data_dir)
    change_counts = defaultdict(Counter)
    for override in run_named_query(data_dir, "apply_manual_overrides"):
        if override["effect"] == "blocked":
            corrected_store.mappings[
                itemgetter("entity_type", "source", "source_id")(override)
            ] = override["canonical_id"]
    before = collect_loaded_facts(ReferenceStore(data_dir))
    after = collect_loaded_facts(corrected_store)
    for key in before.keys() | after.keys():
        changed = key in before and key in after and before[key] != after[key]
        change_flags = {
            "removed": key not in after,
            "added": key not in before,
            "changed": changed,
        }
        change_counts[key[:2]].update(change_flags, rows_after=key in after)
    expected = [
        {
            "table_name": table,
            "owner_ref": owner,
            **{name: int(count) for name, count in counts.items()},
        }
        for (table, owner), counts in change_counts.items()
        if counts.total() > counts["rows_after"]
    ]
    assert expected
    assert_same_rows(result, expected)
