"""Brute-force reference for the name-matching jobs: compares all pairs and processes records sequentially."""

import itertools
import re
import unicodedata
from functools import cache
from typing import NamedTuple

from matchweave.functions.names import LEGAL_WORDS
from tests.support import query_duckdb, run_named_query

THRESHOLDS = {"team": (90, 75), "player": (94, 82)}


@cache
def normalize_name(name: str) -> str:
    base_chars = itertools.filterfalse(
        unicodedata.combining, unicodedata.normalize("NFKD", name)
    )
    tokens = re.findall(r"(?:f\.c\.|c\.f\.)(?=\w)|\w+", "".join(base_chars).lower())
    return " ".join(
        token for token in tokens if "." not in token and token not in LEGAL_WORDS
    )


@cache
def text_ratio(first: str, second: str) -> float:
    lcs_lengths = [0] * (len(second) + 1)
    for char in first:
        candidates = (
            lcs_lengths[i] + 1 if char == other else lcs_lengths[i + 1]
            for i, other in enumerate(second)
        )
        lcs_lengths = list(itertools.accumulate(candidates, max, initial=0))
    return 200 * lcs_lengths[-1] / len(first + second) if first + second else 100.0


def name_ratio(first: str, second: str) -> float:
    return text_ratio(
        *(" ".join(sorted(normalize_name(name).split())) for name in (first, second))
    )


def score(entity_type: str, record: dict, entity: dict) -> float:
    rules = {
        "team": {"country": (3, 0), "league": (2, 0)},
        "player": {"date_of_birth": (10, -25), "squad": (6, -7)},
    }
    applicable = (
        rule
        for rule in rules[entity_type].items()
        if record.get(rule[0]) and entity.get(rule[0])
    )
    return name_ratio(record["name"], entity["name"]) + sum(
        weights[record[field] != entity[field]] for field, weights in applicable
    )


def read_stored_entities(data_dir: str, entity_type: str) -> list[dict]:
    query = f"select *, display_name as name from canonical_entities where entity_type = '{entity_type}'"
    return query_duckdb(data_dir, f"{query} order by canonical_id")


def read_first_records(data_dir: str, entity_type: str) -> list[dict]:
    query = f"""
        select distinct on (source, source_id) * from {entity_type}_records
        where source_id is not null and name is not null order by record_id"""
    return query_duckdb(data_dir, query)


class Decision(NamedTuple):
    status: str
    score: float = 100.0
    ref: str | None = None
    candidate_ref: str | None = None


class ReferenceStore:
    """In-memory reference store that uses `new:<source>:<source_id>` labels in place of generated ids."""

    def __init__(self, data_dir: str):
        def index_by_key(rows):
            return {
                (row["entity_type"], row["source"], row["source_id"]): row[
                    "canonical_id"
                ]
                for row in rows
            }

        self.data_dir = data_dir
        self.mappings = index_by_key(query_duckdb(data_dir, "from id_mappings"))
        self.overrides = index_by_key(
            run_named_query(data_dir, "apply_manual_overrides")
        )
        self.entities = {
            entity_type: read_stored_entities(data_dir, entity_type)
            for entity_type in THRESHOLDS
        }
        self.matches = {
            (row["source"], row["source_id"]): row
            for row in query_duckdb(data_dir, "from stored_matches")
        }

    def _decide(self, key: tuple, record: dict) -> Decision:
        entity_type = key[0]
        for status, lookup in (("exact", self.mappings), ("manual", self.overrides)):
            if key in lookup:
                return Decision(status, ref=lookup[key])
        scored = (
            (score(entity_type, record, entity), entity["canonical_id"])
            for entity in self.entities[entity_type]
        )
        best_score, best_id = max(
            scored, key=lambda candidate: candidate[0], default=(0, None)
        )
        by_thresholds_met = [
            Decision("new", ref="new:{}:{}".format(*key[1:])),
            Decision("queued_for_review", best_score, candidate_ref=best_id),
            Decision("fuzzy_auto", best_score, best_id),
        ]
        return by_thresholds_met[
            sum(best_score >= threshold for threshold in THRESHOLDS[entity_type])
        ]

    def resolve(self, entity_type: str, records) -> dict[tuple, Decision]:
        decisions = {}
        for record in records:
            key = (entity_type, record["source"], record["source_id"])
            if key[1:] not in decisions:
                decision = decisions[key[1:]] = self._decide(key, record)
                if decision.ref:
                    self.mappings[key] = decision.ref
                if decision.status == "new":
                    self.entities[entity_type].append(
                        {**record, "canonical_id": decision.ref}
                    )
        return decisions

    def match_ref(self, source: str, source_id: str) -> str:
        return self.mappings.get(
            ("match", source, source_id), f"new:{source}:{source_id}"
        )

    def _fixtures(self) -> dict[tuple, list[dict]]:
        fixtures = {}
        for match in self.matches.values():
            team_keys = (
                ("team", match["source"], match[f"{side}_team_source_id"])
                for side in ("home", "away")
            )
            fixtures.setdefault(tuple(map(self.mappings.get, team_keys)), []).append(
                match
            )
        return fixtures

    def _place(self, events: list[dict], max_hours: int, final_mappings: bool = False):
        """Yield (event, team refs, match ref) for each event whose teams both resolve."""
        fixtures = self._fixtures()
        team_decisions = self.resolve(
            "team",
            (
                {"source": event["source"], **team}
                for event in events
                for team in event["teams"]
            ),
        )
        fixtures = self._fixtures() if final_mappings else fixtures
        for event in events:
            team_refs = tuple(
                team_decisions[event["source"], team["source_id"]].ref
                for team in event["teams"]
            )
            if all(team_refs):
                candidates = [
                    (abs(match["kickoff_utc"] - event["at"]), match["canonical_id"])
                    for match in fixtures.get(team_refs, [])
                    if abs(
                        match["kickoff_utc"].timestamp() // 3600
                        - event["at"].timestamp() // 3600
                    )
                    <= max_hours
                ]
                yield event, team_refs, (
                    min(candidates)[1]
                    if candidates
                    else self.match_ref(event["source"], event["id"])
                )

    def load_matches(self, predicate=bool) -> list[dict]:
        """Upsert the selected matches and return the feed's teams with their resolution decisions."""
        team_records, selected = {}, set()
        for record in filter(
            predicate, run_named_query(self.data_dir, "match_records", "page_id, pos")
        ):
            selected.add((record["page_id"], record["pos"]))
            for side in () if record["reason"] else ("home", "away"):
                team = {
                    "source": record["source"],
                    "source_id": record[f"{side}_team_source_id"],
                }
                names = {
                    "name": record[f"{side}_name"] or "",
                    "short_name": record[f"{side}_short_name"],
                }
                team_records.setdefault(
                    tuple(team.values()),
                    {**team, **names, "league": record["competition"]},
                )
        for match in run_named_query(
            self.data_dir, "parse_match_pages", "page_id, pos"
        ):
            key = (match["source"], match["source_id"])
            if (match["page_id"], match["pos"]) in selected:
                self.matches[key] = {**match, "canonical_id": self.match_ref(*key)}
        return [
            {
                **team_records[key],
                "status": decision.status,
                "score": decision.score,
                "team_ref": decision.ref,
            }
            for key, decision in self.resolve("team", team_records.values()).items()
        ]

    def xg_writes(self, predicate=bool) -> list[dict]:
        results = list(
            filter(
                predicate,
                run_named_query(self.data_dir, "extract_xg_results", "page_id, pos"),
            )
        )
        for result in results:
            teams = [
                {"source_id": result[f"{side}_id"], "name": result[f"{side}_name"]}
                for side in ("home", "away")
            ]
            result.update(
                id=result["match_source_id"], at=result["played_at"], teams=teams
            )
        return [
            {
                "source": result["source"],
                "match_ref": match_ref,
                "team_ref": team_ref,
                "xg": result[f"{side}_xg"],
            }
            for result, team_refs, match_ref in self._place(results, 36)
            for side, team_ref in zip(("home", "away"), team_refs)
        ]

    def odds_writes(
        self, predicate=bool, *extra_columns: str, final_mappings: bool = False
    ) -> list[dict]:
        polls = list(
            filter(predicate, run_named_query(self.data_dir, "valid_polls", "poll_id"))
        )
        for poll in polls:
            teams = [
                {"source_id": poll[side], "name": poll[side]}
                for side in ("home_team", "away_team")
            ]
            poll.update(id=poll["event_id"], at=poll["starts_at"], teams=teams)
        match_refs = {
            poll["poll_id"]: match_ref
            for poll, _, match_ref in self._place(polls, 12, final_mappings)
        }
        return [
            {
                "source": price["source"],
                "match_ref": match_refs[price["poll_id"]],
                **{
                    name: price[name]
                    for name in (
                        "bookmaker",
                        "market",
                        "selection",
                        "captured_at",
                        *extra_columns,
                        "line",
                        "price_decimal",
                    )
                },
                "is_opening": False,
                "is_closing": price["is_closing"],
            }
            for price in run_named_query(self.data_dir, "flatten_odds_polls")
            if price["poll_id"] in match_refs
        ]


def apply_upserts(rows: list[dict], key_length: int) -> list[dict]:
    """Return the last row written for each key, where the key is the first `key_length` columns."""
    return list({tuple(row.values())[:key_length]: row for row in rows}.values())


def find_connected_components(edges) -> list[set]:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return list(
        {min(component): component for component in components.values()}.values()
    )
