"""Small input tables drawn from narrow value ranges to produce many ties, nulls, duplicates and boundary values.

All names, pages and malformed payloads are synthetic. The data guarantees only the invariants the jobs may
rely on: required columns are non-null, rows sharing an id are exact duplicates, and stored keys are unique.
"""

import json
import random
import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.sources.state import STATE_SCHEMAS

SCHEMAS = {
    **RAW_SCHEMAS,
    **STATE_SCHEMAS,
    "orders": "o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_discount double",
    "events": "ts timestamp_ntz",
}

START = datetime(2026, 2, 25, 22, tzinfo=timezone.utc)
NAN = float("nan")
SOURCES = ["match_api", "match_api", "wire", "Wire"]
CLUBS = [
    *(
        "Zöbrak FC",
        "Zobrak",
        "F.C.Zobrak",
        "Zobrak F.C.",
        "Zobrak II",
        "Zobraks United",
        "United Zobrak",
    ),
    *(
        "Plovny Town",
        "Plovny Twn",
        "Town Plovnyk",
        "Plovna Tower",
        "Kreslo Dockers",
        "Kresla Lockers",
    ),
    *(
        "Grund Rovers",
        "Grunt Movers",
        "Brunt Moves",
        "Łąka Sørby",
        "ФК Зорвянск",
        "星岚港 ★",
        "",
        "FC",
        " ",
    ),
    "Sporting and Social Union of " + "Tre Svusvy Vimipy " * 5,
    "Sporting & Social Union of " + "Tre Svusvy Vimipo " * 5,
]
PEOPLE = [
    *(
        "Jaskan Gryfoska",
        "Gryfoska, Jaskan",
        "J. Gryfoska",
        "Jaskan Gryføska",
        "Jaskan Zuva Gryfoska",
    ),
    *(
        "Brelo Lehobe",
        "Brela Lehobe",
        "Brela Lehoby",
        "Prela Mehoby",
        "Wufo Fody",
        "WUFO  FODY",
        "",
        "?",
    ),
]
BIRTHDAYS = [None, date(1999, 1, 1), date(1999, 1, 2), date(2001, 5, 5)]
PRICES = [
    None,
    NAN,
    float("inf"),
    1.0,
    1.01,
    1000.0,
    1000.5,
    *[1.5, 2.0, 3.0, 3.0, 4.5] * 8,
]
LINES = [None, None, 0.0, -0.0, 2.5]
SCORES = [None, -1, 20, 21, *[0, 1, 2] * 6]


class RandomRowFactory(random.Random):
    """Generates random rows for each input table."""

    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def several(self, factory, max_size=4):
        return self.maybe(
            [self.maybe(factory(), 0.04) for _ in range(self.randint(0, max_size))],
            0.05,
        )

    def instant(self, days=8):
        hours = self.randrange(days * 4) * 6 + self.pick(0, 0, 0, 1)
        return START + timedelta(hours=hours, minutes=self.pick(0, 0, 0, 30, 59))

    def day(self):
        return self.instant().date()

    def time_text(self, ts=None):
        ts = ts or self.instant()
        if self.random() < 0.08:
            return self.pick(
                None,
                "",
                "TBD",
                "2026-02-30T12:00:00Z",
                "2026-02-26",
                "2026-02-26T24:00",
                " 2026-02-26T12:00",
            )
        local_ts = ts.astimezone(timezone(timedelta(minutes=self.pick(330, -180))))
        utc_strings = (
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts:%Y-%m-%d %H:%M}",
            f"{ts:%Y-%m-%dT%H:%M}Z",
        )
        return self.pick(
            *utc_strings, local_ts.isoformat(), local_ts.isoformat(" ", "minutes")
        )

    def team_id(self):
        return self.pick(1, 1, 1, 2, 2, 2, 3, self.randint(1, 14))

    def match_id(self):
        return f"match_{self.pick(0, self.randrange(12), self.randrange(130)):03}"

    def match_pages(self):
        def make_team():
            return self.maybe(
                {
                    "id": self.maybe(self.team_id(), 0.02),
                    "name": self.maybe(self.choice(CLUBS)),
                },
                0.02,
            )

        def make_match():
            fields = {
                "id": self.pick(7, self.randrange(50), self.randrange(50)),
                "utcDate": self.time_text(),
                "status": self.pick(
                    "FINISHED",
                    "FINISHED",
                    "finished",
                    "AWARDED",
                    "TIMED",
                    "PAUSED",
                    "SUSPENDED",
                    None,
                ),
                "matchday": self.maybe(1),
                "competition": self.maybe(
                    {"name": self.maybe(self.pick("North", "South", ""))}
                ),
                "season": self.maybe(
                    {
                        "startDate": self.pick("2025-08-01", "2025", "20", ""),
                        "endDate": self.maybe("2026-05"),
                    }
                ),
                "homeTeam": make_team(),
                "awayTeam": make_team(),
                "score": self.maybe(
                    {
                        "fullTime": self.maybe(
                            {"home": self.pick(1, 1, 99), "away": self.maybe(0)}
                        )
                    }
                ),
                "referees": self.several(
                    lambda: {"name": self.maybe("Gapo Zúgyzi")}, 2
                ),
                "unused": {"nested": [1, "}"]},
            }
            return {
                name: value for name, value in fields.items() if self.random() > 0.02
            }

        body = json.dumps({"matches": self.several(make_match, 7)})
        malformed = (
            None,
            "",
            "<html>",
            "[]",
            "null",
            "{}",
            body[:-1],
            body[: len(body) // 2],
            body + "]",
            f"[{body}]",
        )
        return {
            "source": self.choice(SOURCES),
            "fetched_at": self.instant(),
            "competition_code": self.pick("N", "S"),
            "body": self.choice(malformed) if self.random() < 0.2 else body,
        }

    def odds_polls(self):
        home, away = (self.pick(*CLUBS[:2], self.choice(CLUBS)) for _ in range(2))

        def make_outcome():
            name = self.pick(home, away, "Draw", "OVER ", None)
            return {
                "name": name,
                "price": self.choice(PRICES),
                "point": self.choice(LINES),
            }

        def make_market():
            return {
                "key": self.pick("h2h", "totals", "spreads", "btts", "H2H", None),
                "outcomes": self.several(make_outcome),
            }

        def make_bookmaker():
            last_update = self.time_text(self.instant(1))
            return {
                "key": self.pick("alpha", "unknown", None),
                "last_update": last_update,
                "markets": self.several(make_market, 3),
            }

        kickoff = self.instant()
        return {
            "source": self.pick("odds", "odds", "Odds"),
            "fetched_at": kickoff
            + timedelta(seconds=self.pick(-3601, -3600, 3600, 3601)),
            "sport_key": self.pick("north", "south"),
            "event_id": self.maybe(str(self.randrange(45)), 0.05),
            "commence_time": self.time_text(kickoff),
            "home_team": self.maybe(home, 0.05),
            "away_team": self.maybe(away, 0.05),
            "bookmakers": self.several(make_bookmaker, 3),
        }

    def xg_pages(self):
        def make_team():
            return self.maybe(
                {
                    "id": self.pick(str, int)(self.team_id()),
                    "title": self.maybe(self.pick(*CLUBS, 'Q\'s "A\\x41"')),
                },
                0.03,
            )

        def make_entry():
            xg = {
                side: self.pick(
                    None, "n/a", "NaN", "", "-0.2", 17.5, *["1.25", 0.5, 2, "15"] * 6
                )
                for side in "ha"
            }
            return {
                "id": self.maybe(self.pick(str, int)(self.randrange(60)), 0.03),
                "isResult": self.pick(False, None, *[True] * 8),
                "datetime": self.time_text(),
                "h": make_team(),
                "a": make_team(),
                "xG": self.maybe(xg, 0.05),
            }

        payload = json.dumps(
            self.several(make_entry, 12), ensure_ascii=self.pick(True, False)
        )
        escaped = re.sub(
            r"[ -/:-@\[-`{-\xff]", lambda match: f"\\x{ord(match[0]):02X}", payload
        )
        script = f"var datesData\t= JSON.parse('{escaped}');"
        valid_html = f"<p>var datesData = JSON.parse('[]')</p><script src=x></script><SCRIPT type='js'>{script}</Script >"
        edge_cases = (
            None,
            "<h1>Blocked 🚧</h1>",
            f"<script>{script}",
            f"<script>{script[: len(script) // 2]}",
            f"<scripture>{script}</scripture>",
            f"<script>{script.replace('dates', 'match')} var ü_2=JSON.parse('1')</script>",
            f"<script>var datesData;</script>{valid_html}",
            "<script>var datesData = JSON.parse('\\x7B\\x7D')</script>",
        )
        return {
            "source": self.pick("site", "site", "Site"),
            "fetched_at": self.instant(1),
            "league": self.pick("EPL", "Premier_League", "la_liga", " epl", "Other"),
            "season": self.pick("2024", "2025"),
            "status_code": self.pick(200, 403, None),
            "url": self.maybe("https://pages.invalid/league"),
            "html": self.choice(edge_cases) if self.random() < 0.4 else valid_html,
        }

    def weather_payloads(self):
        kickoff = self.instant()

        def make_hourly_timestamp():
            return self.time_text(
                kickoff.replace(minute=0) + timedelta(hours=self.randint(-2, 2))
            )

        measures = (
            "temperature_2m",
            "precipitation",
            "wind_speed_10m",
            "relative_humidity_2m",
        )
        hourly = {
            "time": self.several(make_hourly_timestamp),
            **{
                name: self.several(lambda: self.pick(-999.0, self.uniform(0, 30)), 6)
                for name in measures
            },
            **{
                name: self.several(lambda: self.pick(0, 81, 99, 77, -1), 5)
                for name in ("weather_code", "weathercode")
            },
        }
        match_fields = {
            "match_canonical_id": self.match_id(),
            "lat": 1.0,
            "lon": 2.0,
            "kickoff_utc": kickoff,
        }
        return {
            "source": self.pick("sky", "a/b=c", ""),
            "fetched_at": self.instant(2),
            **match_fields,
            "hourly": self.maybe(hourly),
        }

    def team_context(self):
        return {
            "country": self.pick("Norland", "Sudland", "", None),
            "league": self.pick("North", "South", "", None),
        }

    def team_records(self):
        return {
            "source": self.choice(SOURCES),
            "ingested_at": self.instant(1),
            "source_id": self.maybe(
                str(self.pick(1, self.randrange(40), self.randrange(40)))
            ),
            "name": self.maybe(self.choice(CLUBS)),
            "founded_year": self.maybe(self.randint(1880, 1890), 0.5),
            "venue_name": self.pick("Old Ground", "New Ground", "", None),
            "venue_lat": self.pick(None, NAN, 90.0, 91.0, self.uniform(-80, 80)),
            "venue_lon": self.pick(None, -180.0, 181.0, self.uniform(-80, 80)),
            **self.team_context(),
        }

    def player_records(self):
        def make_team_id():
            return self.maybe(str(self.team_id()))

        def make_valuation():
            value = self.pick(None, -5.0, 0.0, 0.1, 2e6, 3e6, 1e15)
            currency = self.pick(None, "EUR", "eur")
            return {
                "valuation_date": self.maybe(self.day()),
                "market_value": value,
                "currency": currency,
                "team_source_id": make_team_id(),
            }

        def make_rating():
            value = self.pick(None, 0.0, 6.5, 7.25, 10.0, 67.0)
            minutes = self.pick(None, 0, 45, 90)
            return {
                "match_source_id": self.maybe(str(self.randrange(12))),
                "rating": value,
                "minutes_played": minutes,
            }

        def make_injury():
            return {
                "reported_at": self.maybe(self.instant()),
                "status": self.pick(
                    "injured", "suspended", "doubtful", "returned", "Injured", None
                ),
                "description": self.pick("knee", "ankle", None),
                "expected_return": self.maybe(self.day(), 0.4),
                "team_source_id": make_team_id(),
            }

        return {
            "source": self.choice(SOURCES),
            "ingested_at": self.instant(),
            "source_id": self.maybe(
                str(self.pick(1, self.randrange(12), self.randrange(50))), 0.05
            ),
            "name": self.maybe(self.choice(PEOPLE)),
            "team_source_id": make_team_id(),
            "date_of_birth": self.choice(BIRTHDAYS),
            "height_cm": self.pick(None, NAN, 1.8, 140.0, 220.0),
            "valuations": self.several(make_valuation),
            "ratings": self.several(make_rating),
            "injuries": self.several(make_injury),
        }

    def odds_log(self):
        captured_at = self.pick(
            self.instant(), START - timedelta(days=self.pick(0, 0, 1, 40, 700))
        )
        delay = timedelta(
            seconds=self.pick(-1, 0, 0, 300, 301, 86_400, 86_401, 40 * 86_400)
        )
        return {
            "source": self.pick("odds", "Odds"),
            "received_at": captured_at + delay,
            "match_canonical_id": self.match_id(),
            "bookmaker": self.pick("alpha", "Beta"),
            "market": self.pick(*["1x2"] * 5, "over_under", "double_chance", "1X2"),
            "selection": self.pick(*["home", "draw", "away"] * 3, "Home"),
            "line": self.choice(LINES),
            "price_decimal": self.choice(PRICES),
            "captured_at": captured_at,
            "is_opening": self.pick(None, False, True),
            "is_closing": self.pick(None, False, True),
        }

    def mapping_key(self):
        entity_type = self.pick("team", "player")
        return {
            "entity_type": entity_type,
            "source": self.choice(SOURCES),
            "source_id": str(self.randrange(14)),
        }

    def curator_actions(self):
        key = self.mapping_key()
        target = {
            **key,
            "canonical_id": f"{key['entity_type']}_{self.randrange(12):03}",
        }
        if self.random() < 0.1:
            target["entity_type"] = self.pick("match", "Team")
        return {
            "acted_at": self.instant(),
            "action": self.pick("approve", "reject", "override"),
            "review_id": self.maybe(f"review_{self.randrange(70)}"),
            "create_new": self.pick(None, True, False),
            **{name: self.maybe(value, 0.05) for name, value in target.items()},
        }

    def stored_matches(self, index):
        return {
            "canonical_id": f"match_{index:03}",
            "source": SOURCES[index % len(SOURCES)],
            "source_id": str(index),
            "competition": self.pick("North", "North", "north"),
            "season": self.pick("2025/2026", "2025/2026", "unknown/unknown"),
            "kickoff_utc": self.instant()
            + timedelta(days=self.pick(*[0] * 9, 32, -90, -90, -400)),
            "status": self.pick(*["finished"] * 6, "scheduled", "live"),
            "home_team_source_id": str(self.team_id()),
            "away_team_source_id": str(self.team_id()),
            "home_score": self.choice(SCORES),
            "away_score": self.choice(SCORES),
            "matchday": self.pick(None, 0, 1),
            "ingested_at": self.maybe(self.instant()),
        }

    def canonical_entities(self, index):
        team = {
            "canonical_id": f"team_{index:03}",
            "display_name": self.pick(*CLUBS[:9], "FC"),
            **self.team_context(),
        }
        player = {
            "canonical_id": f"player_{index:03}",
            "display_name": self.choice(PEOPLE[:5]),
        }
        return [
            {"entity_type": "team", **team},
            {
                "entity_type": "player",
                **player,
                "date_of_birth": self.choice(BIRTHDAYS),
            },
        ]

    def id_mappings(self, source):
        teams = {
            str(index): self.pick(index, index, index, self.randrange(9))
            for index in range(1, 8)
        }
        teams |= {"1": 1, "2": 2, CLUBS[0]: 1, CLUBS[1]: 2}
        mappings_by_type = {
            "team": teams,
            "player": {str(index): self.randrange(10) for index in range(10)},
            "match": {
                str(index): self.pick(index, self.randrange(115, 130))
                for index in self.sample(range(45), 30)
            },
        }
        return [
            {
                "entity_type": entity_type,
                "source": source,
                "source_id": source_id,
                "canonical_id": f"{entity_type}_{index:03}",
                "confidence": self.pick(None, 0.9, 1.0, 1.05),
            }
            for entity_type, mappings in mappings_by_type.items()
            for source_id, index in mappings.items()
        ]

    def review_queue(self, index):
        key = self.mapping_key()
        return {
            "review_id": f"review_{index}",
            **key,
            "candidate_name": self.choice(PEOPLE),
            "candidate_canonical_id": f"{key['entity_type']}_{self.randrange(9):03}",
            "candidate_display_name": self.choice(PEOPLE),
            "match_score": self.uniform(75, 94),
            "status": self.pick("pending", "pending", "approved", "rejected"),
            "created_at": self.maybe(
                self.instant(1) - timedelta(days=self.pick(0, 365)), 0.3
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = RandomRowFactory(seed)
    sizes = {
        "match_pages": 60,
        "odds_polls": 120,
        "xg_pages": 40,
        "weather_payloads": 80,
        "team_records": 200,
        "player_records": 250,
        "odds_log": 1_500,
        "curator_actions": 120,
    }
    tables = {}
    for table, size in sizes.items():
        id_column = RAW_SCHEMAS[table].split()[0]
        rows = [
            {id_column: index - 3, **getattr(factory, table)()} for index in range(size)
        ]
        duplicates = (
            []
            if table == "curator_actions"
            else factory.choices(rows, k=size // 8) + rows[5:6] * (size // 4)
        )
        tables[table] = factory.sample(rows + duplicates, size + len(duplicates))
    return {
        **tables,
        "stored_matches": [factory.stored_matches(index) for index in range(120)],
        "canonical_entities": [
            row for index in range(9) for row in factory.canonical_entities(index)
        ],
        "id_mappings": [
            row
            for source in (*SOURCES[1:], "odds", "site")
            for row in factory.id_mappings(source)
        ],
        "review_queue": [factory.review_queue(index) for index in range(60)],
        "orders": [{"o_custkey": key} for key in (1, None)],
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": None, "l_discount": discount}
            for discount in (NAN, None, 1.0)
        ],
        "events": [{"ts": datetime(2026, 3, 31)}, {"ts": None}],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, generate_edge_case_tables(seed))
