"""Test row factories with defaults that individual tests can override."""

import json

from tests.support import utc

KICKOFF = utc("2026-03-01 15:00")
RUN_AT = utc("2026-04-01")


def make_match(number=1, **overrides):
    return {
        "canonical_id": f"match_{number}",
        "source": "feed",
        "source_id": str(number),
        "competition": "North",
        "season": "2025/2026",
        "kickoff_utc": KICKOFF,
        "status": "finished",
        "home_team_source_id": "1",
        "away_team_source_id": "2",
        "home_score": 1,
        "away_score": 0,
        **overrides,
    }


def make_price(**overrides):
    return {
        "row_id": 1,
        "source": "odds",
        "received_at": utc("2026-03-01 12:00"),
        "match_canonical_id": "match_1",
        "bookmaker": "alpha",
        "market": "1x2",
        "selection": "home",
        "price_decimal": 2.0,
        "captured_at": utc("2026-03-01 12:00"),
        **overrides,
    }


def listed(number, status="FINISHED", **overrides):
    """Build a match record in the match feed's format."""
    teams = {
        "homeTeam": {"id": 1, "name": "Zobrak"},
        "awayTeam": {"id": 2, "name": "Plovny"},
    }
    return {
        "id": number,
        "utcDate": "2026-03-01T15:00Z",
        "status": status,
        **teams,
        **overrides,
    }


def page(page_id, fetched_at, *matches):
    body = json.dumps({"matches": matches})
    return {
        "page_id": page_id,
        "source": "feed",
        "fetched_at": utc(fetched_at),
        "competition_code": "N",
        "body": body,
    }


def make_poll(poll_id=1, home_price=2.0, **overrides):
    """Build an odds poll with one bookmaker's price for a home win."""
    teams = {"home_team": "Zobrak", "away_team": "Plovny", **overrides}
    market = {
        "key": "h2h",
        "outcomes": [{"name": teams["home_team"], "price": home_price}],
    }
    event = {
        "sport_key": "north",
        "event_id": "e",
        "commence_time": "2026-03-01T15:00Z",
    }
    bookmaker = {
        "key": "alpha",
        "last_update": "2026-03-01T12:00Z",
        "markets": [market],
    }
    return {
        "poll_id": poll_id,
        "source": "odds",
        "fetched_at": KICKOFF,
        "bookmakers": [bookmaker],
        **event,
        **teams,
    }


def make_xg_page(page_id=1):
    team_fields = {
        "h": {"id": "1", "title": "Zobrak"},
        "a": {"id": "2", "title": "Plovny"},
        "xG": {"h": "1.5", "a": "0.5"},
    }
    payload = json.dumps(
        [
            {
                "id": "x",
                "isResult": True,
                "datetime": "2026-03-01 16:00:00",
                **team_fields,
            }
        ]
    )
    html = f"<script>var datesData = JSON.parse('{payload}')</script>"
    return {
        "page_id": page_id,
        "source": "site",
        "fetched_at": RUN_AT,
        "league": "N",
        "season": "2025",
        "html": html,
    }


def make_mapping(entity_type, source, source_id, canonical_id):
    return {
        "entity_type": entity_type,
        "source": source,
        "source_id": source_id,
        "canonical_id": canonical_id,
    }


def make_entity(canonical_id, display_name, **attributes):
    return {
        "canonical_id": canonical_id,
        "entity_type": canonical_id.split("_")[0],
        "display_name": display_name,
        **attributes,
    }
