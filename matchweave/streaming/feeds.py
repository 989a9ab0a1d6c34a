"""Streaming ingestion of the raw feeds: odds polls, match pages and team records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.identity.resolver import get_first_records, resolve
from matchweave.identity.scoring import TEAM_RULES
from matchweave.operators.picking import latest_per_key
from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.sources.match_history import MATCH_STATE
from matchweave.sources.matches import FEED_ORDER, match_records
from matchweave.sources.odds import LIST_ORDER, parse_poll_records, build_snapshots
from matchweave.sources.runner import LoadContext
from matchweave.store import Change, Insert, Merge, Table
from matchweave.store.catalog import ODDS_SNAPSHOTS, SOURCE_KEY
from matchweave.streaming.sink import Batch, StoreSink
from matchweave.workspace import materialize

# Raw polls, stored unmodified until `repairs.parked` loads them.
DEFERRED_POLLS = Table(
    "parked_odds_polls", RAW_SCHEMAS["odds_polls"], ("poll_id",), dated_by="fetched_at"
)
MATCH_STATUS = Table(
    "match_status",
    """source string not null, source_id string not null, status string, kickoff_utc timestamp, home_score int,
    away_score int, fetched_at timestamp not null, page_id bigint not null, pos int not null""",
    SOURCE_KEY,
    dated_by="kickoff_utc",
)
TEAM_DECISIONS = Table(
    "team_decisions",
    """source string not null, source_id string not null, status string not null, score double,
    canonical_id string, candidate_id string""",
    SOURCE_KEY,
)


def _get_latest_prices(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last listed price from the highest poll id per key. Stored rows have no list position columns."""
    position_columns = [name for name in LIST_ORDER if name in rows.columns]
    return latest_per_key(rows, keys, ["row_id", *position_columns]).drop(
        *position_columns
    )


def build_snapshot_merge(snapshots_df: DataFrame) -> Merge:
    """Build a merge into the odds table that keeps the price with the highest poll id, regardless of load order."""
    return Merge(ODDS_SNAPSHOTS.name, snapshots_df, _get_latest_prices)


def load_polls(polls_df: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Stream polls into the odds table without name matching. Polls with an unmapped team are deferred."""
    sink.store.declare(DEFERRED_POLLS)

    def build_changes(batch: Batch) -> list[Change]:
        context = LoadContext(sink.store, batch.run_at, "odds_polls")
        raw_df = materialize(batch.rows.dropDuplicates(["poll_id"]))
        valid_df = context.sift(parse_poll_records(raw_df), "poll_id")
        team_mappings_df = filter_mappings(context.mappings, "team")
        with_teams_df = with_canonical_ids(
            valid_df, team_mappings_df, home="home_id", away="away_id"
        )
        unmapped_df = with_teams_df.where("home is null or away is null")
        snapshots_df, match_mappings = build_snapshots(
            valid_df, team_mappings_df, context
        )
        return [
            build_snapshot_merge(snapshots_df),
            match_mappings,
            Insert(
                DEFERRED_POLLS.name,
                raw_df.join(unmapped_df.select("poll_id"), "poll_id", "left_semi"),
            ),
            context.quarantine(),
        ]

    return sink.start("load_polls", polls_df, build_changes)


def track_match_status(pages_df: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert each match's state from its latest fetched page. Late-arriving pages never overwrite newer state."""
    sink.store.declare(MATCH_STATUS)

    def get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return latest_per_key(rows, keys, ["fetched_at", *FEED_ORDER])

    def build_changes(batch: Batch) -> list[Change]:
        context = LoadContext(sink.store, batch.run_at, "match_pages")
        records_df = match_records(batch.rows).select(
            *SOURCE_KEY, *MATCH_STATE, "fetched_at", *FEED_ORDER, "reason"
        )
        valid_df = context.sift(materialize(records_df), *FEED_ORDER)
        return [
            Merge(MATCH_STATUS.name, valid_df, get_latest_records),
            context.quarantine(),
        ]

    return sink.start("track_match_status", pages_df, build_changes)


def resolve_arriving_teams(
    team_records_df: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Resolve each source team id once, using its first record. Records must arrive in `record_id` order."""
    sink.store.declare(TEAM_DECISIONS)

    def build_changes(batch: Batch) -> list[Change]:
        records_df = batch.rows.select(
            "record_id", *SOURCE_KEY, "name", *TEAM_RULES.context
        )
        first_records_df = get_first_records(records_df, ["record_id"])
        unresolved_df = first_records_df.join(
            sink.store.read(TEAM_DECISIONS.name), list(SOURCE_KEY), "left_anti"
        )
        resolution = resolve(sink.store, unresolved_df, TEAM_RULES, ["record_id"])
        decisions_df = resolution.decisions.select(TEAM_DECISIONS.schema.names)
        return [
            *resolution.changes(batch.run_at),
            Insert(TEAM_DECISIONS.name, decisions_df),
        ]

    return sink.start("resolve_arriving_teams", team_records_df, build_changes)
