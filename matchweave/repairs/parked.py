"""Reprocess polls that the odds stream deferred because a team was unresolved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.mappings import with_canonical_ids
from matchweave.sources.odds import OddsFeed, resolve_poll_teams, build_snapshots
from matchweave.sources.runner import LoadContext, RunReport, load_source
from matchweave.store import Change, Delete, Insert, Store, Table
from matchweave.streaming.feeds import DEFERRED_POLLS, build_snapshot_merge

RELEASED_POLLS = Table(
    "released_odds_polls",
    "poll_id bigint not null, released_at timestamp",
    ("poll_id",),
)


class _DeferredPolls(OddsFeed):
    name = "parked_odds"

    def transform(self, records: DataFrame, context: LoadContext) -> list[Change]:
        teams = resolve_poll_teams(context.store, records)
        # Include the new team mappings when looking up stored matches.
        context.mappings = context.mappings.unionByName(
            teams.new_mappings(), allowMissingColumns=True
        )
        snapshots, match_mappings = build_snapshots(records, teams.decisions, context)
        polls_with_teams = with_canonical_ids(
            records, teams.decisions, home="home_id", away="away_id"
        )
        resolved_poll_ids = polls_with_teams.dropna(subset=["home", "away"]).select(
            "poll_id"
        )
        return [
            *teams.changes(context.run_at),
            match_mappings,
            build_snapshot_merge(snapshots),
            Delete(DEFERRED_POLLS.name, resolved_poll_ids),
            Insert(
                RELEASED_POLLS.name,
                resolved_poll_ids.withColumn("released_at", F.lit(context.run_at)),
            ),
        ]


def reprocess_deferred_polls(store: Store, run_at: datetime) -> RunReport:
    """Resolve team names in deferred polls and load the polls where both teams are resolved.

    A reprocessed price never overwrites one from a later poll. Polls are deleted from the deferred table in the same
    transaction that stores their prices, and those awaiting team review remain, so this is safe to interrupt or rerun.
    """
    store.declare(DEFERRED_POLLS, RELEASED_POLLS)
    return load_source(_DeferredPolls(store.read(DEFERRED_POLLS.name)), store, run_at)
