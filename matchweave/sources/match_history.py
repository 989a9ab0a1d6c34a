"""Replay the match feed in weekly incremental loads, and rebuild the change history that upserts overwrite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.times import utc_week
from matchweave.identity.mappings import resolve_match_ids
from matchweave.operators.picking import latest_per_key
from matchweave.operators.timeline import Timeline
from matchweave.sources.matches import (
    FEED_ORDER,
    MATCH_DETAILS,
    build_match_changes,
    parse_valid_matches,
)
from matchweave.store import Insert, Store, Table, Upsert
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    create_small_df,
)

MATCH_LOADS = Table(
    "match_loads",
    "week_start date not null, records bigint, inserted bigint, changed bigint, unchanged bigint, table_rows bigint",
    ("week_start",),
)
# Hash of each match's details before the first weekly load that included it; null if it was not stored yet.
MATCH_ORIGINS = Table(
    "match_origins",
    "source string not null, source_id string not null, origin string",
    SOURCE_KEY,
)
MATCH_STATE = ("status", "kickoff_utc", "home_score", "away_score")


def _hash_match_details() -> Column:
    """Hash the match details, with the kickoff as epoch microseconds so the session time zone has no effect."""
    values = (
        F.unix_micros(name).alias(name) if name == "kickoff_utc" else name
        for name in MATCH_DETAILS
    )
    return F.md5(F.to_json(F.struct(*values)))


def _with_change_tracking(weekly_latest: DataFrame, store: Store) -> DataFrame:
    """Add change detection hashes: `details` (current), `origin` (baseline) and `before` (prior to that week's load)."""
    origins = store.read(MATCH_ORIGINS.name).select(
        *SOURCE_KEY, F.struct("origin").alias("kept")
    )
    stored = store.read("matches").select(
        *SOURCE_KEY, F.struct(_hash_match_details().alias("origin")).alias("stored")
    )
    joined = weekly_latest.join(origins, list(SOURCE_KEY), "left").join(
        stored, list(SOURCE_KEY), "left"
    )
    hashed = joined.withColumns(
        {
            "details": _hash_match_details(),
            "origin": F.coalesce("kept", "stored")["origin"],
        }
    )
    previous_hash = F.lag("details").over(
        Window.partitionBy(*SOURCE_KEY).orderBy("week_start")
    )
    return hashed.withColumn("before", F.coalesce(previous_hash, "origin")).drop(
        "kept", "stored"
    )


def _load_weeks(
    store: Store, pages: DataFrame, run_at: datetime, max_loads: int | None
) -> None:
    weekly = parse_valid_matches(pages).withColumn("week_start", utc_week("fetched_at"))
    weekly_latest = latest_per_key(
        weekly, ["week_start", *SOURCE_KEY], FEED_ORDER, records=F.count("*")
    )
    # A generated id depends only on its key, so all weeks can be resolved at once.
    weekly_latest = _with_change_tracking(
        resolve_match_ids(materialize(weekly_latest), store.read("id_mappings")), store
    )
    staging_path = new_scratch_path(store.spark, "weeks")
    weekly_latest.hint("rebalance", "week_start").write.partitionBy(
        "week_start"
    ).parquet(staging_path)
    weekly_latest = store.spark.read.schema(weekly_latest.schema).parquet(staging_path)
    weekly_stats = weekly_latest.groupBy("week_start").agg(
        F.expr("sum(records) as records"),
        F.expr("count_if(before is null) as inserted"),
        F.expr("count_if(before != details) as changed"),
        F.expr("count_if(before = details) as unchanged"),
        F.expr("max(page_id) as last_page"),
    )

    saved_checkpoints = store.pointer.progress.get(MATCH_LOADS.name, {})
    checkpoints = {}
    load_count = 0
    table_rows = (
        store.read("matches").count()
        - store.read(MATCH_ORIGINS.name).where("origin is null").count()
    )
    for week in sorted(weekly_stats.collect()):
        week_key = week.week_start.isoformat()
        table_rows = table_rows + week.inserted
        checkpoints[week_key] = [week.last_page, week.records]
        if not load_count and saved_checkpoints.get(week_key) == checkpoints[week_key]:
            continue
        if load_count == max_loads:
            return
        batch = weekly_latest.where(F.col("week_start") == week.week_start)
        report = create_small_df(
            store.spark,
            [{**week.asDict(), "table_rows": table_rows}],
            MATCH_LOADS.schema,
        )
        store.commit(
            *build_match_changes(batch, run_at),
            Insert(MATCH_ORIGINS.name, batch.select(MATCH_ORIGINS.schema.names)),
            Upsert(MATCH_LOADS.name, report, unique_keys=True),
            progress={MATCH_LOADS.name: dict(checkpoints)},
        )
        load_count += 1


def load_weekly(
    store: Store, pages: DataFrame, run_at: datetime, max_loads: int | None = None
) -> DataFrame:
    """Load all landed pages in batches by fetch week, oldest first, resuming from the last checkpoint.

    Each load commits its matches, mappings, report and checkpoint in one transaction, so the job can be interrupted
    at any point or limited with `max_loads`. A checkpoint holds the week's last page id and record count. A week
    with late-arriving pages is reloaded along with all later weeks, so tables and reports match those of an
    uninterrupted run. Existing matches are looked up once for all weeks. Returns all load reports so far.
    """
    store.declare(MATCH_LOADS, MATCH_ORIGINS)
    with scratch_scope(store.spark):
        _load_weeks(store, pages, run_at, max_loads)
    return store.read(MATCH_LOADS.name)


def build_change_history(matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each match's status, kickoff and score, in fetch order."""
    state = F.struct(*MATCH_STATE).alias("state")
    observations = materialize(
        matches.select(*SOURCE_KEY, "fetched_at", *FEED_ORDER, state)
    )
    versioned = (
        Timeline.of(observations, SOURCE_KEY, ["fetched_at", *FEED_ORDER])
        .with_previous("previous", F.col("state"))
        .with_running_totals(version=F.expr("int(not state <=> previous)"))
        .rows
    )
    # Copy each version's first observation to the previous version to provide its `valid_to`.
    exploded = versioned.selectExpr(
        "*", "explode(sequence(0, if(previous != state, 1, 0))) as back"
    )
    return exploded.groupBy(*SOURCE_KEY, F.expr("int(version - back) as version")).agg(
        *(
            F.expr(f"max(state.{name}) filter (where back = 0) as {name}")
            for name in MATCH_STATE
        ),
        F.expr("min(fetched_at) as valid_from"),
        F.expr("max(fetched_at) filter (where back = 1) as valid_to"),
        F.expr("count_if(back = 0) as sightings"),
    )
