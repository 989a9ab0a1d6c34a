"""Jobs that relink early-arriving facts from a placeholder match to their fixture once it is loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.identity.fixtures import find_superseded_placeholders
from matchweave.identity.mappings import filter_mappings
from matchweave.identity.merging import (
    propose_merges,
    apply_redirects,
    get_smallest_ids,
)
from matchweave.operators.lookup import lookup
from matchweave.repairs.redirects import retire_ids
from matchweave.sources.odds import link_polled_events
from matchweave.sources.odds_log import ODDS_LOG
from matchweave.sources.xg import link_results
from matchweave.store import Store
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize, materialize_with_count, union_all


def _link_source_events(
    matches: DataFrame,
    mappings: DataFrame,
    polls: DataFrame,
    xg_pages: DataFrame | None,
) -> DataFrame:
    linked = [link_polled_events(polls, matches, mappings)]
    if xg_pages is not None:
        linked.append(link_results(xg_pages, matches, mappings))
    return union_all(df.select(*SOURCE_KEY, "match_canonical_id") for df in linked)


def _as_redirects(placeholders: DataFrame) -> DataFrame:
    return placeholders.selectExpr(
        "shadow_id as old_id", "match_canonical_id as new_id", "'match' as entity_type"
    )


def relink_placeholder_matches(
    store: Store, polls: DataFrame, xg_pages: DataFrame | None, run_at: datetime
) -> DataFrame:
    """Retire, in every table, each placeholder whose polled event or scraped result now links to a fixture.

    Returns each `shadow_id` with its `match_canonical_id` and `rows_moved`, the count of distinct odds log rows moved.
    """
    store.declare(ODDS_LOG)
    matches, mappings, prices = (
        store.read(table) for table in ("matches", "id_mappings", ODDS_LOG.name)
    )
    placeholders, count = materialize_with_count(
        find_superseded_placeholders(
            _link_source_events(matches, mappings, polls, xg_pages), matches, mappings
        )
    )
    if count:
        retire_ids(store, _as_redirects(placeholders), run_at)
    row_ids = prices.selectExpr("match_canonical_id as shadow_id", "row_id")
    placeholder_rows = lookup(row_ids, placeholders, ["shadow_id"], "left_semi")
    moved_counts = placeholder_rows.groupBy("shadow_id").agg(
        F.count_distinct("row_id").alias("rows_moved")
    )
    return placeholders.join(moved_counts, "shadow_id", "left").fillna(0, "rows_moved")


def merge_duplicates(
    store: Store, polls: DataFrame, xg_pages: DataFrame, run_at: datetime
) -> DataFrame:
    """Merge duplicate teams, players and fixtures, and retire the placeholders that then link to a fixture.

    A placeholder that links to several fixtures is redirected to the smallest. Returns the `retire_ids` report.
    """
    merges = propose_merges(store)
    matches = store.read("matches")
    mappings = store.read("id_mappings")
    merged_teams = materialize(
        apply_redirects(
            mappings.where("entity_type = 'team'"), merges, ["canonical_id"]
        )
    )
    links = apply_redirects(
        _link_source_events(matches, merged_teams, polls, xg_pages),
        merges,
        ["match_canonical_id"],
    )
    placeholders = filter_mappings(mappings, "match").join(
        matches, "canonical_id", "left_anti"
    )
    linked_placeholders = links.dropna().join(
        placeholders.withColumnRenamed("canonical_id", "old_id"), list(SOURCE_KEY)
    )
    relinks = get_smallest_ids(
        linked_placeholders, "old_id", "match_canonical_id", mappings
    ).join(merges, "old_id", "left_anti")
    return retire_ids(
        store,
        merges.union(materialize(relinks).withColumn("entity_type", F.lit("match"))),
        run_at,
    )
