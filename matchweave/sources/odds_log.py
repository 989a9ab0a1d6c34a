"""Validation, quality gating, upserts and flag repair for the flat price rows loaded into the odds table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchweave.functions.codes import violated_rules, first_violated_rule
from matchweave.functions.times import seconds_between, utc_date
from matchweave.identity.fixtures import get_earliest_kickoffs
from matchweave.operators.lookup import lookup
from matchweave.sources.inputs import RAW_SCHEMAS
from matchweave.store import Store, Table, Upsert
from matchweave.store.catalog import ODDS_RULES, ODDS_SNAPSHOTS, PLAUSIBLE_PRICE
from matchweave.workspace import materialize

log = logging.getLogger(__name__)

LATE_THRESHOLD_SECONDS = 300
MAX_FAILED_PERCENT = 5

_ODDS_LOG_SCHEMA = RAW_SCHEMAS["odds_log"]
_ARRIVAL_COLUMN = "received_at"
ODDS_LOG = Table("odds_log", _ODDS_LOG_SCHEMA, dated_by=_ARRIVAL_COLUMN)
VALID_ROWS = Table(
    "valid_odds_rows",
    _ODDS_LOG_SCHEMA,
    ("row_id",),
    ODDS_RULES,
    dated_by=_ARRIVAL_COLUMN,
)
REJECTED_ROWS = Table(
    "rejected_odds_rows",
    f"{_ODDS_LOG_SCHEMA}, violations array<string>",
    ("row_id",),
    dated_by=_ARRIVAL_COLUMN,
)
PUBLISHED_ROWS = Table(
    "published_odds_rows", _ODDS_LOG_SCHEMA, ("row_id",), dated_by=_ARRIVAL_COLUMN
)
QUARANTINED_ROWS = Table(
    "held_odds_rows", _ODDS_LOG_SCHEMA, ("row_id",), dated_by=_ARRIVAL_COLUMN
)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass all odds table rules, using a predicate that is pushed down to the file scan."""
    return df.where(
        " and ".join(f"not ({violation})" for violation in ODDS_RULES.values())
    )


def split_by_validity(store: Store, df: DataFrame) -> None:
    """Write each distinct row to `valid_odds_rows`, or with all its `violations` to `rejected_odds_rows`.

    The whole batch is rejected if it contains a column that is not in the schema.
    """
    # Duplicates are rare, so deduplicating before the shuffle would only make each task buffer its whole file split.
    df = ODDS_LOG.conform(df).repartition("row_id")
    rejected_df = df.where(first_violated_rule(ODDS_RULES).isNotNull()).withColumn(
        "violations", violated_rules(ODDS_RULES)
    )
    store.declare(VALID_ROWS, REJECTED_ROWS)
    store.commit(
        Upsert(VALID_ROWS.name, filter_valid_rows(df).distinct(), unique_keys=True),
        Upsert(REJECTED_ROWS.name, rejected_df.distinct(), unique_keys=True),
    )


def apply_delivery_quality_gate(
    store: Store, df: DataFrame, max_failed_percent: float = MAX_FAILED_PERCENT
) -> DataFrame:
    """Check the share of implausible prices in each delivery (one source, one day) and return the results.

    Deliveries that pass are written to `published_odds_rows`; the rest are quarantined in `held_odds_rows`.
    """
    delivery_keys = ["source", "received_day"]
    dated_df = df.withColumn("received_day", utc_date("received_at"))
    gate_results = materialize(
        dated_df.select("row_id", *delivery_keys, "price_decimal")
        .distinct()
        .groupBy(*delivery_keys)
        .agg(
            F.count("*").alias("rows_delivered"),
            F.count("price_decimal").alias("rows_checked"),
            F.count_if(~F.col("price_decimal").between(*PLAUSIBLE_PRICE)).alias(
                "rows_failed"
            ),
        )
        .withColumn(
            "published",
            F.expr(f"100 * rows_failed <= {max_failed_percent} * rows_checked"),
        )
    )
    failed_deliveries = gate_results.where("not published").select(*delivery_keys)
    store.declare(PUBLISHED_ROWS, QUARANTINED_ROWS)
    store.commit(
        *(
            Upsert(
                table.name,
                lookup(dated_df, failed_deliveries, delivery_keys, how)
                .drop("received_day")
                .distinct(),
                unique_keys=True,
            )
            for table, how in (
                (PUBLISHED_ROWS, "left_anti"),
                (QUARANTINED_ROWS, "left_semi"),
            )
        )
    )
    return gate_results


def _is_late() -> Column:
    return seconds_between("captured_at", "received_at") > LATE_THRESHOLD_SECONDS


def build_snapshot_upsert(df: DataFrame) -> Upsert:
    """Build an upsert of the valid rows, preferring late or re-polled rows, then the highest `row_id`."""
    valid_df = (
        filter_valid_rows(df).withColumn("is_late", _is_late()).drop("received_at")
    )
    return Upsert(ODDS_SNAPSHOTS.name, valid_df, ["is_late", "row_id"])


def upsert_by_arrival(store: Store, df: DataFrame) -> dict[str, int]:
    """Upsert the on-time (`prompt`) rows, then the `late` rows, and return each batch's row count."""
    counts = {}
    for batch, predicate in (("prompt", ~_is_late()), ("late", _is_late())):
        counts[batch] = store.commit(build_snapshot_upsert(df.where(predicate)))[
            ODDS_SNAPSHOTS.name
        ]
        log.info("upserted %d %s price rows", counts[batch], batch)
    return counts


def recompute_snapshot_flags(store: Store) -> DataFrame:
    """Flag each series' first and last snapshot at or before kickoff, and clear all other flags.

    Snapshots of unknown matches are left unchanged. Returns the updated snapshots with their previous flags.
    """
    series_keys = [
        key for key in store.tables[ODDS_SNAPSHOTS.name].keys if key != "captured_at"
    ]
    with_kickoff_df = lookup(
        store.read(ODDS_SNAPSHOTS.name),
        get_earliest_kickoffs(store.read("matches")),
        ["match_canonical_id"],
        "inner",
    )
    # One row per capture time bounds each window partition. The match id goes first as the most selective sort key.
    series_window = Window.partitionBy(
        "match_canonical_id",
        *(key for key in series_keys if key != "match_canonical_id"),
    )
    pre_kickoff_time = F.expr("if(captured_at <= kickoff_utc, captured_at, null)")
    changed_df = materialize(
        with_kickoff_df.withColumns(
            {
                "opened_at": F.min(pre_kickoff_time).over(series_window),
                "closed_at": F.max(pre_kickoff_time).over(series_window),
            }
        )
        .selectExpr(
            *series_keys,
            f"* except ({', '.join(series_keys)}, is_opening, is_closing, kickoff_utc, opened_at, closed_at)",
            "is_opening <=> true as was_opening",
            "is_closing <=> true as was_closing",
            "captured_at <=> opened_at as is_opening",
            "captured_at <=> closed_at as is_closing",
        )
        .where("is_opening != was_opening or is_closing != was_closing")
    )
    store.commit(
        Upsert(
            ODDS_SNAPSHOTS.name,
            changed_df.drop("was_opening", "was_closing"),
            unique_keys=True,
        )
    )
    return changed_df
