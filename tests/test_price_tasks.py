"""Tests that each task holds at most one copy of one shuffle partition of the odds log in memory."""

import pytest

from matchweave.analytics import prices
from matchweave.plans.inputs import Inputs
from matchweave.sources import odds_log
from tests.awkward_tables import write_tables
from tests.rows import make_match, make_price
from tests.support import create_df, collect_tuples, utc


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def log_and_matches(spark, tmp_path):
    timestamps = [
        utc(text)
        for text in (
            "2026-02-27",
            "2026-03-01 09:00",
            "2026-03-01 14:30",
            "2026-03-01 16:00",
        )
    ]
    log_rows = [
        make_price(row_id=n, captured_at=ts, received_at=ts, price_decimal=2.0 + n)
        for n, ts in enumerate(timestamps)
    ]
    matches = [make_match(canonical_id=log_rows[0]["match_canonical_id"])]
    inputs = Inputs(
        spark, write_tables(tmp_path, {"odds_log": log_rows, "stored_matches": matches})
    )
    return inputs.read("odds_log"), inputs.read("stored_matches")


def test_closing_lines_use_shuffled_hash_join_without_sorting_inputs(log_and_matches):
    closing_lines_df = prices.get_closing_lines(*log_and_matches)
    assert "ShuffledHashJoin" in get_executed_plan(closing_lines_df)
    assert (
        "Sort "
        not in get_executed_plan(closing_lines_df).partition("ShuffledHashJoin")[2]
    )
    assert collect_tuples(closing_lines_df, "price_decimal") == [(4.0,)]


def test_prices_are_aggregated_before_exploding_cutoffs(log_and_matches):
    best_df = prices.get_best_known_prices(*log_and_matches, (96, 24, 6, 1))
    assert "max_by" not in get_executed_plan(best_df).partition("Generate")[0]
    assert sorted(
        collect_tuples(best_df, "hours_before", "bookmakers", "best_price")
    ) == [(1, 1, 3.0), (6, 1, 3.0), (24, 1, 2.0)]


def test_validation_does_not_aggregate_before_shuffle(
    log_and_matches, store, written_plans
):
    log_df, _ = log_and_matches
    odds_log.split_by_validity(store, log_df.union(log_df))
    assert [
        "Aggregate" in plan.rpartition("Exchange")[2] for _, plan in written_plans
    ] == [False, False]
    assert collect_tuples(store.read(odds_log.VALID_ROWS.name), "row_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_closing_summary_sorts_by_hash_without_sorting_join_inputs(
    log_and_matches, written_plans
):
    assert collect_tuples(
        prices.summarize_closing_prices(*log_and_matches), "closing_prices"
    ) == [(1,)]
    aggregation_plan, _, join_plan = written_plans[-1][1].partition("ShuffledHashJoin")
    assert "xxhash64" in aggregation_plan and join_plan and "Sort " not in join_plan


def test_latest_prices_deduplicate_signed_zero_null_and_nan_lines(spark):
    rows = [
        make_price(row_id=n, line=line)
        for n, line in enumerate([0.0, -0.0, None, None, float("nan"), -float("nan")])
    ]
    assert collect_tuples(
        prices.get_latest_prices(create_df(spark, odds_log.ODDS_LOG.columns, rows)),
        "row_id",
    ) == [(1,), (3,), (5,)]
