"""Tests for merging polled prices into the odds snapshots table."""

from matchweave.store.catalog import ODDS_SNAPSHOTS
from matchweave.streaming.feeds import build_snapshot_merge
from matchweave.workspace import materialize
from tests.rows import make_price
from tests.support import create_df, collect_tuples


def test_snapshot_merge_keeps_last_price_of_highest_poll_id_in_one_shuffle(
    spark, store, written_plans
):
    polled_prices = [(1, 9, 2.0), (2, 1, 3.0), (2, 0, 4.0)]
    rows = [
        make_price(row_id=poll_id, book_pos=position, price_decimal=price)
        for poll_id, position, price in polled_prices
    ]
    schema = f"{ODDS_SNAPSHOTS.columns}, book_pos int, market_pos int, outcome_pos int"
    store.commit(build_snapshot_merge(materialize(create_df(spark, schema, rows))))
    assert collect_tuples(store.read("odds_snapshots"), "price_decimal") == [(3.0,)]
    assert written_plans[-1][1].count("Exchange ") == 1
