"""Test that opening and closing snapshot flags are computed in a single pass over the odds table."""

from datetime import timedelta

from matchweave.sources.odds_log import recompute_snapshot_flags
from matchweave.store.catalog import MATCHES, ODDS_SNAPSHOTS
from tests.rows import KICKOFF, make_match, make_price
from tests.support import create_df, collect_tuples


def test_flags_are_recomputed_in_one_step_with_one_join(
    spark, store, without_broadcast, written_plans
):
    hourly_prices = [
        make_price(
            row_id=hour,
            captured_at=KICKOFF + timedelta(hours=hour - 2),
            is_closing=True,
        )
        for hour in range(4)
    ]
    store.write("matches", create_df(spark, MATCHES.columns, [make_match()]))
    store.write(
        "odds_snapshots", create_df(spark, ODDS_SNAPSHOTS.columns, hourly_prices)
    )
    assert collect_tuples(recompute_snapshot_flags(store), "row_id") == [
        (0,),
        (1,),
        (3,),
    ]
    flags = collect_tuples(
        store.read("odds_snapshots"), "row_id", "is_opening", "is_closing"
    )
    assert flags == [
        (0, True, False),
        (1, False, False),
        (2, None, True),
        (3, False, False),
    ]
    assert [plan.count("Join") for path, plan in written_plans if "/step-" in path] == [
        1
    ]
