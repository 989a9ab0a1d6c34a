"""Tests that retiring a few IDs avoids joining full rows."""

from matchweave.repairs.redirects import retire_ids
from matchweave.sources.odds_log import ODDS_LOG
from tests.rows import RUN_AT, make_price
from tests.support import create_df, collect_tuples, utc


def test_retire_ids_searches_odds_log_by_id_and_shuffles_once(
    spark, store, without_broadcast, written_plans
):
    rows = [make_price(match_canonical_id=match_id) for match_id in "aabc"]
    rows.append(make_price(match_canonical_id="b", received_at=utc("2026-05-01")))
    store.declare(ODDS_LOG)
    store.write("odds_log", create_df(spark, ODDS_LOG.columns, rows))
    may_partition = store.pointer.folders["odds_log"][1]
    retire_ids(
        store,
        create_df(
            spark,
            "old_id string, new_id string, entity_type string",
            [("a", "b", "match")],
        ),
        RUN_AT,
    )
    assert collect_tuples(store.read("odds_log"), "match_canonical_id") == [
        (match_id,) for match_id in "bbbbc"
    ]
    assert may_partition in store.pointer.folders["odds_log"]
    _, rewrite_plan, _ = (plan for path, plan in written_plans if "/odds_log/" in path)
    assert (
        "SortMergeJoin" not in rewrite_plan
        and rewrite_plan.count("Exchange hashpartitioning") == 1
    )
