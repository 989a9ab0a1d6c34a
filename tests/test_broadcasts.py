"""Test broadcast decisions. Broadcasts use driver memory, so a small file size alone does not justify one."""

import pytest

from matchweave.operators import lookup
from matchweave.store import Store, Table


def is_broadcast(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_million_stored_ids_are_not_broadcast_despite_small_file_size(spark, tmp_path):
    session = spark.newSession()
    store = Store(session, str(tmp_path / "store"), [Table("taken", "id bigint")])
    store.write("taken", session.range(1_000_000))
    assert not is_broadcast(
        session.range(10**9).join(store.read("taken"), "id", "left_semi")
    )


@pytest.mark.parametrize(("count", "expected"), [(5, True), (6, False)])
def test_join_ids_are_broadcast_based_on_distinct_count(
    spark, monkeypatch, count, expected
):
    monkeypatch.setattr(lookup, "BROADCAST_IDS", 5)
    joined_df = spark.range(100).join(
        lookup.prepare_join_ids(spark.range(60).selectExpr(f"id % {count} as id")),
        "id",
        "left_semi",
    )
    assert (is_broadcast(joined_df), joined_df.count()) == (expected, count)
