"""Tests for the store's guarantees: schema enforcement, whole-row upserts and atomic commits."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from matchweave.files import Folder
from matchweave.store import Append, Delete, Insert, RefusedBatch, Store, Table, Upsert
from matchweave.store import store as store_module
from matchweave.store.catalog import (
    CORE_TABLES,
    ID_MAPPINGS,
    INJURY_REPORTS,
    MATCHES,
    ODDS_SNAPSHOTS,
    QUARANTINE,
)
from matchweave.workspace import run_concurrently
from tests.rows import KICKOFF, make_mapping, make_match, make_price
from tests.support import collect_dicts, create_df, collect_tuples, utc

TEAM_SCHEMA = "source string, source_id string, name string, country string"


def create_teams_df(spark, *rows):
    return create_df(spark, TEAM_SCHEMA, rows)


def create_snapshots_df(spark, *rows):
    return create_df(spark, ODDS_SNAPSHOTS.columns, rows)


def test_new_store_has_empty_core_tables_with_declared_columns(store):
    assert len(CORE_TABLES) == 15
    assert all(
        store.read(table.name).columns == table.schema.names for table in CORE_TABLES
    )
    assert {
        count
        for _, count in collect_tuples(
            store.row_counts(table.name for table in CORE_TABLES)
        )
    } == {0}


def test_upsert_replaces_whole_rows_and_returns_batch_row_count(spark, store):
    store.write(
        "teams",
        create_teams_df(
            spark, ("a", "1", "Old", "Norland"), ("b", "1", "Other", "Norland")
        ),
    )
    batch_df = create_df(
        spark,
        f"{TEAM_SCHEMA}, turn int",
        [("a", "1", "Last", None, 2), ("a", "1", "First", "Sudland", 1)],
    )
    assert store.write("teams", batch_df, order=["turn"]) == 2
    reopened = Store(spark, store.path)
    assert collect_tuples(reopened.read("teams"), "source", "name", "country") == [
        ("a", "Last", None),
        ("b", "Other", "Norland"),
    ]


def test_omitted_columns_use_default_values(spark, store):
    schema = "source string, player_canonical_id string, valuation_date date, market_value double"
    store.write(
        "squad_valuations",
        create_df(spark, schema, [("a", "player_1", utc("2026-01-01").date(), 5.0)]),
    )
    (row,) = collect_dicts(store.read("squad_valuations"))
    assert (row["currency"], row["team_canonical_id"]) == ("EUR", None)
    assert row["ingested_at"] is not None


def test_empty_batch_writes_nothing(spark, store):
    store.commit()
    pointer_before = store.pointer
    assert store.write("teams", create_teams_df(spark)) == 0
    assert store.pointer == pointer_before


def test_log_table_keeps_duplicate_rows(spark, store):
    result_df = create_df(
        spark,
        "table_name string, check_name string, passed boolean",
        [("teams", "any", True)],
    )
    assert [store.write("quality_check_results", result_df) for _ in range(2)] == [1, 1]
    assert store.read("quality_check_results").count() == 2


@pytest.mark.parametrize(
    ("table", "columns", "complaint"),
    [
        ("stadiums", TEAM_SCHEMA, "not a table"),
        ("teams", f"{TEAM_SCHEMA}, colour string", "unknown column colour"),
        ("teams", "source string, source_id string", "missing required column name"),
        ("teams", "source string, source_id int, name string", "source_id is int"),
    ],
)
def test_write_rejects_unknown_table_or_schema_mismatch(
    spark, store, table, columns, complaint
):
    with pytest.raises(RefusedBatch, match=complaint):
        store.write(table, create_df(spark, columns, []))


@pytest.mark.parametrize(
    ("table", "row", "rule"),
    [
        (MATCHES, make_match(status="FINISHED"), "bad_status"),
        (MATCHES, make_match(season="2025-2026"), "bad_season"),
        (MATCHES, make_match(competition=None), "missing_competition"),
        (ODDS_SNAPSHOTS, make_price(market="corners"), "bad_market"),
        (ODDS_SNAPSHOTS, make_price(price_decimal=1.0), "low_price"),
        (ID_MAPPINGS, make_mapping("coach", "a", "1", "coach_1"), "bad_entity_type"),
        (
            INJURY_REPORTS,
            {
                "source": "a",
                "player_canonical_id": "p",
                "reported_at": utc("2026-01-01"),
                "status": "ill",
            },
            "bad_status",
        ),
    ],
)
def test_constraint_violation_aborts_entire_transaction(spark, store, table, row, rule):
    with pytest.raises(RefusedBatch, match=rule):
        store.commit(
            Upsert("teams", create_teams_df(spark, ("a", "1", "Fine", None))),
            Upsert(table.name, create_df(spark, table.columns, [row])),
        )
    assert Store(spark, store.path).is_empty("teams")


def test_commit_rejects_append_to_keyed_table_and_upsert_to_log_table(spark, store):
    with pytest.raises(RefusedBatch, match="has a key"):
        store.commit(Append("teams", create_teams_df(spark)))
    with pytest.raises(RefusedBatch, match="has no key"):
        store.commit(Upsert("ingest_runs", store.read("ingest_runs")))


def test_readers_do_not_see_uncommitted_changes(spark, store):
    store.write("teams", create_teams_df(spark, ("a", "1", "Old", None)))
    reader = Store(spark, store.path)
    snapshot_df = reader.read("teams")
    with store.transaction() as transaction:
        transaction.apply(
            Upsert("teams", create_teams_df(spark, ("a", "1", "New", None)))
        )
        assert collect_tuples(reader.read("teams"), "name") == [("Old",)]
    assert (
        collect_tuples(snapshot_df, "name"),
        collect_tuples(reader.read("teams"), "name"),
    ) == ([("Old",)], [("New",)])


def test_transaction_fails_when_another_writer_commits_first(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.apply(
            Upsert("teams", create_teams_df(spark, ("a", "1", "Slow", None)))
        )
        Store(spark, store.path).write(
            "teams", create_teams_df(spark, ("a", "1", "Fast", None))
        )
    assert collect_tuples(store.read("teams"), "name") == [("Fast",)]


def test_concurrent_writes_to_shared_store_are_serialized(spark, store):
    run_concurrently(
        spark,
        lambda source_id: store.write(
            "teams", create_teams_df(spark, ("a", source_id, "Zobrak", None))
        ),
        "123",
    )
    assert collect_tuples(store.read("teams"), "source_id") == [("1",), ("2",), ("3",)]


def test_insert_does_not_overwrite_existing_rows(spark, store):
    store.write("teams", create_teams_df(spark, ("a", "1", "Stored", None)))
    first_df = create_teams_df(
        spark, ("a", "1", "First", None), ("a", "2", "First", None)
    )
    second_df = create_teams_df(spark, ("a", "2", "Second", None))
    assert store.commit(Insert("teams", first_df), Insert("teams", second_df)) == {
        "teams": 1
    }
    assert collect_tuples(store.read("teams"), "source_id", "name") == [
        ("1", "Stored"),
        ("2", "First"),
    ]


def list_table_files(store, table_name):
    return set(Path(store.path.removeprefix("file:"), table_name).rglob("*.parquet"))


@contextmanager
def corrupt_files_temporarily(files):
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"made up for the test: unreadable")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def make_match_in_week(week, match_number, **overrides):
    return make_match(
        match_number, kickoff_utc=KICKOFF + timedelta(weeks=week), **overrides
    )


def test_upsert_rewrites_only_affected_partitions_and_moves_postponed_match(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "a store at 100%"))
    store.write(
        "matches",
        create_df(
            spark,
            MATCHES.columns,
            [make_match_in_week(number // 100, number) for number in range(4500)],
        ),
    )

    def upsert_and_get_written_partitions(*rows):
        files_before = list_table_files(store, "matches")
        assert store.write("matches", create_df(spark, MATCHES.columns, rows)) == len(
            rows
        )
        return {
            file.parent.name
            for file in list_table_files(store, "matches") - files_before
        }

    assert len(store.pointer.folders["matches"]) == 45
    updates_and_inserts = [
        make_match_in_week(1, number, home_score=7)
        for number in (*range(100, 200), *range(9000, 9100))
    ]
    assert upsert_and_get_written_partitions(*updates_and_inserts) == {
        "_period=20260302"
    }
    assert upsert_and_get_written_partitions(
        make_match_in_week(3, 0, home_score=7)
    ) == {"_period=20260223", "_period=20260316"}
    totals_df = store.sql(
        "select count(*), count(distinct source_id), count_if(home_score = 7) from matches"
    )
    assert collect_tuples(totals_df) == [(4600, 4600, 201)]

    with corrupt_files_temporarily(
        file
        for file in list_table_files(store, "matches")
        if file.parent.name != "_period=20260302"
    ):
        assert (
            len(
                collect_dicts(
                    store.read(
                        "matches", between=[utc("2026-03-03"), utc("2026-03-08 23:59")]
                    )
                )
            )
            == 200
        )


@pytest.mark.parametrize("change", [Upsert, Insert])
def test_write_prunes_partitions_when_key_determines_partition(spark, store, change):
    store.declare(replace(ODDS_SNAPSHOTS, period="hour"))
    hourly_prices = [
        make_price(captured_at=KICKOFF + timedelta(hours=hour)) for hour in range(6)
    ]
    store.write("odds_snapshots", create_snapshots_df(spark, *hourly_prices))
    with corrupt_files_temporarily(
        file
        for file in list_table_files(store, "odds_snapshots")
        if file.parent.name != "_period=2026030115"
    ):
        store.commit(
            change(
                "odds_snapshots",
                create_snapshots_df(
                    spark, hourly_prices[0], {**hourly_prices[0], "selection": "away"}
                ),
            )
        )
    assert store.read("odds_snapshots").count() == 7
    with pytest.raises(RefusedBatch, match="periods cannot change"):
        store.declare(ODDS_SNAPSHOTS)


def test_append_does_not_read_and_insert_does_not_rewrite_existing_files(spark, store):
    def build_quarantine_insert(*raw_ids):
        rows = [
            {"feed": "odds_log", "path": "", "raw_id": raw_id, "reason": "low_price"}
            for raw_id in raw_ids
        ]
        return Insert("quarantine", create_df(spark, QUARANTINE.columns, rows))

    store.declare(Table("notes", "noted date", dated_by="noted"))
    notes_append = Append(
        "notes", create_df(spark, "noted date", [(KICKOFF.date(),), (None,)])
    )
    store.commit(notes_append, build_quarantine_insert(1, 2))
    folders_before = store.pointer.folders
    with corrupt_files_temporarily(list_table_files(store, "notes")):
        assert store.commit(notes_append, build_quarantine_insert(2, 3)) == {
            "notes": 2,
            "quarantine": 1,
        }
    assert all(
        set(folders) < set(store.pointer.folders[table])
        for table, folders in folders_before.items()
    )
    assert collect_tuples(store.row_counts(folders_before)) == [
        ("notes", 4),
        ("quarantine", 3),
    ]


def test_delete_rewrites_only_folders_with_matching_rows(spark, store):
    store.declare(Table("numbers", "id bigint", ("id",)))
    for start in (0, 3, 6):
        store.write(
            "numbers",
            spark.range(start, start + 3).selectExpr("id", "0 as turn"),
            ["turn"],
        )
    unaffected_folder = store.pointer.folders["numbers"][0]
    store.commit(Delete("numbers", spark.range(4, 99)))
    assert collect_tuples(store.read("numbers")) == [(0,), (1,), (2,), (3,)]
    assert (
        len(store.pointer.folders["numbers"]) == 2
        and unaffected_folder in store.pointer.folders["numbers"]
    )


class StrictRenameFileSystem:
    """File system wrapper with HDFS rename semantics: the parent directory must exist and the target must not."""

    def __init__(self, delegate, refuses_all=False):
        self.real = delegate
        self.refuses_all = refuses_all

    def __getattr__(self, name):
        return getattr(self.real, name)

    def rename(self, source, target):
        is_allowed = self.real.exists(target.getParent()) and not self.real.exists(
            target
        )
        return is_allowed and not self.refuses_all and self.real.rename(source, target)


def test_publish_follows_hdfs_semantics_and_distinguishes_failed_rename_from_existing_file(
    spark, store, tmp_path
):
    store._pointers._fs = StrictRenameFileSystem(store._pointers._fs)
    store.write("teams", create_teams_df(spark, ("a", "1", "First", None)))
    assert collect_tuples(Store(spark, store.path).read("teams"), "name") == [
        ("First",)
    ]

    folder = Folder(spark, str(tmp_path / "notes"))
    folder.publish_text("taken", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("taken", "second")
    folder._fs = StrictRenameFileSystem(folder._fs, refuses_all=True)
    with pytest.raises(OSError, match="refused a rename"):
        folder.publish_text("free", "third")
    assert (folder.names(), folder.read_text("taken")) == (["taken"], "first")


def test_cleanup_removes_replaced_files_unless_in_use_or_written_by_another_application(
    spark, store
):
    def read_team_names_on_disk():
        return {
            name
            for file in list_table_files(store, "teams")
            for (name,) in collect_tuples(spark.read.parquet(str(file)), "name")
        }

    store.write("teams", create_teams_df(spark, ("a", "1", "Foreign", None)))
    del store_module._own_folders[store.path], store_module._own_pointers[store.path]
    pointers = []
    for name in ("Old", "Still read", "Superseded", "Current"):
        store.write("teams", create_teams_df(spark, ("a", "1", name, None)))
        pointers.append(store.pointer)
    with pytest.raises(RefusedBatch):
        store.write("teams", create_teams_df(spark, ("a", None, "Refused", None)))
    store.remove_replaced(pointers[1])
    assert read_team_names_on_disk() == {"Foreign", "Still read", "Current"}
    Store(spark, store.path).remove_replaced()
    assert read_team_names_on_disk() == {"Foreign", "Current"}
    assert len(Folder(spark, f"{store.path}/_current").names()) == 3


def test_upsert_key_matching_is_null_safe(spark, store):
    store.declare(Table("lines", "line double, note string", ("line",)))
    for note in ("old", "new"):
        store.write(
            "lines",
            create_df(spark, "line double, note string", [(None, note), (0.0, note)]),
        )
    assert collect_tuples(store.read("lines"), "note") == [("new",), ("new",)]


def test_sql_does_not_modify_session_temp_views(spark, store):
    spark.range(3).createOrReplaceTempView("matches")
    query = "with counted as (select count(*), '{}' from matches) select * from counted -- a remark"
    assert collect_tuples(store.sql(query)) == [(0, "{}")]
    assert [table.name for table in spark.catalog.listTables()] == [
        "matches"
    ] and spark.table("matches").count() == 3
    spark.catalog.dropTempView("matches")


def test_sql_binds_named_and_positional_parameters(spark, store):
    # This SQL injection string is synthetic test data.
    name = "x' or '1'='1"
    store.write(
        "teams",
        create_teams_df(spark, ("a", "1", name, None), ("a", "2", "Other", None)),
    )
    assert collect_tuples(
        store.sql("select source_id from Teams where name = :name", {"name": name})
    ) == [("1",)]
    assert collect_tuples(
        store.sql("select count(*) from teams where source = ?", ["a"])
    ) == [(2,)]


@pytest.mark.parametrize("change", [partial(Upsert, order=["row_id"])])
def test_each_price_write_uses_one_shuffle(
    spark, store, without_broadcast, written_plans, change
):
    first_batch = [make_price(row_id=1), make_price(row_id=2, selection="away")]
    second_batch = [
        make_price(row_id=3),
        make_price(row_id=4),
        make_price(row_id=5, captured_at=utc("2026-05-01")),
    ]
    for rows in (first_batch, second_batch):
        store.commit(change("odds_snapshots", create_snapshots_df(spark, *rows)))
    assert collect_tuples(store.read("odds_snapshots"), "row_id") == [(2,), (4,), (5,)]
    shuffle_counts = [
        plan.count("Exchange hash") + plan.count("Exchange range")
        for _, plan in written_plans
    ]
    assert shuffle_counts == [1, 1, 1]


def test_equal_keys_match_despite_different_binary_representations(spark, store):
    store.declare(Table("lines", "line double, note string", ("line",)))
    for line, note in ((-0.0, "old"), (0.0, "new")):
        store.commit(
            Upsert(
                "lines",
                create_df(spark, "line double, note string", [(line, note)]),
                unique_keys=True,
            )
        )
    assert collect_tuples(store.read("lines"), "note") == [("new",)]
    store.commit(Delete("lines", spark.range(1).toDF("line")))
    assert store.is_empty("lines")
