"""Tests for custom data quality checks, history backfills and isolation between runs."""

import pytest

from matchweave.plans import checks as jobs
from tests.awkward_tables import write_tables
from tests.rows import RUN_AT, make_xg_page
from tests.support import query_duckdb, collect_tuples, utc


def test_custom_checks_match_duckdb_reference(spark, data_dir):
    reference_queries = {
        "finished_has_score": "select home_score + away_score is null from stored_matches where status = 'finished'",
        "arrives_within_day": "select epoch(received_at) - epoch(captured_at) > 86400 from odds_log",
        "mapping_target_exists": """
            select display_name is null from id_mappings left join canonical_entities using (canonical_id, entity_type)
            where entity_type in ('team', 'player')""",
    }
    expected = {("attendance_range", False, 0, 0)}
    for check_name, query in reference_queries.items():
        failure_flags = [
            value for row in query_duckdb(data_dir, query) for value in row.values()
        ]
        expected.add(
            (check_name, not any(failure_flags), len(failure_flags), sum(failure_flags))
        )
    assert (
        set(
            collect_tuples(
                jobs.custom_checks(spark, data_dir),
                "check_name",
                "passed",
                "rows_checked",
                "rows_failed",
            )
        )
        == expected
    )


def test_history_backfill_adds_only_missing_months(spark, awkward_dir, store):
    for day in ("2026-04-01", "2026-05-15"):
        jobs.quality_history(spark, awkward_dir, store.path, utc(day))
    assert store.read("quality_check_results").count() == 3 * 22


def test_run_returns_only_its_own_results_and_teams_ignore_xg_load_mappings(
    spark, store, tmp_path
):
    team = {
        "record_id": 1,
        "source": "site",
        "ingested_at": RUN_AT,
        "source_id": "1",
        "name": "Zobrak",
    }
    data_dir = write_tables(
        tmp_path / "data", {"team_records": [team], "xg_pages": [make_xg_page()]}
    )
    assert jobs.custom_checks(spark, data_dir, store.path).count() == 4
    results_df = jobs.quality_suite(spark, data_dir, store.path)
    assert (results_df.count(), store.read("quality_check_results").count()) == (12, 16)
    assert collect_tuples(
        results_df.where("not passed"), "table_name", "check_name"
    ) == [("teams", "null_rate:canonical_id")]
