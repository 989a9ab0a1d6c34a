"""Tests that larger inputs increase the partition count rather than the partition size."""

import pytest

from matchweave import sizing
from matchweave.files import Folder
from matchweave.plans import prices
from matchweave.plans.inputs import Inputs
from tests.awkward_tables import write_tables
from tests.rows import make_match, make_price


@pytest.mark.parametrize(
    "job", [prices.closing_line_value, prices.closing_lines, prices.odds_before_kickoff]
)
def test_price_job_partition_count_scales_with_log_size(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_tables(
        tmp_path, {"odds_log": [make_price()], "stored_matches": [make_match()]}
    )
    monkeypatch.setattr(
        sizing,
        "FILE_BYTES_PER_PARTITION",
        Folder(spark, f"{data_dir}/odds_log.parquet").size() / 32,
    )
    session = spark.newSession()
    plan = job(session, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert ", 32), ENSURE_REQUIREMENTS" in plan
    assert {
        key: session.conf.get(key) for key in sizing.PARTITION_SIZE_SETTINGS
    } == sizing.PARTITION_SIZE_SETTINGS


def test_sizing_preserves_session_overrides_and_never_lowers_partition_count(spark):
    session = spark.newSession()
    overrides = {
        **dict.fromkeys(sizing.PARTITION_SIZE_SETTINGS, "1g"),
        sizing.INITIAL_PARTITIONS_KEY: "5000",
    }
    for key, value in overrides.items():
        session.conf.set(key, value)
    sizing.configure_partition_sizes(session, 2**30)
    assert {key: session.conf.get(key) for key in overrides} == overrides


def test_partition_count_scales_when_store_reads_log_in_place(
    spark, tmp_path, monkeypatch
):
    inputs = Inputs(
        spark.newSession(), write_tables(tmp_path, {"odds_log": [make_price()]})
    )
    monkeypatch.setattr(
        sizing,
        "FILE_BYTES_PER_PARTITION",
        Folder(spark, inputs.path("odds_log")).size() / 32,
    )
    inputs.store(None, ["odds_log"])
    assert inputs.spark.conf.get(sizing.INITIAL_PARTITIONS_KEY, None) == "32"


def test_validation_write_partition_count_scales_with_log_size(
    spark, tmp_path, monkeypatch, written_plans
):
    data_dir = write_tables(
        tmp_path,
        {"odds_log": [make_price(), make_price(row_id=2, price_decimal=1.0)] * 2},
    )
    monkeypatch.setattr(
        sizing,
        "FILE_BYTES_PER_PARTITION",
        Folder(spark, f"{data_dir}/odds_log.parquet").size() / 32,
    )
    assert prices.validate_odds_rows(spark.newSession(), data_dir).count() == 1
    assert [", 32), REBALANCE" in plan for _, plan in written_plans] == [True, True]
