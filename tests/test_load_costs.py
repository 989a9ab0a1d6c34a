"""Verify that loads and checks run each expensive step once, on only the required rows."""

import pytest
from pyspark.sql import functions as F

from matchweave.functions.markup import parse_json
from matchweave.plans.inputs import Inputs
from matchweave.sources.landing import LandingZone
from tests.awkward_tables import write_tables
from tests.rows import make_poll
from tests.support import collect_tuples, utc


def test_parse_json_evaluates_input_expression_once(spark):
    json_col = F.regexp_replace(F.col("id").cast("string"), "(.+)", "[$1]")
    parsed_df = spark.range(2).select(parse_json(json_col, "array<int>"))
    assert (
        parsed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_replace(cast")
        == 1
    )
    assert collect_tuples(parsed_df) == [([0],), ([1],)]


def test_landing_zone_shuffles_once_on_write_and_not_on_read(
    spark, tmp_path, without_broadcast, written_plans
):
    polls_df = Inputs(
        spark,
        write_tables(
            tmp_path, {"odds_polls": [make_poll(1), make_poll(2), make_poll(1)]}
        ),
    ).read("odds_polls")
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.land({"odds_polls": polls_df})
    landed_df = zone.read("odds_polls")
    assert written_plans[0][1].count("Exchange ") == 1
    assert (
        "Exchange hash" not in landed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_tuples(landed_df, "poll_id") == [(1,), (2,)]
