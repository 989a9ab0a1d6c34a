"""Model training jobs. Forecasting jobs train on data before `split_at` and score the rest."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.files import Folder
from matchweave.models import approvals, backtest, outcomes
from matchweave.models.goal_rates import goal_rates
from matchweave.plans.inputs import Inputs
from matchweave.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

SEASON_START = datetime(2025, 8, 1, tzinfo=timezone.utc)


def learn_review_decisions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    split_at: datetime = SEASON_START,
) -> DataFrame:
    """Train on past curator decisions, save the model, and predict approval probability for the remaining reviews."""
    reviews = materialize(
        approvals.review_features(Inputs(spark, data_dir).read("review_queue"))
    )
    is_train = (
        F.col("status").isin(*approvals.DECISIONS) & (F.col("created_at") < split_at)
    ).eqNullSafe(True)
    model = approvals.train(reviews.where(is_train))
    model.save(spark, model_path or new_scratch_path(spark, "model"))
    return model.score(reviews.where(~is_train)).selectExpr(
        "review_id", "p_approved as p_approve"
    )


def learn_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    split_at: datetime = SEASON_START,
) -> DataFrame:
    """Predict held-out match outcomes, saving the model with a report of model and baseline log loss."""
    inputs = Inputs(spark, data_dir)
    matches = materialize(
        outcomes.outcome_features(
            inputs.read("stored_matches"), inputs.read("odds_log")
        )
    )
    train_df = matches.where(F.col("kickoff_utc") < split_at)
    test_df = matches.where(F.col("kickoff_utc") >= split_at)
    model_path = model_path or new_scratch_path(spark, "model")
    model = outcomes.train(train_df)
    model.save(spark, model_path)
    report = json.dumps(outcomes.held_out_loss(model, train_df, test_df))
    Folder(spark, model_path).publish_text("held_out.json", report)
    log.info("held out: %s", report)
    return model.score(test_df).select(
        "match_canonical_id", "p_home", "p_draw", "p_away"
    )


def learn_goal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's attack and defence strength and each competition's home advantage."""
    return goal_rates(Inputs(spark, data_dir).read("stored_matches"))


def backtest_forecasts(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Run a monthly walk-forward backtest and settle the forecasts against scores and prices."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path)
    backtest.backtest(store, *inputs.analysed(store_path, "prices", "matches"))
    log.info(
        "backtest: %s", store.read(backtest.BACKTEST_SUMMARY.name).first().asDict()
    )
    return store.read(backtest.SETTLED_FORECASTS.name)
