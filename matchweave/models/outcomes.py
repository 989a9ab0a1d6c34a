"""Forecast home win, draw or away win from the data available at kickoff."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.analytics.prices import OUTCOMES, compute_consensus
from matchweave.analytics.results import IS_PLAYED, compute_running_totals
from matchweave.models.softmax import SoftmaxModel

# Scores can still be corrected for a while after a match ends.
RESULT_DELAY = timedelta(hours=48)
# Smooth each team's record with a prior of this many draws, so that a few early results don't dominate.
PRIOR_GAMES = 8

FEATURES = {
    "record_gap": "if(p_home is null, record_gap, 0)",
    "has_market": "int(p_home is not null)",
    "market_lean": "zeroifnull(ln(p_home / p_away))",
    "market_draw": "zeroifnull(ln(3 * p_draw))",
}


def outcome_features(matches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each match's `kickoff_utc`, `FEATURES` and, if it was played, `outcome`.

    Uses market probabilities where available, falling back to the gap between the teams' goal differences per game.
    """
    goal_diff_per_game = f"(goals_for - goals_against) / (games + {PRIOR_GAMES})"
    record_gaps = (
        compute_running_totals(matches, RESULT_DELAY)
        .where("not is_result")
        .groupBy("match_canonical_id")
        .agg(
            F.expr(
                f"sum(if(side = 'home', 1, -1) * {goal_diff_per_game}) as record_gap"
            )
        )
    )
    outcome = "case when home_score > away_score then 'home' when home_score = away_score then 'draw' else 'away' end"
    base_columns = ["match_canonical_id", "kickoff_utc", "outcome"]
    return (
        matches.selectExpr(
            "canonical_id", "kickoff_utc", f"if({IS_PLAYED}, {outcome}, null)"
        )
        .toDF(*base_columns)
        .join(record_gaps, "match_canonical_id")
        .join(
            compute_consensus(prices, matches, known_at_kickoff=True),
            "match_canonical_id",
            "left",
        )
        .selectExpr(
            *base_columns,
            *(
                f"double({expression}) as {name}"
                for name, expression in FEATURES.items()
            ),
        )
    )


def train(match_features: DataFrame) -> SoftmaxModel:
    """Fit a model on the played matches to predict `p_home`, `p_draw` and `p_away`."""
    return SoftmaxModel.fit(
        match_features.where("outcome is not null"), FEATURES, "outcome", OUTCOMES
    )


def held_out_loss(
    model: SoftmaxModel, training: DataFrame, held_out: DataFrame
) -> dict[str, float | None]:
    """Return the count and mean log loss of the played held-out matches, with a baseline log loss.

    The baseline always predicts the class frequencies of the training set.
    """
    counts = training.selectExpr(
        *(f"count_if(outcome = '{name}') as {name}" for name in OUTCOMES)
    ).first()
    class_priors = F.lit([count / max(sum(counts), 1) for count in counts])
    forecasts = F.array(*(f"p_{name}" for name in OUTCOMES))
    outcome_index = F.array_position(F.lit(list(OUTCOMES)), F.col("outcome")).cast(
        "int"
    )
    losses = model.score(held_out.where("outcome is not null")).agg(
        F.count("*").alias("matches"),
        F.avg(-F.ln(F.element_at(forecasts, outcome_index))).alias("log_loss"),
        F.avg(-F.ln(F.element_at(class_priors, outcome_index))).alias(
            "baseline_log_loss"
        ),
    )
    return losses.first().asDict()
