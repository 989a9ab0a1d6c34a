"""Monthly walk-forward backtest of the goal model against final scores, available prices and the closing market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.analytics.prices import (
    OUTCOMES,
    get_best_known_prices,
    compute_consensus,
)
from matchweave.analytics.results import IS_PLAYED
from matchweave.functions.times import utc_month
from matchweave.identity.fixtures import deduplicate_fixtures
from matchweave.models.goal_rates import MODEL_KEY, goal_rates
from matchweave.operators.lookup import lookup
from matchweave.store import Replace, Store, Table
from matchweave.workspace import materialize, scratch_scope

BETTING_HOURS_BEFORE = 1
FORECAST_KEY = ("match_canonical_id", "selection")

SETTLED_FORECASTS = Table(
    "settled_forecasts",
    """match_canonical_id string not null, selection string not null, trained_on bigint, p_model double, won boolean,
    p_market double, price double, expected_payout double, profit double""",
    FORECAST_KEY,
)
BACKTEST_SUMMARY = Table(
    "backtest_summary",
    "matches_compared bigint, model_log_loss double, market_log_loss double, value_bets bigint, value_profit double",
)


def _poisson(rate: str) -> str:
    return f"exp(goals * ln({rate}) - {rate} - so_far.log_factorial)"


# Sum over goal counts for two independent Poisson distributions, truncating where the tail is below rounding error.
_OUTCOME_PROBABILITIES_SQL = f"""
    aggregate(
        sequence(0, int(40 + 3 * greatest(home_rate, away_rate))),
        struct(0d as home, 0d as draw, 0d as away, 0d as home_fewer, 0d as away_fewer, 0d as log_factorial),
        (so_far, goals) -> struct(
            so_far.home + {_poisson("home_rate")} * so_far.away_fewer as home,
            so_far.draw + {_poisson("home_rate")} * {_poisson("away_rate")} as draw,
            so_far.away + {_poisson("away_rate")} * so_far.home_fewer as away,
            so_far.home_fewer + {_poisson("home_rate")} as home_fewer,
            so_far.away_fewer + {_poisson("away_rate")} as away_fewer,
            so_far.log_factorial + ln(goals + 1) as log_factorial
        )
    )"""


def _key_models_by_month(df: DataFrame, month_column: str) -> DataFrame:
    """Append the month to the competition key so that all monthly models are fitted in parallel."""
    return df.withColumn("competition", F.concat_ws(" ", "competition", month_column))


def monthly_forecasts(matches: DataFrame) -> DataFrame:
    """Return the probability `p_model` and the outcome `won` for each played match and `selection`.

    Models are trained on earlier months only, and teams missing from that history default to average strength.
    Matches whose competition has no earlier results get no forecast.
    """
    played = materialize(
        matches.where(IS_PLAYED).withColumn("month", utc_month("kickoff_utc"))
    )
    months = played.selectExpr(*MODEL_KEY, "month as forecast_month").distinct()
    history = lookup(played, months, MODEL_KEY, "inner").where("month < forecast_month")
    rates = materialize(goal_rates(_key_models_by_month(history, "forecast_month")))
    models = rates.groupBy(*MODEL_KEY, "base_rate", "home_factor").agg(
        F.expr("sum(games) div 2 as trained_on")
    )

    fixtures = lookup(
        _key_models_by_month(deduplicate_fixtures(played), "month"),
        models,
        MODEL_KEY,
        "inner",
    )
    strengths = rates.select(
        *MODEL_KEY, "team_source_id", "attack_factor", "defence_factor"
    )
    for side in ("home", "away"):
        join_keys = [*MODEL_KEY, f"{side}_team_source_id"]
        factor_columns = [f"{side}_attack", f"{side}_defence"]
        fixtures = lookup(
            fixtures, strengths.toDF(*join_keys, *factor_columns), join_keys
        ).fillna(1.0, factor_columns)
    return (
        fixtures.selectExpr(
            "canonical_id as match_canonical_id",
            "trained_on",
            "home_score - away_score as lead",
            "base_rate * home_factor * home_attack / away_defence as home_rate",
            "base_rate * away_attack / home_defence as away_rate",
        )
        .selectExpr("*", f"{_OUTCOME_PROBABILITIES_SQL} as chance")
        .selectExpr(
            "match_canonical_id",
            "trained_on",
            """stack(3,
                'home', chance.home, lead > 0, 'draw', chance.draw, lead = 0, 'away', chance.away, lead < 0
            ) as (selection, p_model, won)""",
        )
    )


def settle(forecasts: DataFrame, prices: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the closing market probability, the best price known an hour before kickoff, and the unit-stake profit."""
    closing = compute_consensus(prices, matches).select(
        FORECAST_KEY[0], *(F.col(f"p_{name}").alias(name) for name in OUTCOMES)
    )
    market = closing.unpivot(FORECAST_KEY[0], list(OUTCOMES), "selection", "p_market")
    best_prices = get_best_known_prices(
        prices, matches, [BETTING_HOURS_BEFORE]
    ).selectExpr(*FORECAST_KEY, "best_price as price")
    priced = forecasts.join(market, list(FORECAST_KEY), "left").join(
        best_prices, list(FORECAST_KEY), "left"
    )
    settled = priced.selectExpr(
        "*", "p_model * price as expected_payout", "int(won) * price - 1 as profit"
    )
    return settled.select(SETTLED_FORECASTS.schema.names)


def summarize_backtest(settled: DataFrame) -> DataFrame:
    """Compute mean model and market log loss over matches priced by both, plus the value bet count and profit."""
    comparison_filter = "filter (where won and p_market is not null)"
    value_bet_filter = "filter (where expected_payout > 1)"
    return settled.selectExpr(
        f"count(*) {comparison_filter} as matches_compared",
        f"avg(-ln(p_model)) {comparison_filter} as model_log_loss",
        f"avg(-ln(p_market)) {comparison_filter} as market_log_loss",
        f"count(*) {value_bet_filter} as value_bets",
        f"zeroifnull(sum(profit) {value_bet_filter}) as value_profit",
    )


def backtest(store: Store, prices: DataFrame, matches: DataFrame) -> None:
    """Atomically replace the store's settled forecasts and backtest summary. No other table is modified."""
    store.declare(SETTLED_FORECASTS, BACKTEST_SUMMARY)
    with scratch_scope(store.spark):
        settled = materialize(settle(monthly_forecasts(matches), prices, matches))
        store.commit(
            Replace(SETTLED_FORECASTS.name, settled),
            Replace(BACKTEST_SUMMARY.name, summarize_backtest(settled)),
        )
