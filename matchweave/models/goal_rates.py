"""Attack and defence strengths: one Poisson model of goals per source and competition.

A side scores at the rate exp(base + home + attack[its team] - defence[the opponent]), where `home` only
applies at home. The parameters maximise the log-likelihood with an L2 penalty of half their sum of squares,
which has a unique optimum.

Matches are first aggregated per pairing. Competitions are then fitted in parallel, one per task, and any with
too many pairings for a task is fitted with distributed joins. Both paths use the same algorithm: conjugate
gradients (Hestenes and Stiefel, 1952) preconditioned by the Hessian's diagonal, with a bounded Newton step
along each search direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.analytics.results import IS_PLAYED, explode_appearances
from matchweave.operators.lookup import lookup
from matchweave.workspace import (
    iterate_until_converged,
    materialize,
    materialize_with_count,
)

PAIRINGS_PER_TASK = 500_000
TOLERANCE = 1e-11
MAX_STEPS = 5_000
MAX_STEP_SIZE = 0.5

MODEL_KEY = ("source", "competition")
# A parameter is keyed by kind and team; `base` and `home` use an empty string as the team.
_PARAMETER_KEY = (*MODEL_KEY, "kind", "team")
_PAIRING_KEY = (*MODEL_KEY, "attacker", "defender", "at_home")
# The parameters in a pairing's log rate, each with its coefficient.
_TERMS = """stack(4,
    'base', '', 1,
    'home', '', at_home,
    'attack', attacker, 1,
    'defence', defender, -1
) as (kind, team, factor)"""
_FITTED_SCHEMA = (
    "source string, competition string, kind string, team string, value double"
)


def _fit_in_task(pairings: pa.Table, tolerance: float) -> pa.Table:
    encoded_teams = pa.concat_arrays(
        [*pairings["attacker"].chunks, *pairings["defender"].chunks]
    ).dictionary_encode()
    teams = encoded_teams.dictionary.to_pylist()
    attacker, defender = np.split(encoded_teams.indices.to_numpy(), 2)
    at_home, games, goals = (
        pairings[name].to_numpy().astype(float)
        for name in ("at_home", "games", "goals")
    )
    ones = np.ones_like(attacker)
    param_indices = np.stack([0 * ones, ones, 2 + attacker, 2 + len(teams) + defender])
    factors = np.stack([ones, at_home, ones, -ones])
    values = step = last_gradient = np.zeros(2 + 2 * len(teams))

    def sum_per_parameter(contributions: np.ndarray) -> np.ndarray:
        return np.bincount(param_indices.ravel(), contributions.ravel(), len(values))

    expected = games
    for _ in range(MAX_STEPS):
        gradient = values + sum_per_parameter(factors * (expected - goals))
        scaled_gradient = gradient / (1 + sum_per_parameter(abs(factors) * expected))
        if abs(scaled_gradient).max() < tolerance:
            key_columns = {
                key: pa.repeat(pairings[key][0], len(values)) for key in MODEL_KEY
            }
            kinds = [
                "base",
                "home",
                *["attack"] * len(teams),
                *["defence"] * len(teams),
            ]
            return pa.table(
                {
                    **key_columns,
                    "kind": kinds,
                    "team": ["", "", *teams, *teams],
                    "value": values,
                }
            )
        gradient_delta = gradient - last_gradient
        momentum = (
            max(scaled_gradient @ gradient_delta / (step @ gradient_delta), 0)
            if step @ gradient_delta
            else 0
        )
        direction = momentum * step - scaled_gradient
        shift = (factors * direction[param_indices]).sum(axis=0)
        step_size = -(gradient @ direction) / (
            expected @ shift**2 + direction @ direction
        )
        step_size /= max(abs(step_size * direction).max() / MAX_STEP_SIZE, 1)
        step = step_size * direction
        values, expected, last_gradient = (
            values + step,
            expected * np.exp(step_size * shift),
            gradient,
        )
    raise ArithmeticError("the goal rates did not converge")


def _with_gradients(parameters: DataFrame, pairings: DataFrame) -> DataFrame:
    sums = (
        pairings.selectExpr(*MODEL_KEY, "expected", "goals", _TERMS)
        .groupBy(*_PARAMETER_KEY)
        .agg(
            F.expr("sum(factor * (expected - goals)) as slope"),
            F.expr("sum(abs(factor) * expected) as weight"),
        )
    )
    return parameters.join(sums, list(_PARAMETER_KEY)).selectExpr(
        *_PARAMETER_KEY,
        "value",
        "move",
        "value + slope as gradient",
        "(value + slope) / (1 + weight) as scaled",
        "value + slope - last_gradient as change",
    )


def _step(parameters: DataFrame, pairings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one conjugate gradient step per model; return the updated parameters and expected goals per pairing."""
    momenta = parameters.groupBy(*MODEL_KEY).agg(
        F.expr(
            "greatest(try_divide(sum(scaled * change), sum(move * change)), 0) as momentum"
        )
    )
    directions = materialize(
        lookup(parameters, momenta, MODEL_KEY).selectExpr(
            "*", "momentum * move - scaled as direction"
        )
    )
    shifts = materialize(
        lookup(
            pairings.selectExpr("*", _TERMS),
            directions.select(*_PARAMETER_KEY, "direction"),
            _PARAMETER_KEY,
        )
        .groupBy(*_PAIRING_KEY, "goals", "expected")
        .agg(F.expr("sum(factor * direction) as shift"))
    )
    step_sizes = materialize(
        directions.unionByName(shifts, allowMissingColumns=True)
        .groupBy(*MODEL_KEY)
        .agg(
            F.expr("-sum(gradient * direction) as gain"),
            F.expr(
                "sum(expected * shift * shift) + sum(direction * direction) as curvature"
            ),
            F.expr("max(abs(direction)) as reach"),
        )
        .selectExpr(
            *MODEL_KEY,
            f"zeroifnull(try_divide(gain, greatest(curvature, abs(gain) * reach / {MAX_STEP_SIZE}))) length",
        )
    )
    updated_parameters = lookup(directions, step_sizes, MODEL_KEY).selectExpr(
        *_PARAMETER_KEY,
        "value + length * direction as value",
        "length * direction as move",
        "gradient as last_gradient",
    )
    expected = lookup(shifts, step_sizes, MODEL_KEY).selectExpr(
        *_PAIRING_KEY, "goals", "expected * exp(length * shift) expected"
    )
    return updated_parameters, expected


def _fit_distributed(pairings: DataFrame, tolerance: float) -> DataFrame:
    parameter_keys = (
        pairings.selectExpr(*MODEL_KEY, _TERMS).select(*_PARAMETER_KEY).distinct()
    )
    parameters = parameter_keys.selectExpr(
        "*", "0d as value", "0d as move", "0d as last_gradient"
    )
    pairings = pairings.selectExpr(*_PAIRING_KEY, "goals", "double(games) as expected")

    def run_iteration(
        state: tuple[DataFrame, DataFrame],
    ) -> tuple[tuple[DataFrame, DataFrame | None], bool]:
        gradients, unconverged_count = materialize_with_count(
            _with_gradients(*state), f"abs(scaled) >= {tolerance}"
        )
        return (
            (_step(gradients, state[1]), False)
            if unconverged_count
            else ((gradients, None), True)
        )

    if not (
        final_state := iterate_until_converged(
            pairings.sparkSession, run_iteration, (parameters, pairings), MAX_STEPS
        )
    ):
        raise ArithmeticError("the goal rates did not converge")
    return final_state[0].select(*_PARAMETER_KEY, "value")


def goal_rates(
    matches: DataFrame,
    pairings_per_task: int = PAIRINGS_PER_TASK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each team's game count and strengths per competition, with the competition's base rate and home factor."""
    pairings = materialize(
        explode_appearances(matches.where(IS_PLAYED))
        .groupBy(
            *MODEL_KEY,
            F.expr("team_source_id as attacker"),
            F.expr(
                "if(side = 'home', away_team_source_id, home_team_source_id) as defender"
            ),
            F.expr("int(side = 'home') as at_home"),
        )
        .agg(F.count("*").alias("games"), F.sum("goals_for").alias("goals"))
    )
    large_models, large_model_count = materialize_with_count(
        pairings.groupBy(*MODEL_KEY)
        .count()
        .where(F.col("count") > pairings_per_task)
        .select(*MODEL_KEY)
    )
    small_model_pairings = (
        lookup(pairings, large_models, MODEL_KEY, "left_anti")
        if large_model_count
        else pairings
    )
    fitted = (
        small_model_pairings.repartition(
            matches.sparkSession.sparkContext.defaultParallelism, *MODEL_KEY
        )
        .groupBy(*MODEL_KEY)
        .applyInArrow(lambda table: _fit_in_task(table, tolerance), _FITTED_SCHEMA)
    )
    if large_model_count:
        fitted = fitted.union(
            _fit_distributed(
                lookup(pairings, large_models, MODEL_KEY, "left_semi"), tolerance
            )
        )
    fitted = materialize(fitted)

    def factor_column(kind: str, name: str):
        return F.expr(f"exp(max(value) filter (where kind = '{kind}')) as {name}")

    teams = (
        fitted.where("kind in ('attack', 'defence')")
        .unionByName(
            pairings.selectExpr(*MODEL_KEY, "attacker as team", "games"),
            allowMissingColumns=True,
        )
        .groupBy(*MODEL_KEY, F.col("team").alias("team_source_id"))
        .agg(
            F.sum("games").alias("games"),
            factor_column("attack", "attack_factor"),
            factor_column("defence", "defence_factor"),
        )
    )
    models = fitted.groupBy(*MODEL_KEY).agg(
        factor_column("base", "base_rate"), factor_column("home", "home_factor")
    )
    return lookup(teams, models, MODEL_KEY, "inner")
