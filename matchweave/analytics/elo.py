"""Per-match Elo ratings.

Each rating depends on earlier ones, but only within a connected component of the team graph, so components are
processed in parallel. Components too large for one task are split in two by time, and components are recomputed
for each half, since a shorter time range yields smaller ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.analytics.results import IS_PLAYED
from matchweave.operators.components import connected_components
from matchweave.operators.lookup import lookup
from matchweave.workspace import materialize, materialize_with_count, union_all

INITIAL_RATING = 1500.0
RATING_SCALE = 400
K_FACTOR = 20
GAMES_PER_TASK = 1_000_000

RATING_COLUMNS = (
    "home_before",
    "away_before",
    "home_expected",
    "home_after",
    "away_after",
)
_SORT_COLUMNS = ("kickoff", "match_canonical_id")
_SIDES = ("home", "away")


def _rate_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `RATING_COLUMNS` to games sorted by component and time, keeping state for the current component only."""
    current_component, ratings = None, {}
    for batch in batches:
        rating_rows = []
        columns = ("component", "home", "away", "home_start", "away_start", "result")
        games = zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
        )
        for component, home, away, home_start, away_start, result in games:
            if component != current_component:
                current_component, ratings = component, {}
            home_before = ratings.get(home, home_start)
            away_before = ratings.get(away, away_start)
            expected = 1 / (1 + 10 ** ((away_before - home_before) / RATING_SCALE))
            delta = K_FACTOR * (result - expected)
            ratings[home], ratings[away] = home_before + delta, away_before - delta
            rating_rows.append(
                (home_before, away_before, expected, ratings[home], ratings[away])
            )
        for name, values in zip(RATING_COLUMNS, zip(*rating_rows)):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _rate_components(games: DataFrame) -> DataFrame:
    schema = ", ".join(
        [games.schema.toDDL(), *(f"{name} double" for name in RATING_COLUMNS)]
    )
    sorted_games = games.repartition("component").sortWithinPartitions(
        "component", *_SORT_COLUMNS
    )
    return sorted_games.mapInArrow(_rate_sorted_batches, schema)


def _split_by_time(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split games into non-empty earlier and later parts at the median of a 100-row hash-based sample."""
    sample = sorted(
        games.orderBy(F.xxhash64(*_SORT_COLUMNS)).select(*_SORT_COLUMNS).take(100)
    )
    split_point = F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in zip(_SORT_COLUMNS, sample[len(sample) // 2])
        )
    )
    return games.where(F.struct(*_SORT_COLUMNS) < split_point), games.where(
        F.struct(*_SORT_COLUMNS) >= split_point
    )


def _carry_forward_ratings(rated_games: DataFrame, games: DataFrame) -> DataFrame:
    """Use each team's final rating in `rated_games` as its starting rating in `games`."""
    final_ratings = (
        rated_games.selectExpr(
            *_SORT_COLUMNS,
            "stack(2, home, home_after, away, away_after) as (team, rating)",
        )
        .groupBy("team")
        .agg(F.max_by("rating", F.struct(*_SORT_COLUMNS)))
    )
    updated = games
    for side in _SIDES:
        updated = lookup(updated, final_ratings.toDF(side, "rating"), [side])
        updated = updated.withColumn(
            f"{side}_start", F.coalesce("rating", f"{side}_start")
        ).drop("rating")
    return materialize(updated)


def _rate_games(games: DataFrame, games_per_task: int) -> DataFrame:
    components = connected_components(games.selectExpr("home as a", "away as b"))
    labeled_games = lookup(games, components.toDF("home", "component"), ["home"])
    oversized, oversized_count = materialize_with_count(
        labeled_games.groupBy("component")
        .count()
        .where(F.col("count") > games_per_task)
        .select("component")
    )
    if not oversized_count:
        return _rate_components(labeled_games)
    labeled_games = materialize(labeled_games)
    early, late = _split_by_time(
        materialize(
            lookup(labeled_games, oversized, ["component"], "left_semi").drop(
                "component"
            )
        )
    )
    rated_early = materialize(_rate_games(early, games_per_task))
    rated_late = _rate_games(_carry_forward_ratings(rated_early, late), games_per_task)
    return union_all(
        [
            _rate_components(
                lookup(labeled_games, oversized, ["component"], "left_anti")
            ),
            rated_early,
            rated_late,
        ]
    )


def compute_elo_ratings(
    matches: DataFrame, games_per_task: int = GAMES_PER_TASK
) -> DataFrame:
    """Compute both teams' ratings before and after each played match. Ratings carry over between seasons."""
    games = matches.where(
        f"{IS_PLAYED} and home_team_source_id != away_team_source_id"
    ).selectExpr(
        "canonical_id as match_canonical_id",
        "unix_micros(kickoff_utc) as kickoff",
        *(
            f"concat_ws(':', length(source), source, {side}_team_source_id) as {side}"
            for side in _SIDES
        ),
        *(f"double({INITIAL_RATING}) as {side}_start" for side in _SIDES),
        "(sign(home_score - away_score) + 1) / 2 as result",
    )
    return _rate_games(games, games_per_task).select(
        "match_canonical_id", *RATING_COLUMNS
    )
