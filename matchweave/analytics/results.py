"""League tables and form from stored results. Teams are keyed by source-specific id, so sources are never mixed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.operators.lookup import lookup
from matchweave.operators.timeline import Timeline
from matchweave.store.catalog import PLAUSIBLE_GOALS
from matchweave.workspace import materialize

_GOALS_RANGE_SQL = "between {} and {}".format(*PLAUSIBLE_GOALS)
IS_PLAYED = f"status = 'finished' and home_score {_GOALS_RANGE_SQL} and away_score {_GOALS_RANGE_SQL}"
TEAM_KEY = ("source", "team_source_id")
STAT_COLUMNS = ("games", "points", "goals_for", "goals_against")


def explode_appearances(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per `side`, with that side's team, goals and points."""
    sides = matches.selectExpr(
        "*",
        """stack(2,
            'home', home_team_source_id, home_score, away_score,
            'away', away_team_source_id, away_score, home_score
        ) as (side, team_source_id, goals_for, goals_against)""",
    )
    points = "case when goals_for > goals_against then 3 when goals_for = goals_against then 1 else 0 end"
    return sides.withColumnRenamed("canonical_id", "match_canonical_id").withColumn(
        "points", F.expr(points)
    )


def compute_standings(matches: DataFrame) -> DataFrame:
    """Compute each season's standings, ranked by points, goal difference and goals. Tied teams share a `place`."""
    season_keys = ["source", "competition", "season"]
    rank_columns = ["points", "goals_for", "goals_against"]
    team_stats = materialize(
        explode_appearances(matches.where(IS_PLAYED))
        .groupBy(*season_keys, "team_source_id")
        .agg(
            F.expr("count(*) as played"),
            F.expr("count_if(points = 3) as won"),
            F.expr("count_if(points = 1) as drawn"),
            F.expr("count_if(points = 0) as lost"),
            F.expr("sum(goals_for) as goals_for"),
            F.expr("sum(goals_against) as goals_against"),
            F.expr("sum(points) as points"),
        )
    )
    # Rank distinct totals rather than teams to keep window partitions small, regardless of competition size.
    rank_window = Window.partitionBy(*season_keys).orderBy(
        F.expr("(points, goals_for - goals_against, goals_for)").desc()
    )
    teams_ahead = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        team_stats.groupBy(*season_keys, *rank_columns)
        .count()
        .select(
            *season_keys, *rank_columns, (teams_ahead + 1).cast("int").alias("place")
        )
    )
    return lookup(team_stats, ranks, [*season_keys, *rank_columns], "inner").select(
        *team_stats.columns, "place"
    )


def compute_running_totals(matches: DataFrame, known_after: timedelta) -> DataFrame:
    """Compute each team's running totals of `STAT_COLUMNS` as of every kickoff and result event.

    Each appearance emits a row at kickoff. Played matches emit a second row, flagged `is_result`, `known_after` later.
    """
    delay_micros = known_after // timedelta(microseconds=1)
    events = (
        explode_appearances(matches)
        .selectExpr(
            "*",
            f"explode(if({IS_PLAYED}, array(false, true), array(false))) as is_result",
        )
        .selectExpr(
            *TEAM_KEY,
            f"unix_micros(kickoff_utc) + if(is_result, {delay_micros}, 0) as at",
            "is_result",
            "match_canonical_id",
            "side",
            "struct(1 as games, points, goals_for, goals_against) as gained",
        )
    )
    timeline = Timeline.of(
        events, TEAM_KEY, ["at", F.desc("is_result"), "match_canonical_id", "side"]
    )
    increments = {
        name: F.expr(f"if(is_result, gained.{name}, 0)") for name in STAT_COLUMNS
    }
    return timeline.with_running_totals(**increments).rows.drop("at", "gained")


def compute_recent_form(matches: DataFrame, num_games: int = 5) -> DataFrame:
    """Sum each side's stats over its last `num_games` results strictly before kickoff, by differencing running totals."""
    totals = materialize(
        compute_running_totals(matches, known_after=timedelta.resolution)
    )
    lagged_totals = totals.where("is_result").selectExpr(
        *TEAM_KEY, f"games + {num_games} games", f"({', '.join(STAT_COLUMNS)}) dropped"
    )
    return lookup(
        totals.where("not is_result"), lagged_totals, [*TEAM_KEY, "games"]
    ).selectExpr(
        "match_canonical_id",
        "side",
        *(
            f"int({name} - zeroifnull(dropped.{name})) as {name}"
            for name in STAT_COLUMNS
        ),
    )
