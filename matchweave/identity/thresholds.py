"""Evaluate fuzzy matching thresholds, using already resolved ids as ground truth."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchweave.identity.mappings import filter_mappings, with_canonical_ids
from matchweave.identity.resolver import CERTAIN_MATCH_SCORE
from matchweave.identity.scoring import MatchRules, get_best_scores
from matchweave.operators.lookup import lookup
from matchweave.store.catalog import SOURCE_KEY
from matchweave.workspace import materialize_with_count


def evaluate_thresholds(
    records: DataFrame,
    entities: DataFrame,
    mappings: DataFrame,
    overrides: DataFrame,
    rules: MatchRules,
) -> DataFrame:
    """Compute precision and recall at each integer threshold from the review score to the maximum possible score.

    `records` has one row per source id. A record is labeled if its override, or otherwise its mapping, refers to one
    of `entities`. Each labeled record is scored as if unmapped, and is correct if its best candidate is that entity.
    """
    for column, known_ids in (("mapped_id", mappings), ("override_id", overrides)):
        records = with_canonical_ids(
            records,
            filter_mappings(known_ids, rules.entity_type),
            **{column: "source_id"},
        )
    records = records.withColumn("known_id", F.coalesce("override_id", "mapped_id"))
    entity_ids = entities.selectExpr("canonical_id as known_id")
    labeled, case_count = materialize_with_count(
        lookup(records, entity_ids, ["known_id"], "left_semi")
    )
    best_matches = get_best_scores(labeled, entities, rules, rules.review).join(
        labeled, list(SOURCE_KEY)
    )
    outcomes = best_matches.selectExpr(
        "floor(score) as threshold", "canonical_id = known_id as is_correct"
    )

    max_score = CERTAIN_MATCH_SCORE + sum(feature.agree for feature in rules.clues)
    thresholds = records.sparkSession.range(
        math.ceil(rules.review), math.floor(max_score) + 1
    ).toDF("threshold")
    cumulative_window = Window.partitionBy("entity_type").orderBy(F.desc("threshold"))
    return (
        outcomes.unionByName(thresholds, allowMissingColumns=True)
        .groupBy(F.lit(rules.entity_type).alias("entity_type"), "threshold")
        .agg(
            F.count("is_correct").alias("linked"),
            F.count_if("is_correct").alias("correct"),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("linked", "correct")
            }
        )
        .selectExpr(
            "entity_type",
            "int(threshold) as threshold",
            f"bigint({case_count}) as cases",
            "linked",
            "correct",
        )
        .selectExpr(
            "*",
            "try_divide(correct, linked) as link_precision",
            "try_divide(correct, cases) as link_recall",
        )
    )
