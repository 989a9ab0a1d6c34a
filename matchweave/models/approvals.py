"""Predict the approval probability of a queued name match from past curator decisions.

The overall similarity score adds little signal once a pair is queued. What distinguishes a typo, an initial or a
missing middle name from a relative or a reserve team is whether every word has a match in the other name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.names import normalize_name
from matchweave.models.softmax import SoftmaxModel

DECISIONS = ("rejected", "approved")
# Words that identify a club's reserve, youth or women's teams, which are separate entities.
SIDE_MARKERS = (
    "ii",
    "iii",
    "b",
    "reserves",
    "academy",
    "youth",
    "women",
    "ladies",
    "u17",
    "u18",
    "u19",
    "u21",
    "u23",
)

FEATURES = {
    "recorded_score": "least(greatest(match_score, 0), 120) / 100",
    "is_team": "int(entity_type = 'team')",
    "weakest_word_of_one_name": "greatest(array_min(incoming_fits), array_min(proposed_fits))",
    "weakest_word_of_both_names": "least(array_min(incoming_fits), array_min(proposed_fits))",
    "one_name_is_covered": "int(greatest(array_min(incoming_fits), array_min(proposed_fits)) >= 0.6)",
    "word_counts_differ": "int(size(incoming) != size(proposed))",
    "names_another_side": f"""int(entity_type = 'team' and arrays_overlap(
        array{SIDE_MARKERS}, array_except(incoming, proposed) || array_except(proposed, incoming)))""",
}


def _word_match_scores_sql(words: str, other_words: str) -> str:
    """Build SQL for each word's best similarity (0 to 1) against `other_words`. Abbreviations score 1."""
    return f"""transform({words}, word -> array_max(transform({other_words}, other -> if(
        least(length(word), length(other)) <= 2 and left(word, 1) = left(other, 1),
        1,
        1 - levenshtein(word, other) / greatest(length(word), length(other))))))"""


def review_features(reviews: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns, derived only from the two names, the entity type and the recorded score."""
    name_columns = {"incoming": "candidate_name", "proposed": "candidate_display_name"}
    return (
        reviews.withColumns(
            {
                name: F.split(normalize_name(column), " ")
                for name, column in name_columns.items()
            }
        )
        .selectExpr(
            "*",
            f"{_word_match_scores_sql('incoming', 'proposed')} as incoming_fits",
            f"{_word_match_scores_sql('proposed', 'incoming')} as proposed_fits",
        )
        .selectExpr(
            *reviews.columns,
            *(f"double({expr}) as {name}" for name, expr in FEATURES.items()),
        )
    )


def train(features_df: DataFrame) -> SoftmaxModel:
    """Fit a model that predicts `p_approved`, using only approved and rejected reviews."""
    return SoftmaxModel.fit(
        features_df.where(F.col("status").isin(*DECISIONS)),
        FEATURES,
        "status",
        DECISIONS,
    )
