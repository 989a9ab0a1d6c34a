"""A text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Boosted trees are trained on text statistics, each tree path becomes a conjunctive rule, and lasso logistic
regression selects a small subset of the rules. Statistics and rules are column expressions, so scoring a corpus
runs as one narrow JVM stage with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.frames import temp_column_name
from matchweave.llm.texts import WORD_PATTERN, sanitize_text
from matchweave.llm.training import (
    fit_lasso_logistic,
    sample_labelled_docs,
    sigmoid_column,
)
from matchweave.llm.trees import fit_boosted_trees


class Condition(NamedTuple):
    statistic: str
    threshold: float
    above: bool

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of arrays, keeping training and scoring consistent."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_matches(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Build an expression for the probability of label 1 from a `text_statistics` struct."""
        terms = (
            F.when(_rule_matches(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return sigmoid_column(sum(terms, F.lit(self.intercept)))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def text_statistics(text: Column, only: Collection[str] = ()) -> Column:
    """Build a struct of language-agnostic statistics over the full text, limited to `only` if given.

    All statistics are 0 for empty text.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.array_remove(F.split(text, "\n"), "")
    n_bytes = F.octet_length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)
    n_distinct = F.size(F.array_distinct(words))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def byte_fraction(pattern: str) -> Column:
        return safe_divide(
            n_bytes - F.octet_length(F.regexp_replace(text, pattern, "")), n_bytes
        )

    def count_per_word(char: str) -> Column:
        return safe_divide(
            n_bytes - F.octet_length(F.replace(text, F.lit(char))), n_words
        )

    statistics = {
        "log_words": F.log1p(n_words),
        "bytes_per_word": safe_divide(n_bytes, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(n_distinct, n_words),
        "vocabulary_growth": safe_divide(F.log1p(n_distinct), F.log1p(n_words)),
        "distinct_line_share": safe_divide(F.size(F.array_distinct(lines)), n_lines),
        "capital_share": byte_fraction(r"\p{Lu}+"),
        "digit_share": byte_fraction("[0-9]+"),
        "symbol_share": byte_fraction(r"[^\p{L}\s.,\p{N}]+"),
        "stops_per_word": count_per_word("."),
        "commas_per_word": count_per_word(","),
    }
    return F.struct(
        *(
            value.alias(name)
            for name, value in statistics.items()
            if not only or name in only
        )
    )


def _simplify_conditions(conditions: list[Condition]) -> Rule:
    """Keep the last condition per statistic and direction, which is the tightest bound on a tree path."""
    return tuple(
        sorted(
            {
                (condition.statistic, condition.above): condition
                for condition in conditions
            }.values()
        )
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit rules on at most `sample_rows` labelled documents, collecting their statistics but not their text.

    `labels` contains the id column and `label`, where 1 means high quality. A higher `penalty` selects fewer rules.
    Unless both classes are present, the model has no rules and predicts the smoothed prior (0.5 with no examples).
    """
    sample = sample_labelled_docs(docs, labels, sample_rows, id_column, text_column)
    with_stats = sample.select(
        "id", "label", text_statistics(F.col("text")).alias("statistics")
    )
    table = with_stats.select("id", "label", "statistics.*").toArrow().sort_by("id")
    feature_names = table.column_names[2:]
    targets = table["label"].to_numpy()
    statistics = {name: table[name].to_numpy() for name in feature_names}
    forest = fit_boosted_trees(
        np.column_stack(list(statistics.values())), targets, n_trees, depth, rate=0.15
    )
    rules = {
        _simplify_conditions(
            [Condition(feature_names[feature], *split) for feature, *split in path]
        )
        for path in forest.paths()
    }

    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(_rule_matches(rule, statistics).tobytes(), rule)
    rule_matrix = np.frombuffer(b"".join(rules_by_mask), bool).reshape(
        len(rules_by_mask), len(targets)
    )
    intercept, weights = fit_lasso_logistic(rule_matrix.T, targets, penalty)
    weighted_rules = zip(rules_by_mask.values(), weights.tolist())
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add or overwrite the `output` column with the probability that the full text is high quality.

    Each score depends only on the row's text, so duplicate rows get the same score. Null text is treated as empty.
    """
    stats_column = temp_column_name()
    required_stats = {
        condition.statistic for rule in model.weights for condition in rule
    }
    with_stats = docs.withColumn(
        stats_column, text_statistics(sanitize_text(text_column), required_stats)
    )
    # The explode blocks predicate pushdown, so a later filter on the score does not recompute statistics per rule.
    with_stats = with_stats.withColumn(stats_column, F.explode(F.array(stats_column)))
    return with_stats.withColumn(output, model.compile(F.col(stats_column))).drop(
        stats_column
    )
