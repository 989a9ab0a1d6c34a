"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the probability that a node contains main text, given that its parent does. Decoding multiplies
these probabilities from the root down and keeps a node while the product is at least 0.5. A kept node's ancestors are
therefore always kept, and everything inside a dropped sidebar or comment is dropped, even if it resembles main text.
A second model then classifies the inline elements of the kept text to remove ads and hidden text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.llm.arrays import owners
from matchweave.llm.dom import Forest, Phrase
from matchweave.llm.frames import hash_sample
from matchweave.llm.texts import limit_arrow_batch_size, slice_by_bytes, sanitize_text
from matchweave.llm.training import sigmoid
from matchweave.llm.trees import BoostedTrees, fit_boosted_trees

# Ignore tokens seen on fewer nodes than this. The polarity of other rare tokens is smoothed towards zero.
MIN_NODES = 4
PHRASE_TREE_PARAMS = {"trees": 12, "depth": 2, "rate": 0.5, "feature_share": 1.0}


def _group_by_run(phrases: Iterable[Phrase]) -> Iterator[tuple[int, list[Phrase]]]:
    return (
        (run, list(group)) for run, group in groupby(phrases, lambda phrase: phrase.run)
    )


@dataclass(frozen=True)
class Extractor:
    leanings: dict[str, float]
    trees: BoostedTrees
    phrase_leanings: dict[str, float]
    phrase_trees: BoostedTrees

    def decide(self, forest: Forest) -> np.ndarray:
        """Return a mask of the nodes predicted to contain main text."""
        probs = np.ones(len(forest.parents))
        is_candidate = forest.has_a_choice()
        probs[is_candidate] = sigmoid(
            self.trees.log_odds(forest.features(self.leanings)[is_candidate])
        )
        # An only child has the same text as its parent. Binarize its probability to avoid penalizing nested wrappers.
        return (
            forest.fold_down(
                np.where(forest.is_only_child(), probs >= 0.5, probs), np.multiply
            )
            >= 0.5
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = Forest(pages)
        keep_mask = self.decide(forest).tolist()
        lines = [
            text if is_kept else "" for text, is_kept in zip(forest.texts, keep_mask)
        ]
        is_boilerplate = (
            self.phrase_trees.log_odds(forest.phrase_features(self.phrase_leanings)) < 0
        )
        for run, phrases in _group_by_run(
            compress(forest.phrases, is_boilerplate.tolist())
        ):
            if keep_mask[run]:
                lines[run] = forest.text_without(run, phrases)
        return [
            "\n".join(filter(None, lines[start:end]))
            for start, end in pairwise(forest.offsets.tolist())
        ]


def _compute_token_polarities(
    forest: Forest, kinds: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    """Score each tag and attribute token as the smoothed fraction of its nodes with main text minus that without."""
    node_counts, net_counts = Counter(), Counter()
    for (kind, is_positive), count in Counter(
        zip(kinds.tolist(), labels.tolist())
    ).items():
        for token in set(forest.kind_tokens[kind]):
            node_counts[token] += count
            net_counts[token] += count if is_positive else -count
    return {
        token: net_counts[token] / (count + 1)
        for token, count in node_counts.items()
        if count >= MIN_NODES
    }


def _build_labels(
    forest: Forest, main_texts: list[str]
) -> tuple[np.ndarray, np.ndarray, dict[Phrase, bool]]:
    """Return the main-text label of each node, a mask of the nodes to train on, and phrase labels (True to keep)."""
    lines_by_page = [set(text.split("\n")) - {""} for text in main_texts]
    lines_by_node = [lines_by_page[page] for page in owners(forest.offsets)]
    is_main = np.array(
        [run in lines for run, lines in zip(forest.texts, lines_by_node)], bool
    )
    phrase_labels = {phrase: True for phrase in forest.phrases if is_main[phrase.run]}
    remainders = {
        phrase: forest.text_without(phrase.run, [phrase])
        for phrase in forest.phrases
        if phrase not in phrase_labels
    }
    for phrase, remainder in remainders.items():
        if remainder in lines_by_node[phrase.run]:
            is_main[phrase.run], phrase_labels[phrase] = True, False
    has_main_text = forest.fold_up(is_main) > 0
    train_mask = (
        forest.has_a_choice() & (has_main_text | (forest.depths == 0))[forest.parents]
    )
    for phrase, remainder in remainders.items():
        # If one phrase spans an entire dropped run within main text, attribute the drop to the phrase, not the node.
        if (
            not remainder
            and has_main_text[forest.parents[phrase.run]]
            and not is_main[phrase.run]
        ):
            train_mask[phrase.run], phrase_labels[phrase] = False, False
    return has_main_text, train_mask, phrase_labels


def fit_extractor(
    labelled_df: DataFrame,
    sample_pages: int = 1500,
    num_trees: int = 60,
    max_depth: int = 5,
) -> Extractor:
    """Fit on at most `sample_pages` rows of `html` and its main `text`, e.g. from `generate_example_pages`.

    A node is labelled as main text if one of its text runs matches a line of `text`, either exactly or after
    removing one inline element. Nulls are treated as empty strings.
    """
    pairs_df = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    sample = hash_sample(pairs_df, "html", sample_pages).toArrow()
    return _fit_on_forest(
        Forest(sample["html"].to_pylist()),
        sample["text"].to_pylist(),
        num_trees,
        max_depth,
    )


def _fit_on_forest(
    forest: Forest, main_texts: list[str], num_trees: int, max_depth: int
) -> Extractor:
    has_main_text, train_mask, phrase_labels = _build_labels(forest, main_texts)
    polarities = _compute_token_polarities(
        forest, forest.kinds[train_mask], has_main_text[train_mask]
    )
    features = forest.features(polarities)[train_mask]
    labels = has_main_text[train_mask].astype(float)
    node_trees = fit_boosted_trees(features, labels, num_trees, max_depth, rate=0.3)

    labelled_indices = [
        i for i, phrase in enumerate(forest.phrases) if phrase in phrase_labels
    ]
    labels = np.array(
        [phrase_labels[forest.phrases[i]] for i in labelled_indices], float
    )
    phrase_polarities = _compute_token_polarities(
        forest, np.array([forest.phrases[i].kind for i in labelled_indices]), labels
    )
    phrase_trees = fit_boosted_trees(
        forest.phrase_features(phrase_polarities)[labelled_indices],
        labels,
        **PHRASE_TREE_PARAMS,
    )
    return Extractor(polarities, node_trees, phrase_polarities, phrase_trees)


def extract_main_text(
    pages_df: DataFrame,
    extractor: Extractor,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add each page's main text as `output_column`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order. A single `<br>` becomes a space, and two in a row end a block. Null pages and
    pages without main text produce an empty string, and an unclosed element ends with its enclosing element. Rows
    are processed independently in one narrow stage, so duplicate rows get identical results and empty input
    returns no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [
            text
            for rows in slice_by_bytes(batch)
            for text in extractor.main_texts(batch[rows].to_pylist())
        ]
        return pa.array(texts, pa.string())

    return limit_arrow_batch_size(pages_df).withColumn(
        output_column, F.arrow_udf(extract_batch, "string")(sanitize_text(html_column))
    )
