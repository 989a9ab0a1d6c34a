"""Shared classifier utilities: bounded sampling of labelled documents and L1-regularized logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchweave.llm.frames import hash_sample
from matchweave.llm.texts import length_sort_key, sanitize_text

NEWTON_STEPS = 30
SWEEPS = 40
TOLERANCE = 1e-6


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, id_column: str, text_column: str
) -> DataFrame:
    """Return `id`, `text` and `label` for at most `size` documents, sampled by id hash before any text is read.

    `labels` must contain the id column and `label`. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. Documents are deduplicated by id, keeping the longest text.
    """
    valid_labels = labels.where(F.col("label").isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    valid_labels = valid_labels.agg(F.max("label").cast("int").alias("label"))
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = hash_sample(
        texts.select("id").join(valid_labels, "id").distinct(), "id", size
    )
    longest_text = F.max(length_sort_key(F.col("text")))["text"].alias("text")
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(longest_text, F.max("label").alias("label"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with a pseudocount of 0.5 per class to keep the result finite."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _lasso_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by coordinate descent and return the step from `initial_weights`."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(SWEEPS):
        previous_weights = weights.copy()
        for column, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), penalties.tolist())
        ):
            rho = curvature * weights[column] - gradient[column]
            new_weight = (max(rho - penalty, 0) + min(rho + penalty, 0)) / (
                curvature + 1e-12
            )
            if new_weight != weights[column]:
                gradient += (new_weight - weights[column]) * hessian[column]
                weights[column] = new_weight
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights - initial_weights


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss + `penalty` * L1 norm, using proximal Newton.

    Unless both classes are present, all weights are zero and the intercept is the smoothed prior.
    """
    if len(np.unique(labels)) < 2:
        return prior_log_odds(labels), np.zeros(features.shape[1])
    design = np.column_stack([np.ones(len(labels)), features])
    penalties = np.r_[0, np.full(features.shape[1], penalty)]

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    weights = np.r_[prior_log_odds(labels), np.zeros(features.shape[1])]
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        previous_loss = loss(weights)
        scaled = design * np.sqrt(probs * (1 - probs) / len(labels))[:, None]
        step = _lasso_step(
            scaled.T @ scaled,
            (probs - labels) @ design / len(labels),
            weights,
            penalties,
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - loss(weights) < TOLERANCE:
            break
    return float(weights[0]), weights[1:]
