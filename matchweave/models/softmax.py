"""Multinomial logistic regression, fitted with Spark ML and stored as plain weights for scoring in SQL."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.files import Folder

_MODEL_FILE = "model.json"
_RIDGE = 0.003
# Floating-point sums over partitions vary slightly between runs; rounding keeps the weights reproducible.
_WEIGHT_DIGITS = 6
# Clip logits to keep every probability strictly between 0 and 1, whatever the features.
_MAX_LOGIT = 15


@dataclass(frozen=True)
class SoftmaxModel:
    """A softmax classifier. `weights` maps each class to its intercept followed by one weight per feature."""

    features: list[str]
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence[str],
    ) -> SoftmaxModel:
        """Fit a classifier on the `label` column; return a uniform model if any of the `classes` has no examples."""
        if examples.select(label).distinct().count() < len(classes):
            return cls([], {name: [0.0] for name in classes})
        training = examples.select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            (F.array_position(F.lit(list(classes)), F.col(label)) - 1).alias("label"),
        )
        fitted = LogisticRegression(
            family="multinomial", regParam=_RIDGE, tol=1e-5
        ).fit(training)
        class_parameters = zip(
            classes,
            fitted.interceptVector.toArray(),
            fitted.coefficientMatrix.toArray(),
        )
        weights = {
            name: [
                round(float(weight), _WEIGHT_DIGITS)
                for weight in (intercept, *coefficients)
            ]
            for name, intercept, coefficients in class_parameters
        }
        return cls(list(features), weights)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `p_<class>` probability column for each class."""
        exp_logits = {}
        for name, weights in self.weights.items():
            logit = " + ".join(
                f"{weight!r}d * {feature}"
                for weight, feature in zip(weights, ["1", *self.features])
            )
            exp_logits[name] = (
                f"exp(greatest(least({logit}, {_MAX_LOGIT}), -{_MAX_LOGIT}))"
            )
        total = " + ".join(exp_logits.values())
        return df.selectExpr(
            "*",
            *(
                f"{exp_logit} / ({total}) as p_{name}"
                for name, exp_logit in exp_logits.items()
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder that does not already contain one."""
        Folder(spark, path).publish_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoftmaxModel:
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))
