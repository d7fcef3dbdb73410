"""Predict the outcome of a subject's discussion from its ratings."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import MIDDLE_SCORE, SCORE_LEVELS, VERDICTS
from panelscore.errors import warn_if_not_converged
from panelscore.functions.numbers import clamp, weighted_mean
from panelscore.operators.weighting import Weighting
from panelscore.plans.groups import aggregate_by_key
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint, checkpoint_with_metrics
from panelscore.plans.skew import HotKeyDetector
from panelscore.sources.sinks import Output, create_literal_df

FEATURES = (
    "weighted_score",
    "shrunk_score",
    "lift",
    "shrunk_lift",
    "spread",
    "log_raters",
    *(f"share_{level}" for level in SCORE_LEVELS),
)
PROBABILITY_COLUMNS = dict(
    zip(("p_against", "p_neutral", "p_for"), VERDICTS, strict=True)
)

_PRIOR_RATINGS = 3


def build_subject_features(ratings: DataFrame, weighting: Weighting) -> DataFrame:
    """Compute ``FEATURES`` per subject. ``lift`` is how far its scores exceed their raters' means.

    Out-of-range scores are clamped to the rating scale.
    """
    score = clamp("score", SCORE_LEVELS[0], SCORE_LEVELS[-1])
    count = F.col("times")
    bias = F.sum((score - MIDDLE_SCORE) * count) / (F.sum(count) + _PRIOR_RATINGS)
    rater_biases = weighting.shares.groupBy("rater_id").agg(bias.alias("generosity"))
    smoothed_count = F.count("*") + _PRIOR_RATINGS
    lift = score - MIDDLE_SCORE - F.col("generosity")

    def aggregate_features(weighted: DataFrame) -> DataFrame:
        return weighted.groupBy("subject_id").agg(
            F.coalesce(weighted_mean(score, "units"), F.avg(score)).alias(
                "weighted_score"
            ),
            (F.sum(score - MIDDLE_SCORE) / smoothed_count).alias("shrunk_score"),
            F.avg(lift).alias("lift"),
            (F.sum(lift) / smoothed_count).alias("shrunk_lift"),
            F.stddev_pop(score).alias("spread"),
            F.log(F.count("*")).alias("log_raters"),
            *(
                F.avg((score == level).cast("int")).alias(f"share_{level}")
                for level in SCORE_LEVELS
            ),
        )

    join_key = weighting.method.weight_key
    skew_detector = HotKeyDetector(ratings, join_key, ["subject_id"])
    weighted = lookup(
        ratings,
        weighting.weights().join(rater_biases, "rater_id"),
        join_key,
        skewed_like=skew_detector,
    )
    return aggregate_by_key(weighted, "subject_id", aggregate_features, skew_detector)


def split_subjects(
    features: DataFrame, verdicts: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Add ``discussion_score`` and a ``split`` of ``train``, ``test`` or ``unlabelled``."""
    split = (
        F.when(F.col("discussion_score").isNull(), "unlabelled")
        .when(F.col("subject_id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    return checkpoint(
        features.join(verdicts, "subject_id", "left").withColumn("split", split)
    )


class ClassParameters(NamedTuple):
    """Training subject count, intercept and coefficients for one verdict class."""

    subjects: int
    intercept: float
    coefficients: list[float]

    def logit(self) -> Column:
        weights = zip(FEATURES, self.coefficients, strict=True)
        return sum(
            (weight * F.col(name) for name, weight in weights), F.lit(self.intercept)
        )


@dataclass(frozen=True)
class OutcomeModel:
    """Multinomial logistic regression model with parameters for each verdict seen in training."""

    terms: dict[int, ClassParameters]

    @property
    def commonest_verdict(self) -> int:
        return max(self.terms, key=lambda verdict: self.terms[verdict].subjects)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the ``predicted`` verdict and the three class probabilities."""
        logits = {
            name: (
                self.terms[verdict].logit()
                if verdict in self.terms
                else F.lit(-math.inf)
            )
            for name, verdict in PROBABILITY_COLUMNS.items()
        }
        prediction = (
            F.array_position(
                F.array(*PROBABILITY_COLUMNS), F.greatest(*PROBABILITY_COLUMNS)
            )
            - 1
            + VERDICTS[0]
        )
        return (
            features.withColumns(logits)
            .withColumns(
                {
                    name: F.exp(F.col(name) - F.greatest(*PROBABILITY_COLUMNS))
                    for name in PROBABILITY_COLUMNS
                }
            )
            .withColumns(
                {
                    name: F.col(name) / sum(map(F.col, PROBABILITY_COLUMNS))
                    for name in PROBABILITY_COLUMNS
                }
            )
            .select(
                *features.columns, prediction.alias("predicted"), *PROBABILITY_COLUMNS
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(verdict, *params) for verdict, params in self.terms.items()]
        schema = "verdict bigint, subjects bigint, intercept double, coefficients array<double>"
        Output(path).write_table("terms", create_literal_df(spark, rows, schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        rows = Output(path).read_table(spark, "terms").take(len(VERDICTS))
        return cls(
            {verdict: ClassParameters(*params) for verdict, *params in sorted(rows)}
        )


def fit_outcome_model(
    train_df: DataFrame,
    penalty: float = 0.005,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> OutcomeModel:
    """Fit a model of ``discussion_score`` on ``FEATURES``, and warn if it does not converge."""
    verdict = F.col("discussion_score")
    count_exprs = {
        name: F.count_if(verdict == label)
        for name, label in PROBABILITY_COLUMNS.items()
    }
    train_df, metrics = checkpoint_with_metrics(
        train_df.select(verdict, *FEATURES), **count_exprs
    )
    class_sizes = {
        label: metrics[name]
        for name, label in PROBABILITY_COLUMNS.items()
        if metrics[name]
    }
    if len(class_sizes) < 2:
        class_sizes, zero_coefs = class_sizes or dict.fromkeys(VERDICTS, 0), [
            0.0
        ] * len(FEATURES)
        return OutcomeModel(
            {
                label: ClassParameters(size, 0.0, zero_coefs)
                for label, size in class_sizes.items()
            }
        )

    labelled = train_df.select(
        (F.array_position(F.lit(list(class_sizes)), verdict) - 1.0).alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(
        family="multinomial", regParam=penalty, tol=tolerance, maxIter=max_iterations
    ).fit(labelled)
    warn_if_not_converged(
        "outcome model", model.summary.totalIterations, max_iterations
    )
    intercepts = model.interceptVector.toArray().tolist()
    params = map(
        ClassParameters,
        class_sizes.values(),
        intercepts,
        model.coefficientMatrix.toArray().tolist(),
    )
    return OutcomeModel(dict(zip(class_sizes, params, strict=True)))


def outcome_accuracy(predictions: DataFrame, model: OutcomeModel) -> DataFrame:
    """Return one row comparing the model's test accuracy with the majority-class baseline."""

    def accuracy(prediction: Column | int) -> Column:
        return F.avg((F.col("discussion_score") == prediction).cast("int"))

    return predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_subjects"),
        accuracy(F.col("predicted")).alias("model_accuracy"),
        accuracy(model.commonest_verdict).alias("commonest_accuracy"),
    )
