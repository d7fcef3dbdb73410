"""Additive effects model: score = overall mean + rater effect + subject effect."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import MIDDLE_SCORE, SCORE_LEVELS
from panelscore.functions.columns import entity_columns
from panelscore.functions.numbers import clamp, round_stable
from panelscore.models.graph import SweepSpec, rating_graph
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint
from panelscore.sources.sinks import Output, create_literal_df

# Heavy-ball momentum converges whenever the step size is below 2 * (1 + momentum), in about half the
# iterations of plain alternating least squares. The large initial updates work better unaccelerated.
_STEP, _MOMENTUM, _PLAIN_ITERATIONS = 1.8, 0.15, 2


@dataclass(frozen=True)
class EffectsModel:
    """The overall mean, and tables of ``num_ratings`` and ``effect`` per rater and per subject."""

    overall_mean: float
    raters: DataFrame
    subjects: DataFrame

    def table(self) -> DataFrame:
        """Return the union of the rater and subject effects."""
        value_cols = (
            "num_ratings",
            F.lit(self.overall_mean).alias("overall_mean"),
            "effect",
        )
        rater_effects = self.raters.select(*entity_columns("rater"), *value_cols)
        return rater_effects.unionByName(
            self.subjects.select(*entity_columns("subject"), *value_cols)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_score`` and a ``cold_start`` flag for unknown raters or subjects."""
        rater_effects = self.raters.select(
            "rater_id", F.col("effect").alias("_generosity")
        )
        subject_effects = self.subjects.select(
            "subject_id", F.col("effect").alias("_quality")
        )
        joined = lookup(pairs, rater_effects, "rater_id", "left")
        joined = lookup(
            joined, subject_effects, "subject_id", "left", skewed_like=pairs
        )
        estimate = (
            self.overall_mean + F.zeroifnull("_generosity") + F.zeroifnull("_quality")
        )
        return joined.select(
            *pairs.columns,
            round_stable(clamp(estimate, SCORE_LEVELS[0], SCORE_LEVELS[-1])).alias(
                "predicted_score"
            ),
            (F.col("_generosity").isNull() | F.col("_quality").isNull()).alias(
                "cold_start"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        output = Output(path)
        output.write_table("raters", self.raters)
        output.write_table("subjects", self.subjects)
        output.write_table(
            "overall", create_literal_df(spark, [[self.overall_mean]], "mean double")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        names = ("overall", "raters", "subjects")
        overall, raters, subjects = (
            Output(path).read_table(spark, name) for name in names
        )
        return cls(overall.first()["mean"], raters, subjects)


def fit_effects(
    ratings: DataFrame,
    penalty: float = 2.0,
    tolerance: float = 0.0015,
    max_iterations: int = 500,
) -> EffectsModel:
    """Fit least-squares effects with a ridge ``penalty`` to materialized, cleaned ratings.

    Subject effects are solved exactly given the rater effects. The fit converges when every rater
    effect is within ``tolerance`` of its exact solution given the subject effects.
    """
    mean = ratings.agg(F.coalesce(F.avg("score"), F.lit(MIDDLE_SCORE))).first()[0]

    def compute_residuals(effects, scores):
        return [scores - mean - next(effects, 0.0)]

    def solve_ridge(sums, counts):
        return sums / (counts + penalty)

    def update_raters(is_warmup, sums, state):
        counts, effect, velocity = (*state, *np.zeros((3 - len(state), state.shape[1])))
        effect = effect + velocity
        delta = solve_ridge(sums[0], counts) - effect
        velocity = delta if is_warmup else _STEP * delta + _MOMENTUM * velocity
        return [effect + velocity], [counts, effect, velocity], np.abs(delta).max()

    with rating_graph(ratings) as graph:
        previous = None
        for iteration in range(max_iterations):
            update_fn = partial(update_raters, iteration < _PLAIN_ITERATIONS)
            spec = SweepSpec(
                compute_residuals, solve_ridge, compute_residuals, update_fn
            )
            current = graph.sweep(spec, previous)
            if current.change <= tolerance:
                raters = graph.memos(current, "num_ratings", "effect", "move")
                subjects = graph.subjects(spec, previous, "effect")
                value_cols = (F.col("num_ratings").cast("bigint"), "effect")
                rater_effects = checkpoint(raters.select("rater_id", *value_cols))
                return EffectsModel(
                    mean, rater_effects, subjects.select("subject_id", *value_cols)
                )
            previous = current
    raise RuntimeError(f"the effects did not converge in {max_iterations} iterations")


def prediction_error(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Return one row with the RMSE of the predictions and of a training-mean baseline."""

    def rmse(estimate: Column | float) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("score") - estimate, 2)))

    return predictions.agg(
        F.count("*").alias("held_out"),
        rmse(F.col("predicted_score")).alias("model_rmse"),
        rmse(training_mean).alias("training_mean_rmse"),
    )
