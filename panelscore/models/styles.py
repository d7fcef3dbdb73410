"""Cluster raters into rating styles by their score distributions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import SCORE_LEVELS
from panelscore.errors import warn_if_not_converged
from panelscore.functions.steps import constant_array
from panelscore.plans.materialize import checkpoint
from panelscore.sources.sinks import Output, create_literal_df


def rater_shares(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Return ``num_ratings`` and the score distribution (``shares``) for each rater.

    Expects scores on the rating scale. Raters with fewer than ``min_ratings`` are excluded.
    """
    shares = F.array(
        *(F.count_if(F.col("score") == level) / F.count("*") for level in SCORE_LEVELS)
    )
    return checkpoint(
        ratings.groupBy("rater_id")
        .agg(F.count("*").alias("num_ratings"), shares.alias("shares"))
        .filter(F.col("num_ratings") >= min_ratings)
    )


@dataclass(frozen=True)
class StyleModel:
    """The cluster center of each rating style, in ascending order of mean score."""

    centers: list[list[float]]

    def assign(self, raters: DataFrame) -> DataFrame:
        """Add the ``style`` and ``center`` nearest to each rater's ``shares``."""

        def squared_distance(center: list[float]) -> Column:
            shares = F.col("shares")
            return sum(
                F.pow(shares[level] - share, 2) for level, share in enumerate(center)
            )

        distances = F.array(*map(squared_distance, self.centers)).cast("array<double>")
        style = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        centers = F.array(*map(constant_array, self.centers)).cast(
            "array<array<double>>"
        )
        return raters.withColumn("style", style).withColumn(
            "center", F.get(centers, "style")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = list(enumerate(self.centers))
        centers = create_literal_df(spark, rows, "style int, center array<double>")
        Output(path).write_table("centers", centers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StyleModel:
        rows = Output(path).read_table(spark, "centers").collect()
        return cls([center for _, center in sorted(rows)])


def fit_styles(
    raters: DataFrame,
    max_styles: int = 6,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> StyleModel:
    """Fit up to ``max_styles`` k-means centers, weighting raters equally; warn if not converged."""
    centers = [
        row.shares for row in raters.select("shares").distinct().take(max_styles + 1)
    ]
    if len(centers) > max_styles:
        features = raters.select(array_to_vector("shares").alias("features"))
        model = KMeans(
            k=max_styles, seed=seed, maxIter=max_iterations, tol=tolerance
        ).fit(features)
        warn_if_not_converged("styles", model.summary.numIter, max_iterations)
        centers = [center.tolist() for center in model.clusterCenters()]
    return StyleModel(sorted(centers, key=lambda center: np.dot(center, SCORE_LEVELS)))
