"""Subject scores computed from weighted ratings, and measures of their uncertainty.

Weighted ratings are accepted ratings with a ``units`` column holding each rating's weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.numbers import (
    offset_from_group_min,
    to_double,
    round_stable,
    total,
    weighted_mean,
)
from panelscore.operators.profiles import overall_and_by_cohort, scope
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import checkpoint
from panelscore.sources.schemas import PROFILE_KEY, SUBJECT_KEY


def unweighted_scores(ratings: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Compute ``num_raters``, ``unweighted_score`` and any ``also`` aggregates per subject."""
    return ratings.groupBy(*SUBJECT_KEY).agg(
        *also,
        F.count("score").alias("num_raters"),
        F.avg("score").alias("unweighted_score"),
    )


def subject_scores(weighted: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Return the ``unweighted_scores`` columns plus ``weighted_score``."""
    return unweighted_scores(
        weighted, [weighted_mean("score", "units").alias("weighted_score"), *also]
    )


def subject_totals() -> list[Column]:
    """Return aggregates for the numerator and denominator of a subject's weighted score."""
    return [
        F.sum(to_double("score") * F.col("units")).alias("subject_points"),
        F.sum("units").alias("subject_units"),
    ]


def scores_in_both_scopes(
    ratings: DataFrame, profiles: DataFrame, units_per_weight: int
) -> DataFrame:
    """Score each subject using both same-cohort rater weights and weights summed across cohorts."""
    summed_units = F.sum("units").over(Window.partitionBy("rater_id"))
    weights = profiles.select(*PROFILE_KEY, "units", summed_units.alias("summed_units"))
    return (
        lookup(ratings, weights, PROFILE_KEY)
        .groupBy(*SUBJECT_KEY)
        .agg(
            weighted_mean("score", "units").alias("matched_score"),
            (F.sum("units") / units_per_weight).alias("matched_weight"),
            weighted_mean("score", "summed_units").alias("weighted_score"),
        )
    )


def _with_subject_totals(
    weighted: DataFrame, skewed_like: DataFrame | None
) -> DataFrame:
    totals = weighted.groupBy("subject_id").agg(
        F.count("*").alias("num_raters"), *subject_totals()
    )
    return lookup(weighted, totals, "subject_id", skewed_like=skewed_like)


def rating_contributions(
    weighted: DataFrame, units_per_weight: int, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Compute each rating's share of its subject's weight and its contribution to the score."""
    weight_share = F.try_divide("units", "subject_units")
    return _with_subject_totals(weighted, skewed_like).select(
        "subject_id",
        "rater_id",
        "score",
        "rater_cohorts",
        (F.col("units") / units_per_weight).alias("effective_weight"),
        weight_share.alias("weight_share"),
        (F.col("score") * weight_share).alias("contribution"),
    )


def score_without_rating() -> Column:
    """Return the leave-one-out score for a weighted rating joined to its ``subject_totals``."""
    remaining_points = F.col("subject_points") - to_double("score") * F.col("units")
    return F.try_divide(remaining_points, F.col("subject_units") - F.col("units"))


def rater_influence(
    weighted: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Measure each rater's leave-one-out effect on subject scores, holding all weights fixed."""
    shift = F.abs(
        F.try_divide("subject_points", "subject_units") - score_without_rating()
    )
    return (
        _with_subject_totals(weighted, skewed_like)
        .groupBy("rater_id")
        .agg(
            F.count("*").alias("num_ratings"),
            F.count_if(F.col("num_raters") == 1).alias("sole_ratings"),
            round_stable(total(shift)).alias("total_shift"),
            round_stable(F.max(shift)).alias("max_shift"),
        )
    )


def score_confidence(weighted: DataFrame, prior_raters: float = 5.0) -> DataFrame:
    """Compute each subject's standard error and its score shrunk toward the cohort mean.

    The cohort mean acts as a prior worth ``prior_raters`` equally weighted raters.
    """
    histogram = (
        weighted.groupBy(*SUBJECT_KEY, "score")
        .agg(
            F.count("*").alias("times"),
            F.sum(to_double("units") * F.col("units")).alias("square_units"),
            F.sum("units").alias("units"),
        )
        .withColumn("excess", offset_from_group_min("score", *SUBJECT_KEY))
    )
    offset = F.col("excess")
    square_units = F.col("square_units")
    mean_offset = weighted_mean(offset, "units")
    total_units = to_double(F.sum("units"))
    sum_of_squares = (
        F.sum(square_units * offset * offset)
        - 2 * mean_offset * F.sum(square_units * offset)
        + mean_offset * mean_offset * F.sum(square_units)
    )
    standard_error = (
        F.when(F.sum("times") == 1, None)
        .when(F.count("*") == 1, 0.0)
        .otherwise(
            F.try_divide(F.sqrt(F.greatest(sum_of_squares, F.lit(0.0))), total_units)
        )
    )
    scores = checkpoint(
        histogram.groupBy(*SUBJECT_KEY).agg(
            weighted_mean("score", "units").alias("weighted_score"),
            F.try_divide(total_units * total_units, F.sum(square_units)).alias(
                "effective_raters"
            ),
            standard_error.alias("standard_error"),
        )
    )
    cohort_means = scores.groupBy("cohort").agg(
        F.avg("weighted_score").alias("cohort_mean")
    )
    shrinkage = prior_raters / (F.col("effective_raters") + prior_raters)
    shrunk_score = F.col("weighted_score") + shrinkage * (
        F.col("cohort_mean") - F.col("weighted_score")
    )
    with_means = lookup(scores, cohort_means, "cohort")
    return with_means.select(*scores.columns, shrunk_score.alias("shrunk_score"))


def weighted_quartiles(weighted: DataFrame) -> DataFrame:
    """Return each subject's lowest scores at which cumulative weight reaches 25%, 50% and 75%."""
    cumulative_window = Window.partitionBy("subject_id").orderBy("score")
    subject_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        weighted.groupBy("subject_id", "score")
        .agg(F.count("*").alias("times"), F.sum("units").alias("units"))
        .select(
            "*",
            F.sum("units").over(cumulative_window).alias("units_so_far"),
            F.sum("units").over(subject_window).alias("all_units"),
        )
    )

    def quartile(n: int) -> Column:
        meets_threshold = 4 * F.col("units_so_far") >= n * F.col("all_units")
        return F.min(F.when(meets_threshold, F.col("score")))

    return histogram.groupBy("subject_id").agg(
        F.sum("times").alias("num_raters"),
        quartile(1).alias("lower_quartile"),
        quartile(2).alias("median_score"),
        quartile(3).alias("upper_quartile"),
    )


def score_spread(
    ratings: DataFrame, mean_threshold: float = 3.5, stddev_threshold: float = 1.0
) -> DataFrame:
    """Compute each subject's score mean and standard deviation, and classify its ``outlook``."""
    count = to_double(F.count("*"))
    score = to_double("score")
    scaled_squares = count * F.sum(score * score)
    # Integer-valued sums correctly classify a variance that is exactly at the threshold.
    # They are exact below 2**53; beyond that Spark's online variance is more accurate.
    exact_variance = F.try_divide(
        scaled_squares - F.sum(score) * F.sum(score), count * (count - 1)
    )
    variance = F.when(scaled_squares < 2**53, exact_variance).otherwise(
        F.var_samp(score)
    )
    outlook = (
        F.when(F.col("num_raters") == 1, "single")
        .when(F.col("mean_score") < mean_threshold, "ordinary")
        .when(F.col("score_stddev") >= stddev_threshold, "controversial")
        .otherwise("uncontroversial")
    )
    return (
        ratings.groupBy("subject_id")
        .agg(
            F.count("*").alias("num_raters"),
            F.avg("score").alias("mean_score"),
            F.sqrt(variance).alias("score_stddev"),
        )
        .withColumn("outlook", outlook)
    )


def score_summary(scores: DataFrame, *kinds: str) -> DataFrame:
    """Count subjects and average each ``<kind>_score`` as ``mean_<kind>``, overall and per cohort."""
    kinds = kinds or ("weighted", "unweighted")
    # The placeholder row affects no aggregate, but keeps the overall group when the input is empty.
    placeholder = scores.sparkSession.sql("SELECT CAST(NULL AS STRING) AS cohort")
    return (
        overall_and_by_cohort(scores)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(scope(), "cohort")
        .agg(
            F.count("subject_id").alias("num_subjects"),
            *(F.avg(f"{kind}_score").alias(f"mean_{kind}") for kind in kinds),
        )
    )
