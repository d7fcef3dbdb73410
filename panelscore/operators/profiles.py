"""Rater score distributions, their deviation from the cohort baseline, and the resulting weights.

Distributions are stored in long format, one row per score a rater gave, so any integer scale works.
Windows run only over these aggregated rows, which stay few even for a rater with a billion ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import SCORE_LEVELS, Baseline, Tiers
from panelscore.functions.numbers import to_double, round_stable, total
from panelscore.functions.steps import tier_weight_units
from panelscore.plans.joins import SizedTable, lookup
from panelscore.sources.schemas import PROFILE_KEY

# Column summed per baseline type: shares weight raters equally, counts weight ratings equally.
BASELINE_MASS_COLUMNS: dict[Baseline, str] = {"rater_mean": "share", "pooled": "times"}


def score_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*PROFILE_KEY, "score").agg(F.count("*").alias("times"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share``, each score's fraction of the total ``times`` for its rater and cohort."""
    profile_window = Window.partitionBy(*PROFILE_KEY)
    return counts.withColumn(
        "share", F.col("times") / F.sum("times").over(profile_window)
    )


def score_shares(ratings: DataFrame) -> DataFrame:
    """Return the count (``times``) and ``share`` of each observed score per rater and cohort."""
    return with_shares(score_counts(ratings))


def cohort_norm(shares: DataFrame, baseline_type: Baseline = "rater_mean") -> DataFrame:
    """Compute the ``baseline`` share and rater counts per cohort and score."""
    cohort_window = Window.partitionBy("cohort")
    # Each rater's shares sum to 1, so a cohort's shares sum to its rater count.
    active_raters = F.round(F.sum("share").over(cohort_window)).cast("bigint")
    mass = F.col(BASELINE_MASS_COLUMNS[baseline_type])
    return (
        shares.groupBy("cohort", "score")
        .agg(
            F.sum("share").alias("share"),
            F.sum("times").alias("times"),
            F.count("*").alias("giving_raters"),
        )
        .select(
            "cohort",
            "score",
            active_raters.alias("active_raters"),
            "giving_raters",
            (mass / F.sum(mass).over(cohort_window)).alias("baseline"),
        )
    )


def overall_and_by_cohort(df: DataFrame) -> DataFrame:
    """Duplicate each row with a null cohort, so one groupBy gives overall and cohort results."""
    return df.withColumn("cohort", F.explode(F.array("cohort", F.lit(None))))


def scope() -> Column:
    """Label an ``overall_and_by_cohort`` group as ``all`` or ``cohort``."""
    return F.when(F.col("cohort").isNull(), "all").otherwise("cohort").alias("scope")


def pooled_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the score distribution across all ratings, overall and per cohort."""
    counts = ratings.groupBy("cohort", "score").agg(F.count("*").alias("times"))
    scope_window = Window.partitionBy("cohort")
    total_ratings = F.sum("num_ratings").over(scope_window)
    cumulative_ratings = F.sum("num_ratings").over(scope_window.orderBy("score"))
    return (
        overall_and_by_cohort(counts)
        .groupBy("cohort", "score")
        .agg(F.sum("times").alias("num_ratings"))
        .select(
            scope(),
            "*",
            (F.col("num_ratings") / total_ratings).alias("share"),
            (cumulative_ratings / total_ratings).alias("cumulative_share"),
        )
    )


def share_columns(levels: Sequence[int]) -> list[Column]:
    """Return aggregates that pivot a distribution to one share per level, plus ``share_other``."""

    def sum_share_where(condition: Column, suffix: int | str) -> Column:
        return F.sum(F.when(condition, F.col("share")).otherwise(0.0)).alias(
            f"share_{suffix}"
        )

    score = F.col("score")
    level_shares = [sum_share_where(score == level, level) for level in levels]
    return [*level_shares, sum_share_where(~score.isin(*levels), "other")]


def share_matrix(shares: DataFrame, levels: Sequence[int] = SCORE_LEVELS) -> DataFrame:
    """Pivot shares to one row per rater and cohort, with a column per level and ``share_other``."""
    return shares.groupBy(*PROFILE_KEY).agg(*share_columns(levels))


def l1_deviation(share: Column, baseline: Column) -> Column:
    """Return an aggregate for the L1 distance between a distribution and the baseline.

    Scores a rater never gave contribute the baseline mass not covered by the observed scores,
    so the distribution does not need zero-filled rows.
    """
    return round_stable(1 + F.sum(F.abs(share - baseline) - baseline))


def rater_profiles(
    shares: DataFrame, baseline: DataFrame | SizedTable, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``num_ratings``, ``score_sum`` and baseline ``deviation`` per rater and cohort.

    ``also`` lists additional aggregates to compute over the shares.
    """
    return (
        lookup(shares, baseline, ["cohort", "score"], "left")
        .groupBy(*PROFILE_KEY)
        .agg(
            F.sum("times").alias("num_ratings"),
            F.sum(to_double("score") * F.col("times")).alias("score_sum"),
            l1_deviation(F.col("share"), F.zeroifnull("baseline")).alias("deviation"),
            *also,
        )
    )


def with_weights(profiles: DataFrame, tiers: Tiers) -> DataFrame:
    """Add the tier ``weight`` for each deviation, and its equivalent in integer ``units``."""
    weighted = profiles.withColumn("units", tier_weight_units("deviation", tiers))
    return weighted.withColumn("weight", F.col("units") / tiers.units_per_weight)


def summed_weights(profiles: DataFrame) -> DataFrame:
    """Sum each rater's weight ``units`` across cohorts and count those cohorts."""
    return profiles.groupBy("rater_id").agg(
        F.sum("units").alias("units"), F.count("*").alias("rater_cohorts")
    )


def rater_report(profiles: DataFrame) -> DataFrame:
    """Return weighted profiles with their share columns and each rater's mean across cohorts."""
    rater_window = Window.partitionBy("rater_id")
    avg_score = F.sum("score_sum").over(rater_window) / F.sum("num_ratings").over(
        rater_window
    )
    share_cols = [name for name in profiles.columns if name.startswith("share_")]
    return profiles.select(
        *PROFILE_KEY, *share_cols, "deviation", "weight", avg_score.alias("avg_score")
    )


def collapse_off_scale_shares(report: DataFrame) -> DataFrame:
    """Normalize a report to one share column per level, summing the rest into ``share_other``."""
    share_cols = {
        name: F.col(name) for name in report.columns if name.startswith("share_")
    }
    on_scale = [
        share_cols.pop(f"share_{level}", F.lit(0.0)).alias(f"share_{level}")
        for level in SCORE_LEVELS
    ]
    off_scale = F.aggregate(
        F.array(F.lit(0.0), *share_cols.values()), F.lit(0.0), lambda acc, x: acc + x
    )
    return report.select(
        *PROFILE_KEY,
        *on_scale,
        off_scale.alias("share_other"),
        "deviation",
        "weight",
        "avg_score",
    )


def season_drift(
    shares: DataFrame,
    baseline: SizedTable,
    prior_shares: DataFrame,
    prior_baseline: SizedTable,
) -> DataFrame:
    """Compute the retention status and distribution drift per rater and cohort in either season."""
    metrics = ("times", "share", "baseline")
    prior_names = {name: f"prior_{name}" for name in metrics}
    current = lookup(shares, baseline, ["cohort", "score"])
    prior = lookup(
        prior_shares, prior_baseline, ["cohort", "score"]
    ).withColumnsRenamed(prior_names)
    is_active = F.count("share") > 0
    was_active = F.count("prior_share") > 0
    drift = F.sum(F.abs(F.zeroifnull("share") - F.zeroifnull("prior_share")))
    return (
        current.unionByName(prior, allowMissingColumns=True)
        .repartition(*PROFILE_KEY)
        .groupBy(*PROFILE_KEY, "score")
        .agg(*(F.max(name).alias(name) for name in (*metrics, *prior_names.values())))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.when(~is_active, "gone")
            .when(was_active, "returning")
            .otherwise("new")
            .alias("status"),
            total("times").alias("num_ratings"),
            total("prior_times").alias("prior_num_ratings"),
            l1_deviation(F.col("share"), F.col("baseline")).alias("deviation"),
            l1_deviation(F.col("prior_share"), F.col("prior_baseline")).alias(
                "prior_deviation"
            ),
            F.when(is_active & was_active, round_stable(drift)).alias("drift"),
        )
    )
