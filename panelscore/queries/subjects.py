"""Subject reports: alternative scoring methods and measures of score reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.operators import extremes, networks, rescaling, scoring
from panelscore.operators.cleaning import rater_roster
from panelscore.queries.loading import load_clean, load_panel, store_clean
from panelscore.sources.inputs import read_table


def extreme_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List by name every rater who gave a subject its lowest or highest score."""
    rater_names = rater_roster(read_table(spark, data_dir, "raters")).select(
        "rater_id", "rater_name"
    )
    return extremes.extreme_ratings(store_clean(spark, data_dir), rater_names)


def sample_one_per_group(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Pick a rater to speak for each subject's lowest and highest score, breaking ties at random."""
    return extremes.sample_speakers(load_clean(spark, data_dir), seed)


def cohort_matched_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's default score with its score under cohort-specific rater weights."""
    panel = load_panel(spark, data_dir)
    return scoring.scores_in_both_scopes(
        panel.ratings, panel.weighting.profiles(), panel.method.tiers.units_per_weight
    )


def rating_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's contribution to its subject's weighted score."""
    panel = load_panel(spark, data_dir)
    return scoring.rating_contributions(
        panel.weighted_ratings,
        panel.method.tiers.units_per_weight,
        skewed_like=panel.ratings,
    )


def controversial_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rater disagreement per subject, to find high-scoring subjects that need discussion."""
    return scoring.score_spread(load_clean(spark, data_dir))


def subject_score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence in each weighted score, shrinking small samples toward the cohort mean."""
    return scoring.score_confidence(load_panel(spark, data_dir).weighted_ratings)


def subject_weighted_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's weighted median and quartiles, which are robust to outliers."""
    return scoring.weighted_quartiles(load_panel(spark, data_dir).weighted_ratings)


def standardized_subject_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize scores per rater, so that neither leniency nor a wide spread adds influence."""
    return rescaling.standardized_scores(load_panel(spark, data_dir).ratings)


def head_to_head_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each subject outscored others in its cohort rated by the same rater."""
    return rescaling.head_to_head(load_panel(spark, data_dir).ratings)


def panel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rater-subject graph's connected components, across which scores are not comparable."""
    return networks.panel_components(load_panel(spark, data_dir).ratings)
