"""Reports on rater behaviour, weights and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT_TIERS, Method, Tiers
from panelscore.functions.numbers import round_stable
from panelscore.jobs.leaderboard import publish_rater_report
from panelscore.jobs.season import publish_calibration
from panelscore.operators import (
    agreement,
    behaviour,
    extremes,
    networks,
    pairs,
    profiles,
    scoring,
)
from panelscore.operators.cleaning import clean_ratings
from panelscore.operators.rescaling import center_ratings
from panelscore.operators.tiers import compute_tier_occupancy
from panelscore.operators.weighting import Weighting
from panelscore.plans.parallel import run_in_parallel
from panelscore.queries.loading import (
    load_accepted,
    load_panel,
    load_prior_weighting,
    load_rosters,
    load_weighting,
    store_clean,
)
from panelscore.sources.inputs import read_table
from panelscore.sources.sinks import Output


def rater_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiers: Tiers = DEFAULT_TIERS,
) -> DataFrame:
    """Report each rater's score distribution, deviation from the baseline and weight per cohort.

    The written report has a share column for every observed score, including off-scale ones.
    """
    weighting = Weighting.of(load_accepted(spark, data_dir), Method(tiers=tiers))
    return profiles.collapse_off_scale_shares(
        publish_rater_report(weighting, Output.at(spark, output_dir))
    )


def cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's baseline as the mean of its raters' score distributions."""
    return profiles.cohort_norm(profiles.score_shares(load_accepted(spark, data_dir)))


def pooled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled score distribution, overall and per cohort."""
    return profiles.pooled_distribution(load_accepted(spark, data_dir))


def calibrate_weight_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate weight tier cutoffs from quantiles of the prior season's deviations.

    Writes ``calibrated_tiers``, which ``load_tiers`` reads.
    """
    prior_ratings = read_table(spark, data_dir, "prior_ratings")
    return publish_calibration(prior_ratings, Output.at(spark, output_dir))


def weight_tier_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raters, ratings and voting power per tier to check tier calibration."""
    return compute_tier_occupancy(
        load_weighting(spark, data_dir).profiles(), DEFAULT_TIERS
    )


def mean_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center the ratings so that each rater's mean within a cohort is 3."""
    centered = center_ratings(load_panel(spark, data_dir).ratings)
    centered_score = round_stable("centered_score").alias("centered_score")
    return centered.select(
        "rater_id", "subject_id", "cohort", "score", "adjusted", centered_score
    )


def extreme_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five and top five raters by mean score given."""
    rosters = load_rosters(spark, data_dir)
    ratings = rosters.clean_and_accept(read_table(spark, data_dir, "ratings"))
    return extremes.extreme_raters(ratings, rosters.rater_names)


def rater_habit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raters whose scores are inflated, harsh, polarized or constant."""
    ratings = read_table(spark, data_dir, "ratings")
    return behaviour.classify_rater_habits(clean_ratings(ratings), skewed_like=ratings)


def rater_season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new raters, departed raters and scoring drift since the prior season."""
    current, prior = run_in_parallel(
        spark,
        lambda: load_weighting(spark, data_dir),
        lambda: load_prior_weighting(spark, data_dir),
    )
    return profiles.season_drift(current.shares, current.norm, prior.shares, prior.norm)


def rater_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rater's leave-one-out influence on their subjects' scores."""
    panel = load_panel(spark, data_dir)
    return scoring.rater_influence(panel.weighted_ratings, skewed_like=panel.ratings)


def rater_consensus_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rater's scores with peers' on the same subjects to separate bias from chance."""
    return agreement.consensus_agreement(store_clean(spark, data_dir))


def rater_cohort_leanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raters who are biased toward one cohort relative to their peers."""
    return agreement.cohort_leanings(load_panel(spark, data_dir).ratings)


def inter_rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rater agreement beyond chance per cohort to assess how reliable its ranking is."""
    return agreement.inter_rater_reliability(load_accepted(spark, data_dir))


def bloc_sandbagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affiliations whose members overrate their own subjects and underrate all others."""
    return agreement.bloc_sandbagging(load_accepted(spark, data_dir, "affiliation"))


def rater_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between raters with at least five subjects in common."""
    return pairs.pair_agreement(store_clean(spark, data_dir))


def voting_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect undeclared blocs of raters linked by nearly identical scores on shared subjects."""
    return networks.voting_blocs(store_clean(spark, data_dir))
