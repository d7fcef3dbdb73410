"""Subject ranking queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_CENTERING, POOLED_METHOD, RATING_SHARE, Centering
from panelscore.jobs import season
from panelscore.jobs.leaderboard import run_leaderboard
from panelscore.operators import scoring, sensitivity, standings
from panelscore.operators.cleaning import get_latest_verdicts
from panelscore.operators.tiers import load_schemes
from panelscore.panel import LEADERBOARD_COLUMNS
from panelscore.plans.parallel import run_in_parallel
from panelscore.queries.loading import (
    EXPORT_READ_OPTIONS,
    export_tables,
    load_panel,
    unpack_uploads,
)
from panelscore.sources.inputs import INPUT_TABLES, read_season, read_table, table_path
from panelscore.sources.schemas import SUBJECT_KEY
from panelscore.sources.sinks import Output


def leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: rank subjects with outlier raters downweighted and publish the reports.

    Use ``run_leaderboard`` to run it on any three input paths with the full set of options.
    """
    paths = [table_path(data_dir, name) for name in INPUT_TABLES]
    published = run_leaderboard(spark, *paths, Output.at(spark, output_dir).folder)
    return published.leaderboard.select(*LEADERBOARD_COLUMNS)


def csv_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job end to end on the uploaded score files and CSV exports of the rosters."""
    uploads_dir, roster_paths = run_in_parallel(
        spark,
        lambda: unpack_uploads(spark, data_dir),
        lambda: export_tables(spark, data_dir, "raters", "subjects"),
    )
    paths = (uploads_dir, *roster_paths)
    options = replace(EXPORT_READ_OPTIONS, raw_uploads=True)
    published = run_leaderboard(
        spark, *paths, Output.at(spark, output_dir).folder, options=options
    )
    return published.leaderboard.select(*LEADERBOARD_COLUMNS)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean weighted and unweighted subject scores, overall and per cohort."""
    return scoring.score_summary(load_panel(spark, data_dir).scores())


def pooled_method_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subjects using a pooled baseline, giving each rating only its own cohort's weight."""
    scores = (
        load_panel(spark, data_dir, POOLED_METHOD).scores().drop("unweighted_score")
    )
    return standings.rank_subjects(scores, "rank", "cohort_rank").select(
        *SUBJECT_KEY,
        "num_raters",
        F.col("weighted_score").alias("pooled_score"),
        "rank",
        "cohort_rank",
    )


def centered_discussion_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centering: Centering = DEFAULT_CENTERING,
) -> DataFrame:
    """Publish the discussion sheet with scores mean-centered per rater and all rater names."""
    panel = load_panel(spark, data_dir)
    return season.publish_discussion_sheet(
        panel, Output.at(spark, output_dir), centering
    )


def blended_final_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rating_share: Fraction | float = RATING_SHARE,
) -> DataFrame:
    """Publish the final standings, blending each rating score with its discussion verdict."""
    panel = load_panel(spark, data_dir)
    output = Output.at(spark, output_dir)
    discussions = read_table(spark, data_dir, "discussions")
    return season.publish_final_standings(panel, discussions, output, rating_share)


def csv_season_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the discussion sheet and final standings from CSV inputs and return them joined.

    Use ``close_season`` to run this job on any four input paths with the full set of options.
    """
    paths = export_tables(spark, data_dir, *INPUT_TABLES, "discussions")
    output_path = Output.at(spark, output_dir).folder
    discussion_sheet, final_standings = season.close_season(
        spark, *paths, output_path, options=EXPORT_READ_OPTIONS
    )
    return discussion_sheet.join(final_standings.drop("cohort"), "subject_id")


def recalibrated_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank subjects using tiers calibrated on the prior season and compare with the default."""
    prior_ratings = read_table(spark, data_dir, "prior_ratings")
    output = Output.at(spark, output_dir)
    return season.roll_over(read_season(spark, data_dir), prior_ratings, output)


def daily_leaderboard_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_days: Collection[date] | None = None,
) -> DataFrame:
    """Publish an end-of-day snapshot of the standings for each day of the season.

    If ``only_days`` is set, those days' snapshots are overwritten and the others are kept.
    """
    inputs = read_season(spark, data_dir)
    return season.publish_history(
        inputs, Output.at(spark, output_dir), only_days=only_days
    )


def cohort_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top 10% of subjects with at least three raters, and the cutoff."""
    panel = load_panel(spark, data_dir)
    return panel.with_subject_names(standings.build_shortlist(panel.scores())).select(
        "subject_id",
        "subject_name",
        "cohort",
        "weighted_score",
        "place",
        "seats",
        "best_left_out",
    )


def pivotal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual ratings that decide whether a subject is shortlisted, for priority review."""
    panel = load_panel(spark, data_dir)
    return standings.find_pivotal_ratings(
        panel.weighted_ratings, skewed_like=panel.ratings
    )


def verdicts_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discussion verdicts by cohort decile to show where they overrule the ranking."""
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "discussions"))
    return standings.summarize_discussions_by_band(
        load_panel(spark, data_dir).scores(), verdicts
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's 20 largest rank gains and 20 largest rank drops due to weighting."""
    panel = load_panel(spark, data_dir)
    rank_cols = ("cohort_rank", "cohort_unweighted_rank", "cohort_rank_diff")
    return panel.with_subject_names(
        standings.get_top_rank_movers(panel.scores())
    ).select("cohort", "direction", "place", "subject_id", "subject_name", *rank_cols)


def tier_scheme_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and ranks under each candidate weighting scheme to test tier sensitivity."""
    panel = load_panel(spark, data_dir)
    schemes = load_schemes(read_table(spark, data_dir, "weight_tiers"))
    return sensitivity.sweep_schemes(panel.ratings, panel.weighting.profiles(), schemes)


def method_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the centered, pooled, unweighted and weighted rankings."""
    panel = load_panel(spark, data_dir)
    scores = sensitivity.scores_by_method(panel.ratings, panel.weighting)
    return standings.compute_rank_agreement(scores, *sensitivity.METHODS)
