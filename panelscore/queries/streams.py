"""Queries that replay a season's logs through the streaming jobs.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint, and fails if the log has
changed since. To stream a log that is still growing, pass ``read_parquet_stream`` to the jobs instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelscore.plans.parallel import parallel_map, run_in_parallel
from panelscore.queries.loading import load_prior_weighting, load_rosters
from panelscore.sources import schemas
from panelscore.sources.inputs import read_table
from panelscore.sources.sinks import Output
from panelscore.streaming.activity import (
    HourlyScoreStats,
    RaterSessions,
    RatingsAfterDiscussion,
)
from panelscore.streaming.feeds import replay_table
from panelscore.streaming.intake import FormIntake, LatestRatings, RatingValidation
from panelscore.streaming.scoring import LiveLeaderboard, RaterDeviation


def _replay_log(
    spark: SparkSession, data_dir: str, output: Output, log: str = "ratings"
) -> DataFrame:
    log_df = read_table(spark, data_dir, log)
    return replay_table(
        log_df, output.path(f"replayed_{log}"), schemas.LOG_SCHEMAS[log]
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each rater's latest score for each subject."""
    output = Output.at(spark, output_dir)
    return LatestRatings(spark, output).catch_up(_replay_log(spark, data_dir, output))


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an updated leaderboard after each micro-batch of ratings."""
    output = Output.at(spark, output_dir)
    job = LiveLeaderboard(spark, output, load_rosters(spark, data_dir))
    return job.catch_up(_replay_log(spark, data_dir, output))


def stream_rating_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report invalid ratings on arrival, so that raters can correct them before the final run."""
    output = Output.at(spark, output_dir)
    job = RatingValidation(spark, output, load_rosters(spark, data_dir))
    return job.catch_up(_replay_log(spark, data_dir, output))


def stream_form_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming daily forms into one row per entry, with typed values and a status."""
    output = Output.at(spark, output_dir)
    return FormIntake(spark, output).catch_up(
        _replay_log(spark, data_dir, output, "rating_forms")
    )


def stream_hourly_score_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly rating volume and score inflation per cohort."""
    output = Output.at(spark, output_dir)
    job = HourlyScoreStats(spark, output, read_table(spark, data_dir, "subjects"))
    return job.catch_up(_replay_log(spark, data_dir, output))


def stream_rater_sittings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each rater's submissions to identify raters who rush through their scores."""
    output = Output.at(spark, output_dir)
    return RaterSessions(spark, output).catch_up(_replay_log(spark, data_dir, output))


def stream_rater_deviation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit in-season alerts for raters who deviate widely from last season's norm."""
    output = Output.at(spark, output_dir)
    rosters, norm, stream = run_in_parallel(
        spark,
        lambda: load_rosters(spark, data_dir),
        lambda: load_prior_weighting(spark, data_dir).norm,
        lambda: _replay_log(spark, data_dir, output),
    )
    return RaterDeviation(spark, output, rosters, norm).catch_up(stream)


def stream_ratings_after_discussion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find ratings that missed their subject's discussion and were submitted within a day after it."""
    output = Output.at(spark, output_dir)
    streams = parallel_map(
        spark, partial(_replay_log, spark, data_dir, output), ["ratings", "discussions"]
    )
    return RatingsAfterDiscussion(spark, output).catch_up(*streams)
