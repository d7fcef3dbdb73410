"""Analyse submission order and timing: rater habits, revisions, late arrivals and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions import clock
from panelscore.functions.clock import DAY, HOUR, MINUTE, SECOND
from panelscore.functions.numbers import to_double
from panelscore.operators.cleaning import drop_incomplete
from panelscore.plans.sequences import collapse_runs, with_running_max
from panelscore.sources.schemas import PAIR_KEY

SESSION_GAP = 30 * MINUTE


def classify_rater_habits(
    ratings: DataFrame, min_ratings: int = 10, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return score variability metrics and a ``habit`` for each rater with enough clean ratings."""
    level_stats = (
        collapse_runs(ratings, ["rater_id"], "seq", "score", skewed_like)
        .groupBy("rater_id", "score")
        .agg(
            F.sum("run_length").alias("times"), F.max("run_length").alias("longest_run")
        )
    )
    num_ratings = F.sum("times")
    is_flat = F.count("*") == 1
    entropy = (
        F.log2(num_ratings) - F.sum(F.col("times") * F.log2("times")) / num_ratings
    )
    habit = (
        F.when(is_flat, "flat")
        .when(F.min("score") >= 4, "inflating")
        .when(F.max("score") <= 2, "harsh")
        .when(F.bool_and(F.col("score").isin(1, 5)), "polar")
        .otherwise("mixed")
    )
    return (
        level_stats.groupBy("rater_id")
        .agg(
            num_ratings.alias("num_ratings"),
            F.count("*").alias("levels_used"),
            F.when(is_flat, 0.0).otherwise(entropy).alias("entropy_bits"),
            F.max("longest_run").alias("longest_run"),
            habit.alias("habit"),
        )
        .filter(F.col("num_ratings") >= min_ratings)
    )


def revision_history(raw_ratings: DataFrame) -> DataFrame:
    """Return every score revision per rater and subject, with the ``seq`` range it was valid for."""
    complete = drop_incomplete(raw_ratings).select(*PAIR_KEY, "seq", "score")
    return collapse_runs(
        complete.distinct(), PAIR_KEY, "seq", "score", skewed_like=complete
    ).select(
        *PAIR_KEY,
        F.col("run_no").alias("revision"),
        "score",
        F.col("previous_value").alias("previous_score"),
        F.col("run_length").alias("submissions"),
        F.col("run_start").alias("from_seq"),
        F.col("next_start").alias("to_seq"),
    )


def audit_late_arrivals(raw_ratings: DataFrame) -> DataFrame:
    """Summarize lateness per UTC day, relative to the maximum event time seen at arrival."""
    events = raw_ratings.select("seq", "submitted_at").dropna()
    arrivals = with_running_max(
        events.distinct(), "newest", "submitted_at", "seq", events
    )
    lateness = F.unix_micros("newest") - F.unix_micros("submitted_at")
    return arrivals.groupBy(clock.utc_day("submitted_at").alias("submitted_day")).agg(
        F.count("*").alias("num_rows"),
        F.count_if(lateness > 10 * MINUTE).alias("over_10_minutes"),
        F.count_if(lateness > HOUR).alias("over_1_hour"),
        F.count_if(lateness > DAY).alias("over_1_day"),
        clock.floor_to_periods(F.max(lateness), SECOND).alias("max_late_seconds"),
    )


def build_partial_sessions(submissions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each rater's submissions into tumbling windows of length ``gap``.

    Submissions in one window always belong to the same session. This leaves at most a few dozen
    rows per rater per day to sort, regardless of submission volume.
    """
    return (
        submissions.groupBy(
            "rater_id", clock.period_index("submitted_at", gap).alias("period")
        )
        .agg(
            F.min("submitted_at").alias("started_at"),
            F.max("submitted_at").alias("ended_at"),
            F.count("*").alias("submissions"),
            F.sum(to_double("score")).alias("score_sum"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
        )
        .drop("period")
    )


def assign_session_ids(
    partial_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Add a per-rater session ID (``sitting``) that increments when inactivity exceeds ``gap``."""
    rater_window = Window.partitionBy("rater_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        rater_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_time = F.unix_micros("started_at") - F.unix_micros(previous_end)
    return (
        partial_sessions.withColumn("opens", F.when(idle_time <= gap, 0).otherwise(1))
        .withColumn("sitting", F.sum("opens").over(rater_window))
        .drop("opens")
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions by rater and session ID. Each result is a valid partial session."""
    return partial_sessions.groupBy("rater_id", "sitting").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("submissions").alias("submissions"),
        F.sum("score_sum").alias("score_sum"),
        F.min("lowest_score").alias("lowest_score"),
        F.max("highest_score").alias("highest_score"),
    )
