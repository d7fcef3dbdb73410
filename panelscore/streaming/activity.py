"""Streaming jobs that analyse rating activity by event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.functions.clock import (
    DAY,
    SECOND,
    period_index,
    utc_hour,
    floor_to_periods,
)
from panelscore.functions.numbers import to_double
from panelscore.operators import behaviour
from panelscore.operators.cleaning import drop_incomplete, subject_roster
from panelscore.plans.joins import join_many, lookup, measure_size
from panelscore.plans.materialize import checkpoint
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.ranges import any_of, find_covering_ranges, within
from panelscore.sources.batch_log import BatchLog
from panelscore.sources.keyed_table import KeyedTable
from panelscore.sources.schemas import DISCUSSION_LOG, RATING_LOG
from panelscore.sources.sinks import Output
from panelscore.streaming.job import StreamJob


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _find_time_ranges(
    batch: DataFrame, time_col: Column | str, margin: int
) -> list[tuple[Column, Column]]:
    """Return the batch's time ranges, padded by ``margin``. An isolated late row gets its own."""
    ranges = find_covering_ranges(batch, F.unix_micros(time_col))
    return [
        (_timestamp_literal(start - margin), _timestamp_literal(end + margin))
        for start, end in ranges
    ]


class HourlyScoreStats(StreamJob):
    """Maintains the submission count, mean score and high-score share per UTC hour and cohort.

    The table stores running sums, so late rows are simply added to the hour they belong to.
    """

    name = "hourly_score_mix"
    key = ("hour_start", "cohort")

    def __init__(
        self,
        spark: SparkSession,
        output: Output,
        subjects: DataFrame,
        high_score: int = 4,
    ) -> None:
        super().__init__(spark, output)
        self.cohorts = measure_size(
            subject_roster(subjects).select("subject_id", "cohort")
        )
        self.high_score = high_score
        submission_schema = (
            "seq bigint, subject_id bigint, score bigint, hour_start timestamp"
        )
        self.received = BatchLog(spark, self.output.path("received"), submission_schema)
        self.hours = KeyedTable(
            spark,
            self.output.path("hours"),
            "hour_start timestamp, cohort string, submissions bigint, points double, highs bigint",
            self.key,
            combine={name: F.sum(name) for name in ("submissions", "points", "highs")},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_start = utc_hour("submitted_at").alias("hour_start")
        return drop_incomplete(stream).select("seq", "subject_id", "score", hour_start)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings = lookup(
            self.received.append_new(batch_id, batch), self.cohorts, "subject_id"
        )
        hourly_deltas = new_ratings.groupBy(*self.key).agg(
            F.count("*").alias("submissions"),
            F.sum(to_double("score")).alias("points"),
            F.count_if(F.col("score") >= self.high_score).alias("highs"),
        )
        self.hours.upsert(batch_id, hourly_deltas)

    def result(self) -> DataFrame:
        return self.hours.read().select(
            *self.key,
            "submissions",
            (F.col("points") / F.col("submissions")).alias("mean_score"),
            (F.col("highs") / F.col("submissions")).alias("high_share"),
        )


class RaterSessions(StreamJob):
    """Groups each rater's submissions into sessions, split by inactivity over ``gap`` microseconds.

    A late row may extend a session or merge two. Superseded sessions are deleted from the table.
    """

    name = "rater_sittings"
    key = ("rater_id", "started_at")

    def __init__(
        self, spark: SparkSession, output: Output, gap: int = behaviour.SESSION_GAP
    ) -> None:
        super().__init__(spark, output)
        self.gap = gap
        submission_schema = (
            "seq bigint, rater_id string, score bigint, submitted_at timestamp"
        )
        session_schema = (
            "rater_id string, started_at timestamp, ended_at timestamp, submissions bigint, "
            "score_sum double, lowest_score bigint, highest_score bigint"
        )
        self.received = BatchLog(spark, self.output.path("received"), submission_schema)
        self.sittings = KeyedTable(
            spark, self.output.path("sittings"), session_schema, self.key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_incomplete(stream).select(
            "seq", "rater_id", "score", "submitted_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_ratings, stored_sessions = run_in_parallel(
            self.spark,
            lambda: self.received.append_new(batch_id, batch),
            lambda: self._within_reach(batch, batch_id),
        )
        partial_sessions = (
            behaviour.build_partial_sessions(new_ratings, self.gap)
            .withColumn("is_new", F.lit(True))
            .unionByName(stored_sessions.withColumn("is_new", F.lit(False)))
        )
        session_window = Window.partitionBy("rater_id", "sitting")
        affected_sessions = checkpoint(
            behaviour.assign_session_ids(partial_sessions, self.gap)
            .withColumn("has_new", F.bool_or("is_new").over(session_window))
            .withColumn(
                "is_first",
                F.col("started_at") == F.min("started_at").over(session_window),
            )
            .filter("has_new")
        )
        superseded = affected_sessions.filter(~F.col("is_new") & ~F.col("is_first"))
        self.sittings.upsert(
            batch_id, behaviour.merge_sessions(affected_sessions), deletes=superseded
        )

    def _within_reach(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored sessions that the batch could affect."""
        overlaps = any_of(
            (F.col("started_at") <= end) & (F.col("ended_at") >= start)
            for start, end in _find_time_ranges(batch, "submitted_at", self.gap)
        )
        return self.sittings.read(
            batch_id, matching=batch.select("rater_id"), where=overlaps
        )

    def result(self) -> DataFrame:
        return self.sittings.read().select(
            *self.key,
            "ended_at",
            "submissions",
            (F.col("score_sum") / F.col("submissions")).alias("mean_score"),
            F.try_subtract("highest_score", "lowest_score").alias("score_range"),
        )


class RatingsAfterDiscussion(StreamJob):
    """Finds ratings submitted within ``horizon`` microseconds after a discussion of their subject.

    Joins the rating and discussion streams. Either side can arrive arbitrarily late, so both are
    retained in full. Each batch is joined only to the stored rows that are close in event time.
    """

    name = "ratings_after_discussion"

    def __init__(self, spark: SparkSession, output: Output, horizon: int = DAY) -> None:
        super().__init__(spark, output)
        self.horizon = horizon
        match_schema = (
            "rating_seq bigint, discussion_seq bigint, subject_id bigint, rater_id string, "
            "score bigint, discussion_score bigint, seconds_after bigint"
        )
        self.ratings = BatchLog(spark, self.output.path("ratings"), RATING_LOG)
        self.discussions = BatchLog(
            spark, self.output.path("discussions"), DISCUSSION_LOG
        )
        self.matches = BatchLog(
            spark, self.output.path("matches"), match_schema, "rating_seq"
        )

    def prepare(self, ratings: DataFrame, discussions: DataFrame) -> DataFrame:
        complete_discussions = drop_incomplete(discussions)
        return drop_incomplete(ratings).unionByName(
            complete_discussions, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def append_new_rows(log: BatchLog) -> DataFrame:
            return log.append_new(
                batch_id, drop_incomplete(batch.select(*log.schema.names))
            )

        time_ranges, new_ratings, new_discussions = run_in_parallel(
            self.spark,
            lambda: _find_time_ranges(
                batch, F.coalesce("submitted_at", "discussed_at"), self.horizon
            ),
            lambda: append_new_rows(self.ratings),
            lambda: append_new_rows(self.discussions),
        )

        def read_in_range(log: BatchLog, time_col: str) -> DataFrame:
            return log.read(batch_id).filter(within(F.col(time_col), time_ranges))

        all_discussions = new_discussions.unionByName(
            read_in_range(self.discussions, "discussed_at")
        )
        new_rating_matches, stored_rating_matches = run_in_parallel(
            self.spark,
            lambda: self._match(new_ratings, all_discussions),
            lambda: self._match(
                read_in_range(self.ratings, "submitted_at"), new_discussions
            ),
        )
        self.matches.append(
            batch_id, new_rating_matches.unionByName(stored_rating_matches)
        )

    def _soon_after(self, ratings: DataFrame, discussions: DataFrame) -> DataFrame:
        """Pre-filter ratings to the discussions' time ranges, extended by the horizon."""
        discussion_ranges = find_covering_ranges(
            discussions, F.unix_micros("discussed_at")
        )
        time_ranges = [
            (_timestamp_literal(start), _timestamp_literal(end + self.horizon))
            for start, end in discussion_ranges
        ]
        return ratings.filter(within(F.col("submitted_at"), time_ranges))

    def _match(self, ratings: DataFrame, discussions: DataFrame) -> DataFrame:
        """Join on subject and time bucket, as a match is in its discussion's bucket or the next."""
        period = period_index("discussed_at", self.horizon)
        bucketed_discussions = discussions.withColumnRenamed(
            "seq", "discussion_seq"
        ).withColumn("period", F.explode(F.array(period, period + 1)))
        ratings = self._soon_after(ratings, discussions)
        bucketed_ratings = ratings.withColumn(
            "period", period_index("submitted_at", self.horizon)
        )
        elapsed = F.unix_micros("submitted_at") - F.unix_micros("discussed_at")
        return (
            join_many(bucketed_ratings, bucketed_discussions, ["subject_id", "period"])
            .filter(elapsed.between(1, self.horizon))
            .withColumnRenamed("seq", "rating_seq")
            .withColumn("seconds_after", floor_to_periods(elapsed, SECOND))
        )

    def result(self) -> DataFrame:
        return self.matches.read()
