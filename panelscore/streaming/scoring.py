"""Streaming jobs that maintain standings and rater alerts. Their rosters must not change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_METHOD, Method
from panelscore.operators.cleaning import Rosters, drop_incomplete
from panelscore.operators.profiles import rater_profiles, with_shares
from panelscore.operators.scoring import subject_scores
from panelscore.operators.standings import rank_subjects
from panelscore.operators.weighting import Weighting
from panelscore.plans.groups import aggregate_by_key
from panelscore.plans.joins import SizedTable, lookup, measure_size, can_broadcast
from panelscore.plans.materialize import checkpoint, store
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.skew import HotKeyDetector
from panelscore.sources.keyed_table import KeyedTable
from panelscore.sources.schemas import PAIR_KEY, PROFILE_KEY
from panelscore.sources.sinks import Output
from panelscore.streaming.job import StreamJob


class _AcceptedRatingsJob(StreamJob):
    """Maintains the accepted ratings and each rater's score counts.

    The row with the highest ``seq`` is kept, so duplicates have no effect.
    """

    def __init__(self, spark: SparkSession, output: Output, rosters: Rosters) -> None:
        super().__init__(spark, output)
        self.rosters = rosters
        self.ratings = KeyedTable(
            spark,
            self.output.path("ratings"),
            "rater_id string, subject_id bigint, cohort string, score bigint, seq bigint",
            [*PAIR_KEY, "cohort"],
            combine={"seq": F.max("seq"), "score": F.max_by("score", "seq")},
        )
        self.counts = KeyedTable(
            spark,
            self.output.path("score_counts"),
            "rater_id string, cohort string, score bigint, times bigint",
            [*PROFILE_KEY, "score"],
            combine={"times": F.sum("times")},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_incomplete(stream).select(*PAIR_KEY, "score", "seq")

    def _take_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update the ratings and score counts, and return the upserted ratings."""
        if can_broadcast(batch):
            updates = checkpoint(self.rosters.clean_and_accept(batch))
            count_deltas = _compute_count_deltas(
                self._beside_held(updates, batch_id).filter(_is_newer())
            )
        else:
            updates = store(
                self._cleaned_with_held(batch, batch_id).filter(_is_newer())
            )
            count_deltas = aggregate_by_key(
                updates,
                "rater_id",
                _compute_count_deltas,
                HotKeyDetector(updates, ["rater_id"]),
            )
        run_in_parallel(
            self.spark,
            lambda: self.counts.upsert(batch_id, count_deltas),
            lambda: self.ratings.upsert(batch_id, updates),
        )
        return updates

    def _beside_held(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Left-join the values stored before this batch as ``held_seq`` and ``held_score``."""
        stored = self.ratings.read(before=batch_id, matching=updates.select(*PAIR_KEY))
        renames = {"seq": "held_seq", "score": "held_score"}
        return updates.join(
            stored.withColumnsRenamed(renames), [*PAIR_KEY, "cohort"], "left"
        )

    def _cleaned_with_held(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return all current ratings after this batch, with the same columns as ``_beside_held``.

        Looking up a large batch's keys in the table would need an extra shuffle, so the stored
        ratings are unioned with the batch and share the shuffle that cleans it.
        """
        stored = self.ratings.upserted(before=batch_id).drop("cohort")
        tagged_dfs = batch.withColumn("is_held", F.lit(False)), stored.withColumn(
            "is_held", F.lit(True)
        )
        stored_seq = F.when(F.col("is_held"), F.col("seq"))
        return self.rosters.clean_and_accept(
            DataFrame.unionByName(*tagged_dfs),
            held_seq=F.max(stored_seq),
            held_score=F.max_by("score", stored_seq),
        ).drop("is_held")


def _is_newer() -> Column:
    return F.col("held_seq").isNull() | (F.col("seq") > F.col("held_seq"))


def _compute_count_deltas(newer: DataFrame) -> DataFrame:
    """Compute score count deltas: +1 for each new score and -1 for each score it replaces."""

    def make_delta(score_col: str, delta: int) -> Column:
        return F.struct(F.col(score_col).alias("score"), F.lit(delta).alias("times"))

    return (
        newer.select(
            *PROFILE_KEY,
            F.inline(F.array(make_delta("score", 1), make_delta("held_score", -1))),
        )
        .filter(F.col("score").isNotNull())
        .groupBy(*PROFILE_KEY, "score")
        .agg(F.sum("times").alias("times"))
    )


class LiveLeaderboard(_AcceptedRatingsJob):
    """Publishes complete standings after each batch.

    A single rating shifts its cohort's norm, which can change any weight or rank. Cleaning and
    counting are incremental, but scoring needs one full scan of the current ratings per batch.
    """

    name = "live_leaderboard"

    def __init__(
        self,
        spark: SparkSession,
        output: Output,
        rosters: Rosters,
        method: Method = DEFAULT_METHOD,
    ) -> None:
        super().__init__(spark, output, rosters)
        self.method = method
        standings_schema = (
            "subject_id bigint, cohort string, num_raters bigint, weighted_score double, "
            "rank bigint, cohort_rank bigint, percentile double"
        )
        self.standings = KeyedTable(
            spark, self.output.path("standings"), standings_schema, ["subject_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._take_in(batch, batch_id)
        shares = checkpoint(with_shares(self.counts.read().filter(F.col("times") > 0)))
        weighted = Weighting.from_shares(shares, self.method).apply_to(
            self.ratings.read()
        )
        ranked = rank_subjects(
            subject_scores(weighted), "rank", "cohort_rank", "percentile"
        )
        self.standings.replace(batch_id, ranked)

    def result(self) -> DataFrame:
        return self.standings.read()


class RaterDeviation(_AcceptedRatingsJob):
    """Flags raters whose current scores deviate too far from a fixed norm.

    Only the raters in each batch are recomputed. This uses their score counts, so the cost does not
    depend on the size of their rating history.
    """

    name = "rater_deviation"

    def __init__(
        self,
        spark: SparkSession,
        output: Output,
        rosters: Rosters,
        norm: SizedTable,
        min_ratings: int = 10,
        max_deviation: float = 1.0166,
    ) -> None:
        super().__init__(spark, output, rosters)
        self.norm = norm
        self.normed = measure_size(
            norm.rows.select("cohort", F.lit(True).alias("has_norm")).distinct()
        )
        self.alert = (F.col("num_ratings") >= min_ratings) & (
            F.col("deviation") > max_deviation
        )
        self.deviations = KeyedTable(
            spark,
            self.output.path("deviations"),
            "rater_id string, cohort string, num_ratings bigint, deviation double, alert boolean",
            PROFILE_KEY,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._take_in(batch, batch_id)
        if can_broadcast(updates):
            counts = self.counts.read(matching=updates.select(*PROFILE_KEY))
        else:
            counts = self.counts.changed_since(batch_id, PROFILE_KEY)
        profiles = rater_profiles(
            with_shares(counts.filter(F.col("times") > 0)), self.norm
        )
        deviations = (
            lookup(profiles, self.normed, "cohort", "left", skewed_like=updates)
            .withColumn("deviation", F.when(F.col("has_norm"), F.col("deviation")))
            .withColumn("alert", F.coalesce(self.alert, F.lit(False)))
        )
        self.deviations.upsert(batch_id, deviations)

    def result(self) -> DataFrame:
        return self.deviations.read()
