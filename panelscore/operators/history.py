"""Compute end-of-day snapshots of the standings."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_METHOD, Method
from panelscore.functions.clock import DAY, day_number, period_index
from panelscore.functions.steps import constant_array
from panelscore.operators.cleaning import Rosters, drop_incomplete
from panelscore.operators.variants import Variant, variant_scores
from panelscore.plans.latest import get_latest_records
from panelscore.plans.materialize import store
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.ranking import RankSpec, with_ranks
from panelscore.sources.schemas import PAIR_KEY


def daily_standings(
    raw_ratings: DataFrame,
    rosters: Rosters,
    method: Method = DEFAULT_METHOD,
    only_days: Collection[date] | None = None,
) -> DataFrame:
    """Return each subject's score and rank as of the end of each UTC day.

    The log is cleaned once and converted to a validity interval per score. All days are then
    weighted and ranked together, as variants of one season.
    """
    dated_ratings = drop_incomplete(raw_ratings).select(
        *PAIR_KEY, "seq", "score", period_index("submitted_at", DAY).alias("day")
    )
    available_days, intervals = run_in_parallel(
        dated_ratings.sparkSession,
        lambda: sorted(
            row.day for row in dated_ratings.select("day").distinct().collect()
        ),
        lambda: store(
            rosters.accept(
                _build_validity_intervals(dated_ratings), skewed_like=dated_ratings
            )
        ),
    )
    requested_days = (
        available_days if only_days is None else sorted(map(day_number, only_days))
    )
    days = _include_previous_days(requested_days, available_days)
    variants = [_as_of(day) for day in days] or [Variant(counts=False)]
    scores = variant_scores(intervals, variants, method).drop("cohort")

    as_of_day = F.get(constant_array(days, "int"), "variant")
    subject_window = Window.partitionBy("subject_id").orderBy("variant")
    return (
        with_ranks(scores, standing=RankSpec("weighted_score", ["variant"]))
        .withColumn("previous_rank", F.lag("standing.rank").over(subject_window))
        .filter(as_of_day.isin(requested_days))
        .select(
            F.date_from_unix_date(as_of_day).alias("as_of_day"),
            "subject_id",
            "num_raters",
            "weighted_score",
            "standing.rank",
            "previous_rank",
        )
    )


def _build_validity_intervals(dated_ratings: DataFrame) -> DataFrame:
    """Return end-of-day scores, each valid from ``day`` until ``replaced_on`` (exclusive)."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    return (
        get_latest_records(dated_ratings, [*PAIR_KEY, "day"])
        .withColumn("standing_seq", F.max("seq").over(pair_window))
        .filter(F.col("seq") == F.col("standing_seq"))
        .select(
            *PAIR_KEY,
            "score",
            "day",
            F.lead("day").over(pair_window).alias("replaced_on"),
        )
    )


def _as_of(day: int) -> Variant:
    replaced_on = F.col("replaced_on")
    return Variant(
        counts=(F.col("day") <= day) & (replaced_on.isNull() | (replaced_on > day))
    )


def _include_previous_days(
    requested_days: Collection[int], available_days: Sequence[int]
) -> list[int]:
    """Return the requested days that have data, plus each one's predecessor for ``previous_rank``."""
    requested_days = set(requested_days)
    return [
        day
        for index, day in enumerate(available_days)
        if requested_days & set(available_days[index : index + 2])
    ]
