"""Approximate aggregations that use mergeable sketches to avoid expensive shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import CALIBRATION_STEPS
from panelscore.functions.clock import utc_day
from panelscore.functions.numbers import total
from panelscore.functions.steps import constant_array, search_sorted
from panelscore.operators.cleaning import drop_incomplete
from panelscore.operators.profiles import overall_and_by_cohort, scope
from panelscore.plans.joins import lookup, measure_size
from panelscore.plans.skew import salt

_KINDS = ("rater", "subject")
_TIER_QUANTILES = tuple(quantile for quantile, _ in CALIBRATION_STEPS)

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2**14 registers give distinct counts a standard error below 1%, in 8 KB.
_LOG_REGISTERS = 14

# Top-k sketches are large, so they are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 512


def approx_cutoffs(
    profiles: DataFrame, quantiles: Sequence[float] = _TIER_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the deviations, overall and per cohort."""
    probabilities = constant_array(quantiles)
    return (
        overall_and_by_cohort(profiles)
        .groupBy("cohort")
        .agg(
            F.count("*").alias("num_values"),
            F.percentile_approx("deviation", probabilities, _QUANTILE_ACCURACY).alias(
                "cutoffs"
            ),
        )
        .select("*", F.posexplode("cutoffs").alias("index", "cutoff"))
        .select(
            scope(),
            "cohort",
            (F.col("index") + 1).alias("tier"),
            F.get(probabilities, "index").alias("quantile"),
            "num_values",
            "cutoff",
        )
    )


def approx_percentiles(scores: DataFrame, num_quantiles: int = 200) -> DataFrame:
    """Add ``percentile`` and ``cohort_percentile``, accurate to about ``1 / num_quantiles``.

    Each ``weighted_score`` is located among evenly spaced quantiles, which avoids a sort.
    ``scores`` is scanned twice.
    """
    probabilities = constant_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    )
    quantiles = measure_size(
        overall_and_by_cohort(scores)
        .groupBy("cohort")
        .agg(
            F.percentile_approx(
                "weighted_score", probabilities, _QUANTILE_ACCURACY
            ).alias("ruler")
        )
    )
    overall_row = quantiles.rows.filter(F.col("cohort").isNull()).first()

    def estimate_percentile(boundaries: Column) -> Column:
        left_index = search_sorted(boundaries, num_quantiles, F.col("weighted_score"))
        right_index = search_sorted(
            boundaries, num_quantiles, F.col("weighted_score"), inclusive=True
        )
        return (left_index + right_index) / (2 * num_quantiles)

    return lookup(scores, quantiles, "cohort").select(
        *scores.columns,
        estimate_percentile(
            constant_array(overall_row.ruler if overall_row else [])
        ).alias("percentile"),
        estimate_percentile(F.col("ruler")).alias("cohort_percentile"),
    )


def build_daily_sketches(raw_ratings: DataFrame) -> DataFrame:
    """Count complete rows and build HyperLogLog sketches of raters and subjects per UTC day."""
    return (
        drop_incomplete(raw_ratings)
        .groupBy(utc_day("submitted_at").alias("submitted_day"))
        .agg(
            F.count("*").alias("num_rows"),
            # Hash rater IDs first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("rater_id"), _LOG_REGISTERS).alias("raters"),
            F.hll_sketch_agg("subject_id", _LOG_REGISTERS).alias("subjects"),
        )
    )


def estimate_daily_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of raters and subjects."""
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("submitted_day")
    return sketches.select(
        "submitted_day",
        "num_rows",
        F.hll_sketch_estimate("raters").alias("day_raters"),
        F.hll_sketch_estimate("subjects").alias("day_subjects"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(cumulative_window)).alias(
            "season_raters"
        ),
        F.hll_sketch_estimate(
            F.hll_union_agg("subjects").over(cumulative_window)
        ).alias("season_subjects"),
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge stored sketches into one row of counts for an inclusive date range."""
    return sketches.filter(F.col("submitted_day").between(start_date, end_date)).agg(
        total("num_rows").alias("num_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"),
        F.hll_sketch_estimate(F.hll_union_agg("subjects")).alias("subjects"),
    )


def find_heavy_hitters(
    raw_ratings: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find raters and subjects with at least ``min_share`` of all rows, without shuffling by key.

    Counts are off by less than ``max_error`` times the total row count. No key with a share below
    ``min_share - max_error`` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("error must lie between 0 and share")
    threshold = min_share - max_error / 2
    k = math.ceil(1 / threshold)
    max_items_tracked = math.ceil(8 / max_error)
    sketches = [
        F.expr(
            f"approx_top_k_accumulate(CAST({kind}_id AS STRING), {max_items_tracked}) AS {kind}"
        )
        for kind in _KINDS
    ]
    # Request one extra item, because null can also appear in the top k.
    top_items = F.expr(f"approx_top_k_estimate(sketch, {k + 1})")
    return (
        raw_ratings.groupBy(salt() % _MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(_KINDS), "kind", "sketch")
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "kind",
            F.inline(top_items).alias("entity_id", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("entity_id").isNotNull())
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
