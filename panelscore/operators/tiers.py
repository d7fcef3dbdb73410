"""Calibrate weight tiers from data, load stored tiers, and report tier occupancy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelscore.config import CALIBRATION_STEPS, Tiers
from panelscore.errors import InputError
from panelscore.functions.numbers import round_stable, total
from panelscore.functions.steps import constant_array
from panelscore.plans.materialize import checkpoint
from panelscore.plans.ranking import RankSpec, with_ranks

# Tiers are inlined as literals in the query plan, so tier tables must be small.
MAX_TIER_ROWS = 100_000


def calibrate_tiers(
    profiles: DataFrame, steps: Sequence[tuple[float, float]] = CALIBRATION_STEPS
) -> DataFrame:
    """Set each ``(quantile, weight)`` step's cutoff to that exact quantile of the deviations.

    Spark's exact percentile would collect every distinct deviation in one task. Ranking them
    instead reduces each order statistic to a ``min`` aggregate.
    """
    ranked = with_ranks(profiles.select("deviation"), place=RankSpec("deviation"))
    count = F.col("place.size")
    last_index = count - F.col("place.rank")

    def interpolate_cutoff(quantile: float) -> Column:
        index = quantile * (count - 1)
        lower = F.min(F.when(last_index >= F.floor(index), F.col("deviation")))
        upper = F.min(F.when(last_index >= F.ceil(index), F.col("deviation")))
        return round_stable(lower + (upper - lower) * F.max(index - F.floor(index)))

    tiers = [
        F.struct(
            F.lit(tier).alias("tier"),
            F.lit(float(quantile)).alias("quantile"),
            interpolate_cutoff(quantile).alias("cutoff"),
            F.lit(float(weight)).alias("weight"),
        )
        for tier, (quantile, weight) in enumerate(steps, start=1)
    ]
    return (
        ranked.agg(F.array(*tiers).alias("tiers"))
        .select(F.inline("tiers"))
        .filter(F.col("cutoff").isNotNull())
    )


def _collect_tier_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_TIER_ROWS + 1)
    if len(rows) > MAX_TIER_ROWS:
        raise InputError(f"a table of tiers may have at most {MAX_TIER_ROWS} rows")
    return rows


def load_tiers(df: DataFrame) -> Tiers | None:
    """Load tiers from ``cutoff`` and ``weight`` columns, or return None if ``df`` is empty.

    Ties on cutoff are broken by lowest ``tier``, or by highest weight if that column is absent.
    """
    tiebreaker = F.col("tier") if "tier" in df.columns else -F.col("weight")
    rows = sorted(_collect_tier_rows(df.select("cutoff", tiebreaker, "weight")))
    return Tiers([(row.cutoff, row.weight) for row in rows]) if rows else None


def load_schemes(df: DataFrame) -> dict[str, Tiers]:
    """Load named tier schemes from ``scheme``, ``cutoff`` and ``weight_pct`` columns."""
    steps_by_scheme = defaultdict(list)
    for row in _collect_tier_rows(df.select("scheme", "cutoff", "weight_pct")):
        steps_by_scheme[row.scheme].append((row.cutoff, row.weight_pct / 100))
    return {
        scheme: Tiers(steps_by_scheme[scheme]) for scheme in sorted(steps_by_scheme)
    }


def compute_tier_occupancy(profiles: DataFrame, tiers: Tiers) -> DataFrame:
    """Summarize raters, ratings and voting power per cohort and tier weight, including empty tiers."""
    weight_pct = F.round(100 * F.col("weight")).cast("int").alias("weight_pct")
    occupied_tiers = checkpoint(
        profiles.groupBy("cohort", weight_pct).agg(
            F.count("*").alias("num_raters"),
            F.sum("num_ratings").alias("num_ratings"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    weights = constant_array([weight for _, weight in tiers.steps])
    all_tiers = occupied_tiers.withColumn("weight", F.explode(weights)).select(
        "cohort", weight_pct
    )
    cohort_window = Window.partitionBy("cohort")
    voting_power = F.col("num_ratings") * F.col("weight_pct")
    return (
        occupied_tiers.unionByName(all_tiers, allowMissingColumns=True)
        .groupBy("cohort", "weight_pct")
        .agg(
            *(
                total(name).alias(name)
                for name in ("num_raters", "num_ratings", "score_sum")
            )
        )
        .select(
            "cohort",
            "weight_pct",
            "num_raters",
            "num_ratings",
            (F.col("num_raters") / F.sum("num_raters").over(cohort_window)).alias(
                "rater_share"
            ),
            F.try_divide(voting_power, F.sum(voting_power).over(cohort_window)).alias(
                "power_share"
            ),
            F.try_divide("score_sum", "num_ratings").alias("mean_score"),
        )
    )
