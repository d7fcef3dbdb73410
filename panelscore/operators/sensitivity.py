"""Sensitivity of scores and ranks to the choice of tiers and scoring method."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import POOLED_METHOD, Tiers
from panelscore.functions.numbers import weighted_mean
from panelscore.functions.steps import tier_weight_units
from panelscore.operators.rescaling import rater_shifts, shifted_score
from panelscore.operators.weighting import Weighting
from panelscore.plans.groups import aggregate_by_key
from panelscore.plans.joins import lookup
from panelscore.plans.ranking import RankSpec, with_ranks
from panelscore.plans.skew import HotKeyDetector
from panelscore.sources.schemas import PROFILE_KEY, SUBJECT_KEY

METHODS = ("centered", "pooled", "unweighted", "weighted")


def _compute_scheme_outcomes(
    ratings: DataFrame, deviations: DataFrame, schemes: Sequence[Tiers]
) -> DataFrame:
    """Compute each subject's array of per-scheme ``outcomes`` in a single join and aggregation."""

    def build_outcome(units: Column) -> Column:
        return F.struct(F.sum(units), weighted_mean("score", units))

    units = F.array(
        *(F.sum(tier_weight_units("deviation", tiers)) for tiers in schemes)
    )
    weights = deviations.groupBy("rater_id").agg(
        units.cast("array<bigint>").alias("units")
    )
    outcomes = F.array(
        *(build_outcome(F.col("units")[index]) for index in range(len(schemes)))
    )
    typed_outcomes = outcomes.cast(
        "array<struct<total_units: bigint, weighted_score: double>>"
    )

    def aggregate_outcomes(weighted: DataFrame) -> DataFrame:
        return weighted.groupBy(*SUBJECT_KEY).agg(typed_outcomes.alias("outcomes"))

    detector = HotKeyDetector(ratings, ["rater_id"], ["subject_id"])
    weighted = lookup(ratings, weights, "rater_id", skewed_like=detector)
    return aggregate_by_key(weighted, "subject_id", aggregate_outcomes, detector)


def sweep_schemes(
    ratings: DataFrame, deviations: DataFrame, schemes: Mapping[str, Tiers]
) -> DataFrame:
    """Compute the total weight (in hundredths), weighted score and rank per scheme and subject."""
    if any(tiers.units_per_weight != 100 for tiers in schemes.values()):
        raise ValueError("the weights of a scheme must be whole hundredths")
    scores = (
        _compute_scheme_outcomes(ratings, deviations, list(schemes.values()))
        .select("subject_id", F.posexplode("outcomes").alias("index", "outcome"))
        .select("index", "subject_id", "outcome.*")
    )
    scheme_names = F.array(*map(F.lit, schemes)).cast("array<string>")
    return with_ranks(scores, standing=RankSpec("weighted_score", ["index"])).select(
        F.get(scheme_names, "index").alias("scheme"),
        "subject_id",
        F.col("total_units").alias("total_weight_pct"),
        "weighted_score",
        "standing.rank",
    )


def rank_gains(
    ratings: DataFrame, deviations: DataFrame, tiers: Tiers, default_tiers: Tiers
) -> DataFrame:
    """Score and rank subjects under ``tiers``, with the rank gain relative to ``default_tiers``."""
    scheme_scores = F.col("outcomes.weighted_score")
    scores = _compute_scheme_outcomes(
        ratings, deviations, [tiers, default_tiers]
    ).select(
        *SUBJECT_KEY,
        scheme_scores[0].alias("weighted_score"),
        scheme_scores[1].alias("default_score"),
    )
    return with_ranks(
        scores, new=RankSpec("weighted_score"), old=RankSpec("default_score")
    ).select(
        *SUBJECT_KEY,
        "weighted_score",
        "new.rank",
        F.col("old.rank").alias("default_rank"),
        (F.col("old.rank") - F.col("new.rank")).alias("rank_gain"),
    )


def scores_by_method(ratings: DataFrame, weighting: Weighting) -> DataFrame:
    """Score subjects with each of ``METHODS``. ``weighting`` must use the default method."""
    pooled_weights = Weighting.from_shares(weighting.shares, POOLED_METHOD).weights()
    adjustments = (
        rater_shifts(ratings)
        .join(weighting.weights(), "rater_id")
        .join(
            pooled_weights.withColumnRenamed("units", "pooled_units"), list(PROFILE_KEY)
        )
    )
    return (
        lookup(ratings, adjustments, PROFILE_KEY)
        .groupBy("subject_id")
        .agg(
            F.avg(shifted_score()).alias("centered"),
            weighted_mean("score", "pooled_units").alias("pooled"),
            F.avg("score").alias("unweighted"),
            weighted_mean("score", "units").alias("weighted"),
        )
    )
