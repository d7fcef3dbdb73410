"""Pipeline that derives rater weights from score distributions for a given method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from panelscore.config import DEFAULT_METHOD, SCORE_LEVELS, Method
from panelscore.operators import profiles
from panelscore.plans.joins import SizedTable, lookup, measure_size
from panelscore.plans.materialize import checkpoint


@dataclass(frozen=True)
class Weighting:
    """The baseline, deviations and weights a method derives from rater score distributions."""

    shares: DataFrame
    norm: SizedTable
    method: Method

    @classmethod
    def of(cls, ratings: DataFrame, method: Method = DEFAULT_METHOD) -> Weighting:
        """Build from cleaned ratings with a ``cohort`` column, scanning them once."""
        return cls.from_shares(checkpoint(profiles.score_shares(ratings)), method)

    @classmethod
    def from_shares(
        cls, shares: DataFrame, method: Method = DEFAULT_METHOD
    ) -> Weighting:
        """Build from the checkpointed output of ``score_shares``."""
        baseline = profiles.cohort_norm(shares, method.baseline).select(
            "cohort", "score", "baseline"
        )
        return cls(shares, measure_size(baseline), method)

    def profiles(self, also: Sequence[Column] = ()) -> DataFrame:
        """Return ``num_ratings``, ``score_sum``, ``deviation`` and weight per rater and cohort."""
        unweighted = profiles.rater_profiles(self.shares, self.norm, also)
        return profiles.with_weights(unweighted, self.method.tiers)

    def weights(self) -> DataFrame:
        """Return the weight ``units`` to apply to ratings, keyed by the method's ``weight_key``."""
        if self.method.weight_scope == "cohort":
            return self.profiles().select(*self.method.weight_key, "units")
        return profiles.summed_weights(self.profiles())

    def apply_to(self, ratings: DataFrame) -> DataFrame:
        return lookup(ratings, self.weights(), self.method.weight_key)

    def report(self, levels: Sequence[int] = SCORE_LEVELS) -> DataFrame:
        """Build the rater report, with a share column per level and ``share_other`` for the rest."""
        return profiles.rater_report(self.profiles(also=profiles.share_columns(levels)))
