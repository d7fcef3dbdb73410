"""Configuration for the scoring methods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal, get_args

# The expected rating scale and the possible discussion verdicts.
SCORE_LEVELS = (1, 2, 3, 4, 5)
VERDICTS = (-1, 0, 1)
MIDDLE_SCORE = sum(SCORE_LEVELS) / len(SCORE_LEVELS)

# Weight of the ratings in the final score; the remainder comes from the discussion.
RATING_SHARE = Fraction(2, 3)

Baseline = Literal["rater_mean", "pooled"]
WeightScope = Literal["rater_sum", "cohort"]


@dataclass(frozen=True)
class Tiers:
    """A step function that maps a rater's deviation to their weight.

    Each step is ``(cutoff, weight)``. A deviation gets the weight of the smallest cutoff at or
    above it, or the last weight if it exceeds all cutoffs. Among duplicate cutoffs, the first one
    listed takes precedence.
    """

    steps: Sequence[tuple[float, float]]

    def __post_init__(self) -> None:
        steps = [(float(cutoff), float(weight)) for cutoff, weight in self.steps]
        if not steps:
            raise ValueError("at least one tier is needed")
        if not all(weight >= 0 for _, weight in steps):
            raise ValueError("tier weights must be zero or more")
        object.__setattr__(
            self, "steps", tuple(sorted(steps, key=lambda step: step[0]))
        )

    @property
    def cutoffs(self) -> list[float]:
        return [cutoff for cutoff, _ in self.steps]

    @property
    def units_per_weight(self) -> int:
        """Fixed-point scale factor: 100 if all weights fit in two decimal places, else 1,000,000.

        Scores are summed in integer units because floating-point sums depend on the order of
        addition and could give tied subjects different scores.
        """
        fits_two_decimals = all(weight == round(weight, 2) for _, weight in self.steps)
        return 100 if fits_two_decimals else 1_000_000

    @property
    def units(self) -> list[int]:
        scale = self.units_per_weight
        return [round(weight * scale) for _, weight in self.steps]


# Default tiers as (maximum deviation, weight) pairs.
DEFAULT_TIERS = Tiers(
    [
        (0.5512, 1.0),
        (0.6862, 0.9),
        (0.8023, 0.85),
        (1.0166, 0.6),
        (1.2798, 0.45),
        (1.3746, 0.3),
    ]
)

# Calibrated tiers as (quantile, weight) pairs; cutoffs are quantiles of a season's deviations.
CALIBRATION_STEPS = (
    (0.5, 1.0),
    (0.75, 0.9),
    (0.85, 0.8),
    (0.9, 0.7),
    (0.95, 0.6),
    (0.99, 0.4),
)


@dataclass(frozen=True)
class Method:
    """Configuration for rater weighting.

    Attributes:
        tiers: mapping from deviation to weight.
        baseline: ``rater_mean`` averages the raters' score distributions, so each rater counts
            once; ``pooled`` uses the distribution of all ratings, so each rating counts once.
        weight_scope: ``rater_sum`` weights a rating by the sum of its rater's weights across all
            cohorts; ``cohort`` uses only the rater's weight in the subject's cohort.
        seed: seed for breaking ties between raters with the same lowest or highest score.
    """

    tiers: Tiers = DEFAULT_TIERS
    baseline: Baseline = "rater_mean"
    weight_scope: WeightScope = "rater_sum"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.baseline not in get_args(Baseline):
            raise ValueError(f"baseline must be one of {get_args(Baseline)}")
        if self.weight_scope not in get_args(WeightScope):
            raise ValueError(f"weight_scope must be one of {get_args(WeightScope)}")

    @property
    def weight_key(self) -> list[str]:
        """Key columns used to look up a rating's weight."""
        return ["rater_id", "cohort"] if self.weight_scope == "cohort" else ["rater_id"]


@dataclass(frozen=True)
class Centering:
    """Configuration for centering raters' scores on a common mean.

    Attributes:
        target: target mean score per rater and cohort.
        min_ratings: raters with fewer ratings across all cohorts keep their raw scores.
        exempt_cohorts: cohorts excluded from centering.
    """

    target: float = 3.0
    min_ratings: int = 10
    exempt_cohorts: tuple[str, ...] = ("2",)


@dataclass(frozen=True)
class ShortlistConfig:
    """Configuration for shortlist selection.

    Attributes:
        one_in: each cohort's quota is its eligible subject count divided by this, rounded up.
        min_raters: minimum number of raters for a subject to be eligible.
    """

    one_in: int = 10
    min_raters: int = 3


DEFAULT_METHOD = Method()
POOLED_METHOD = Method(baseline="pooled", weight_scope="cohort")
DEFAULT_CENTERING = Centering()
DEFAULT_SHORTLIST = ShortlistConfig()
