"""End-to-end weighted scoring pipeline that computes each shared step once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT_METHOD, Method
from panelscore.functions.columns import named
from panelscore.operators.cleaning import Rosters, probe_keys
from panelscore.operators.extremes import (
    extremes_by_tiebreakers,
    resolve_rater_names,
    with_tiebreakers,
)
from panelscore.operators.profiles import score_shares
from panelscore.operators.scoring import subject_scores
from panelscore.operators.standings import RANK_FIGURES, rank_subjects
from panelscore.operators.weighting import Weighting
from panelscore.plans.groups import join_sorted, aggregate_by_key
from panelscore.plans.joins import join_unique, lookup, measure_size
from panelscore.plans.materialize import checkpoint, store
from panelscore.plans.skew import HotKeyDetector
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import SUBJECT_KEY

LEADERBOARD_COLUMNS = (
    "subject_id",
    "weighted_score",
    "subject_name",
    "cohort",
    "num_raters",
    "unweighted_score",
    "lowest_rater",
    "lowest_score",
    "highest_rater",
    "highest_score",
    *RANK_FIGURES,
)

_RATING_COLUMNS = ("rater_id", *SUBJECT_KEY, "score")
_RANKING_COLUMNS = ("cohort", "weighted_score", "unweighted_score")


class Panel:
    """A season's accepted ratings and rosters, scored with a single method.

    Attributes:
        ratings: materialized table of ``rater_id``, ``subject_id``, ``cohort`` and ``score``.
        probe: hot key detector for raters and subjects. Pass an existing one to reuse its results.
    """

    def __init__(
        self,
        ratings: DataFrame,
        rosters: Rosters,
        method: Method = DEFAULT_METHOD,
        probe: HotKeyDetector | None = None,
    ) -> None:
        self.ratings = ratings.select(*_RATING_COLUMNS)
        self.rosters = rosters
        self.method = method
        self.probe = probe or probe_keys(self.ratings)

    @classmethod
    def of(cls, inputs: Inputs, method: Method = DEFAULT_METHOD) -> Panel:
        """Clean raw inputs and keep the ratings whose rater and subject are in the rosters."""
        rosters = Rosters(inputs.raters, inputs.subjects)
        accepted = rosters.clean_and_accept(inputs.ratings)
        return cls(store(accepted.select(*_RATING_COLUMNS)), rosters, method)

    @cached_property
    def weighting(self) -> Weighting:
        shares = aggregate_by_key(self.ratings, "rater_id", score_shares, self.probe)
        return Weighting.from_shares(checkpoint(shares), self.method)

    @cached_property
    def weighted_ratings(self) -> DataFrame:
        return self.weighting.apply_to(self.ratings)

    def scores(self, also: Sequence[Column] = ()) -> DataFrame:
        """Return the weighted score, unweighted score and rater count for each rated subject."""
        aggregate_scores = partial(subject_scores, also=also)
        return aggregate_by_key(
            self.weighted_ratings, "subject_id", aggregate_scores, self.probe
        )

    def with_subject_names(self, subjects: DataFrame) -> DataFrame:
        names = self.rosters.subject_names.selected("subject_id", "subject_name")
        return join_unique(subjects, names, "subject_id")

    def leaderboard(self, details: DataFrame | None = None) -> DataFrame:
        """Return each rated subject's scores, min/max ratings with raters, ranks and percentiles.

        The rows are sorted by ``subject_id``.

        Args:
            details: ``subject_name`` and any extra columns to append, keyed by ``subject_id``.
        """
        if details is None:
            details = self.rosters.subject_names.rows.select(
                "subject_id", "subject_name"
            )
        extra_cols = (
            named(name) for name in details.columns if name not in LEADERBOARD_COLUMNS
        )
        return self.standings(details).select(*LEADERBOARD_COLUMNS, *extra_cols)

    def standings(self, *also: DataFrame) -> DataFrame:
        """Return the leaderboard without subject names, joined to ``also`` on ``subject_id``."""
        # Aggregate with numeric surrogate keys, then resolve names only for the selected raters.
        named_weights = join_unique(
            self.weighting.weights(), self.rosters.rater_names, "rater_id"
        )
        raters = measure_size(
            named_weights.withColumn("rater", F.monotonically_increasing_id())
        )
        join_key = self.method.weight_key
        detector = None if "cohort" in join_key else self.probe
        weighted = lookup(
            self.ratings, raters.without("rater_name"), join_key, skewed_like=detector
        )
        ratings_with_tiebreakers = with_tiebreakers(weighted, self.method.seed)
        aggregate_scores = partial(
            subject_scores, also=extremes_by_tiebreakers("rater")
        )
        scores = store(
            aggregate_by_key(
                ratings_with_tiebreakers, "subject_id", aggregate_scores, self.probe
            )
        )
        # Ranking and name resolution shuffle only their own columns; the final sort rejoins them.
        ranks = rank_subjects(scores.select("subject_id", *_RANKING_COLUMNS))
        extremes = resolve_rater_names(
            scores.drop(*_RANKING_COLUMNS), raters, key="rater"
        )
        return join_sorted(
            [ranks, extremes, *also], "subject_id", self.probe.row_count()
        )
