"""Consensus scores that weight each rater by their agreement with other raters."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import SCORE_LEVELS
from panelscore.functions.numbers import clamp
from panelscore.models.graph import SweepSpec, rating_graph

_PROBABILITY_COLUMNS = [f"chance_{level}" for level in SCORE_LEVELS]


def reweighted_consensus(
    ratings: DataFrame, iterations: int = 10, smoothing: float = 2.0
) -> DataFrame:
    """Compute each subject's mean score, weighting raters by their inverse mean squared error.

    Weights and consensus are updated alternately. Each rater gets ``smoothing`` pseudo-ratings with
    error 1, so a few chance agreements cannot produce a large weight. ``ratings`` must be
    materialized and cleaned.
    """

    def apply_weights(values, scores):
        weights = next(values, np.ones_like(scores))
        return scores * weights, weights

    spec = SweepSpec(
        to_subject=apply_weights,
        solve_subjects=lambda sums, counts: (sums[0] / sums[1], sums[1]),
        to_rater=lambda values, scores: [(scores - next(values)) ** 2],
        solve_raters=lambda sums, counts: (
            (counts + smoothing) / (sums + smoothing),
            counts,
            0,
        ),
    )
    with rating_graph(ratings) as graph:
        weights = None
        for _ in range(iterations):
            weights = graph.sweep(spec, weights)
        subjects = graph.subjects(spec, weights, "consensus", "total_weight")
    return subjects.select(
        "subject_id",
        F.col("num_ratings").alias("num_raters"),
        # Floating-point error can push a weighted mean just outside the observed score range.
        clamp("consensus", F.col("lowest"), F.col("highest")).alias("consensus_score"),
        "total_weight",
    )


def fit_dawid_skene(ratings: DataFrame, iterations: int = 5) -> DataFrame:
    """Estimate each subject's expected true level and the probability of its most likely level.

    Fits the Dawid and Skene (1979) model by expectation maximisation, with one confusion matrix per
    rater. ``ratings`` must be materialized and cleaned, with all scores in ``SCORE_LEVELS``.
    """

    def estimate_log_confusion(counts, state):
        """Return the smoothed log probability of each reported score per true level and rater."""
        counts = counts.reshape(len(SCORE_LEVELS), -1, len(SCORE_LEVELS))
        confusion = (1 + counts) / (
            len(SCORE_LEVELS) + counts.sum(axis=2, keepdims=True)
        )
        return np.log(confusion).reshape(len(SCORE_LEVELS), -1), [], 0

    def compute_posterior(prior, log_probs, counts):
        """Compute the posterior in log space, as a product over thousands of raters underflows."""
        # The log of a zero prior is -inf, which gives that level a posterior of zero.
        with np.errstate(divide="ignore"):
            log_probs = log_probs + np.log(prior)[:, np.newaxis]
        unnormalised = np.exp(log_probs - log_probs.max(axis=0))
        return unnormalised / unnormalised.sum(axis=0)

    spec = SweepSpec(
        to_subject=lambda values, scores: (scores == level for level in SCORE_LEVELS),
        solve_subjects=lambda sums, counts: sums / counts,
        to_rater=lambda posteriors, scores: posteriors,
        solve_raters=estimate_log_confusion,
        width=len(SCORE_LEVELS),
    )
    with rating_graph(ratings, by_score=True) as graph:
        rater_params = None
        for _ in range(iterations):
            rater_params = graph.sweep(spec, rater_params)
            spec = replace(
                spec,
                to_subject=lambda values, scores: values,
                solve_subjects=partial(compute_posterior, rater_params.subject_means),
            )
        posteriors = graph.subjects(spec, rater_params, *_PROBABILITY_COLUMNS)
    expected = sum(
        level * F.col(name)
        for level, name in zip(SCORE_LEVELS, _PROBABILITY_COLUMNS, strict=True)
    )
    return posteriors.select(
        "subject_id",
        F.col("num_ratings").alias("num_raters"),
        expected.alias("expected_score"),
        F.greatest(*_PROBABILITY_COLUMNS).alias("confidence"),
    )
