"""Tests for the models against NumPy reference implementations and on unseen data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.errors import ConvergenceWarning
from panelscore.models import discussions
from panelscore.models.styles import fit_styles
from panelscore.models.weight_curve import isotonic_fit
from panelscore.operators.profiles import with_weights
from panelscore.sources.sinks import create_literal_df
from tests.compare import (
    assert_rows,
    grouped,
    to_sorted_tuples,
)

pytestmark = pytest.mark.together


class Scores:
    """A season's clean ratings with scores from 1 to 5 and zero-based rater and subject indices."""

    def __init__(self, season):
        self.rows = [
            row
            for row in to_sorted_tuples(season.stated("clean_ratings"))
            if 1 <= row[3] <= 5
        ]
        _, raters, subjects, scores, _ = zip(*self.rows, strict=True)
        self.rater_ids, self.rater = np.unique(
            np.array(raters, object), return_inverse=True
        )
        self.subject_ids, self.subject = np.unique(subjects, return_inverse=True)
        self.score = np.array(scores)

    def per_subject(self, *columns):
        columns = (self.subject_ids, np.bincount(self.subject), *columns)
        return zip(*(column.tolist() for column in columns), strict=True)


def sum_by_index(index, values):
    sums = np.zeros((index.max() + 1, *values.shape[1:]))
    np.add.at(sums, index, values)
    return sums


@pytest.mark.parametrize("verdicts", [[], [1], [-1, 1]])
def test_unseen_outcome_class_has_zero_probability(spark, verdicts):
    training_df = create_literal_df(
        spark, [[label] for label in verdicts], "discussion_score long"
    )
    features = dict.fromkeys(discussions.FEATURES, F.lit(1.0))
    model = discussions.fit_outcome_model(training_df.withColumns(features))
    [probabilities] = to_sorted_tuples(
        model.predict(spark.range(1).withColumns(features)),
        *discussions.PROBABILITY_COLUMNS
    )
    classes = verdicts or [-1, 0, 1]
    assert probabilities == pytest.approx(
        [(label in classes) / len(classes) for label in (-1, 0, 1)]
    )


def test_identical_raters_form_one_style_cluster(spark):
    raters = spark.range(3).withColumn("shares", F.lit([0.0, 0.0, 1.0, 0.0, 0.0]))
    assert fit_styles(raters).centers == [[0.0, 0.0, 1.0, 0.0, 0.0]]


def fit_isotonic(errors_by_deviation):
    """Fit mean error as a non-decreasing function of deviation by pooling adjacent violators."""
    pools = []
    for deviation, errors in sorted(errors_by_deviation.items()):
        deviations = [deviation]
        while pools and np.mean(pools[-1][1]) > np.mean(errors):
            prev_deviations, prev_errors = pools.pop()
            deviations, errors = prev_deviations + deviations, prev_errors + errors
        pools.append((deviations, errors))
    return {
        x: float(np.mean(errors)) for deviations, errors in pools for x in deviations
    }


def test_panel_connected_components(season):
    ratings_by_rater = grouped(season.stated("accepted_ratings"), "rater_id")
    components = []
    for ratings in ratings_by_rater.values():
        subjects, num_raters = {rating["subject_id"] for rating in ratings}, 1
        for component in [
            component
            for component in components
            if not component[0].isdisjoint(subjects)
        ]:
            components.remove(component)
            subjects, num_raters = subjects | component[0], num_raters + component[1]
        components.append((subjects, num_raters))
    stats = [
        (subjects, min(subjects), len(subjects), num_raters)
        for subjects, num_raters in components
    ]
    expected = [(subject, *rest) for subjects, *rest in stats for subject in subjects]
    assert_rows(season.result("panel_components"), expected)


def test_fit_warns_when_max_iterations_is_reached(spark, recwarn):
    shares = F.array(*(F.rand(level) for level in range(5))).alias("shares")
    fit_styles(spark.range(200).select(shares), max_iterations=2)
    assert "in 2 iterations" in str(recwarn.pop(ConvergenceWarning).message)


def test_range_partitioned_isotonic_fit_matches_reference(spark):
    rng = np.random.default_rng(0)
    means = np.arange(60) + rng.normal(0, 2, 60)
    weights = rng.integers(1, 9, 60)
    means[40] = -50

    def block_mean(first, last):
        return np.average(means[first : last + 1], weights=weights[first : last + 1])

    def compute_fitted_value(x):
        return max(
            min(block_mean(first, last) for last in range(x, 60))
            for first in range(x + 1)
        )

    expected = [(float(x), compute_fitted_value(x)) for x in range(60)]
    rows = zip(range(60), (means * weights).tolist(), weights.tolist(), strict=True)
    points = create_literal_df(spark, list(rows), "x double, total double, weight long")
    assert_rows(isotonic_fit(points, pools_per_task=12), expected)
