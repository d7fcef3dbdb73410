"""Test sketches, sampling and resampling against the exact results they approximate."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from panelscore.operators.sketches import find_heavy_hitters
from panelscore.queries.catalog import QUERIES
from tests.compare import grouped, to_records, to_sorted_tuples

pytestmark = pytest.mark.together


def group_by_cohort_with_total(rows):
    """Group records by cohort, and add a ``None`` key holding all records."""
    return grouped(rows, "cohort") | {None: to_records(rows)}


def approx_distinct_count(rows, key):
    return pytest.approx(len({row[key] for row in rows}), rel=0.05, abs=2)


def assert_heavy_hitters(actual, ratings):
    counts = Counter(
        (kind, str(key))
        for kind in ("rater", "subject")
        for key in ratings[f"{kind}_id"].drop_null().to_pylist()
    )
    num_rows = ratings.num_rows
    assert {key for key in counts if counts[key] >= 0.005 * num_rows} <= {
        row[:2] for row in actual
    }
    for kind, key, estimate, total_rows in actual:
        assert counts[kind, key] >= 0.004 * num_rows and total_rows == num_rows
        assert abs(estimate - counts[kind, key]) <= 0.001 * num_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END"
    ratings = spark.range(200_000, numPartitions=5).selectExpr(
        f"{key_expr} AS subject_id", "if(id % 2 = 0, NULL, '') AS rater_id"
    )
    actual = to_sorted_tuples(find_heavy_hitters(ratings))
    assert [row[:2] for row in actual] == [("rater", ""), ("subject", "-1")]
    assert_heavy_hitters(actual, ratings.toArrow())


def test_samples_uniformly_among_tied_raters(season):
    tied_ratings = grouped(season.stated("extreme_ratings"), "subject_id", "side")
    sampled = grouped(season.result("sample_one_per_group"), "subject_id", "side")
    assert sampled.keys() == tied_ratings.keys()
    first_rater_selected = []
    for key, [row] in sampled.items():
        raters = sorted(rating["rater_id"] for rating in tied_ratings[key])
        assert (row["score"], row["candidates"]) == (
            tied_ratings[key][0]["score"],
            len(raters),
        )
        assert row["rater_id"] in raters
        first_rater_selected += (
            [row["rater_id"] == raters[0]] if len(raters) == 2 else []
        )
    num_trials = len(first_rater_selected)
    assert abs(sum(first_rater_selected) - num_trials / 2) <= 2 * math.sqrt(num_trials)
