"""Tests for the rater pair search, which must be exact regardless of its tuning parameters."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from panelscore.operators import copiers, pairs
from panelscore.operators.networks import voting_blocs
from panelscore.queries.loading import store_clean
from panelscore.sources.sinks import create_literal_df
from tests.compare import assert_rows, grouped

pytestmark = pytest.mark.together


def brute_force_pairs(ratings, min_shared, min_agreement):
    scores = {
        rater: {rating["subject_id"]: rating["score"] for rating in rater_ratings}
        for rater, rater_ratings in grouped(ratings, "rater_id").items()
    }
    for a, b in combinations(sorted(scores), 2):
        diffs = [
            scores[a][key] - scores[b][key] for key in scores[a].keys() & scores[b]
        ]
        shared, matches = len(diffs), diffs.count(0)
        if shared >= min_shared and matches >= min_agreement * shared:
            yield a, b, shared, matches, sum(map(abs, diffs)) / shared, sum(
                diffs
            ) / shared


@pytest.mark.parametrize(
    ("min_shared", "min_agreement", "crowd", "tile_size"),
    [(1, Fraction(0), 0, 4), (5, Fraction(0), 0, 3), (4, Fraction(1, 3), 9, 5)],
)
def test_pair_agreement_with_pruning_matches_brute_force(
    cluster, odd, min_shared, min_agreement, crowd, tile_size
):
    ratings = store_clean(cluster, odd.folder)
    expected = list(brute_force_pairs(ratings, min_shared, min_agreement))
    actual = pairs.pair_agreement(ratings, min_shared, min_agreement, crowd, tile_size)
    assert expected
    assert_rows(actual, expected)


def test_hot_subjects_do_not_cause_pair_explosion(spark):
    """A naive self-join on the two subjects everyone rated would produce ten billion pairs."""
    num_raters = 100_000
    ratings = spark.range(num_raters).selectExpr(
        "string(id) AS rater_id",
        "explode(array(-1, -2, id div 2 * 3, id div 2 * 3 + 1, id div 2 * 3 + 2)) AS subject_id",
        "3L AS score",
    )
    assert_rows(
        pairs.pair_agreement(ratings).groupBy("shared").count(), [(5, num_raters // 2)]
    )


def test_finds_similar_raters_across_frequent_and_rare_votes(spark):
    rng = random.Random(0)
    rows = [
        (
            f"r{rater}",
            subject,
            subject % 2 if rng.random() < rater / 80 else rng.randrange(4),
        )
        for rater in range(80)
        for subject in range(12)
        if rng.random() < 1 - subject / 14
    ]
    ratings = create_literal_df(
        spark, rows, "rater_id string, subject_id long, score long"
    )
    raters = (
        ratings.groupBy("rater_id").count().withColumnRenamed("count", "num_ratings")
    )
    expected = [pair[:2] for pair in brute_force_pairs(ratings, 5, Fraction(4, 5))]
    actual = copiers.find_similar_raters(ratings, raters, 5, Fraction(4, 5), crowd=12)
    assert len(expected) > 50
    assert_rows(actual.selectExpr("least(a, b)", "greatest(a, b)"), expected)


def test_candidate_count_stays_low_when_all_subjects_are_hot(spark):
    votes = (
        spark.range(1000)
        .selectExpr("string(id) AS rater_id", "explode(sequence(1, 12)) AS subject_id")
        .selectExpr(
            "*", "pmod(xxhash64(rater_id, subject_id), 5) AS score", "12 AS num_ratings"
        )
    )
    assert (
        copiers.find_candidate_pairs(votes, needed=9, crowd=64).count()
        < 0.05 * 1000 * 999 / 2
    )


def test_identical_raters_form_bloc_without_pairwise_comparison(spark):
    ratings = (
        spark.range(20_001)
        .selectExpr("string(id) AS rater_id", "explode(sequence(1, 10)) AS subject_id")
        .selectExpr("*", "if(rater_id = '7' AND subject_id = 1, 1, 5) AS score")
    )
    blocs = voting_blocs(ratings).groupBy("bloc_id", "bloc_size", "links").count()
    assert_rows(blocs, [("0", 20_001, 20_000, 20_001)])
