"""Tests for the weighting method against hand-calculated expected values."""

from operator import truediv
from statistics import mean

import pytest
from pyspark.sql import functions as F

from panelscore import Inputs, Method, Panel, Tiers
from panelscore.config import DEFAULT_TIERS
from panelscore.operators import profiles
from panelscore.operators.extremes import resolve_rater_names
from panelscore.operators.scoring import score_spread, score_summary, subject_scores
from panelscore.operators.standings import blend_with_discussion_scores, rank_subjects
from panelscore.sources.sinks import create_literal_df
from tests.compare import assert_rows, to_records, to_sorted_tuples
from tests.seasons import PANEL_COHORTS, PANEL_SCORES

pytestmark = pytest.mark.together

# Calculated with the summed weights of raters p, q, r, s and t, in hundredths: 200, 160, 30, 90, 60.
WEIGHTED_SCORES = [940 / 480, 980 / 480, 1390 / 390, 1650 / 450, 1960 / 450, 1760 / 420]


def make_panel(spark, scores, cohorts):
    ratings = [
        (0, rater, subject, int(score))
        for rater, row in scores.items()
        for subject, score in enumerate(row, start=1)
        if score != "."
    ]
    raters = [(0, rater, rater.upper()) for rater in scores]
    subjects = [
        (0, subject, "", cohort) for subject, cohort in enumerate(cohorts, start=1)
    ]
    inputs = Inputs(
        create_literal_df(
            spark, ratings, "seq int, rater_id string, subject_id long, score long"
        ),
        create_literal_df(spark, raters, "seq int, rater_id string, rater_name string"),
        create_literal_df(
            spark,
            subjects,
            "seq int, subject_id long, subject_name string, cohort string",
        ),
    )
    return Panel.of(inputs)


def make_weighted_df(spark, rows):
    schema = "subject_id long, score long, units long"
    return create_literal_df(spark, rows, schema).withColumn("cohort", F.lit("0"))


@pytest.fixture(scope="module")
def panel(spark):
    return make_panel(spark, PANEL_SCORES, PANEL_COHORTS)


def test_baseline_is_mean_of_rater_shares(panel):
    shares = {"0": [0.3, 0.1, 0.25, 0.15, 0.2], "1": [0, 0.25, 0, 0.5, 0.25]}
    expected = [
        (cohort, *level) for cohort in shares for level in enumerate(shares[cohort], 1)
    ]
    assert_rows(panel.weighting.norm.rows, [row for row in expected if row[2]])


def test_rater_report(panel):
    assert_rows(
        panel.weighting.report().select(
            "rater_id", "cohort", "deviation", "weight", "avg_score"
        ),
        [
            ("p", "0", 0.5, 1.0, 19 / 6),
            ("p", "1", 0.5, 1.0, 19 / 6),
            ("q", "0", 1.0, 0.6, 20 / 6),
            ("q", "1", 0.5, 1.0, 20 / 6),
            ("r", "0", 1.6, 0.3, 5.0),
            ("s", "0", 1.5, 0.3, 10 / 3),
            ("s", "1", 1.0, 0.6, 10 / 3),
            ("t", "0", 1.4, 0.3, 1.5),
            ("t", "1", 1.5, 0.3, 1.5),
        ],
    )


def test_leaderboard(panel):
    leaderboard = panel.leaderboard().toArrow().sort_by("subject_id").to_pydict()
    assert leaderboard["weighted_score"] == WEIGHTED_SCORES
    assert leaderboard["num_raters"] == [4, 4, 3, 4, 3, 3]
    assert leaderboard["rank"] == [6, 5, 4, 3, 1, 2]
    assert leaderboard["unweighted_rank"] == [5, 5, 2, 4, 1, 3]
    assert leaderboard["rank_diff"] == [-1, 0, -2, 1, 0, 1]
    assert leaderboard["percentile"] == [1 / 6, 2 / 6, 3 / 6, 4 / 6, 1.0, 5 / 6]
    assert leaderboard["cohort_rank"] == [4, 3, 2, 1, 1, 2]
    assert leaderboard["cohort_percentile"] == [0.25, 0.5, 0.75, 1.0, 1.0, 0.5]
    assert leaderboard["cohort_unweighted_rank"] == [3, 3, 1, 2, 1, 2]
    assert leaderboard["lowest_score"] == [1, 1, 3, 1, 4, 2]
    assert leaderboard["highest_score"] == [5] * 6
    for column, tied_raters in {
        "lowest_rater": "P Q P T PS T",
        "highest_rater": "R R R R Q P",
    }.items():
        assert all(
            name in names
            for name, names in zip(
                leaderboard[column], tied_raters.split(), strict=True
            )
        )


def test_summary_averages_subject_scores(panel):
    unweighted_scores = [11 / 4, 11 / 4, 12 / 3, 14 / 4, 13 / 3, 11 / 3]
    assert to_sorted_tuples(score_summary(panel.scores())) == [
        pytest.approx(("all", None, 6, mean(WEIGHTED_SCORES), mean(unweighted_scores))),
        pytest.approx(("cohort", "0", 4, mean(WEIGHTED_SCORES[:4]), 3.25)),
        pytest.approx(("cohort", "1", 2, mean(WEIGHTED_SCORES[4:]), 4.0)),
    ]


def test_weights_per_cohort(panel):
    scores = Panel(panel.ratings, panel.rosters, Method(weight_scope="cohort")).scores()
    expected = map(
        truediv, [460, 500, 690, 820, 1140, 960], [220, 220, 190, 220, 260, 230]
    )
    assert_rows(scores.select("subject_id", "weighted_score"), enumerate(expected, 1))


def test_leaderboard_with_single_rating(spark):
    [row] = to_records(make_panel(spark, {"a": "4."}, "00").leaderboard())
    assert (row["weighted_score"], row["rank"], row["percentile"]) == (4.0, 1, 1.0)
    assert row["lowest_rater"] == row["highest_rater"] == "A"


def test_deviation_includes_unused_score_levels(spark):
    baseline = [
        ("0", *level) for level in enumerate([0.1, 0.15, 0.3, 0.35, 0.1], start=1)
    ]
    histograms = {
        "kind": {3: 1, 4: 3, 5: 6},
        "harsh": {1: 7, 2: 1, 5: 2},
        "odd": {9: 1},
    }
    counts = [
        (rater, "0", *count)
        for rater in histograms
        for count in histograms[rater].items()
    ]
    shares = profiles.with_shares(
        create_literal_df(
            spark, counts, "rater_id string, cohort string, score int, times int"
        )
    )
    actual = profiles.rater_profiles(
        shares,
        create_literal_df(spark, baseline, "cohort string, score int, baseline double"),
    )
    assert dict(to_sorted_tuples(actual, "rater_id", "deviation")) == {
        "kind": 1.0,
        "harsh": 1.4,
        "odd": 2.0,
    }


@pytest.mark.parametrize(
    ("tiers", "expected"),
    [
        (
            DEFAULT_TIERS,
            {0: 1, 0.5512: 1, 0.5513: 0.9, 0.8023: 0.85, 1.2798: 0.45, 1.9: 0.3},
        ),
        (Tiers([(1.0, 0.5)]), {0: 0.5, 2: 0.5}),
        (Tiers([(2.0, 0.0), (1.0, 0.123456), (1.0, 0.9)]), {1: 0.123456, 1.1: 0}),
        (
            Tiers([(step, step) for step in range(100)]),
            {0: 0, 41: 41, 41.5: 42, 500: 99},
        ),
    ],
)
def test_tier_cutoffs_are_inclusive(spark, tiers, expected):
    deviations = create_literal_df(
        spark, [[float(value)] for value in expected], "deviation double"
    )
    assert (
        dict(
            to_sorted_tuples(
                profiles.with_weights(deviations, tiers), "deviation", "weight"
            )
        )
        == expected
    )


def test_weighted_score_is_normalized_by_total_weight(spark):
    ratings = make_weighted_df(spark, [(1, 5, 100), (1, 1, 40), (2, 5, 60), (2, 5, 40)])
    scores = to_sorted_tuples(subject_scores(ratings), "subject_id", "weighted_score")
    assert scores == [(1, 540 / 140), (2, 5.0)]


def test_ties_get_min_rank_and_average_percentile(spark):
    scores = create_literal_df(
        spark, [[1.0], [2.0], [2.0], [3.0]], "weighted_score double"
    )
    assert_rows(
        rank_subjects(scores, "rank", "percentile"),
        [(1.0, 4, 0.25), (2.0, 2, 0.625), (2.0, 2, 0.625), (3.0, 1, 1.0)],
    )


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (2 / 3, [(1, 13 / 18, 1), (2, 13 / 18, 1)]),
        (1, [(1, 7 / 12, 2), (2, 10 / 12, 1)]),
    ],
)
def test_equal_blended_scores_tie_regardless_of_components(spark, share, expected):
    ratings = make_weighted_df(
        spark, [(1, 3, 60), (1, 4, 30), (2, 4, 90), (2, 5, 45), (3, 5, 100)]
    )
    discussion_scores = create_literal_df(
        spark, [(1, 1), (2, 0)], "subject_id long, discussion_score long"
    )
    blended_df = blend_with_discussion_scores(ratings, discussion_scores, share)
    undiscussed = (3, None, None)
    assert_rows(
        blended_df.select("subject_id", "final_score", "final_rank"),
        [*expected, undiscussed],
    )


def test_score_spread_is_exact_at_threshold_and_handles_large_values(spark):
    scores = {1: [3, 4, 5], 2: [10**18] * 3, 3: [10**9, 10**9 + 2, 10**9 + 4], 4: [5]}
    ratings = make_weighted_df(
        spark, [(key, score, 1) for key in scores for score in scores[key]]
    )
    assert_rows(
        score_spread(ratings).select("subject_id", "score_stddev", "outlook"),
        [
            (1, 1.0, "controversial"),
            (2, 0.0, "uncontroversial"),
            (3, 2.0, "controversial"),
            (4, None, "single"),
        ],
    )


def test_unknown_rater_resolves_to_null_name(spark):
    df = create_literal_df(
        spark, [(1, "a"), (2, "z")], "subject_id long, lowest_rater string"
    )
    names_df = create_literal_df(
        spark, [("a", "A")], "rater_id string, rater_name string"
    )
    assert_rows(resolve_rater_names(df, names_df), [(1, "A"), (2, None)])


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Tiers([]),
        lambda: Tiers([(1.0, -0.1)]),
        lambda: Method(baseline="median"),
        lambda: Method(weight_scope="all"),
    ],
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        settings()
