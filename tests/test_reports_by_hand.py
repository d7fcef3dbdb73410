"""Boundary tests for reports, using small synthetic seasons and hand-computed expected values."""

import math

import pytest

from panelscore.config import ShortlistConfig
from panelscore.operators.scoring import score_confidence
from panelscore.operators.standings import find_pivotal_ratings
from panelscore.sources.sinks import create_literal_df
from tests import seasons
from tests.compare import assert_rows, to_sorted_tuples

pytestmark = pytest.mark.together


def select_where(table, *columns, **filters):
    rows = to_sorted_tuples(table, *filters, *columns)
    return [
        row[len(filters) :]
        for row in rows
        if row[: len(filters)] == tuple(filters.values())
    ]


@pytest.fixture(scope="module")
def small(spark, open_season, tmp_path_factory):
    tables = seasons.make_panel_tables(seasons.PANEL_SCORES, seasons.PANEL_COHORTS)
    verdicts = [(4, -1), (4, 1), (4, 7), (6, 0)]
    data_dir = seasons.write_season(
        tmp_path_factory.mktemp("small"),
        **tables,
        discussions=seasons.add_seq(
            [(*verdict, seasons.START) for verdict in verdicts]
        ),
        prior_ratings=seasons.add_seq(
            [("r", 1, 5, "0"), ("r", 2, 1, "0"), ("z", 1, 1, "0")]
        ),
        weight_tiers=[("x", 1.0, 10), ("x", 0.5, 100), ("x", 1.2, 0)],
    )
    return open_season(spark, data_dir)


def test_weighted_upper_quartile_threshold_is_inclusive(small):
    quartiles = [(1, 2, 2), (1, 2, 2), (3, 3, 4), (4, 4, 4), (4, 4, 5), (4, 4, 5)]
    assert [
        row[2:] for row in to_sorted_tuples(small.result("subject_weighted_quartiles"))
    ] == quartiles


def test_rater_influence(small):
    shifts = (1590 / 390 - 1650 / 450, 1640 / 360 - 1760 / 420)
    [actual] = select_where(
        small.result("rater_influence"), "total_shift", "max_shift", rater_id="t"
    )
    assert actual == pytest.approx((sum(shifts), max(shifts)))


def test_inter_rater_reliability(small):
    result = small.result("inter_rater_reliability")
    [actual] = select_where(
        result, "num_ratings", "alpha_interval", "alpha_nominal", cohort="1"
    )
    assert actual == pytest.approx(
        (6, 1 - (16 / 6) / (72 / 30), 1 - (5 / 6) / (22 / 30))
    )


def test_rank_agreement_averages_tied_ranks(small):
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(small.result("method_rank_agreement"))
    }
    assert actual["centered", "unweighted"] == (6, 1, 0, 0)
    assert actual["unweighted", "weighted"] == pytest.approx(
        (6, 14 / math.sqrt(297.5), 5 / 6, 2)
    )


def test_tier_deviation_cutoff_is_inclusive(small):
    sums = [(450, 320), (540, 320), (1040, 310), (1240, 310), (1390, 320), (1440, 310)]
    expected = [
        ("x", subject, total_weight, weighted_sum / total_weight, 7 - subject)
        for subject, (weighted_sum, total_weight) in enumerate(sums, 1)
    ]
    assert_rows(small.result("tier_scheme_sweep"), expected)


def test_rater_season_drift(small):
    actual = {
        row[:2]: row[2:] for row in to_sorted_tuples(small.result("rater_season_drift"))
    }
    assert actual["r", "0"] == ("returning", 4, 2, 1.6, 0.5, 1.0)
    assert actual["z", "0"] == ("gone", 0, 1, None, 0.5, None)
    assert actual["s", "1"] == ("new", 1, 0, 1.0, None, None)


def test_verdicts_by_score_band(small):
    columns = ("cohort", "band", "num_for", "mean_verdict")
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(small.result("verdicts_by_score_band"), *columns)
    }
    undiscussed = dict.fromkeys([("0", 3), ("0", 6), ("0", 8), ("1", 1)], (0, None))
    assert actual == undiscussed | {("0", 1): (1, 1.0), ("1", 6): (0, 0.0)}


def test_cohort_bias_requires_ten_ratings_inside_and_outside_cohort(
    spark, open_season, tmp_path
):
    scores = {"a": "45" * 5 + "3" * 10, "b": "3" * 20}
    tables = seasons.make_panel_tables(scores, "0" * 10 + "1" * 9 + "2")
    season = open_season(spark, seasons.write_season(tmp_path, **tables))
    cohort_bias = season.result("rater_cohort_leanings")
    actual = select_where(cohort_bias, "cohort", "t_value", "flagged", rater_id="a")
    assert sorted(actual) == [("0", 9.0, True), ("1", None, False), ("2", None, False)]


def test_bloc_is_flagged_at_ten_ratings_and_quarter_point_bias(
    spark, open_season, tmp_path
):
    affiliation_mask = [True] * 10 + [False] * 10 + [True] * 9 + [False] * 10
    scores = dict.fromkeys("abcd", "3" * 39) | {
        "e": "".join("42"[in_bloc] for in_bloc in affiliation_mask)
    }
    members = {
        "a",
        *(subject for subject, in_bloc in enumerate(affiliation_mask, 1) if in_bloc),
    }
    tables = seasons.make_panel_tables(scores, "0" * 20 + "1" * 19, members)
    assert_rows(
        open_season(spark, seasons.write_season(tmp_path, **tables)).result(
            "bloc_sandbagging"
        ),
        [
            ("club", "0", 10, 10, 0.25, -0.25, True),
            ("club", "1", 9, 10, 0.25, -0.25, False),
        ],
    )


def test_pivotal_ratings_match_brute_force_leave_one_out(spark):
    scores_by_cohort = {
        "0": ["555", "5551", "5443", "444", "5431", "331", "55", "4433", "2222"],
        "1": ["5541", "441", "5531", "543"],
        "2": ["1115"],
    }
    rows = [
        (f"{cohort}-{index}", cohort, f"r{rater}", int(score), 10)
        for cohort, subjects in scores_by_cohort.items()
        for index, scores in enumerate(subjects)
        for rater, score in enumerate(scores)
    ]

    def is_shortlisted(subject, cohort, ratings):
        scores = {
            row[0]: [other[3] for other in ratings if other[0] == row[0]]
            for row in ratings
        }
        means = {
            subject_id: sum(subject_scores) / len(subject_scores)
            for subject_id, subject_scores in scores.items()
            if len(subject_scores) >= 3 and subject_id.startswith(cohort)
        }
        num_higher = sum(mean > means.get(subject, 0) for mean in means.values())
        return subject in means and num_higher < math.ceil(len(means) / 3)

    expected = [
        (row[0], row[2], "keeps_in" if shortlisted else "keeps_out")
        for row in rows
        if (shortlisted := is_shortlisted(*row[:2], rows))
        != is_shortlisted(*row[:2], set(rows) - {row})
    ]
    schema = "subject_id string, cohort string, rater_id string, score long, units long"
    actual = find_pivotal_ratings(
        create_literal_df(spark, rows, schema), ShortlistConfig(one_in=3, min_raters=3)
    )
    assert_rows(actual.select("subject_id", "rater_id", "effect"), expected)
