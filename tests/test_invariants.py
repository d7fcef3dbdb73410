"""Tests for invariants that must hold within and across query results for any input."""

import pytest

from panelscore import Method, Tiers
from panelscore.queries.loading import load_panel
from tests.compare import grouped, to_records, to_sorted_tuples

pytestmark = pytest.mark.together


@pytest.mark.parametrize(
    ("name", "part", "key"),
    [
        ("rater_score_shares", "share", ["rater_id", "cohort"]),
        ("cohort_baseline", "baseline", ["cohort"]),
        ("pooled_baseline", "share", ["cohort"]),
        ("rating_contributions", "weight_share", ["subject_id"]),
        ("weight_tier_occupancy", "rater_share", ["cohort"]),
        ("weight_tier_occupancy", "power_share", ["cohort"]),
    ],
)
def test_shares_sum_to_one(season, name, part, key):
    for rows in grouped(season.result(name), *key).values():
        assert sum(row[part] for row in rows) == pytest.approx(1)


def test_weighted_score_equals_sum_of_contributions_and_is_within_min_max(season):
    contributions = grouped(season.result("rating_contributions"), "subject_id")
    for row in to_records(season.result("leaderboard")):
        total = sum(
            rating["contribution"] for rating in contributions[row["subject_id"]]
        )
        assert row["weighted_score"] == pytest.approx(total)
        assert row["lowest_score"] <= row["weighted_score"] <= row["highest_score"]


def test_final_daily_snapshot_and_stream_match_batch_leaderboard(season):
    columns = ("subject_id", "num_raters", "weighted_score", "rank")
    leaderboard = to_sorted_tuples(season.result("leaderboard"), *columns)
    history = to_sorted_tuples(
        season.result("daily_leaderboard_history"), "as_of_day", *columns
    )
    last_day = max(history)[0]
    assert [row[1:] for row in history if row[0] == last_day] == leaderboard
    assert (
        to_sorted_tuples(season.result("stream_leaderboard"), *columns) == leaderboard
    )


def test_latest_ratings_match_across_batch_history_stream_and_upsert(season):
    columns = ("rater_id", "subject_id", "score")
    clean_rows = to_sorted_tuples(season.result("clean_ratings"), *columns)
    revisions = to_sorted_tuples(
        season.result("rating_revision_history"), *columns, "to_seq"
    )
    assert [row[:3] for row in revisions if row[3] is None] == clean_rows
    assert (
        to_sorted_tuples(season.result("stream_latest_ratings"), *columns) == clean_rows
    )
    last_load = max(to_sorted_tuples(season.result("daily_ratings_upsert")))
    assert last_load[-2:] == (len(clean_rows), sum(score for *_, score in clean_rows))


def test_total_wins_equal_total_losses_per_cohort(season):
    for rows in grouped(season.result("head_to_head_win_rate"), "cohort").values():
        assert sum(row["wins"] for row in rows) == sum(row["losses"] for row in rows)


def test_equal_weights_give_unweighted_mean(spark, odd):
    uniform_method = Method(Tiers([(2.0, 0.7)]), weight_scope="cohort")
    for row in to_records(load_panel(spark, odd.folder, uniform_method).scores()):
        assert row["weighted_score"] == row["unweighted_score"]
