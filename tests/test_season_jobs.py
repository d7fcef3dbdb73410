"""Tests for log repair, top-ups of under-covered subjects and season close. People are fictional."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelscore.cli import main
from panelscore.queries.quality import top_up_assignments
from panelscore.sources.inputs import table_path
from tests import seasons
from tests.compare import (
    assert_includes,
    assert_rows,
    assert_same_table,
    read_csv_records,
    grouped,
    stated,
    to_sorted_tuples,
)
from tests.test_intake import brute_force_matches
from tests.test_main_job import assert_extremes_correct, write_inputs

pytestmark = pytest.mark.together


def test_csv_season_close_matches_reference_results(season):
    result = season.result("csv_season_close")
    for query_name in ("blended_final_score", "subject_centered_mean"):
        assert_includes(result, season.stated(query_name))
    assert_extremes_correct(result, season.folder)
    raters = grouped(season.stated("subject_rater_list"), "subject_id")
    names = {
        subject: sorted(row["rater_name"] for row in rows)
        for subject, rows in raters.items()
    }
    assert {row["subject_id"]: row["raters"] for row in result.to_pylist()} == names


def test_cli_writes_discussion_sheet_then_final_standings(spark, tmp_path):
    paths = write_inputs(tmp_path)
    assert main(["close", *paths]) == 0
    sheet = read_csv_records(tmp_path / "out" / "discussion_sheet")
    assert [row["unweighted_score"] for row in sheet] == ["3.0", "3.0"]
    assert not (tmp_path / "out" / "final_standings").exists()

    (tmp_path / "verdicts.csv").write_text(
        "discussion_score,subject_id\n1,1\n-1,1\n1,2\n"
    )
    discussion_args = [
        "--discussions",
        str(tmp_path / "verdicts.csv"),
        "--rating-share",
        "1/2",
    ]
    assert main(["close", *paths, *discussion_args]) == 0
    row1, row2 = read_csv_records(tmp_path / "out" / "final_standings")
    assert (row1["discussion_score"], row1["final_rank"], row2["final_score"]) == (
        "-1",
        "2",
        "0.75",
    )


def test_repair_outcomes_match_accepted_ratings_before_and_after(season, tmp_path):
    log = to_sorted_tuples(pq.read_table(table_path(season.folder, "ratings")))
    roster_ids = set(
        pq.read_table(table_path(season.folder, "raters"))["rater_id"].to_pylist()
    )
    matches = {
        row[0]: row for row in brute_force_matches({row[1] for row in log}, roster_ids)
    }
    fixes = {
        raw_id: match
        for raw_id, match, _, candidates in matches.values()
        if candidates == 1
    }
    repaired = pq.read_table(season.output("repair_ratings_log") / "repaired_ratings")
    assert_rows(
        repaired, [(seq, fixes.get(rater, rater), *rest) for seq, rater, *rest in log]
    )

    rosters = {
        name: to_sorted_tuples(pq.read_table(table_path(season.folder, name)))
        for name in ("raters", "subjects")
    }
    repaired_dir = seasons.write_season(tmp_path, **rosters)
    pq.write_table(repaired, table_path(repaired_dir, "ratings"))
    accepted_seqs = set(stated("accepted_ratings", repaired_dir)["seq"].to_pylist())
    old_scores = {
        row[1:3]: row[3] for row in to_sorted_tuples(season.stated("accepted_ratings"))
    }

    def get_expected_outcome(seq, rater, subject):
        if rater not in fixes:
            return "ambiguous" if matches[rater][3] else "unmatched", None
        if seq not in accepted_seqs:
            return "unused", None
        old_score = old_scores.get((fixes[rater], subject))
        return "recovered" if old_score is None else "replaces", old_score

    expected = {
        (
            seq,
            rater,
            fixes.get(rater),
            subject,
            score,
            *get_expected_outcome(seq, rater, subject),
        )
        for seq, rater, subject, score, _ in log
        if rater in matches
    }
    assert_rows(season.result("repair_ratings_log"), expected)


def assert_plan_maximal_and_fair(plan, data_dir, per_subject=3, per_rater=2):
    rated_pairs = set(
        to_sorted_tuples(stated("accepted_ratings", data_dir), "rater_id", "subject_id")
    )
    affiliations = dict(
        to_sorted_tuples(stated("rater_roster", data_dir), "rater_id", "affiliation")
    )
    subjects = dict(
        to_sorted_tuples(
            stated("subject_roster", data_dir), "subject_id", "affiliation"
        )
    )
    counts = Counter(subject for _, subject in rated_pairs)
    open_slots = {
        subject: range(1, per_subject - counts[subject] + 1) for subject in subjects
    }
    slots = [
        (subject, slot, counts[subject])
        for subject in subjects
        for slot in open_slots[subject]
    ]
    assert_rows(plan.select(["subject_id", "slot", "num_raters"]), slots)

    def is_eligible(rater, subject):
        has_conflict = (
            affiliations[rater] is not None and affiliations[rater] == subjects[subject]
        )
        return (rater, subject) not in rated_pairs and not has_conflict

    pairs = to_sorted_tuples(plan, "rater_id", "subject_id")
    assigned = Counter(pair for pair in pairs if pair[0] is not None)
    load = Counter(rater for rater, _ in assigned)
    active = {rater for rater, _ in rated_pairs}
    assert (
        set(assigned.values()) == {1}
        and max(load.values()) <= per_rater
        and load.keys() <= active
    )
    assert all(is_eligible(*pair) for pair in assigned)
    available = [rater for rater in active if load[rater] < per_rater]
    candidates = [
        (rater, subject)
        for assignee, subject in pairs
        if assignee is None
        for rater in available
    ]
    assert all(pair in assigned or not is_eligible(*pair) for pair in candidates)


def test_top_up_assignments_satisfy_constraints(season):
    assert_plan_maximal_and_fair(season.result("top_up_assignments"), season.folder)


def test_top_up_assignments_find_unaffiliated_raters_regardless_of_row_order(
    spark, tmp_path
):
    scores = {f"r{index}": "3" + ".4"[index == 0] for index in range(40)}
    tables = seasons.make_panel_tables(scores, "0" * 4, {1, 2, 3, 4, *list(scores)[2:]})
    reversed_tables = {name: rows[::-1] for name, rows in tables.items()}
    data_dirs = [
        seasons.write_season(tmp_path / "a", **tables),
        seasons.write_season(tmp_path / "b", **reversed_tables),
    ]
    plan, reversed_plan = (
        top_up_assignments(spark, path, per_rater=9).toArrow() for path in data_dirs
    )
    assert_plan_maximal_and_fair(plan, data_dirs[0], per_rater=9)
    assert plan.num_rows - plan["rater_id"].null_count == 5
    assert_same_table(plan, reversed_plan)
