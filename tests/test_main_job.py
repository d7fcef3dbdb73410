"""End-to-end tests for the main job. All names and addresses are fictional."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelscore import ReadOptions, read_inputs
from panelscore.cli import main
from panelscore.operators.cleaning import Rosters, ScreenedRatings, clean_ratings
from panelscore.operators.extremes import extreme_columns
from panelscore.panel import LEADERBOARD_COLUMNS
from panelscore.plans.skew import HotKeyDetector
from panelscore.queries.catalog import QUERIES
from panelscore.sources.inputs import read_season
from tests import seasons
from tests.compare import (
    assert_includes,
    assert_rows,
    read_csv_records,
    grouped,
    to_records,
    stated,
    to_sorted_tuples,
)

pytestmark = pytest.mark.together

RATINGS_CSV = (
    "score,rater_id,subject_id\r\n5,a,1\r\n2,a,1\r\nNA,a,1\r\n4.0,b,1\r\n3,b,2"
)
RATERS_CSV = 'rater_id,rater_name\na,"Lee, ""Al"""\nb,Bo\n'
SUBJECTS_CSV = 'cohort,subject_id,subject_name,rank,a.b\n0,1,"One\nname",x,y\n1,2,Two\n0,3,Three,,\n'


def write_inputs(
    base_dir, ratings=RATINGS_CSV, raters=RATERS_CSV, subjects=SUBJECTS_CSV
):
    """Write the three input CSV files and return their paths, followed by an output path."""
    contents = {
        "ratings [1].csv": ratings,
        "raters{a}.csv": raters,
        "subjects.csv": subjects,
    }
    for name, text in contents.items():
        (base_dir / name).write_bytes(text.encode())
    return [str(base_dir / name) for name in (*contents, "out")]


def assert_extremes_correct(table, data_dir, label_column="rater_name"):
    """Assert that each subject's min and max scores are correct and name a rater who gave them."""
    ratings_by_subject = grouped(stated("accepted_ratings", data_dir), "subject_id")
    labels = {
        row["rater_id"]: row[label_column]
        for row in to_records(stated("rater_roster", data_dir))
    }
    assert sorted(table["subject_id"].to_pylist()) == sorted(ratings_by_subject)
    for row in to_records(table):
        ratings = {
            (rating["score"], labels[rating["rater_id"]])
            for rating in ratings_by_subject[row["subject_id"]]
        }
        assert (row["lowest_score"], row["highest_score"]) == (
            min(ratings)[0],
            max(ratings)[0],
        )
        assert (row["lowest_score"], row["lowest_rater"]) in ratings
        assert (row["highest_score"], row["highest_rater"]) in ratings


def assert_leaderboard_correct(leaderboard, data_dir):
    assert tuple(leaderboard.column_names) == LEADERBOARD_COLUMNS
    assert_includes(leaderboard, stated("rank_subjects", data_dir))
    assert_includes(leaderboard, stated("rated_subjects", data_dir))
    assert_extremes_correct(leaderboard, data_dir)


def test_leaderboard(season):
    assert_leaderboard_correct(season.result("leaderboard"), season.folder)


def test_csv_leaderboard_matches_leaderboard_of_complete_rows(season, tmp_path):
    ingested = season.stated("csv_ratings_ingest")
    complete_rows = [
        (*row[2:5], seasons.START)
        for row in sorted(to_sorted_tuples(ingested))
        if row[-1]
    ]
    rosters = {
        name: to_sorted_tuples(pq.read_table(f"{season.folder}/{name}.parquet"))
        for name in ("raters", "subjects")
    }
    data_dir = seasons.write_season(
        tmp_path, ratings=seasons.add_seq(complete_rows), **rosters
    )
    assert_leaderboard_correct(season.result("csv_leaderboard"), data_dir)


@pytest.mark.parametrize(
    ("name", "label"),
    [
        ("subject_extremes", "rater_id"),
        ("attach_extremes", "rater_id"),
        ("resolve_rater_names", "rater_name"),
        ("centered_discussion_sheet", "rater_name"),
    ],
)
def test_extremes(season, name, label):
    assert_extremes_correct(season.result(name), season.folder, label)


def test_leaderboard_csv_round_trip(season):
    assert_includes(season.result("leaderboard_csv_sink"), season.result("leaderboard"))


@pytest.mark.parametrize("name", ["leaderboard", "csv_leaderboard"])
def test_leaderboard_csv_is_readable_outside_spark_and_sorted_by_key(season, name):
    csv_rows = read_csv_records(season.output(name) / "leaderboard")
    leaderboard = to_records(season.result(name).sort_by("subject_id"))
    roster = grouped(season.stated("subject_roster"), "subject_id")
    for csv_row, row in zip(csv_rows, leaderboard, strict=True):
        assert {
            column: type(value)(csv_row[column]) for column, value in row.items()
        } == row
        assert csv_row["bio"] == (roster[row["subject_id"]][0]["bio"] or "")


@pytest.mark.parametrize("name", ["leaderboard", "rater_report"])
def test_rater_report_csv_has_share_column_for_every_score(season, name):
    csv_rows = read_csv_records(season.output(name) / "rater_report")
    shares = season.stated("rater_score_shares")
    by_profile = grouped(shares, "rater_id", "cohort")
    zero_shares = {f"share_{score}": 0.0 for score in shares["score"].to_pylist()}
    assert [(csv_row["rater_id"], csv_row["cohort"]) for csv_row in csv_rows] == sorted(
        by_profile
    )
    for csv_row in csv_rows:
        profile = by_profile[csv_row["rater_id"], csv_row["cohort"]]
        actual = {
            column: float(text) for column, text in csv_row.items() if "share" in column
        }
        assert actual == zero_shares | {
            f"share_{row['score']}": row["share"] for row in profile
        }


def test_extremes_are_computed_without_sorting(spark):
    numeric_columns = (f"id AS {name}" for name in ("rater", "subject_id", "score"))
    ratings = spark.range(9).selectExpr("string(id) AS rater_id", *numeric_columns)
    extremes_df = ratings.groupBy("subject_id").agg(*extreme_columns(0, "rater"))
    assert "Sort" not in extremes_df._jdf.queryExecution().executedPlan().toString()


def test_run_triggers_bounded_number_of_spark_jobs(spark, sample, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one run")
    try:
        QUERIES["leaderboard"](spark, sample.folder, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one run")) <= 61


def test_hot_key_detection_runs_only_once(cluster, odd, monkeypatch):
    calls, original_method = [], HotKeyDetector._look
    monkeypatch.setattr(
        HotKeyDetector,
        "_look",
        lambda detector: calls.append(detector) or original_method(detector),
    )
    inputs = read_season(cluster, odd.folder)
    screened = ScreenedRatings.of(
        inputs.ratings, Rosters(inputs.raters, inputs.subjects)
    )
    screened.quarantine()
    assert calls == [screened.probe]


def test_quarantine_scans_log_once_and_counts_need_no_scan(spark, odd):
    def count_scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("FileScan")

    inputs = read_season(spark, odd.folder)
    screened = ScreenedRatings.of(
        inputs.ratings, Rosters(inputs.raters, inputs.subjects)
    )
    assert (
        count_scans(screened.quarantine())
        == count_scans(inputs.ratings) + count_scans(screened.vetted)
        == 2
    )
    assert count_scans(screened.counts()) == 0


@pytest.mark.parametrize("name", ["leaderboard", "accepted_ratings"])
def test_each_rejected_rating_is_quarantined_once_with_reason(season, name):
    def get_distinct_values(query_name, column="seq"):
        return set(season.stated(query_name)[column].to_pylist())

    complete_seqs = get_distinct_values("drop_incomplete")
    clean_seqs = get_distinct_values("clean_ratings")
    accepted_seqs = get_distinct_values("accepted_ratings")
    known_raters = get_distinct_values("rater_roster", "rater_id")

    def get_reason(seq, rater_id):
        if seq not in clean_seqs:
            return "superseded" if seq in complete_seqs else "incomplete"
        return "unknown_subject" if rater_id in known_raters else "unknown_rater"

    raw_rows = set(to_sorted_tuples(pq.read_table(f"{season.folder}/ratings.parquet")))
    expected = [
        (*row, get_reason(*row[:2])) for row in raw_rows if row[0] not in accepted_seqs
    ]
    assert_rows(pq.read_table(season.output(name) / "quarantine"), expected)


def test_run_writes_cleaning_counts_and_score_summary(season):
    output_dir = season.output("leaderboard")
    [counts] = read_csv_records(output_dir / "cleaning_counts")
    reason_counts = Counter(
        pq.read_table(output_dir / "quarantine")["reason"].to_pylist()
    )
    unknown_counts = {
        name: reason_counts[name] for name in ("unknown_rater", "unknown_subject")
    }
    [audit] = to_records(season.stated("cleaning_audit"))
    assert {
        name: int(count) for name, count in counts.items()
    } == audit | unknown_counts
    means = [
        float(row["mean_weighted"])
        for row in read_csv_records(output_dir / "score_summary")
    ]
    expected = season.stated("score_summary")["mean_weighted"].to_pylist()
    assert sorted(means) == pytest.approx(sorted(expected))


@pytest.mark.parametrize(("raw_uploads", "score"), [(False, 5), (True, 2)])
def test_csv_is_ordered_by_seq_unless_read_as_raw_upload(
    spark, tmp_path, raw_uploads, score
):
    *paths, _ = write_inputs(
        tmp_path, "seq,rater_id,subject_id,score\n10,a,1,5\n9,a,1,2\n"
    )
    inputs = read_inputs(spark, *paths, ReadOptions(raw_uploads=raw_uploads))
    assert to_sorted_tuples(clean_ratings(inputs.ratings), "score") == [(score,)]


def test_multiline_quoted_field_is_parsed_as_one_record(spark, tmp_path):
    text = 'rater_id,subject_id,score,remark\na,1,5,"good\nb,2,1,x\nend"\n'
    inputs = read_inputs(spark, *write_inputs(tmp_path, text)[:3])
    assert to_sorted_tuples(inputs.ratings, "rater_id", "subject_id", "score") == [
        ("a", 1, 5)
    ]
    assert inputs.unparsed.isEmpty()


def test_cli_forwards_options(spark, tmp_path, capsys):
    pq.write_table(
        pa.table({"cutoff": [0.5, 2.0], "weight": [1.0, 0.25]}), tmp_path / "tiers"
    )
    custom_header_csvs = [
        text.replace("rater_id", "email") for text in (RATINGS_CSV, RATERS_CSV)
    ]
    options = [
        "--header",
        "rater_id",
        "email",
        "--weight-scope",
        "cohort",
        "--baseline",
        "pooled",
    ]
    paths = write_inputs(tmp_path, *custom_header_csvs)
    assert main(["score", *paths, *options, "--tiers", str(tmp_path / "tiers")]) == 0
    assert "mean_weighted" in capsys.readouterr().out
    report = read_csv_records(tmp_path / "out" / "rater_report")
    weights = [(row["email"], row["weight"]) for row in report]
    assert weights == [("a", "0.25"), ("b", "0.25"), ("b", "1.0")]
    assert (
        read_csv_records(tmp_path / "out" / "leaderboard")[0]["weighted_score"] == "3.0"
    )


def test_cli_reports_missing_file(spark, tmp_path, capsys):
    assert (
        main(["score", str(tmp_path / "absent.csv"), *write_inputs(tmp_path)[1:]]) == 1
    )
    assert "no such file" in capsys.readouterr().err


def test_cli_reports_validation_failures_in_strict_mode(spark, tmp_path, capsys):
    paths = write_inputs(
        tmp_path, f"{RATINGS_CSV}\n3,a,4711", f"{RATERS_CSV}b,Bea\nnameless,\n"
    )
    assert main(["score", *paths, "--strict"]) == 1
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("4711", "nameless", "repeated_rater:"))
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_queries(spark, odd, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["run", "forms_to_ratings", odd.folder, str(tmp_path)]) == 0
    assert_includes(pq.read_table(tmp_path / "result"), odd.stated("forms_to_ratings"))
    assert (tmp_path / "form_quarantine").is_dir()
