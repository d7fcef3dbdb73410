"""Tests for input validation and CSV and form ingestion. All malformed rows are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelscore import InputError, read_inputs
from panelscore.operators.addresses import suggest_addresses
from panelscore.operators.cleaning import clean_ratings, require_schema
from panelscore.sources import schemas
from panelscore.sources.inputs import read_table, table_path
from panelscore.sources.sinks import create_literal_df
from tests.compare import assert_rows, assert_same_table, to_records, to_sorted_tuples

pytestmark = pytest.mark.together

RATINGS_SCHEMA = "seq long, rater_id string, subject_id long, score long"


def test_cleaning_keeps_latest_complete_rating(spark):
    rows = [
        (2, "a", 1, 2),
        (1, "a", 1, 5),
        (3, "a", 1, None),
        (4, "A", 1, 7),
        (4, "A", 1, 7),
    ]
    clean_df = clean_ratings(create_literal_df(spark, rows, RATINGS_SCHEMA))
    assert_rows(clean_df, [(2, "a", 1, 2), (4, "A", 1, 7)])
    assert_same_table(clean_ratings(clean_df), clean_df)


def test_require_schema_rejects_missing_columns_and_nulls(spark):
    null_score_df = create_literal_df(spark, [(1, "a", 1, None)], RATINGS_SCHEMA)
    with pytest.raises(InputError, match="score bigint"):
        require_schema(null_score_df.drop("score"), schemas.RATINGS)
    with pytest.raises(Exception, match="null in one of"):
        require_schema(null_score_df, schemas.RATINGS).collect()


def test_naive_timestamps_are_read_as_utc(cluster, odd, tmp_path):
    timestamps = pq.read_table(
        table_path(odd.folder, "ratings"), columns=["submitted_at"]
    )
    naive_timestamps = timestamps.cast(pa.schema({"submitted_at": pa.timestamp("us")}))
    pq.write_table(naive_timestamps, table_path(str(tmp_path), "ratings"))
    assert_same_table(read_table(cluster, str(tmp_path), "ratings"), timestamps)


@pytest.mark.parametrize("name", ["csv_ratings_ingest", "csv_leaderboard"])
def test_csv_quarantine_counts_match_file_audit(season, name):
    quarantined = to_records(pq.read_table(season.output(name) / "unparsed_lines"))
    counts = Counter(
        (row["file_name"], row["reason"] == "refused_file") for row in quarantined
    )
    for audit in to_records(season.stated("csv_file_audit")):
        assert counts[audit["file_name"], False] == (audit["malformed_rows"] or 0)
        rejected_lines = 0 if audit["header_ok"] else audit["data_rows"] + 1
        assert counts[audit["file_name"], True] == rejected_lines


def test_main_job_accepts_form_ratings(season):
    ratings_path = str(season.output("forms_to_ratings") / "form_ratings")
    roster_paths = (table_path(season.folder, name) for name in ("raters", "subjects"))
    ratings = read_inputs(season.spark, ratings_path, *roster_paths).ratings
    expected = to_sorted_tuples(season.stated("forms_to_ratings"), *schemas.RATINGS)
    assert_rows(ratings.select(*schemas.RATINGS), expected)


def test_invalid_form_entries_are_quarantined(season):
    quarantined = pq.read_table(season.output("forms_to_ratings") / "form_quarantine")
    entries = to_sorted_tuples(
        season.stated("stream_form_intake"), "form_id", "entry_no", "status"
    )
    actual = [
        row
        for row in to_sorted_tuples(quarantined, "form_id", "entry_no", "reason")
        if row[1]
    ]
    assert actual == [entry for entry in entries if entry[2] != "ok"]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    diff_index = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        shorter[diff_index + (len(shorter) == len(longer)) :]
        == longer[diff_index + 1 :]
    )


def brute_force_matches(submitted, registered):
    def normalize(address):
        return address.strip(" \N{NO-BREAK SPACE}").encode().lower().decode()

    normalized = {address: normalize(address) for address in registered - {None}}
    for address in submitted - registered - {None}:
        target = normalize(address)
        exact = [raw for raw, key in normalized.items() if key == target]
        matches = exact or [
            raw for raw, key in normalized.items() if is_one_edit_apart(target, key)
        ]
        yield (
            (address, min(matches), int(not exact), len(matches))
            if matches
            else (address, None, None, 0)
        )


def test_address_suggestions_match_brute_force(season):
    submitted, registered = (
        set(pq.read_table(table_path(season.folder, name))["rater_id"].to_pylist())
        for name in ("ratings", "raters")
    )
    assert_rows(
        season.result("orphan_rater_matches"),
        brute_force_matches(submitted, registered),
    )


def test_address_typo_is_detected_at_every_position(spark):
    registered = {"", "É", "ab", "AB ", "😀b@x", "abcdefghij" * 11}
    submitted = {"é", "\N{NO-BREAK SPACE}Ab", "ba"} | {
        address[:i] + inserted + address[i + num_deleted :]
        for address in registered
        for i in range(len(address) + 1)
        for inserted, num_deleted in (("", 1), ("#", 0), ("#", 1), ("##", 1))
    }
    ratings, raters = (
        create_literal_df(
            spark, [[address] for address in addresses], "rater_id string"
        )
        for addresses in (submitted, registered)
    )
    assert_rows(
        suggest_addresses(ratings, raters), brute_force_matches(submitted, registered)
    )
