"""Test reading CSV across input splits against Python's csv module. All rows are synthetic."""

import csv
import io
import random

import pytest

from panelscore.jobs.intake import ingest_form_exports
from panelscore.sources import schemas
from panelscore.sources.inputs import read_with_schema
from panelscore.sources.sinks import Output
from tests.compare import assert_rows

pytestmark = pytest.mark.together


def with_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_multiline_remarks_across_splits_yield_one_rating_each(spark, tmp_path):
    session = with_small_splits(spark)
    rng = random.Random(0)
    buffer = io.StringIO()
    expected = []
    writer = csv.writer(buffer)
    writer.writerow(["remark", "score", "rater_id", "subject_id"])
    for row_no in range(1, 30):
        parts = rng.choices(
            ["\n", "\r\n", '"', ",", "x,2,b,1"], k=rng.choice([1, 3, 60])
        )
        first_line = buffer.getvalue().count("\n") + 1
        writer.writerow(["".join(parts), 5, "a\nb" * (row_no % 2) + "c", row_no])
        buffer.write("\n" * (row_no % 3))
        expected.append((row_no, first_line, row_no, "".join(parts)))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_bytes(buffer.getvalue().encode())
    assert session.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 8

    output = Output(str(tmp_path / "out[1]"))
    ratings_df = ingest_form_exports(session, str(tmp_path / "in"), output)
    assert_rows(
        ratings_df.select("row_no", "first_line", "subject_id", "remark"), expected
    )


def test_maps_roster_columns_by_per_file_header(spark, tmp_path):
    session = with_small_splits(spark)
    names = {f"r{index}": f"Line one\nline {index}" for index in range(30)}
    csv_body = "".join(f'{rater},"{name}"\n' for rater, name in names.items())
    (tmp_path / "a.csv").write_text(f"rater_id,rater_name\n{csv_body}")
    (tmp_path / "b.csv").write_text('"the\nroom",rater_name,rater_id\n7,Zed,z\n')
    roster_df = (
        read_with_schema(session, str(tmp_path), schemas.RATERS)
        .orderBy("seq")
        .drop("seq")
    )
    expected = [(*row, None) for row in names.items()] + [("z", "Zed", "7")]
    assert list(map(tuple, roster_df.collect())) == expected
