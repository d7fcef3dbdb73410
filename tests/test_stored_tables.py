"""Tests for incrementally updated tables and their recovery after job failures."""

import json
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelscore import InputError
from panelscore.jobs import loads
from panelscore.operators.forms import form_ratings
from panelscore.operators.tiers import load_tiers
from panelscore.queries.catalog import QUERIES
from panelscore.queries.intake import merge_form_ratings
from panelscore.queries.loading import load_clean
from panelscore.sources import filesystem
from panelscore.sources.inputs import read_table
from panelscore.sources.keyed_table import KeyedTable
from panelscore.sources.schemas import RATING_LOG
from panelscore.sources.sinks import Output, create_literal_df
from tests.compare import (
    assert_includes,
    assert_rows,
    assert_same_table,
    grouped,
    to_sorted_tuples,
)
from tests.failures import stopping_at


def test_keyed_table_applies_and_compacts_upserts_and_deletes(spark, tmp_path):
    def make_df(**values):
        return create_literal_df(spark, list(values.items()), schema)

    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"], fold=2)
    assert_rows(table.read(), [])
    table.upsert(0, make_df(a=1, b=1))
    table.upsert(1, make_df(a=None, c=2), deletes=make_df(b=1))
    table.upsert(1, make_df(a=99))
    assert_rows(table.read(), [("a", None), ("c", 2)])
    for version in (2, 3, 4):
        table.upsert(version, make_df(b=version))
    assert_rows(table.read(), [("a", None), ("b", 4), ("c", 2)])
    table.upsert(5, make_df(), deletes=make_df(c=2))
    assert_rows(table.read(), [("a", None), ("b", 4)])
    assert_rows(
        table.read(before=4, matching=make_df(b=0, z=0).select("key")), [("b", 3)]
    )

    expired = set(table.expired_paths())
    assert len(expired) == 6
    pruned_dir = shutil.copytree(
        table.path,
        tmp_path / "pruned",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in expired
        ],
    )
    table = KeyedTable(spark, str(pruned_dir), schema, ["key"], fold=2)
    assert_rows(table.read(), [("a", None), ("b", 4)])
    assert_rows(table.read(before=5), [("a", None), ("b", 4), ("c", 2)])
    assert not table.expired_paths()


def test_compaction_preserves_aggregated_columns(spark, tmp_path):
    aggregations = {"value": F.sum("value")}
    table = KeyedTable(
        spark, str(tmp_path), "key int, value long", ["key"], aggregations, fold=2
    )
    for version in (0, 1, 1, 2, 3):
        table.upsert(
            version, create_literal_df(spark, [(1, 10**version)], "key int, value long")
        )
    assert_rows(table.read(), [(1, 1111)])


def test_daily_load_resumes_after_failure_and_is_idempotent(spark, odd, tmp_path):
    ratings = read_table(spark, odd.folder, "ratings")
    load = loads.DailyLoad(spark, Output(str(tmp_path)))
    assert load.run(ratings, through=date(2025, 2, 3)).count() == 2
    with stopping_at(
        filesystem, "create_file", lambda _, path, *args: "2025-02-05" in path
    ):
        load.run(ratings)
    assert load.log().count() == 3
    for _ in range(2):
        assert_same_table(load.run(ratings), odd.stated("daily_ratings_upsert"))
        assert_same_table(load.table.read(), odd.stated("clean_ratings"))


def test_daily_load_ingests_late_rows_for_completed_days(spark, odd, tmp_path):
    ratings = read_table(spark, odd.folder, "ratings")
    load = loads.DailyLoad(spark, Output(str(tmp_path / "out[1]")))
    load.run(ratings.filter(F.col("seq") < ratings.agg(F.median("seq")).first()[0]))
    load_log = load.run(ratings).toArrow()
    assert_same_table(load.table.read(), odd.stated("clean_ratings"))
    assert sum(load_log["inserted"].to_pylist()) == odd.stated("clean_ratings").num_rows
    assert_same_table(load.run(ratings), load_log)


@pytest.mark.parametrize("name", ["merge_form_ratings", "stream_hourly_score_mix"])
def test_resumed_job_rejects_changed_input(spark, odd, empty, name):
    with pytest.raises(InputError, match="made from other input"):
        QUERIES[name](spark, odd.folder, str(empty.output(name)))


def test_daily_load_handles_extreme_dates(spark, tmp_path):
    days = [date(1, 6, 1), date(1500, 6, 1), date(9999, 12, 31)]
    rows = [(seq, "a", 1, 3, f"{day}T12:00:00Z") for seq, day in enumerate(days)]
    load = loads.DailyLoad(spark, Output(str(tmp_path)))
    load_log = load.run(create_literal_df(spark, rows, RATING_LOG))
    assert_rows(load_log.select("load_day", "table_rows"), [(day, 1) for day in days])
    assert to_sorted_tuples(load.table.read(before=2), "seq") == [(1,)]


def test_failed_merge_preserves_previous_version_and_can_be_retried(
    spark, odd, tmp_path
):
    table = loads.get_merged_ratings_table(spark, Output(str(tmp_path)))
    with stopping_at(filesystem, "create_file", lambda *_: table.next_version() == 1):
        merge_form_ratings(spark, odd.folder, str(tmp_path))
    assert_same_table(table.read(), load_clean(spark, odd.folder).drop("seq"))

    expected = odd.stated("merge_form_ratings")
    assert_same_table(merge_form_ratings(spark, odd.folder, str(tmp_path)), expected)
    rerun_result = loads.upsert_latest_ratings(
        table, form_ratings(read_table(spark, odd.folder, "rating_forms"))
    )
    assert_includes(rerun_result, expected.drop_columns("outcome"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("calibrate_weight_tiers", "calibrated_tiers"),
        ("recalibrated_leaderboard", "tiers_used"),
    ],
)
def test_written_tiers_can_be_loaded_for_scoring(season, name, table):
    tiers = load_tiers(season.spark.read.parquet(str(season.output(name) / table)))
    expected = to_sorted_tuples(season.stated("calibrate_weight_tiers"))
    assert list(tiers.steps) == [pytest.approx(tier[2:]) for tier in expected]
