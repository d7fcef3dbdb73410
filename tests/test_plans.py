"""Tests that skew-aware plans match their naive equivalents and split hot keys across tasks."""

import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelscore.plans import materialize
from panelscore.plans.components import connected_components
from panelscore.plans.joins import (
    BROADCAST_SETTING,
    RepeatedLookup,
    join_many,
    lookup,
    measure_size,
    find_unmatched,
)
from panelscore.plans.parallel import run_in_parallel
from panelscore.plans.ranking import RankSpec, with_ranks
from panelscore.plans.sequences import collapse_runs, with_running_max
from panelscore.plans.skew import find_hot_keys_after_split
from tests.compare import assert_rows, assert_same_table, grouped

pytestmark = pytest.mark.together

ROWS, PARTITIONS = 12_000, 24


@pytest.fixture(scope="module")
def wide(cluster):
    session = cluster.newSession()
    for name, value in cluster.conf.getAll.items():
        if name.startswith(
            ("spark.panelscore", "spark.sql.adaptive", "spark.sql.autoBroadcast")
        ):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return rows where half have key 0 and half have value 3, with a few nulls in both columns."""
    return wide.range(ROWS, numPartitions=PARTITIONS).selectExpr(
        "id",
        "nullif(if(id % 2 = 0, 0, id % 1000), 1) AS key",
        "nullif(if(id % 4 < 2, 3, hash(id) % 900 / 100), 0.5) AS value",
        "id % 3 = 0 AS cohort",
    )


def assert_balanced_partitions(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 5


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(wide, skewed, how):
    lookup_df = wide.range(1_200).selectExpr("id % 600 AS key", "id AS found")
    assert_same_table(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_duplicate_rows_across_partitions(wide, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = measure_size(wide.range(1_000).toDF("key"))
    assert_balanced_partitions(lookup(duplicates_df, lookup_df, "key"))
    with RepeatedLookup(duplicates_df, "key") as repeated_lookup:
        assert_balanced_partitions(repeated_lookup.join(lookup_df))


def test_repeated_lookup_shuffles_only_lookup_table(wide, skewed, capsys):
    lookup_df = measure_size(wide.range(1_000).toDF("key"))
    with RepeatedLookup(skewed, "key") as repeated_lookup:
        repeated_lookup.join(lookup_df).count()
        plan = get_query_plan(repeated_lookup.join(lookup_df), capsys)
    plan_above_cache_scan = plan[: plan.index("InMemoryTableScan")]
    assert (
        "Exchange" not in plan_above_cache_scan
        and "Sort [" not in plan_above_cache_scan
    )


def test_join_many_splits_hot_keys_on_right_side(wide, skewed):
    left_df = wide.range(2_000).selectExpr("id % 1000 AS key", "id AS own")
    joined_df = materialize.checkpoint(join_many(left_df, skewed, ["key"]))
    assert_same_table(joined_df, left_df.join(skewed, "key"))
    assert_balanced_partitions(joined_df)


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (2_000, "SortMergeJoin")]
)
def test_lookup_broadcasts_only_within_size_threshold(spark, capsys, width, join):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    lookup_df = session.range(10).withColumn("text", F.repeat(F.lit("x"), width))
    assert join in get_query_plan(lookup(session.range(100), lookup_df, "id"), capsys)


def test_find_unmatched_aggregates_before_shuffling(spark, capsys):
    counts_df = spark.range(100).groupBy((F.col("id") % 5).alias("key")).count()
    unmatched_df = find_unmatched(counts_df, spark.range(3).toDF("key"), "key")
    assert sorted(unmatched_df.collect()) == [(3, 20), (4, 20)]
    exchange_inputs = re.findall(
        r"Exchange .*\n[ :+-]*(\w+)", get_query_plan(unmatched_df, capsys)
    )
    assert set(exchange_inputs) == {"HashAggregate"}


@pytest.mark.parametrize("within", [[], ["cohort"]])
def test_ranks_match_window_functions(skewed, within):
    ranked_df = materialize.checkpoint(
        with_ranks(skewed, standing=RankSpec("value", within))
    )
    group_window = Window.partitionBy(*within)
    asc_window = group_window.orderBy("value")
    size = F.count("*").over(group_window)
    position = (F.rank().over(asc_window) + F.count("*").over(asc_window)) / 2
    expected = skewed.dropna(subset="value").select(
        "id",
        F.rank()
        .over(group_window.orderBy(F.desc("value")))
        .cast("bigint")
        .alias("rank"),
        position.alias("position"),
        size.alias("size"),
        (position / size).alias("percentile"),
    )
    expected_with_nulls = skewed.select("id").join(expected, "id", "left")
    assert_same_table(ranked_df.select("id", "standing.*"), expected_with_nulls)
    assert_balanced_partitions(ranked_df)


def test_running_max_matches_window_function(skewed):
    df = skewed.selectExpr("id", "id + value * 500 AS value")
    actual = materialize.checkpoint(with_running_max(df, "peak", "value", "id"))
    assert_same_table(
        actual, df.withColumn("peak", F.max("value").over(Window.orderBy("id")))
    )
    assert_balanced_partitions(actual)


def test_collapse_runs_merges_across_bucket_boundaries(skewed):
    df = skewed.dropna().selectExpr("key", "id", "id < 2000 OR id % 7 < 3 AS value")
    key_window = Window.partitionBy("key").orderBy("id")
    value_window = Window.partitionBy("key", "value").orderBy("id")
    expected = (
        df.withColumn(
            "run", F.row_number().over(key_window) - F.row_number().over(value_window)
        )
        .groupBy("key", "value", "run")
        .agg(F.count("*").alias("run_length"), F.min("id").alias("id"))
        .select(
            "key",
            "value",
            F.row_number().over(key_window).cast("bigint").alias("run_no"),
            "run_length",
            F.lag("value").over(key_window).alias("previous_value"),
            F.col("id").alias("run_start"),
            F.lead("id").over(key_window).alias("next_start"),
        )
    )
    actual = materialize.checkpoint(collapse_runs(df, ["key"], "id", "value"))
    assert_same_table(actual, expected)
    assert_balanced_partitions(actual)


def test_connected_components_handles_long_chains_and_isolated_nodes(spark):
    chains = spark.range(200).filter("id != 99").selectExpr("id AS a", "id + 1 AS b")
    edges = chains.unionByName(spark.sql("SELECT 500L AS a, 500L AS b")).repartition(
        5, "a"
    )
    components = grouped(connected_components(edges), "component").values()
    members = sorted(
        sorted(row["node"] for row in component) for component in components
    )
    assert members == [list(range(100)), list(range(100, 201)), [500]]


def test_run_in_parallel_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def make_cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({materialize.CHECKPOINT_SETTING: "hdfs:///shared"})
    materialize.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=materialize.CHECKPOINT_SETTING):
        materialize.get_checkpoint_dir(make_cluster_session({}))


def test_detects_hot_keys_after_explode(spark):
    def explode_parts(df):
        return df.selectExpr("explode(array(id, -1L)) AS part")

    hot_keys = find_hot_keys_after_split(spark.range(5000), explode_parts, ["part"])
    assert_rows(explode_parts(spark.range(3)).filter(hot_keys.is_hot()), [(-1,)] * 3)
