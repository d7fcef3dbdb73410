"""High-cardinality aggregation with bounded task sizes.

Spark runs a partial aggregation in each task before the shuffle. When each key has only a few
widely scattered rows, this barely reduces the data: it builds a hash table as large as the task's
input and shuffles partial results that are wider than the original rows. This module uses map-side
aggregation only for hot keys. All other rows are shuffled unaggregated, into enough partitions to
hold about ``get_max_task_rows`` rows each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import all_not_null, named
from panelscore.plans.skew import (
    HotKeyDetector,
    repartition_by_keys,
    repartition_by_range,
    get_max_task_rows,
)


def aggregate_by_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    detector: HotKeyDetector,
) -> DataFrame:
    """Compute ``aggregate(df)`` with bounded task sizes. Its grouping must include ``key``."""
    if detector.row_count() <= get_max_task_rows(df.sparkSession):
        return aggregate(df)
    is_hot = detector.hot_keys([key]).is_hot()
    non_hot_df = repartition_by_keys(df.filter(~is_hot), detector.row_count(), key)
    return aggregate(non_hot_df).unionByName(aggregate(df.filter(is_hot)))


def join_sorted(dfs: Sequence[DataFrame], key: str, row_count: int) -> DataFrame:
    """Inner join DataFrames on ``key`` and sort by it, in a single shuffle.

    ``key`` must be unique and non-null in each input. ``row_count`` is the approximate total number
    of rows across all inputs.
    """
    inputs = {f"_part_{i}": df for i, df in enumerate(dfs)}
    unioned = _union_by_name(
        *(_pack_into_struct(df, [key], name) for name, df in inputs.items())
    )
    grouped = (
        repartition_by_range(unioned, row_count, key)
        .groupBy(key)
        .agg(*map(_first_non_null, inputs))
    )
    return (
        grouped.filter(all_not_null(inputs))
        .select(key, *(f"{column}.*" for column in inputs))
        .orderBy(key)
    )


def aggregate_and_join_sorted(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame, Sequence[Column]], DataFrame],
    details: DataFrame,
    detector: HotKeyDetector,
) -> DataFrame:
    """Compute ``aggregate(df, []).join(details, keys).orderBy(keys[0])`` in a single shuffle.

    Args:
        aggregate: Groups by ``keys`` and computes the given aggregates alongside its own. Its own
            aggregates must ignore rows in which every non-key column is null.
        details: Table to join to. Its keys must be unique and non-null.
    """
    is_hot = detector.hot_keys(keys[:1]).is_hot()
    hot_agg_df = aggregate(df.filter(is_hot), [])
    non_hot_df = df.filter(~is_hot).withColumn("_occurs", F.lit(True))
    unioned = _union_by_name(
        non_hot_df,
        _pack_into_struct(hot_agg_df, keys, "_ready"),
        _pack_into_struct(details, keys, "_details"),
    )
    passthrough_aggs = [
        _first_non_null(name) for name in ("_occurs", "_ready", "_details")
    ]
    grouped = aggregate(
        repartition_by_range(unioned, detector.row_count(), keys[0]), passthrough_aggs
    )
    has_non_hot_rows = F.col("_occurs")
    hot_struct = F.col("_ready")
    agg_columns = (
        F.when(has_non_hot_rows, named(name)).otherwise(hot_struct[name]).alias(name)
        for name in hot_agg_df.columns
        if name not in keys
    )
    matched = grouped.filter(
        F.col("_details").isNotNull() & (has_non_hot_rows | hot_struct.isNotNull())
    )
    return matched.select(*keys, *agg_columns, "_details.*").orderBy(keys[0])


def _pack_into_struct(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    value_columns = (named(column) for column in df.columns if column not in keys)
    return df.select(*keys, F.struct(*value_columns).alias(name))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _first_non_null(name: str) -> Column:
    return F.first(name, ignorenulls=True).alias(name)
