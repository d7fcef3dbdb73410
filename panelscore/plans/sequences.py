"""Running maxima and run-length encoding over logs of any size.

A window over a whole log or one very active rater would run in a single task. Instead, the log is
split into range buckets. Windows run within each bucket, and a table with one row per bucket
carries state across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.plans.joins import join_unique, lookup, measure_size
from panelscore.plans.materialize import checkpoint
from panelscore.plans.skew import find_range_bounds, find_hot_keys

_WithNeighbours = Callable[[DataFrame, Sequence[str], str, Column], DataFrame]


def with_row_index(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a consecutive 0-based row index sorted by ``order``, which must have no ties."""
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_cell": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # An unpartitioned window is safe here because there is only one row per bucket.
    preceding_count = F.sum("_size").over(Window.orderBy("_cell")) - F.col("_size")
    offsets = (
        sorted_df.groupBy("_cell")
        .agg(F.count("*").alias("_size"), F.min(name).alias("_first"))
        .select("_cell", (preceding_count - F.col("_first")).alias("_offset"))
    )
    joined = join_unique(sorted_df, measure_size(offsets), "_cell")
    return joined.select(*rows.columns, (F.col(name) + F.col("_offset")).alias(name))


def with_running_max(
    rows: DataFrame,
    name: str,
    value: str,
    order: str,
    pre_dedup_df: DataFrame | None = None,
) -> DataFrame:
    """Add the running maximum of ``value`` sorted by ``order``, which must be unique.

    Pass the same rows before deduplication as ``pre_dedup_df`` if they are cheaper to scan.
    """
    source = rows if pre_dedup_df is None else pre_dedup_df
    [bounds] = find_range_bounds(source, [order])
    source = bounds.with_cell(source, "_cell")
    # An unpartitioned window is safe here because there is only one row per bucket.
    preceding_window = Window.orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max_df = (
        source.groupBy("_cell")
        .agg(F.max(value).alias("_peak"))
        .select("_cell", F.max("_peak").over(preceding_window).alias("_carried"))
    )
    bucket_running_max = F.max(value).over(Window.partitionBy("_cell").orderBy(order))
    joined = lookup(
        bounds.with_cell(rows, "_cell"),
        preceding_max_df,
        "_cell",
        "left",
        skewed_like=source,
    )
    return joined.select(
        *rows.columns, F.greatest(bucket_running_max, "_carried").alias(name)
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each group's consecutive rows with the same ``value`` into one row.

    ``order`` must be unique within a group and no column may be null. The result contains the keys,
    ``value``, a 1-based ``run_no``, ``run_length``, ``previous_value``, ``run_start`` and
    ``next_start``. The last two are the ``order`` values at which this run and the next begin.
    See ``lookup`` for ``skewed_like``.
    """
    skew_source = rows if skewed_like is None else skewed_like
    rows = rows.select(*keys, order, value)
    hot_keys = find_hot_keys(skew_source, keys)
    if not hot_keys:
        return _runs(rows, keys, order, value, _with_neighbours)
    [bounds] = find_range_bounds(skew_source.filter(hot_keys.is_hot()), [order])
    non_hot_df = rows.filter(~hot_keys.is_hot())
    hot_df = bounds.with_cell(rows.filter(hot_keys.is_hot()), "_cell")
    return _runs(non_hot_df, keys, order, value, _with_neighbours).unionByName(
        _runs(hot_df, keys, order, value, _with_neighbours_across_buckets)
    )


def _runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    with_neighbours: _WithNeighbours,
) -> DataFrame:
    run_starts = (
        with_neighbours(rows, keys, order, F.struct(value))
        .filter(~F.col(value).eqNullSafe(F.col("_previous")[value]))
        .select(
            *rows.columns,
            F.col("_number").alias("_row"),
            F.col("_count").alias("_rows"),
        )
    )
    run_end = F.coalesce(F.col("_next._row"), F.col("_rows") + 1)
    return with_neighbours(
        run_starts, keys, order, F.struct(order, value, "_row")
    ).select(
        *keys,
        value,
        F.col("_number").alias("run_no"),
        (run_end - F.col("_row")).alias("run_length"),
        F.col("_previous")[value].alias("previous_value"),
        F.col(order).alias("run_start"),
        F.col("_next")[order].alias("next_start"),
    )


def _with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: str, payload: Column
) -> DataFrame:
    """Add the row number, group size, and lag and lead of ``payload`` within each group."""
    ordered_window = Window.partitionBy(*keys).orderBy(order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_number": F.row_number().over(ordered_window).cast("bigint"),
            "_count": F.count("*").over(group_window),
            "_previous": F.lag(payload).over(ordered_window),
            "_next": F.lead(payload).over(ordered_window),
        }
    )


def _with_neighbours_across_buckets(
    rows: DataFrame, keys: Sequence[str], order: str, payload: Column
) -> DataFrame:
    """Compute ``_with_neighbours`` for bucketed groups, letting each bucket run in its own task."""
    rows = checkpoint(rows)
    bucket_keys = [*keys, "_cell"]
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_cell")
    boundary = F.struct(
        (F.sum("_size").over(ordered_window) - F.col("_size")).alias("offset"),
        F.sum("_size").over(group_window).alias("count"),
        F.lag("_last").over(ordered_window).alias("previous"),
        F.lead("_first").over(ordered_window).alias("next"),
    )
    boundaries = (
        rows.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("_size"),
            F.min_by(payload, order).alias("_first"),
            F.max_by(payload, order).alias("_last"),
        )
        .select(*bucket_keys, boundary.alias("_border"))
    )
    windowed = _with_neighbours(
        lookup(rows, boundaries, bucket_keys), bucket_keys, order, payload
    )
    cross_bucket_columns = {
        "_number": F.col("_number") + F.col("_border.offset"),
        "_count": F.col("_border.count"),
        "_previous": F.coalesce("_previous", "_border.previous"),
        "_next": F.coalesce("_next", "_border.next"),
    }
    return windowed.withColumns(cross_bucket_columns).drop("_border")
