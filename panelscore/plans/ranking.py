"""Exact ranks over groups of any size.

A window over a whole table or cohort would run in a single task. Instead, values are split into
range buckets. Windows run within each bucket, and a table with one row per bucket supplies the rank
offset: the number of rows in higher buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.plans.joins import lookup, measure_size
from panelscore.plans.materialize import checkpoint_with_metrics
from panelscore.plans.skew import (
    HotKeyDetector,
    find_range_bounds,
    salt,
    repartition_by_keys,
)

_BUCKET_COUNT_COLUMNS = ("_in_cell", "_above_cell", "_in_group")


@dataclass(frozen=True)
class RankSpec:
    """A numeric column to rank by and the columns that partition the ranking."""

    value: str
    within: Sequence[str] = ()


def with_ranks(rows: DataFrame, **specs: RankSpec) -> DataFrame:
    """Add a struct column of rank statistics for each named spec.

    Rows with a null value get null fields and are excluded from the ranking. The fields are:

    - ``rank``: 1 plus the number of rows with a higher value.
    - ``position``: the 1-based ascending position, averaged over ties.
    - ``size``: the number of rows in the group.
    - ``percentile``: ``position / size``.
    """
    checkpointed, metrics = checkpoint_with_metrics(rows, row_count=F.count("*"))
    return with_ranks_from_stored(checkpointed, metrics["row_count"], **specs)


def with_ranks_from_stored(
    rows: DataFrame, row_count: int, /, **specs: RankSpec
) -> DataFrame:
    """Add ranks as in ``with_ranks``, for an input that is already cheap to scan repeatedly.

    ``row_count`` may be approximate.
    """
    value_columns = list(dict.fromkeys(spec.value for spec in specs.values()))
    bucketed = rows
    for bounds in find_range_bounds(rows, value_columns, row_count):
        bucketed = bounds.with_cell(bucketed, _bucket_column_name(bounds.column))
    bucket_keys_df = bucketed.select(
        *(_build_bucket_key(name, specs).alias(name) for name in specs)
    )
    bucket_counts = measure_size(_compute_bucket_counts(bucket_keys_df))
    detector = HotKeyDetector(
        bucket_keys_df, *([name] for name in specs), row_count=row_count
    )

    ranked = bucketed
    for value in value_columns:
        value_specs = {
            name: spec for name, spec in specs.items() if spec.value == value
        }
        ranked = _with_ranks_in_bucket(ranked, row_count, value, value_specs)
    # Join the bucket counts last to keep them out of the window shuffles.
    for name in specs:
        count_columns = (
            F.col(column).alias(f"{column}_{name}") for column in _BUCKET_COUNT_COLUMNS
        )
        spec_counts = bucket_counts.selected(
            F.col("_membership").alias(name), *count_columns
        )
        ranked = ranked.withColumn(name, _build_bucket_key(name, specs))
        ranked = lookup(ranked, spec_counts, name, "left", detector)
    return ranked.select(
        *rows.columns, *(_build_rank_struct(*item) for item in specs.items())
    )


def _bucket_column_name(value: str) -> str:
    return f"_cell_of_{value}"


def _is_tie_bucket(value: str) -> Column:
    return F.col(_bucket_column_name(value)) % 2 != 0


def _build_bucket_key(name: str, specs: dict[str, RankSpec]) -> Column:
    """Build the join key that identifies a row's group and bucket for one spec.

    The key has the same schema for every spec, so they can all share one broadcast.
    """
    spec = specs[name]
    keys = {key: None for rank_spec in specs.values() for key in rank_spec.within}
    return F.struct(
        F.lit(list(specs).index(name)).alias("_order"),
        *(F.when(F.lit(key in spec.within), F.col(key)).alias(key) for key in keys),
        F.col(_bucket_column_name(spec.value)).alias("_cell"),
    )


def _compute_bucket_counts(bucket_keys_df: DataFrame) -> DataFrame:
    """For each spec, group and bucket, count rows in the bucket, higher buckets and the group."""
    bucket_key = F.col("_membership")
    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("_in_cell").over(
        group_window.orderBy(bucket_key["_cell"].desc())
    )
    return (
        bucket_keys_df.select(
            F.explode(F.array(*bucket_keys_df.columns)).alias("_membership")
        )
        .filter(bucket_key["_cell"] >= 0)
        .groupBy(bucket_key)
        .agg(F.count("*").alias("_in_cell"))
        .withColumn("_group", bucket_key.dropFields("_cell"))
        .select(
            bucket_key,
            "_in_cell",
            (cumulative_count - F.col("_in_cell")).alias("_above_cell"),
            F.sum("_in_cell").over(group_window).alias("_in_group"),
        )
    )


def _with_ranks_in_bucket(
    rows: DataFrame, row_count: int, value: str, specs: dict[str, RankSpec]
) -> DataFrame:
    """Add the min and max rank of each row's ties within its bucket, for specs on ``value``."""
    partition_keys = (_bucket_column_name(value), "_tie_shard")
    # All rows in an odd-numbered bucket are tied, so they can be salted across partitions.
    rows = rows.withColumn(
        "_tie_shard", F.when(_is_tie_bucket(value), salt()).otherwise(0)
    )
    # Rank coarser groups first so that finer groups can reuse their partitioning.
    names = sorted(specs, key=lambda name: len(specs[name].within))
    rows = repartition_by_keys(
        rows, row_count, *partition_keys, *specs[names[0]].within
    )
    for name in names:
        window = Window.partitionBy(*partition_keys, *specs[name].within).orderBy(
            F.desc(value)
        )
        min_rank = F.rank().over(window)
        max_rank = F.count("*").over(window)
        rows = rows.withColumns({f"_first_{name}": min_rank, f"_last_{name}": max_rank})
    return rows


def _build_rank_struct(name: str, spec: RankSpec) -> Column:
    is_tie_bucket = _is_tie_bucket(spec.value)
    bucket_size, offset, group_size = (
        F.col(f"{column}_{name}") for column in _BUCKET_COUNT_COLUMNS
    )
    min_rank = offset + F.when(is_tie_bucket, 1).otherwise(F.col(f"_first_{name}"))
    max_rank = offset + F.when(is_tie_bucket, bucket_size).otherwise(
        F.col(f"_last_{name}")
    )
    position = group_size + 1 - (min_rank + max_rank) / 2
    return F.struct(
        min_rank.alias("rank"),
        position.alias("position"),
        group_size.alias("size"),
        (position / group_size).alias("percentile"),
    ).alias(name)
