"""Data skew utilities: hot key detection, salting and range partition bounds.

Hot keys and bounds come from a fixed-size sample. A poor sample affects performance, never results.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.panelscore.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 2_000
# Each part of a split row, such as a text block, is assumed to cost as much as this many rows.
_ROWS_PER_PART = 10

TASK_ROWS_SETTING = "spark.panelscore.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

SHARD_COLUMN = "_shard"

# Use more splits than partitions so that hash partitioning distributes them evenly.
_SPLITS_PER_PARTITION = 8
_ROWS_PER_SPLIT = 1_000_000
_MAX_SPLITS = 20_000
_SAMPLE_ROWS_PER_SPLIT = 25


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the number of rows one task can safely sort or aggregate in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_max_task_rows(spark))
    )


def repartition_by_keys(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition large inputs by ``keys``, targeting at most ``get_max_task_rows`` per partition.

    Spark would size partitions by compressed bytes, which can be 1/20 of their in-memory size.
    """
    if row_count <= get_max_task_rows(rows.sparkSession):
        return rows
    return rows.repartition(
        compute_partition_count(rows.sparkSession, row_count), *keys
    )


def repartition_by_range(rows: DataFrame, row_count: int, key: str) -> DataFrame:
    """Range-partition by ascending ``key`` so that sorting by it needs no further shuffle."""
    if row_count <= get_max_task_rows(rows.sparkSession):
        return rows.repartitionByRange(key)
    return rows.repartitionByRange(
        compute_partition_count(rows.sparkSession, row_count), key
    )


def compute_split_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of splits a table needs to avoid straggler tasks."""
    target_splits = max(
        _SPLITS_PER_PARTITION * get_shuffle_partitions(spark),
        row_count // _ROWS_PER_SPLIT,
    )
    return min(target_splits, _MAX_SPLITS)


def salt() -> Column:
    """Return the source partition ID as a salt for distributing rows that share a key.

    Unlike a row hash, it also separates exact duplicates. Unlike a random salt, it is
    deterministic across task retries.
    """
    return F.spark_partition_id()


def _collect_sample(rows: DataFrame, row_count: int) -> list[Row]:
    sample_size = _SAMPLE_ROWS_PER_SPLIT * compute_split_count(
        rows.sparkSession, row_count
    )
    return rows.sample(sample_size / max(row_count, sample_size), seed=0).collect()


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that need sharding, identified by their hashes."""

    columns: Sequence[str]
    hashes: Sequence[int]
    shards: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)

    def one_shard(self) -> Column:
        """Assign each row a shard: salted for hot keys, 0 otherwise."""
        return F.when(self.is_hot(), salt() % self.shards).otherwise(0)

    def shard_by(self, *columns: str) -> Column:
        """Like ``one_shard``, but co-locate a key's rows that have equal values in ``columns``."""
        shard = F.pmod(F.xxhash64(*columns), self.shards).cast("int")
        return F.when(self.is_hot(), shard).otherwise(0)

    def every_shard(self) -> Column:
        """Replicate each row across all shards of its key."""
        max_shard = F.when(self.is_hot(), self.shards - 1).otherwise(0)
        return F.explode(F.sequence(F.lit(0), max_shard))


class HotKeyDetector:
    """Detects a table's hot keys for one or more sets of key columns.

    The table is scanned lazily on the first request for hot keys: once if ``row_count`` is
    provided, otherwise twice.
    """

    def __init__(
        self, rows: DataFrame, *keys: Sequence[str], row_count: int | None = None
    ) -> None:
        self._rows = rows
        self._row_count = row_count
        self._keys = [tuple(columns) for columns in keys]
        self._found: dict[tuple[str, ...], HotKeys] = {}
        self._lock = threading.RLock()

    def row_count(self) -> int:
        with self._lock:
            if self._row_count is None:
                self._row_count = self._rows.count()
        return self._row_count

    def hot_keys(self, columns: Sequence[str]) -> HotKeys:
        with self._lock:
            self._found = self._found or self._look()
        return self._found[tuple(columns)]

    def _look(self) -> dict[tuple[str, ...], HotKeys]:
        spark = self._rows.sparkSession
        row_count = self.row_count()
        sample = _collect_sample(
            self._rows.select(*(F.xxhash64(*key) for key in self._keys)), row_count
        )
        threshold = max(
            row_count / compute_split_count(spark, row_count),
            _get_min_hot_rows(spark),
            1,
        )
        hot_keys_by_columns = {}
        for index, key in enumerate(self._keys):
            sample_counts = Counter(row[index] for row in sample)
            key_sizes = {
                key_hash: count * row_count / len(sample)
                for key_hash, count in sample_counts.items()
            }
            hot_keys_by_columns[key] = _select_hot_keys(key, key_sizes, threshold)
        return hot_keys_by_columns


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def _select_hot_keys(
    columns: Sequence[str], key_sizes: dict[int, float], threshold: float
) -> HotKeys:
    hot_sizes = {
        key_hash: size for key_hash, size in key_sizes.items() if size > threshold
    }
    return HotKeys(
        tuple(columns),
        tuple(hot_sizes),
        math.ceil(max(hot_sizes.values(), default=1) / threshold),
    )


def find_hot_keys(rows: DataFrame | HotKeyDetector, columns: Sequence[str]) -> HotKeys:
    """Find keys whose estimated row count exceeds the target split size."""
    return (
        rows if isinstance(rows, HotKeyDetector) else HotKeyDetector(rows, columns)
    ).hot_keys(columns)


def repartition_skewed(
    rows: DataFrame, detector: HotKeyDetector, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition by the first key column, sharding its hot values by the remaining columns.

    Returns the DataFrame and its partition columns. Operations on the full key and on its first
    column can reuse this shuffle, and co-locating equal values also improves compression. All rows
    with the same full key end up in the same partition.
    """
    first_col, *other_cols = key
    partition_cols = [first_col]
    if hot_keys := detector.hot_keys(partition_cols):
        rows = rows.withColumn(SHARD_COLUMN, hot_keys.shard_by(*other_cols))
        partition_cols = [first_col, SHARD_COLUMN]
    return (
        rows.repartition(
            compute_partition_count(rows.sparkSession, detector.row_count()),
            *partition_cols,
        ),
        partition_cols,
    )


def find_hot_keys_after_split(
    rows: DataFrame, split_fn: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> HotKeys:
    """Find the hot keys of ``split_fn(rows)``, sampling first as splitting all rows is costly."""
    spark, row_count = rows.sparkSession, rows.count()
    split_count = compute_split_count(spark, row_count)
    sample_fraction = min(_SAMPLE_ROWS_PER_SPLIT * split_count / max(row_count, 1), 1.0)
    threshold = max(
        row_count / split_count, _get_min_hot_rows(spark) / _ROWS_PER_PART, 1
    )
    # Collect only the most frequent keys, since the rest are too small to fill a split.
    key_sizes = dict(
        split_fn(rows.sample(sample_fraction, seed=0))
        .groupBy(F.xxhash64(*columns).alias("hash"))
        .agg((F.count("*") / sample_fraction).alias("size"))
        .filter(F.col("size") > threshold)
        .orderBy(F.desc("size"), "hash")
        .take(split_count)
    )
    return _select_hot_keys(columns, key_sizes, threshold)


@dataclass(frozen=True)
class RangeBounds:
    """Ascending bounds that divide a numeric column into buckets of roughly equal size."""

    column: str
    values: Sequence[float]

    def with_cell(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an ascending bucket ID: odd on a bound, even between bounds, and -1 for null.

        A high-frequency value will be sampled as a bound, so only odd buckets can be large.
        """
        splits = [-math.inf]
        for value in self.values:
            if value > splits[-1]:
                splits += [value, math.nextafter(value, math.inf)]
        bucketizer = Bucketizer(
            splits=[*splits, math.inf], inputCol="_value", outputCol=output_col
        )
        # Adding zero normalizes -0.0 to 0.0; a binary search would treat them as distinct.
        input_df = rows.withColumn("_value", F.col(self.column).cast("double") + 0.0)
        bucket_id = F.coalesce(F.col(output_col).cast("int"), F.lit(-1))
        return (
            bucketizer.transform(input_df)
            .withColumn(output_col, bucket_id)
            .drop("_value")
        )


def find_range_bounds(
    rows: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> list[RangeBounds]:
    """Estimate range bounds for the given numeric columns. Pass ``row_count`` to skip a count."""
    sample = _collect_sample(
        rows.select(*columns), rows.count() if row_count is None else row_count
    )

    def compute_bounds(column: str) -> RangeBounds:
        values = sorted(float(row[column]) for row in sample if row[column] is not None)
        return RangeBounds(column, values[::_SAMPLE_ROWS_PER_SPLIT] or [0.0])

    return [compute_bounds(column) for column in columns]
