"""Skew-tolerant joins to lookup tables of any size that have few rows per join key.

The lookup table is measured first. A small table is broadcast to avoid a shuffle. A large one uses
a shuffle join, with each hot key salted across shards. Adaptive query execution (AQE) alone is not
enough: it does not split skewed partitions when the other side comes directly from an aggregation,
as every weight and roster table does.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from panelscore.functions.columns import named
from panelscore.plans.materialize import checkpoint_with_metrics
from panelscore.plans.skew import (
    SHARD_COLUMN,
    HotKeys,
    HotKeyDetector,
    find_hot_keys,
    get_shuffle_partitions,
    repartition_by_keys,
)

JoinType = Literal["inner", "left", "semi", "anti"]

BROADCAST_SETTING = "spark.panelscore.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed table with an upper bound on its size, reusable across lookups."""

    rows: DataFrame
    size_bytes: int

    def selected(self, *columns: Column | str) -> SizedTable:
        """Select or rename existing columns, which keeps the size bound valid."""
        return SizedTable(self.rows.select(*columns), self.size_bytes)

    def without(self, name: str) -> SizedTable:
        return SizedTable(self.rows.drop(name), self.size_bytes)

    def filtered(self, condition: Column) -> SizedTable:
        return SizedTable(self.rows.filter(condition), self.size_bytes)

    def fits_broadcast(self) -> bool:
        conf = self.rows.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.size_bytes <= int(
            conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Return an upper bound on the bytes a value occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 9 * F.zeroifnull(F.array_size(value)) + 24
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(f"cannot bound the size of {data_type.simpleString()}")
    return 24 if isinstance(data_type, DecimalType) else 8


def _estimate_table_bytes(table: DataFrame) -> Column:
    sizes = (
        _estimate_value_bytes(named(field.name), field.dataType)
        for field in table.schema
    )
    return F.sum(F.lit(sum(sizes, 16)))


def can_broadcast(stored_df: DataFrame) -> bool:
    """Check whether a cheap-to-scan DataFrame fits the broadcast limit, without checkpointing."""
    return SizedTable(
        stored_df, stored_df.agg(_estimate_table_bytes(stored_df)).first()[0] or 0
    ).fits_broadcast()


def measure_size_with_metrics(
    table: DataFrame, **metric_exprs: Column
) -> tuple[SizedTable, dict[str, Any]]:
    """Checkpoint a table, computing its size and any additional metrics in the same pass."""
    rows, metrics = checkpoint_with_metrics(
        table, size_bytes=_estimate_table_bytes(table), **metric_exprs
    )
    return SizedTable(rows, metrics["size_bytes"] or 0), metrics


def measure_size(table: DataFrame | SizedTable) -> SizedTable:
    return (
        table if isinstance(table, SizedTable) else measure_size_with_metrics(table)[0]
    )


def mark_non_broadcastable(stored_df: DataFrame) -> SizedTable:
    """Mark a stored table as too large to broadcast, when measuring it is not worth the cost."""
    return SizedTable(stored_df, sys.maxsize)


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: str | Sequence[str],
    how: JoinType = "inner",
    skewed_like: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, broadcasting or salting to avoid skewed tasks.

    Args:
        skewed_like: Source for hot key detection. Pass a stored table with a similar key
            distribution if ``rows`` is expensive to recompute, or a detector shared across lookups.
    """
    if how not in get_args(JoinType):
        raise ValueError(f"a lookup cannot be a {how} join")
    table = measure_size(table)
    if table.fits_broadcast():
        return join_unique(rows, table, on, how)
    keys = _as_list(on)
    skew_source = rows if skewed_like is None else skewed_like
    detector = (
        skew_source
        if isinstance(skew_source, HotKeyDetector)
        else HotKeyDetector(skew_source, keys)
    )
    if hot_keys := detector.hot_keys(keys):
        salted = repartition_by_keys(
            rows.withColumn(SHARD_COLUMN, hot_keys.one_shard()),
            detector.row_count(),
            *keys,
            SHARD_COLUMN,
        )
        return _join_shards(salted, table.rows, hot_keys, how)
    # Spark would push a semi or anti join below the repartition, causing a second shuffle.
    if how in ("inner", "left"):
        rows = repartition_by_keys(rows, detector.row_count(), *keys)
    return join_unique(rows, table, on, how)


def join_unique(
    rows: DataFrame, table: SizedTable, on: str | Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Perform a ``lookup`` without salting, for inputs with only a few rows per join key."""
    right_df = (
        F.broadcast(table.rows) if table.fits_broadcast() else table.rows.hint("merge")
    )
    return rows.join(right_df, _as_list(on), how)


def join_prepartitioned(
    rows: DataFrame,
    table: SizedTable,
    detector: HotKeyDetector,
    on: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Perform a ``lookup`` that reuses the partitioning from ``repartition_skewed``.

    ``detector`` must be the one that was used to repartition ``rows``.
    """
    hot_keys = detector.hot_keys([on])
    return (
        _join_shards(rows, table.rows, hot_keys, how)
        if hot_keys
        else join_unique(rows, table, on, how)
    )


def join_many(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner ``lookup`` against a table that may itself have hot keys."""
    sized_table = measure_size(table)
    if sized_table.fits_broadcast() or not (
        hot_keys := find_hot_keys(sized_table.rows, on)
    ):
        return lookup(rows, sized_table, on)
    salted = sized_table.rows.withColumn("_block", hot_keys.one_shard())
    replicated = rows.withColumn("_block", hot_keys.every_shard())
    return lookup(replicated, salted, [*on, "_block"]).drop("_block")


def find_unmatched(
    aggregated_df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Return the aggregated rows whose key is null or missing from ``reference_df``.

    This avoids an anti join, which Spark would push below the aggregation, sending all the
    unaggregated rows of a hot key to a single task.
    """
    key_counts = reference_df.groupBy(key).agg(F.count("*").alias("_matches"))
    joined = aggregated_df.join(key_counts.hint("merge"), key, "left")
    return joined.filter(F.col("_matches").isNull()).select(
        *map(named, aggregated_df.columns)
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _join_shards(
    salted: DataFrame, table: DataFrame, hot_keys: HotKeys, how: JoinType
) -> DataFrame:
    # Hashes depend on the data type, and both sides must agree on which keys are hot.
    row_types = dict(salted.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in hot_keys.columns):
        raise TypeError(
            f"the keys {hot_keys.columns} must have the same types on both sides"
        )
    replicated = table.withColumn(SHARD_COLUMN, hot_keys.every_shard())
    return salted.join(
        replicated.hint("merge"), [*hot_keys.columns, SHARD_COLUMN], how
    ).drop(SHARD_COLUMN)


class RepeatedLookup:
    """Inner join the same DataFrame to successive lookup tables, as in iterative model fitting.

    If the tables are too large to broadcast, the rows are salted, shuffled and sorted once and then
    cached. Lost partitions are recomputed from ``rows``. Use as a context manager.
    """

    def __init__(self, rows: DataFrame, *on: str) -> None:
        self._rows = rows
        self._on = on
        self._layout: tuple[DataFrame, HotKeys] | None = None

    def join(self, table: DataFrame | SizedTable) -> DataFrame:
        table = measure_size(table)
        if table.fits_broadcast():
            return lookup(self._rows, table, self._on)
        if self._layout is None:
            self._layout = self._lay_out()
        salted, hot_keys = self._layout
        return _join_shards(salted, table.rows, hot_keys, "inner")

    def _lay_out(self) -> tuple[DataFrame, HotKeys]:
        hot_keys = find_hot_keys(self._rows, self._on)
        salted = (
            self._rows.withColumn(SHARD_COLUMN, hot_keys.one_shard())
            .repartition(
                get_shuffle_partitions(self._rows.sparkSession), *self._on, SHARD_COLUMN
            )
            .sortWithinPartitions(*self._on, SHARD_COLUMN)
        )
        return salted.persist(), hot_keys

    def __enter__(self) -> RepeatedLookup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._layout is not None:
            self._layout[0].unpersist()
