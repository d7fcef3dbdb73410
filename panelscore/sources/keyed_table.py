"""A Parquet table that supports upserts, for clusters without a table format that provides them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.plans.joins import lookup, measure_size
from panelscore.plans.latest import get_latest_records
from panelscore.plans.ranges import find_covering_ranges, within
from panelscore.plans.skew import (
    HotKeyDetector,
    repartition_skewed,
    repartition_by_keys,
    get_max_task_rows,
)
from panelscore.sources.parts import Part, VersionedTable


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key.

    Data is stored as versioned change sets, sorted by a hash of the first key column. By default the
    latest row for a key replaces earlier ones. ``combine`` can instead specify an aggregate for each
    column, such as a sum, so that an upsert need not read the table. Such tables do not support deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, Column] | None = None,
        fold: int = 16,
    ) -> None:
        metadata_schema = "_version bigint, _deleted boolean, _bucket bigint"
        super().__init__(spark, path, schema, metadata_schema, "_bucket", fold)
        self.key = key
        self.combine = combine or {}

    def read(
        self,
        before: float = math.inf,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table.

        Args:
            before: read the table as it was before this version, as required to replay a batch.
            matching: values to look up, for the first key column and optionally others. Only their
                buckets are scanned, and only matching rows are shuffled and merged.
            where: a predicate pushed down to the scan. If a row satisfies it, all later rows for the
                same key must too.
        """
        parts = self._live_parts(before)
        df = self._scan(parts) if where is None else self._scan(parts).filter(where)
        if matching is not None and parts:
            lookup_keys = measure_size(matching.distinct())
            bucket_filter = within(
                F.col("_bucket"), find_covering_ranges(lookup_keys.rows, self._bucket())
            )
            df = lookup(df.filter(bucket_filter), lookup_keys, matching.columns, "semi")
        if len(parts) > 1:
            df = self._resolve_scan(df) if matching is None else self._resolve(df)
        return df.filter(~F.col("_deleted")).select(*self.schema.names)

    def upserted(self, before: float = math.inf) -> DataFrame:
        """Return the unmerged rows of a table with ``combine``, for the caller to aggregate."""
        return self._scan(self._live_parts(before)).select(*self.schema.names)

    def changed_since(self, version: int, group_columns: Sequence[str]) -> DataFrame:
        """Return all rows of each group that changed in ``version`` or later.

        ``group_columns`` must be a prefix of the key, and groups should be small. The table is
        shuffled once, and downstream per-group operations need no further shuffle.
        """
        df = self._scan(self._live_parts())
        merged_df = self._resolve(repartition_by_keys(df, df.count(), self.key[0]))
        versioned_df = merged_df.withColumn(
            "_version", F.max("_version").over(Window.partitionBy(*group_columns))
        )
        changed_df = versioned_df.filter(
            (F.col("_version") >= version) & ~F.col("_deleted")
        )
        return changed_df.select(*self.schema.names)

    def upsert(
        self, version: int, df: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes``. Keys must be unique across both inputs."""
        changes_df = self._stamp(df, version)
        if deletes is not None:
            changes_df = changes_df.unionByName(
                self._stamp(deletes, version, deleted=True)
            )
        self._add(version, changes_df)

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        if version >= self.next_version():
            self._publish(Part(version, 0), self._stamp(df, version))

    def _bucket(self) -> Column:
        return F.hash(self.key[0]).cast("bigint")

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, "_version", **self.combine)

    def _resolve_scan(self, df: DataFrame) -> DataFrame:
        """Merge a full scan. Parts are clustered by the first key, so shuffling by it compresses best."""
        detector = HotKeyDetector(df, self.key[:1])
        if len(self.key) == 1 or detector.row_count() <= get_max_task_rows(self.spark):
            return self._resolve(df)
        repartitioned_df, partition_keys = repartition_skewed(df, detector, self.key)
        return get_latest_records(
            repartitioned_df,
            [*partition_keys, *self.key[1:]],
            "_version",
            **self.combine,
        )

    def _stamp(self, df: DataFrame, version: int, deleted: bool = False) -> DataFrame:
        metadata_columns = {
            "_version": F.lit(version).cast("bigint"),
            "_deleted": F.lit(deleted),
        }
        return df.to(self.schema).withColumns(
            metadata_columns | {"_bucket": self._bucket()}
        )
