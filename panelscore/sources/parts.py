"""Storage layout for job-managed tables: versioned parts with tiered compaction."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelscore.plans.materialize import CODEC
from panelscore.sources import filesystem


class Part(NamedTuple):
    """A directory holding the rows of versions ``first`` through ``last``."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first:012d}"


class VersionedTable:
    """A Parquet table that writes one part per version.

    A version is committed only once its marker file exists, so an interrupted write leaves the
    previous snapshot readable, and rewriting a committed version is a no-op. Concurrent writers are
    not supported.

    Every ``fold``-th version compacts the preceding parts, and compacted parts are merged in turn at
    higher tiers. This keeps both the number of directories read and write amplification low. Parts are
    sorted by one column, so that filters on it can skip most data using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        metadata_schema: str,
        sorted_by: str,
        fold: int,
    ) -> None:
        if fold < 2:
            raise ValueError("fold must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.fold = fold
        self._sorted_by = sorted_by
        self._markers = f"{path}/_finished"
        self._stored_schema = f"{schema}, {metadata_schema}"

    def next_version(self) -> int:
        return max((part.last + 1 for part in self._parts()), default=0)

    def expired_paths(self) -> list[str]:
        """Return the paths no longer needed for reads or replays, for a retention job to delete."""
        retained_parts = {
            *self._live_parts(),
            *self._live_parts(before=self.next_version() - 1),
        }
        expired_names = [
            part.name for part in self._parts() if part not in retained_parts
        ]
        return [
            f"{folder}/{name}"
            for folder in (self.path, self._markers)
            for name in expired_names
        ]

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple versions. The default implementation keeps every row."""
        return df

    def _add(self, version: int, df: DataFrame) -> None:
        if version < self.next_version():
            return
        span = 1
        while (version + 1) % (span * self.fold) == 0:
            span *= self.fold
        parts_to_compact = [
            part for part in self._live_parts() if part.first > version - span
        ]
        if parts_to_compact:
            df = self._resolve(self._scan(parts_to_compact).unionByName(df))
            df = df.repartitionByRange(self._sorted_by)
        self._publish(
            Part(version, parts_to_compact[-1].first if parts_to_compact else version),
            df,
        )

    def _parts(self) -> list[Part]:
        names = filesystem.list_dir(self.spark, self._markers)
        return [Part(*map(int, name.split("-"))) for name in names]

    def _live_parts(self, before: float = math.inf) -> list[Part]:
        """Return the parts that cover each version below ``before`` exactly once, newest first."""
        live_parts: list[Part] = []
        for part in reversed(self._parts()):
            if part.last < (live_parts[-1].first if live_parts else before):
                live_parts.append(part)
        return live_parts

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        paths = (filesystem.escape_glob(f"{self.path}/{part.name}") for part in parts)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _publish(self, part: Part, df: DataFrame) -> None:
        sorted_df = df.sortWithinPartitions(self._sorted_by)
        sorted_df.write.mode("overwrite").parquet(
            f"{self.path}/{part.name}", compression=CODEC
        )
        filesystem.create_file(self.spark, f"{self._markers}/{part.name}")
