"""An append-only Parquet table for streaming micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.plans.joins import lookup, measure_size, find_unmatched
from panelscore.plans.ranges import find_covering_ranges, within
from panelscore.sources.parts import VersionedTable


class BatchLog(VersionedTable):
    """A log of all batches' rows, sorted by an ``identity`` column that increases in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: str = "seq",
        fold: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, "_batch bigint", identity, fold)
        self.identity = identity

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        self._add(
            batch_id,
            rows.to(self.schema).withColumn("_batch", F.lit(batch_id).cast("long")),
        )
        latest_part_df = self._scan(self._live_parts(before=batch_id + 1)[:1])
        return latest_part_df.filter(F.col("_batch") == batch_id).drop("_batch")

    def append_new(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Deduplicate a batch, within itself and against earlier batches, then ``append`` it."""
        return self.append(
            batch_id, deduplicate_batch(rows, self.read(batch_id), self.identity)
        )

    def read(self, before: float = math.inf) -> DataFrame:
        return self._scan(self._live_parts(before)).drop("_batch")


def deduplicate_batch(
    batch_df: DataFrame, history_df: DataFrame, identity: str
) -> DataFrame:
    """Return one row for each ``identity`` value in the batch that is not in ``history_df``.

    The history is scanned only in the batch's ID ranges, and only its matching rows are shuffled.
    Duplicates within the batch are combined map-side before the shuffle; with a stateful streaming
    ``dropDuplicates``, a burst of them would all go to one task. When few IDs are duplicated, only
    the rows with those IDs are shuffled.
    """
    duplicate_ids = (
        batch_df.groupBy(identity)
        .count()
        .filter("count > 1")
        .select(identity, F.lit(False))
    )
    if (existing_ids := _find_existing_ids(batch_df, history_df, identity)) is not None:
        duplicate_ids = duplicate_ids.union(existing_ids.select(identity, F.lit(True)))
    sized_ids = measure_size(duplicate_ids.toDF("_doubtful", "_seen"))

    def deduplicate(rows: DataFrame) -> DataFrame:
        distinct_df = rows.dropDuplicates([identity])
        seen_ids = sized_ids.rows.filter("_seen").select(
            F.col("_doubtful").alias(identity)
        )
        return (
            distinct_df
            if existing_ids is None
            else find_unmatched(distinct_df, seen_ids, identity)
        )

    if not sized_ids.fits_broadcast():
        return deduplicate(batch_df)
    is_duplicate = F.col(identity).eqNullSafe(F.col("_doubtful"))
    unique_df, duplicates_df = (
        batch_df.join(F.broadcast(sized_ids.rows), is_duplicate, how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate(duplicates_df))


def _find_existing_ids(
    batch_df: DataFrame, history_df: DataFrame, identity: str
) -> DataFrame | None:
    """Return the batch's IDs that already exist in the history, or None if no overlap is possible."""
    if not history_df.inputFiles():
        return None
    id_col = F.col(identity)
    history_ids = history_df.select(identity).filter(
        within(id_col, find_covering_ranges(batch_df, id_col))
    )
    max_id = history_ids.agg(F.max(identity)).first()[0]
    if max_id is None:
        return None
    candidate_ids = batch_df.select(identity).filter(id_col <= max_id).distinct()
    return lookup(history_ids, candidate_ids, identity, "semi")
