"""Shuffle large numbers of narrow rows as compressed Parquet blobs for processing with Arrow.

Spark's row-based shuffle format is several times larger than compressed columnar data. Here each
row is assigned a partition label, and a task emits one Parquet blob (the ``parcel`` column) per
target partition for every ``get_max_task_rows`` rows it reads. The encoding is lossless.

The UDFs are closures so that executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.steps import constant_array
from panelscore.plans.materialize import CODEC
from panelscore.plans.skew import get_max_task_rows

PARTITION_COLUMN = "_part"
PACKED_SCHEMA = f"{PARTITION_COLUMN} long, parcel binary"

TableFunction = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class PartitionLabels:
    """Labels that hash to distinct partitions.

    With consecutive integers, hash collisions would leave about a third of the partitions empty.
    """

    count: int
    labels: Sequence[int]

    @classmethod
    def of(cls, spark: SparkSession, num_partitions: int) -> PartitionLabels:
        candidates = spark.range(20 * num_partitions, numPartitions=1)
        labels = dict(
            candidates.select(F.pmod(F.hash("id"), num_partitions), "id").collect()
        )
        return cls(num_partitions, sorted(labels.values()))

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: int) -> PartitionLabels:
        """Create at least one label per core, each for at most about ``get_max_task_rows`` rows."""
        min_partitions = math.ceil(row_count / get_max_task_rows(spark))
        return cls.of(spark, max(spark.sparkContext.defaultParallelism, min_partitions))

    def by(self, *keys: Column | str) -> Column:
        """Return a ``PARTITION_COLUMN`` expression that maps equal keys to the same label."""
        index = F.pmod(F.xxhash64(*keys), len(self.labels)).cast("int")
        return F.get(constant_array(self.labels, "long"), index).alias(PARTITION_COLUMN)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Repartition and group rows or packed blobs so that each label gets its own task."""
        return df.repartition(self.count, PARTITION_COLUMN).groupBy(PARTITION_COLUMN)


def pack_rows(df: DataFrame, preprocess: TableFunction | None = None) -> DataFrame:
    """Pack rows into Parquet blobs by ``PARTITION_COLUMN``.

    ``preprocess`` can sort or filter each chunk of rows before it is packed.
    """
    pack = make_packer()
    chunk_size = get_max_task_rows(df.sparkSession)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield pa.Table.from_batches(buffer)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from pack(preprocess(chunk) if preprocess else chunk).to_batches()

    return df.mapInArrow(pack_batches, PACKED_SCHEMA)


def make_packer() -> TableFunction:
    """Return a function that packs a non-empty table into one blob per partition label.

    Row order is preserved within each blob.
    """

    def encode(table: pa.Table) -> bytes:
        integer_columns = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        parquet.write_table(
            table,
            sink := pa.BufferOutputStream(),
            compression=CODEC,
            column_encoding=dict.fromkeys(integer_columns, "BYTE_STREAM_SPLIT"),
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    def pack(table: pa.Table) -> pa.Table:
        row_labels = table[PARTITION_COLUMN].to_numpy()
        payload = table.drop_columns(PARTITION_COLUMN).combine_chunks()
        order = np.argsort(row_labels, kind="stable")
        labels, starts = np.unique(row_labels[order], return_index=True)
        blobs = [
            encode(payload.take(indices)) for indices in np.split(order, starts[1:])
        ]
        return pa.table({PARTITION_COLUMN: labels, "parcel": blobs})

    return pack


def make_unpacker() -> TableFunction:
    """Return a function that unpacks blobs into a single table without ``PARTITION_COLUMN``."""

    def unpack(blobs: pa.Table) -> pa.Table:
        files = (
            parquet.ParquetFile(pa.BufferReader(blob.as_buffer()))
            for blob in blobs["parcel"]
        )
        return pa.concat_tables(file.read(use_threads=False) for file in files)

    return unpack


def make_vector_codec() -> (
    tuple[Callable[[np.ndarray], bytes], Callable[[bytes], np.ndarray]]
):
    """Return functions to compress an array as doubles and restore it, flattened and bit-exact."""

    def compress(values: np.ndarray) -> bytes:
        # Split into byte planes: signs and exponents only compress when separate from mantissas.
        planes = (
            np.ascontiguousarray(values, float).ravel().view(np.uint8).reshape(-1, 8).T
        )
        return planes.size.to_bytes(8, "big") + pa.compress(
            planes.tobytes(), CODEC, asbytes=True
        )

    def decompress(data: bytes) -> np.ndarray:
        planes = pa.decompress(data[8:], int.from_bytes(data[:8], "big"), CODEC)
        return np.frombuffer(planes, np.uint8).reshape(8, -1).T.flatten().view(float)

    return compress, decompress
