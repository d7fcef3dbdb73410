"""Helpers for running vectorized functions on executors in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from panelscore.functions.columns import named

CHUNK_BYTES = 2 * 2**20


def map_values(
    df: DataFrame,
    value: Column,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to a non-null ``value`` column and return the ``keep`` and computed columns.

    ``result_ddl`` is the DDL schema of the computed columns, e.g. ``"size long, score double"``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_df = df.select(*map(named, passthrough_cols), value).toDF(
        *map(str, range(len(passthrough_cols))), "value"
    )
    schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        release_arrow_memory()
        result_arrays = [
            (
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )
            for values, arrow_type in zip(
                func(chunk["value"]), arrow_types, strict=True
            )
        ]
        return pa.record_batch(
            [*chunk.columns[:-1], *result_arrays], names=schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(process_chunk, split_batches(batches, "value", chunk_bytes))
        release_arrow_memory()

    return input_df.mapInArrow(process_partition, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which would otherwise be unavailable to NumPy."""
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that ``column`` exceeds ``chunk_bytes`` by at most one value."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        for start, end in pairwise(run_offsets(chunk_ids)):
            yield batch.slice(start, end - start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte buffer and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is deterministic across machines."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: word ``i`` is ``distinct[code[i]]``, from text ``owner[i]``."""

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(text_indices[is_non_empty], codes[is_non_empty], encoded.dictionary)
