"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "value row document size score kept name count pattern draw node lines 0 a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnst", k=5)) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows; trailing fields are optional."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    table = pa.Table.from_pylist(records or [{}], SCHEMA)
    df = spark.createDataFrame(table).filter(F.lit(bool(rows)))
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    long_text = generate_text(1, 40_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "é" * 5000,
        long_text,
        long_text + " more",
        "🙂 日本語\r\nx\x00y\x85",
    ]
    rows = [(first_id + offset, text, "en", "web") for offset, text in enumerate(texts)]
    return rows + [
        (first_id + 20, generate_text(2, 30), None, None),
        (first_id + 20, generate_text(2, 30), None, None),
        (first_id + 20, generate_text(3, 30), "en", "web"),
        (None, generate_text(3, 30), "en", "web"),
        (None, generate_text(4, 30), None, "books"),
    ]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
