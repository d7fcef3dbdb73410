"""Shared helpers for document tables: text sanitization, ordering and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import named
from panelscore.plans.joins import lookup, measure_size_with_metrics

WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(column_name).cast("string"), F.lit("")))


def document_key(id_column: str, text: str) -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids.

    Keys sort by id with nulls last, then by a 128-bit hash of the text. Only rows with the same
    id and text share a key.
    """
    return F.struct(
        named(id_column).isNull().alias("unnumbered"),
        named(id_column).alias("id"),
        F.xxhash64(named(text)).alias("high"),
        F.xxhash64(F.lit(1), named(text)).alias("low"),
    )


def fold(id_column: str, num_folds: int) -> Column:
    """Return the CRC-32 of the id as a string, modulo ``num_folds``, or null for a null id."""
    return F.crc32(named(id_column).cast("string")) % num_folds


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def select_kept_rows(docs: DataFrame, key: Column, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each key flagged as ``kept``.

    ``keep_flags`` has ``document`` (the key) and ``kept`` for every row of ``docs``. Only dropped
    or duplicate keys are joined, which avoids shuffling the text as long as there are few of them.
    """
    affected_keys, metrics = measure_size_with_metrics(
        keep_flags.groupBy("document", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    keyed_docs = docs.select(key.alias("document"), F.struct("*").alias("row"))
    result = lookup(keyed_docs, affected_keys, "document", "anti")
    if metrics["repeated"]:
        duplicates = lookup(
            keyed_docs, affected_keys.filtered(F.col("kept")), "document", "semi"
        )
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        result = result.unionByName(
            duplicates.groupBy("document").agg(canonical_row.alias("row"))
        )
    return result.select("row.*")
