"""Passage deduplication using sliding windows of consecutive lines.

Only window fingerprints are shuffled to find duplicates, and they are aggregated map-side first,
so a passage shared by a third of all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import named
from panelscore.llm.documents import WHITESPACE, document_key
from panelscore.plans.joins import lookup
from panelscore.plans.materialize import store


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    window_lines: int = 3,
) -> DataFrame:
    """Remove every run of ``window_lines`` lines that already occurred earlier in the corpus.

    Lines are split on line feeds and trimmed for comparison. Blank lines do not count toward a
    window and are only removed from inside one. Occurrences are ordered by id with nulls last, then
    by position within the document. A line is removed if any duplicate window covers it.

    Returns one row per input row: its id, the remaining ``text``, the original ``n_lines``,
    ``n_removed``, and ``removed_spans`` as zero-based, end-exclusive line ranges. Text with too few
    lines is unchanged, and null text stays null with zero lines. Rows with the same id and text are
    treated as one document and get the same result. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    doc_lines = docs.select(
        document_key(id_column, text).alias("document"),
        F.split(named(text).cast("string"), "\n").alias("lines"),
    )
    duplicate_lines = _find_duplicate_lines(
        store(_fingerprint_windows(doc_lines, window_lines))
    )
    lines, removed = F.col("lines"), F.col("removed")
    remaining = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed)
    return (
        lookup(doc_lines, duplicate_lines, "document", "left")
        .withColumn("removed", F.coalesce(removed, F.array().cast("array<int>")))
        .select(
            F.col("document.id").alias(id_column),
            F.array_join(F.transform(remaining, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
            F.array_size(removed).cast("long").alias("n_removed"),
            _merge_into_spans(removed).alias("removed_spans"),
        )
    )


def _fingerprint_windows(doc_lines: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's 128-bit ``fingerprint`` and its ``first`` and ``last`` line numbers."""

    def trim_and_index(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITESPACE)).alias("line"), line_number.alias("number")
        )

    def build_window(first_line: Column, index: Column) -> Column:
        entries = [nonblank_lines[index + offset] for offset in range(window_lines)]
        return F.struct(
            F.unhex(
                F.md5(F.concat_ws("\n", *(entry["line"] for entry in entries)))
            ).alias("fingerprint"),
            first_line["number"].alias("first"),
            entries[-1]["number"].alias("last"),
        )

    nonblank_lines = F.col("filled")
    nonblank_expr = F.filter(
        F.transform("lines", trim_and_index), lambda entry: entry["line"] != ""
    )
    starts = F.slice(
        nonblank_lines,
        1,
        F.greatest(F.array_size(nonblank_lines) - window_lines + 1, F.lit(0)),
    )
    return doc_lines.select("document", nonblank_expr.alias("filled")).select(
        "document", F.inline(F.transform(starts, build_window))
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return each document's sorted line numbers covered by windows that occurred earlier."""
    position = F.struct("document", "first")
    duplicate_fingerprints = (
        windows.groupBy("fingerprint")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    line_numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    return (
        lookup(windows, duplicate_fingerprints, "fingerprint")
        .filter(position != F.col("earliest"))
        .groupBy("document")
        .agg(F.sort_array(F.array_distinct(line_numbers)).alias("removed"))
    )


def _merge_into_spans(line_numbers: Column) -> Column:
    """Merge sorted line numbers into contiguous, end-exclusive ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            line_numbers,
            lambda n, i: ~F.get(line_numbers, i + step).eqNullSafe(n + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
