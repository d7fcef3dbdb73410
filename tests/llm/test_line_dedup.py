"""Test line-window deduplication against a sequential reference implementation."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from panelscore.llm import queries
from panelscore.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, collect_sorted

pytestmark = pytest.mark.together


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(lines), len(removed_indices)


def test_matches_reference_on_random_lines_with_frequent_passage(session):
    rng = random.Random(0)
    line_pool = ["", " ", "a", " a\r", *"bcdefg"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(300)]
    rows = [
        (doc_id, text + "\nx\ny\nz" * (doc_id % 3 == 0))
        for doc_id, text in enumerate(texts)
    ]
    result_df = remove_repeated_lines(documents(session, rows).repartition(4))
    assert collect_sorted(result_df.drop("removed_spans")) == sort_rows(
        reference_line_dedup(rows)
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (2, "new\na\nb\n\nc\nd\nown\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
    ]
    rows += [(None, "a\nb\nc"), (3, "a\nb"), (4, None)]
    assert collect_sorted(remove_repeated_lines(documents(spark, rows))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "new\nown", 10, 8, [(1, 6), (7, 10)]),
        (3, "a\nb", 2, 0, []),
        (4, None, 0, 0, []),
        (None, "", 3, 3, [(0, 3)]),
    ]


def test_handles_edge_cases_and_document_with_many_lines(spark):
    passage = "\n".join(map(str, range(40_000)))
    result_df = remove_repeated_lines(
        documents(spark, [*make_edge_case_rows(), (1, f"{passage}\n{passage}")])
    )
    expected = [row[:2] for row in make_edge_case_rows()] + [(1, passage)]
    assert collect_sorted(result_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_matches_sql_on_sample_corpus(spark, sample):
    docs = pq.read_table(f"{sample.folder}/documents.parquet")
    connection = duckdb.connect().register("documents", docs)
    expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert collect_sorted(
        queries.deduplicated_lines(spark, sample.folder)
    ) == sort_rows(expected)
