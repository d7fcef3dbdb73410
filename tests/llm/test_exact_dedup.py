"""Tests for block-based exact deduplication against a reference that groups by full text."""

import hashlib
import itertools
import re
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from panelscore.llm import queries
from panelscore.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    documents,
    sort_rows,
    nulls_last,
    make_edge_case_rows,
    collect_sorted,
)

pytestmark = pytest.mark.together


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        canonical_id, digest = (
            min(ids, key=nulls_last),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


def test_distinct_texts_with_shared_blocks_are_not_duplicates(session):
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("a🙂", repeat=size)
    ]
    rows = list(
        enumerate(
            texts + texts[::3] + ["a🙂a🙂a"] * 100 + ["a b", "a\n\t b", "a b ", "A b"]
        )
    )
    actual = find_exact_duplicates(
        documents(session, rows).repartition(5), block_chars=2
    )
    assert collect_sorted(actual) == sort_rows(reference_exact_dedup(rows))


def test_edge_case_rows_match_reference(spark):
    docs = documents(spark, make_edge_case_rows())
    assert collect_sorted(
        find_exact_duplicates(docs, block_chars=2**15)
    ) == sort_rows(reference_exact_dedup(make_edge_case_rows()))


def test_keeps_one_row_per_group_and_preserves_columns(session):
    rows = [
        (5, "a  b"),
        (7, "a b"),
        (5, "a  b"),
        (5, "c"),
        (None, "c"),
        (None, None),
        (8, "d"),
    ]
    docs = documents(session, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[:2] for row in collect_sorted(deduplicated)] == [
        (5, "a  b"),
        (5, "c"),
        (8, "d"),
        (None, None),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    docs = pq.read_table(f"{sample.folder}/documents.parquet")
    connection = duckdb.connect().register("documents", docs)
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted(queries.exact_duplicates(spark, sample.folder)) == sort_rows(
        expected
    )
