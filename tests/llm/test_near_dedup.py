"""Test LSH forest near-deduplication against brute-force pairwise comparison."""

import itertools
import random

import pyarrow.parquet as pq
import pytest

from panelscore.llm import near_dedup, queries
from panelscore.llm.near_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    nulls_last,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)

pytestmark = pytest.mark.together


def reference_near_dedup(rows, threshold_pct):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    components = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    for row, shingles, component in zip(rows, shingle_sets, components, strict=True):
        component_id = min((rows[index][0] for index in component), key=nulls_last)
        yield row[0], len(shingles), component_id, row[0] == component_id


def mutate_text(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text(5, 130).split()
    spans = [(0, 104), (0, 89), (16, 104), (7, 111), (14, 118), (21, 125)]
    rows = [
        (doc_id, " ".join(words[start:end]))
        for doc_id, (start, end) in enumerate(spans)
    ]
    rows += [
        (10, "Two  words"),
        (11, "two\nWORDS "),
        (12, "É"),
        (13, "é"),
        (14, "two words two"),
    ]
    rows += make_edge_case_rows()
    result_df = find_near_duplicates(
        documents(spark, rows), LshForestConfig(percent=85)
    )
    assert collect_sorted(result_df) == sort_rows(reference_near_dedup(rows, 85))


@pytest.mark.parametrize(
    ("session", "block_nodes"), [("cluster", 8), ("spark", 512)], indirect=["session"]
)
def test_matches_reference_on_dense_duplicate_cluster(session, block_nodes):
    rng = random.Random(block_nodes)
    texts = [generate_text(6, 150)]
    for _ in range(300):
        edited = mutate_text(
            rng.choice(texts[: rng.choice([1, 20, 300])]), rng, rng.randint(1, 3)
        )
        texts.append(edited[: len(edited) - rng.choice([0, 0, 30, 60])])
    rows = list(enumerate(texts[1:] + [texts[7]] * 100))
    config = LshForestConfig(percent=85, block_nodes=block_nodes)
    result_df = find_near_duplicates(documents(session, rows), config)
    assert collect_sorted(result_df) == sort_rows(reference_near_dedup(rows, 85))


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(cells, texts, config):
        candidate_counts.append(cells.count())
        return original_confirmed(cells, texts, config)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    rng = random.Random(0)
    base_text = generate_text(6, 150)
    rows = [(doc_id, mutate_text(base_text, rng, doc_id % 6)) for doc_id in range(6000)]
    result_df = find_near_duplicates(
        documents(spark, rows), LshForestConfig(percent=85, block_nodes=16)
    )
    assert result_df.filter("component_id = 0").count() >= 3000
    assert sum(candidate_counts) < 6 * len(rows)


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text(8, 100)
    rows = [
        (3, text + " end"),
        (2, text),
        (2, text),
        (None, text),
        (4, None),
        (5, ""),
        (6, "a"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and [
        row[0] for row in collect_sorted(deduped_df)
    ] == [2, 4, 5, 6]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_matches_reference_on_sample_corpus(spark, sample):
    docs = pq.read_table(f"{sample.folder}/documents.parquet").to_pydict()
    expected = reference_near_dedup(
        list(zip(docs["doc_id"], docs["text"], strict=True)), 85
    )
    assert collect_sorted(queries.near_duplicates(spark, sample.folder)) == sort_rows(
        expected
    )
