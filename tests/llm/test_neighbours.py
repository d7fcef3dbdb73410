"""Test vantage-point tree search against brute-force nearest neighbours."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelscore.llm import queries
from panelscore.llm.neighbours import SearchConfig, VantageTree, find_nearest_neighbours

pytestmark = pytest.mark.together

SMALL_SEARCH = SearchConfig(
    neighbours=5, relaxation=1, shard_rows=150, block_rows=20, leaf_rows=8
)


def search(spark, rows, config):
    ids, vectors = zip(*rows, strict=True)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    df = spark.createDataFrame(table).withColumns(
        {"id": F.lit(1), "score": F.lit("extra")}
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), config)
    return sorted(map(tuple, result_df.collect()))


def brute_force_neighbours(vectors, k):
    vectors = vectors.astype(np.float32).astype(np.float64)
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_unrelaxed_search_is_exact_with_unequal_norms_and_duplicates(session):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 3)) * rng.lognormal(0, 0.5, (900, 1))
    vectors[::3] = 4 * vectors[1]
    actual = search(session, enumerate(vectors.tolist()), SMALL_SEARCH)
    assert actual == list(brute_force_neighbours(vectors, 5))


@pytest.mark.parametrize("width", [4, 16])
def test_default_relaxation_maintains_recall(spark, width):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, width)) * rng.lognormal(0, 0.5, (1500, 1))
    config = replace(SearchConfig(), shard_rows=300, leaf_rows=32)
    actual = search(spark, enumerate(vectors.tolist()), config)
    assert (
        len(actual) == 75 * 20
        and compute_recall(actual, brute_force_neighbours(vectors, 20)) >= 0.9
    )


def test_small_search_radius_prunes_most_leaves():
    points = np.random.default_rng(2).normal(size=(4000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = VantageTree.fit(points, 64)
    visits = [
        sum(
            len(query_indices)
            for _, query_indices in tree.visit(points[:100], np.full(100, radius))
        )
        for radius in (0.02, 0.1, 2.0)
    ]
    assert 100 <= visits[0] < visits[1] < 640 and visits[2] == 6400


def test_handles_edge_cases(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (3, [-1.0, 0.0, 5.0]),
        (None, [5.0, 5.0]),
        *zip(range(20, 200, 20), invalid_vectors),
    ]
    assert search(spark, rows, SMALL_SEARCH) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


def test_returns_no_rows_without_valid_vectors(spark):
    assert search(spark, [(0, None)], SMALL_SEARCH) == []


def test_recall_on_sample_corpus(spark, sample):
    table = pq.read_table(f"{sample.folder}/embeddings.parquet").sort_by("vec_id")
    expected = list(
        brute_force_neighbours(np.array(table["embedding"].to_pylist()), 20)
    )
    actual = queries.embedding_neighbours(spark, sample.folder).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
