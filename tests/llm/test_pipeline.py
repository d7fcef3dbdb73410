"""Test the pipeline end to end on a corpus with known defects. The toxic word is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from panelscore.plans.materialize import store
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

pytestmark = pytest.mark.together


def write_corpus(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (doc_id, generate_text(100 + doc_id, 60), "en", "abc"[doc_id % 3])
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, generate_text(100 + doc_id, 60) + " grokface")
        for doc_id in range(60, 90)
    ]
    rows += [
        (90, rows[0][1].replace(" ", "\n")),
        (91, rows[1][1] + " more"),
        *make_edge_case_rows(),
    ]
    folder = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id >= 60)) for doc_id in range(80)]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes or name == "bpe"
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    assert id_counts[0] - id_counts[1] == Counter(range(60, 90))
    assert id_counts[1] - id_counts[2] == Counter([90, 9001, 9002, 9020, None])
    assert id_counts[2] - id_counts[3] == Counter([91, 9006])
    assert id_counts[4].keys() <= id_counts[3].keys() and id_counts[4][2] == 2
    assert (
        id_counts[5] == id_counts[4]
        and docs.filter("length(token_ids) <> 4 * n_tokens").isEmpty()
    )


def test_handles_empty_corpus(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert tokens.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert tokens.count() == 0
