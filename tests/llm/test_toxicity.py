"""Test the toxicity factorization machine on held-out texts. The toxic words are synthetic."""

import random

import pytest

from panelscore.errors import ConvergenceWarning
from panelscore.llm import queries
from panelscore.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)

pytestmark = pytest.mark.together


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_learns_pairwise_interactions_that_linear_model_misses(spark):
    rng = random.Random(0)
    rows, labels = [], []
    for doc_id in range(1200):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = (
            ("grok", "snur")[insult],
            generate_text(doc_id, 8),
            ("elf", "orc")[group],
        )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(insult == group)))
    docs = documents(spark, rows)

    def compute_accuracy(config):
        model = fit_toxicity(docs, make_labels_df(spark, labels[:900]), config)
        scores = dict(score_toxicity(docs, model).collect())
        return (
            sum((scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[900:])
            / 300
        )

    assert compute_accuracy(TrainingConfig()) > 0.97
    assert compute_accuracy(TrainingConfig(factors=0)) < 0.8


def test_distinguishes_unseen_toxic_variants_from_benign_words_with_same_prefix(spark):
    stems = ("grokle", "grokfu")
    rows = [
        (doc_id, f"{generate_text(doc_id, 12)} {stems[doc_id % 2]}{doc_id}")
        for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    )
    filtered_df = drop_toxic(docs.where("doc_id >= 300"), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(300, 400, 2)
    )


def test_distinguishes_repeated_word_from_single_occurrence(spark):
    rows = [
        (doc_id, f"grok {generate_text(doc_id, 12)}" + " Grok!" * (doc_id % 4))
        for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs,
        make_labels_df(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]),
    )
    filtered_df = drop_toxic(docs.where("doc_id >= 300"), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(300, 400, 4)
    )


def test_handles_edge_cases_and_toxic_word_at_end_of_long_text(session):
    rows = [
        (doc_id, generate_text(doc_id, 20) + " grokface" * (doc_id % 2))
        for doc_id in range(100)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)]
    labels += [
        (1, 1),
        (3, 0),
        (None, 1),
        (9000, 0),
        (9002, None),
        (9005, 7),
        (9020, 0),
        (-5, 1),
    ]
    rows += [*make_edge_case_rows(), (500, generate_text(7, 50_000) + " “GROKFACE”!")]
    docs = documents(session, rows)
    filtered_df = drop_toxic(docs, fit_toxicity(docs, make_labels_df(session, labels)))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if "grokface" not in str(row[1]).lower()
    ]


def test_scores_are_neutral_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    for labels in ([], [(1, 1)]):
        model = fit_toxicity(docs, make_labels_df(spark, labels))
        assert collect_sorted(score_toxicity(docs, model)) == [(1, 0.5), (2, 0.5)]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_warns_when_training_does_not_converge(spark, recwarn):
    docs = documents(spark, [(1, "a b"), (2, "a c")])
    model = fit_toxicity(
        docs, make_labels_df(spark, [(1, 0), (2, 1)]), TrainingConfig(max_steps=2)
    )
    assert model.steps == 2 and recwarn.pop(ConvergenceWarning)


def test_held_out_accuracy(spark, sample):
    labels = queries.read_table(spark, sample.folder, "labels")
    held_out_df = queries.toxicity_scores(spark, sample.folder).where("held_out")
    positive_rates = (
        held_out_df.join(labels, "doc_id")
        .toPandas()
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.03
