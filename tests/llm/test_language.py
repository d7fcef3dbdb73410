"""Test cross-parsing against naive substring search and on held-out documents."""

import random

import pyarrow as pa
import pytest

from panelscore.llm import queries
from panelscore.llm.language import (
    LANE_BYTES,
    SuffixAutomaton,
    fit_languages,
    identify_languages,
    phrase_counts,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)

pytestmark = pytest.mark.together


def parse_phrases_greedily(text, reference):
    phrase_count = 0
    for chunk in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while chunk:
            size = 1
            while size < len(chunk) and chunk[: size + 1] in reference:
                size += 1
            phrase_count = phrase_count + 1
            chunk = chunk[size:]
    return phrase_count


@pytest.mark.parametrize("seed", range(4))
def test_phrase_counts_match_greedy_longest_match_parsing(seed):
    rng = random.Random(seed)
    reference = "".join(rng.choices("aabc", k=10 ** (seed + 1)))
    texts = [
        "".join(rng.choices("aaabbcz", k=size))
        for size in (0, 1, 2, 40, 512, 513, 1500)
    ]
    counts = phrase_counts(pa.array(texts), [SuffixAutomaton.of(reference.encode())])
    assert counts[:, 0].tolist() == [
        parse_phrases_greedily(text, reference) for text in texts
    ]


def test_scores_full_text_and_breaks_ties_by_language_name(spark):
    references = {"b": b"lala lulu", "a": b"lala lulu", "c": b"zork grik"}
    languages = {name: SuffixAutomaton.of(text) for name, text in references.items()}
    rows = [
        (1, "LALA lulu! " * 50),
        (2, "lala " * 2000 + "zork " * 3000),
        (3, "12 ?!"),
        (4, None),
    ]
    actual = collect_sorted(identify_languages(documents(spark, rows), languages))
    assert actual == [(1, "a", 0.5), (2, "c", 1.0), (3, "und", 0.0), (4, "und", 0.0)]


def test_handles_edge_cases_and_language_with_one_short_text(session):
    rows = [
        *make_edge_case_rows(),
        (1, "да нет", "ru"),
        (2, "?", "xx"),
        (3, "нет"),
        (4, generate_text(9, 20)),
    ]
    docs = documents(session, rows)
    languages = fit_languages(docs, reference_bytes=4000)
    assert list(languages) == ["en", "ru"] and languages["en"].text_bytes < 5000
    actual = identify_languages(docs, languages).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    predicted = {row.doc_id: row.lang_pred for row in actual}
    assert [predicted[doc_id] for doc_id in (3, 4, 9000, 9002, 9005)] == [
        "ru",
        "en",
        "und",
        "und",
        "en",
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    languages = fit_languages(documents(spark, []))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "a")]), languages)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), languages).count() == 0


def test_held_out_accuracy(spark, sample):
    docs = queries.read_table(spark, sample.folder, "documents")
    held_out_df = queries.document_languages(spark, sample.folder).filter("held_out")
    correct = [
        row.lang_pred == row.lang for row in held_out_df.join(docs, "doc_id").collect()
    ]
    assert len(correct) > 150 and sum(correct) > 0.93 * len(correct)
