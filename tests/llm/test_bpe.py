"""Tests for BPE encoding against tiktoken, and for the encode/decode round trip."""

import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelscore.llm import bpe, queries
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, collect_sorted

pytestmark = pytest.mark.together

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(queries.VOCABULARY_FILE)


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("  \n\t\x1c\xa0　'sltheaé1².!日🙂", max_size=30), min_size=1))
def test_pretokenization_matches_split_pattern_for_any_whitespace(
    vocabulary, expected_ids, texts
):
    expected = [expected_ids(text) for text in texts]
    assert bpe._encode_shard(pa.array(texts), vocabulary).to_pylist() == expected


@pytest.mark.parametrize("neighbour", ["a", "1", "!"])
def test_unicode_character_classes_match_tiktoken(neighbour):
    # A character's first byte merges with the neighbour if and only if both are in the same word.
    merges = {
        neighbour.encode() + byte: 256 + value
        for byte, value in BYTE_VOCABULARY.items()
    }
    probe_vocabulary = bpe.Vocabulary.of(BYTE_VOCABULARY | merges)
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x110000))
    text = "".join(f" {neighbour}{chr(code_point)}" for code_point in code_points)
    [ids] = bpe._encode_shard(pa.array([text]), probe_vocabulary)
    assert ids.values.equals(
        pa.array(make_reference_encoder(probe_vocabulary)(text), pa.int32())
    )


@pytest.mark.parametrize("seed", range(12))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(values)
        for size in (2, 3, 4)
        for values in itertools.product(b"ab", repeat=size)
    ]
    random_vocabulary = bpe.Vocabulary.of(
        BYTE_VOCABULARY | dict(zip(rng.sample(tokens, 18), itertools.count(256)))
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 25))) for _ in range(200)]
    expected = list(map(make_reference_encoder(random_vocabulary), texts))
    assert bpe._encode_shard(pa.array(texts), random_vocabulary).to_pylist() == expected


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, packed):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 20_001),
        (2, "<|endoftext|> isn't special"),
        (3, " " * 999),
    ]
    docs = documents(spark, rows)
    encoded = bpe.encode(docs, vocabulary, packed=packed, shard_bytes=1000).cache()
    tokenized_rows = [(row[0], expected_ids(row[1] or "")) for row in rows]
    expected = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        for doc_id, ids in tokenized_rows
    ]
    assert collect_sorted(encoded) == sort_rows(expected)
    decoded = bpe.decode(encoded, vocabulary)
    assert collect_sorted(decoded) == sort_rows(
        (row[0], (row[1] or "").encode()) for row in rows
    )


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(1, None), (2, [60_000])], "doc_id long, token_ids array<int>"
    )
    assert collect_sorted(bpe.decode(df.filter("doc_id = 1"), vocabulary)) == [(1, b"")]
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(df, vocabulary).collect()


def test_empty_input(spark):
    assert queries.summarize_tokenization(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample, vocabulary, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = pq.read_table(f"{sample.folder}/documents.parquet").to_pylist()
    assert collect_sorted(queries.bpe_round_trip(spark, sample.folder)) == sort_rows(
        map(build_expected_row, docs)
    )
