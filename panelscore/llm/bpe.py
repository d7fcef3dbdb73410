"""Byte-level BPE that applies merges to all words in a corpus shard at once.

Each task deduplicates the words in its shard and stores them as one linked list of byte tokens. An
inverted index maps each mergeable pair to its positions. Merges are applied in rank order,
vectorized over all positions, and only the adjacent pairs are reindexed. No shuffle is needed,
and a word that occurs a million times in a shard is merged only once.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from panelscore.functions.columns import named
from panelscore.llm.batches import (
    from_byte_buffer,
    map_values,
    to_byte_buffer,
    release_arrow_memory,
    run_offsets,
)
from panelscore.llm.documents import sanitize_text

# The characters with the Unicode property White_Space.
_WHITESPACE_CLASS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Sentinel for a missing token or merge. It is greater than every valid rank.
_NO_RANK = np.iinfo(np.int32).max
_SLICE_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, plus a sorted lookup table from token pairs to their merged rank.

    Merges never cross the boundary of a ``word_pattern`` match.
    """

    tokens: pa.Array
    byte_tokens: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    word_pattern: re.Pattern

    @classmethod
    def read(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = zip(
            *merges, (_NO_RANK << 32 | _NO_RANK, _NO_RANK), strict=True
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(
                [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
            ),
            np.array([ranks[byte] for byte in single_bytes], np.int32),
            np.array(pairs, np.int64),
            np.array(pair_ranks, np.int32),
            _compile_word_pattern(),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_RANK
        )

    def spell(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by ``offsets``, to bytes."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        _, byte_offsets, data = tokens.buffers()
        return from_byte_buffer(
            data or b"", np.frombuffer(byte_offsets, np.int32)[offsets - offsets[0]]
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Encode each row's full text as ``token_ids``, without special tokens.

    Null or empty text produces no ids. Duplicate rows are preserved, and empty input returns an
    empty DataFrame.

    Args:
        packed: return the ids as one binary value of little-endian unsigned 32-bit integers (the
            training shard format) instead of an array.
        round_trip: also decode the ids into a ``decoded`` column. Unlike a separate ``decode``
            call, this avoids a second Python process per task.
        shard_bytes: how many bytes of text a task encodes at once. This bounds memory usage,
            unless a single text is larger, and does not affect the result.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_shard(texts, vocabulary)
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy().astype(np.int64)
        if packed:
            ids = from_byte_buffer(
                flat_ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
            )
        return [ids, vocabulary.spell(flat_ids, offsets)] if round_trip else [ids]

    output_schema = "token_ids binary" if packed else "token_ids array<int>"
    output_schema += ", decoded binary" if round_trip else ""
    return map_values(
        docs, sanitize_text(text), encode_batch, output_schema, keep, shard_bytes
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, packed or in an array, into a binary ``decoded`` column.

    A null list is treated as empty. A null or out-of-vocabulary id fails the job.
    """
    packed = isinstance(df.select(named(token_ids)).schema[0].dataType, BinaryType)

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        if packed:
            data, offsets = to_byte_buffer(values)
            return [vocabulary.spell(data.view("<u4"), offsets // 4)]
        return [vocabulary.spell(values.flatten(), values.offsets.to_numpy())]

    empty_ids = F.lit(b"") if packed else F.array().cast("array<int>")
    return map_values(
        df,
        F.coalesce(named(token_ids), empty_ids),
        decode_batch,
        "decoded binary",
        keep,
    )


@cache
def _compile_word_pattern() -> re.Pattern:
    """Compile the GPT-2 pre-tokenization regex with explicit letter and digit ranges.

    Regex engines disagree on thousands of letters depending on their Unicode version. Arrow's
    tables match tiktoken's, and explicit ranges keep the pattern consistent across tasks.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))

    def to_ranges(mask: pa.Array) -> str:
        members = code_points[np.asarray(mask)]
        runs = pairwise(run_offsets(members - np.arange(len(members))))
        return "".join(
            f"{chr(members[start])}-{chr(members[end - 1])}" for start, end in runs
        )

    letter = to_ranges(pc.utf8_is_alpha(characters))
    digit = to_ranges(pc.utf8_is_numeric(characters))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{_WHITESPACE_CLASS}{letter}{digit}]+"
        f"|[{_WHITESPACE_CLASS}]+(?![^{_WHITESPACE_CLASS}])|[{_WHITESPACE_CLASS}]+"
    )


def _encode_shard(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    segments, text_offsets = _split_segments(texts)
    pattern = vocabulary.word_pattern
    distinct = segments.dictionary.cast(pa.large_string())
    # Python strings have high memory overhead, so convert one batch at a time.
    batches = (
        distinct.slice(start, _SLICE_SIZE)
        for start in range(0, len(distinct) + 1, _SLICE_SIZE)
    )
    word_batches = (
        map(pattern.findall, batch.to_numpy(zero_copy_only=False)) for batch in batches
    )
    segment_words = pa.concat_arrays(
        [pa.array(batch, pa.list_(pa.binary())) for batch in word_batches]
    )
    release_arrow_memory()
    words = segment_words.values.dictionary_encode()
    release_arrow_memory()
    word_token_ids = _BpeMerger(words.dictionary, vocabulary).run()
    segment_token_ids = _concat_lists(
        word_token_ids.take(words.indices), segment_words.offsets
    )
    return _concat_lists(segment_token_ids.take(segments.indices), text_offsets)


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries; return the segments and each text's segment offset.

    A space next to a visible ASCII character always starts a word. Splitting there lets the slow
    regex run on distinct segments only.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, text_offsets
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists delimited by ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _BpeMerger:
    """Merges words stored as sentinel-terminated linked lists of tokens, indexed by byte offset."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, self.borders = to_byte_buffer(words)
        starts, sentinel = self.borders[:-1], len(data)
        self.vocabulary = vocabulary
        self.token = np.append(vocabulary.byte_tokens[data], np.int32(_NO_RANK))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = self.before + 2
        self.before[starts] = self.after[self.borders - 1] = sentinel

        # A word found in the vocabulary becomes one token, even if merges would not produce it.
        word_ranks = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NO_RANK).to_numpy()
        )
        is_token = word_ranks != _NO_RANK
        self.token[:-1][np.repeat(is_token, np.diff(self.borders))] = _NO_RANK
        self.token[starts[is_token]] = word_ranks[is_token]

        self.pair_rank = np.full(sentinel + 1, _NO_RANK, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, sentinel, _PAIR_BATCH_SIZE):
            self._index(
                np.arange(
                    start, min(start + _PAIR_BATCH_SIZE, sentinel), dtype=np.int32
                )
            )

    def run(self) -> pa.ListArray:
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.positions.pop(rank))
            valid_positions = np.sort(candidates[self.pair_rank[candidates] == rank])
            if len(valid_positions):
                self._merge(rank, valid_positions[run_offsets(valid_positions)[:-1]])
        token_positions = np.flatnonzero(self.token != _NO_RANK)
        offsets = np.searchsorted(token_positions, self.borders).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.token[token_positions])

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Any previous entries for them become stale."""
        ranks = self.vocabulary.rank_of(
            self.token[positions], self.token[self.after[positions]]
        )
        self.pair_rank[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        positions, ranks = positions[order], ranks[order]
        for start, end in pairwise(run_offsets(ranks).tolist()):
            rank = int(ranks[start])
            if rank not in self.positions:
                heapq.heappush(self.due, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        # When pairs overlap, as in "aaaa", merge every other one starting from the left.
        idx = np.arange(len(candidates))
        overlaps = np.append(False, self.after[candidates[:-1]] == candidates[1:])
        positions = candidates[
            (idx - np.maximum.accumulate(np.where(overlaps, 0, idx))) % 2 == 0
        ]
        word_idx = np.searchsorted(self.borders, positions, side="right")
        if self._enables_earlier_merge(
            rank, positions[:-1][word_idx[:-1] == word_idx[1:]]
        ):
            positions = positions[run_offsets(word_idx)[:-1]]

        right_positions = self.after[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.pair_rank[right_positions] = _NO_RANK
        self.after[positions] = self.after[right_positions]
        self.before[self.after[positions]] = positions
        self._index(np.concatenate([candidates, self.before[positions]]))

    def _enables_earlier_merge(self, rank: int, positions: np.ndarray) -> bool:
        """Check whether a merge may create a pair with priority over the word's next ``rank`` pair.

        This only happens with edited vocabulary ranks. Each word then gets one merge at a time.
        """
        if not len(positions):
            return False
        merged = np.full(len(positions), rank)
        left = np.concatenate([self.token[self.before[positions]], merged, merged])
        right = np.concatenate(
            [merged, merged, self.token[self.after[self.after[positions]]]]
        )
        return bool((self.vocabulary.rank_of(left, right) < rank).any())
