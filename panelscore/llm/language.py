"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily split into
the longest phrases that occur in the reference. The phrase count times the cost of encoding a
phrase for a reference of that length estimates the cross entropy. The language with the lowest
estimate is predicted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import named
from panelscore.llm.batches import map_values, to_byte_buffer
from panelscore.llm.documents import hash_uniform, sanitize_text
from panelscore.plans.joins import lookup

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a phrase.
LANE_BYTES = 512

_PASSAGE_PATTERN = r"[^\n]{1,256}+"
_SPACE, _PADDING = ord(" "), 0
_BYTE_TO_SYMBOL = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Matches a text's substrings using ``(state, byte, next state)`` transitions from state 0."""

    transitions: np.ndarray
    states: int
    text_bytes: int

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        edges: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = edges[state][byte]
            if max_length[target] > max_length[state] + 1:
                edges.append(dict(edges[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone = len(edges) - 1
                while state >= 0 and edges[state].get(byte) == target:
                    edges[state][byte] = clone
                    state = suffix_link[state]
        transitions = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(
            np.array(transitions, np.int32).reshape(-1, 3), len(edges), len(text)
        )

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: its text offset, plus one byte for a length or literal."""
        return math.log2(self.text_bytes + 1) + 8

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count phrases in each column of bytes. A byte missing from the reference is one phrase."""
        byte_to_symbol, transition_table = self._steps()
        state = np.zeros(lanes.shape[1], np.int32)
        counts = np.ones(lanes.shape[1], np.int32)
        for row in lanes:
            transition = transition_table.take(state + byte_to_symbol.take(row))
            counts += transition & 1
            state = transition >> 1
        return counts

    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-symbol map and a flat transition table indexed by state and symbol.

        Each entry is twice the next state's offset, plus 1 if a new phrase starts. Symbol 0 is
        padding. Symbol 1 is any unknown byte and leads to an extra state with no transitions.
        """
        source, byte, target = self.transitions.T
        alphabet = np.unique(byte)
        num_symbols = len(alphabet) + 2
        byte_to_symbol = np.ones(256, np.int32)
        byte_to_symbol[alphabet] = np.arange(2, num_symbols)
        byte_to_symbol[_PADDING] = 0
        root_transitions = np.full(num_symbols, 2 * num_symbols * self.states, np.int32)
        root_transitions[byte_to_symbol[byte[source == 0]]] = (
            2 * num_symbols * target[source == 0]
        )
        transition_table = np.tile(root_transitions + 1, (self.states + 1, 1))
        transition_table[0] = root_transitions
        transition_table[source, byte_to_symbol[byte]] = 2 * num_symbols * target
        transition_table[:, 0] = 0
        return byte_to_symbol, transition_table.ravel()


def fit_languages(
    labeled_docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_docs: int = 400,
    reference_bytes: int = 2**16,
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each language from labeled rows that contain at least one letter.

    About ``sample_docs`` distinct texts per language are sampled by hash. Distinct passages from
    across the sample are then taken in hash order to fill a reference of ``reference_bytes``.
    Only the references are collected to the driver. Duplicate texts count once.
    """
    valid_docs = labeled_docs.select(
        named(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    ).filter(F.col("language").isNotNull() & _has_letter(F.col("text")))
    text_counts = valid_docs.groupBy("language").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    sample_window = Window.partitionBy("language").orderBy(
        F.xxhash64("passage"), "passage"
    )
    passage_bytes = F.octet_length("passage") + 1
    references = (
        lookup(valid_docs, text_counts, "language")
        .filter(hash_uniform("text") * F.col("texts") <= sample_docs)
        .select(
            "language",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)),
        )
        .toDF("language", "passage")
        .filter(_has_letter(F.col("passage")))
        .distinct()
        .withColumn("start", F.sum(passage_bytes).over(sample_window) - passage_bytes)
        .filter(F.col("start") < reference_bytes)
        .groupBy("language")
        .agg(F.array_join(F.sort_array(F.collect_list("passage")), " "))
    )
    return {
        name: SuffixAutomaton.of(_normalize_bytes(pa.array([reference]))[0].tobytes())
        for name, reference in sorted(references.collect())
    }


def identify_languages(
    docs: DataFrame,
    languages: Mapping[str, SuffixAutomaton],
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row's full text as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the predicted language's normalized likelihood, where each additional phrase halves
    a language's likelihood. Ties are broken by language name. Text that is null or has no letters
    gets ``und`` with score 0, as does all text if ``languages`` is empty. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    names = sorted(languages)
    automata = [languages[name] for name in names]

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not names:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        costs = np.array([automaton.phrase_bits for automaton in automata])
        weighted_counts = phrase_counts(texts, automata) * (costs / costs.mean())
        min_counts = weighted_counts.min(axis=1)
        scores = 1 / np.exp2(min_counts[:, None] - weighted_counts).sum(axis=1)
        labels = np.array(names)[weighted_counts.argmin(axis=1)]
        return np.where(min_counts > 0, labels, UNDETERMINED), np.where(
            min_counts > 0, scores, 0.0
        )

    input_text = F.when(
        _has_letter(sanitize_text(text)), sanitize_text(text)
    ).otherwise("")
    output_schema = "lang_pred string, score double"
    return map_values(
        docs, input_text, predict_batch, output_schema, keep, chunk_bytes=4 * 2**20
    )


def phrase_counts(texts: pa.Array, automata: Sequence[SuffixAutomaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton."""
    data, sizes = _normalize_bytes(texts)
    lane_counts = -(-sizes // LANE_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), lane_counts)
    lane_in_text = (
        np.arange(len(text_idx)) - (np.cumsum(lane_counts) - lane_counts)[text_idx]
    )
    lanes = np.full((len(text_idx), LANE_BYTES), _PADDING, np.uint8)
    lanes[
        np.arange(LANE_BYTES) < (sizes[text_idx] - lane_in_text * LANE_BYTES)[:, None]
    ] = data
    transposed = np.ascontiguousarray(lanes.T)
    counts = [
        np.bincount(text_idx, automaton.count_phrases(transposed), len(texts))
        for automaton in automata
    ]
    return np.column_stack(counts)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse ASCII non-letter runs to one space; return bytes and sizes."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = _BYTE_TO_SYMBOL[data]
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    drop_mask[offsets] = False
    return data[~drop_mask[:-1]], np.diff(
        offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )
