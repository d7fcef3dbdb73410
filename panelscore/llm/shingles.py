"""Task-local helpers for word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelscore.llm.batches import EncodedWords, hash_strings, run_offsets

# Odd multiplier for combining hashes: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owner, minlength=len(texts))
    # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
    num_positions = len(words.code) + width * len(texts)
    padded = np.zeros(num_positions + width, np.uint64)
    word_hashes = hash_strings(words.distinct)
    padded[np.arange(len(words.code)) + width * words.owner] = word_hashes[words.code]
    shingles = combine_hashes(
        [padded[offset : offset + num_positions] for offset in range(width)]
    )

    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    combined = np.zeros(parts[-1].shape, np.uint64)
    for part in parts:
        combined += part
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def compute_minhashes(
    sets: Sequence[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` MinHash values per set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    multipliers = hash_strings(pa.array([f"{seed}:{i}" for i in range(num_hashes)]))
    minima = np.zeros((num_hashes, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(
        minima, multipliers.astype(np.uint32) | np.uint32(1), strict=True
    ):
        np.multiply(elements, multiplier, out=permuted)
        row[sizes > 0] = np.minimum.reduceat(permuted, starts)
    return minima.T


def find_spanning_edges(
    sets: Sequence[np.ndarray], is_probe: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Connect each probe to all sets with at least ``threshold_pct`` percent Jaccard similarity.

    Edges are pairs of indices into ``sets``. They form a spanning forest of the connected
    components, so there are fewer edges than sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    doc_freq = np.diff(run_offsets(elements[order]))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    is_candidate = (
        100 * np.bincount(set_idx, minlength=len(sets)) >= threshold_pct * sizes
    )
    probes = np.flatnonzero(is_candidate & is_probe)
    if not len(probes) or is_candidate.sum() < 2:
        return

    # Only elements in multiple sets can be in an intersection. Process them in chunks.
    num_shared = np.count_nonzero(doc_freq > 1)
    col_idx = np.repeat(np.arange(num_shared), doc_freq[doc_freq > 1])
    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    chunk_size = min(num_shared, _MAX_MATRIX_CELLS // len(sets) + 1)
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        membership = np.zeros((len(sets), chunk_size), np.float32)
        membership[set_idx[chunk], col_idx[chunk] - start] = 1
        overlaps += (membership[probes] @ membership.T).astype(np.int64)

    is_similar = 100 * overlaps >= threshold_pct * (
        sizes[probes, None] + sizes - overlaps
    )
    root = np.arange(len(sets))
    for probe, neighbour_mask in zip(probes, is_similar, strict=True):
        should_merge = np.zeros(len(sets), bool)
        should_merge[root[neighbour_mask]] = True
        root[should_merge[root]] = root[probe]
    for node in np.flatnonzero(root != np.arange(len(sets))):
        yield root[node], node
