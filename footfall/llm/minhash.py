"""Executor-side helpers for word shingles: MinHash signatures, a Bayesian pruning test and exact Jaccard similarity."""

import math

import numpy as np
import pyarrow as pa

from footfall.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from footfall.llm.words import TokenizedTexts, hash_strings

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_BATCH = 1 << 18


def compute_signatures(texts: pa.Array, width: int, hashes: int) -> np.ndarray:
    """Return one row per text with `hashes` MinHash values over its shingles, each XOR-folded to 16 bits."""
    tokens = TokenizedTexts.of(texts)
    padded, starts, counts = _build_shingle_layout(
        tokens, hash_strings(tokens.vocabulary)[tokens.codes], width
    )
    shingles = np.ones(len(starts), np.uint64)
    for position in range(width):
        shingles = (shingles + padded[starts + position]) * _HASH_MULTIPLIER
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)

    multipliers = hash_strings(pa.array(map(str, range(hashes)))).astype(
        np.uint32
    ) | np.uint32(1)
    text_offsets = lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(shingles)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), text_offsets
            )
            for multiplier in multipliers
        ],
        1,
    )
    return (min_hashes ^ min_hashes >> np.uint32(16)).astype(np.uint16)


def probability_above_threshold(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability that the similarity is at least `threshold`, assuming a uniform prior.

    The posterior is Beta(matches + 1, mismatches + 1), whose upper tail is computed here as a binomial sum.
    """
    n_trials, p_mismatch = compared + 1, 1 - threshold
    return sum(
        math.comb(n_trials, k) * threshold**k * p_mismatch ** (n_trials - k)
        for k in range(matches + 1)
    )


def min_required_matches(threshold: float, tolerance: float, compared: int) -> int:
    """Return how many of `compared` hashes must match for a pair to avoid pruning. A full match always passes."""
    passing_counts = (
        k
        for k in range(compared)
        if probability_above_threshold(threshold, k, compared) >= tolerance
    )
    return next(passing_counts, compared)


def compute_exact_jaccard(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of the shingle sets for each pair of texts, without hashing the shingles."""
    tokens = TokenizedTexts.of(texts)
    padded, starts, counts = _build_shingle_layout(
        tokens, tokens.codes.astype(np.int64) + 1, width
    )
    shingles = np.zeros(len(starts), np.int64)
    for position in range(width):
        prefixes = pa.array(shingles << 32 | padded[starts + position])
        shingles = prefixes.dictionary_encode().indices.to_numpy().astype(np.int64)
    row_shingle_keys = (
        pa.array(parent_indices(counts) << 32 | shingles).unique().to_numpy()
    )
    rows = row_shingle_keys >> 32
    shingles = row_shingle_keys & 0xFFFFFFFF
    set_sizes = np.bincount(rows)

    # Only shingles that occur in at least two texts can be in an intersection, so the bitsets omit the rest.
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    bits = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    intersection_sizes = np.empty(len(left), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // bitsets.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _build_shingle_layout(
    tokens: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token values zero-padded after each text, the shingle start offsets and the shingle count per text."""
    counts = tokens.counts
    padded = np.zeros(len(values) + width * tokens.n_texts, values.dtype)
    padded[np.arange(len(values)) + width * tokens.rows] = values
    n_shingles = np.maximum(counts - width + 1, 1)
    return (
        padded,
        concat_ranges(lengths_to_offsets(counts + width)[:-1], n_shingles),
        n_shingles,
    )
