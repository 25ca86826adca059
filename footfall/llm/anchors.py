"""Split text into overlapping segments so that identical byte windows fall into segments with identical anchors.

Each window selects an anchor, a substring of just over half its length, based only on its own content. Adjacent
windows usually select the same anchor and together form a segment. Selection follows Groot Koerkamp and Pibiri,
"The mod-minimizer" (2024), which gives long anchors, and therefore few spurious matches, at a low density.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts
from footfall.llm.suffix_array import uint64_windows

MIN_WINDOW_BYTES = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 15
_NO_ANCHOR = -1


class Segments(NamedTuple):
    """Byte ranges of a text, each with the hash used as its partition key."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def only(self, mask: np.ndarray) -> Segments:
        return Segments(*(column[mask] for column in self))

    def content(self, data: np.ndarray) -> pa.BinaryArray:
        max_length = int(self.lengths.max(initial=1))
        padded = sliding_window_view(
            np.append(data, np.zeros(max_length, np.uint8)), max_length
        )[self.starts]
        flat_bytes = padded[np.arange(max_length) < self.lengths[:, None]]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32)),
            pa.py_buffer(flat_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def single_windows(self, data: np.ndarray, window: int) -> Segments:
        """Return one segment per window, keyed by the hash of all of its bytes."""
        starts = concat_ranges(self.starts, self.lengths - window + 1)
        return Segments(
            starts,
            np.full(len(starts), window),
            _hash_substrings(uint64_windows(data), starts, window),
        )


def split_into_segments(
    data: np.ndarray, separators: np.ndarray, window: int
) -> Segments:
    """Split `data` into segments that cover each separator-free window once. The last byte must be a separator."""
    uint64s = uint64_windows(data)
    num_candidates = (window - 6) // 2
    anchors = _select_anchors(uint64s, window, num_candidates)
    anchors[np.maximum(separators[:, None] - np.arange(window), 0)] = _NO_ANCHOR

    starts = find_run_starts(anchors)
    hashes = np.zeros(len(starts), np.uint64)
    is_valid = anchors[starts] != _NO_ANCHOR
    hashes[is_valid] = _hash_substrings(
        uint64s, anchors[starts[is_valid]], window - num_candidates + 1
    ) | np.uint64(1)
    # In periodic text the anchor shifts every few bytes but has the same content. Merge such segments up to a limit.
    is_boundary = np.zeros(len(starts), bool)
    is_boundary[find_run_starts(hashes)] = is_boundary[
        find_run_starts(starts // num_candidates)
    ] = True
    starts = starts[is_boundary]
    hashes = hashes[is_boundary]
    return Segments(
        starts, np.diff(starts, append=len(data)) + window - 1, hashes
    ).only(hashes != 0)


def _select_anchors(
    uint64s: np.ndarray, window: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor position: its start plus its minimum-hash t-mer's offset modulo `num_candidates`."""
    tmers_per_window = 2 * num_candidates
    unused_bits = np.uint64(64 - 8 * (window - tmers_per_window + 1))
    anchors = np.full(len(uint64s) - 1, _NO_ANCHOR, np.int32)
    indices = np.arange(_WINDOWS_PER_BATCH + tmers_per_window, dtype=np.uint32)
    for start in range(0, len(uint64s) - window, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, len(uint64s) - window - start)
        tmers = uint64s[start : start + count + tmers_per_window - 1] << unused_bits
        minima = (tmers * _HASH_MULTIPLIER) & np.uint64(0xFFFFFFFF00000000) | indices[
            : len(tmers)
        ]
        span = 1
        while span < tmers_per_window:
            step = min(span, tmers_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        offsets = minima.astype(np.uint32) - indices[:count]
        anchors[start : start + count] = (
            start
            + indices[:count]
            + np.minimum(offsets, offsets - np.uint32(num_candidates))
        )
    return anchors


def _hash_substrings(
    uint64s: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ uint64s[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
