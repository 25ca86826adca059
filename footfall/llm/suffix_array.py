"""Build the suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array for one shard of text.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from footfall.llm.ragged import concat_ranges, find_run_starts

_EMPTY_SLOT = -1
_MAX_SCAN_BLOCK = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte string, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """For each text position, return the LCP length in bytes of its suffix and the previous one in `suffix_array`."""
    size = len(data)
    phi = np.full(size, size, np.int32)
    phi[suffix_array[1:]] = suffix_array[:-1]

    # An LCP value is reducible if the suffix pair one position to the left matches in its first byte: both matches
    # then end at the same offset. Only irreducible pairs are compared, eight bytes at a time.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (phi[1:] == phi[:-1] + 1) & (
        data[:-1] == data.take(phi[:-1], mode="clip")
    )
    positions = np.flatnonzero(~is_reducible)
    windows = uint64_windows(data)
    match_ends = np.zeros(size, np.int64)
    cursors = positions
    prev_cursors = phi[positions].astype(np.int64)
    while len(positions):
        diff_bits = windows[cursors] ^ windows[prev_cursors]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(cursors, prev_cursors))
        match_ends[positions] = cursors + step
        active = np.flatnonzero(step == 8)
        positions = positions[active]
        cursors = cursors[active] + 8
        prev_cursors = prev_cursors[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset, including `len(data)`, as a little-endian uint64."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text`, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    approx_order = buckets.induce(lms_positions[_stable_argsort(text[lms_positions])])
    sorted_lms = approx_order[is_lms.take(approx_order)]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    all_unique = ranks.max() + 1 == len(ranks)
    return buckets.induce(
        sorted_lms if all_unique else lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). The symbol after a run determines the whole run's type."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (from one leftmost S-type position to the next), in text order."""
    position_to_index = np.empty(len(text), np.int32)
    position_to_index[lms_positions] = np.arange(len(lms_positions))
    lms_indices = position_to_index.take(sorted_lms)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(lms_indices) + 1

    differs_from_prev = np.append(False, lengths[1:] != lengths[:-1])
    unresolved = np.flatnonzero(~differs_from_prev)[1:]
    depth = 0
    while len(unresolved):
        mismatch = text.take(sorted_lms[unresolved] + depth) != text.take(
            sorted_lms[unresolved - 1] + depth
        )
        differs_from_prev[unresolved] = mismatch
        depth += 1
        unresolved = unresolved[~mismatch & (lengths[unresolved] > depth)]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(differs_from_prev)
    return ranks


class _Buckets:
    """Bucket layout of the suffix array: one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        sub_bucket_sizes = np.bincount(
            2 * text + is_s_type, minlength=2 * text.max() + 2
        )
        self._is_smaller_slot = np.repeat(
            np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes
        )
        self._ends = np.cumsum(sub_bucket_sizes)[1::2]
        self._larger_before = np.append(
            np.int32(_EMPTY_SLOT), np.where(is_s_type, _EMPTY_SLOT, text)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(_EMPTY_SLOT), np.where(is_s_type, text, _EMPTY_SLOT)[:-1]
        )

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order from LMS suffixes in bucket order: L-type left to right, then S-type right to left."""
        # Suffix 0 has no predecessor, so it serves as a placeholder in the slots that the first scan must skip.
        suffix_array = self._is_smaller_slot.astype(np.int32) + _EMPTY_SLOT
        lms_per_bucket = np.bincount(
            self._text.take(lms_suffixes), minlength=len(self._ends)
        )
        suffix_array[concat_ranges(self._ends - lms_per_bucket, lms_per_bucket)] = (
            lms_suffixes
        )
        _induce_sort(suffix_array, self._larger_before, np.append(0, self._ends[:-1]))
        suffix_array[1:][self._is_smaller_slot[1:]] = _EMPTY_SLOT
        reversed_array = suffix_array[::-1].copy()
        _induce_sort(
            reversed_array, self._smaller_before, len(suffix_array) - self._ends
        )
        return reversed_array[::-1].copy()


def _induce_sort(
    suffix_array: np.ndarray, predecessor_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffix_array` once, appending each suffix's predecessor to its bucket, always ahead of the scan position.

    Suffixes before the first empty slot are independent of each other, so they are processed as one vectorized block.
    """
    cursor = 0
    block_size = 1
    indices = np.arange(_MAX_SCAN_BLOCK)
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + block_size]
        first_empty = block.argmin()
        if block[first_empty] == _EMPTY_SLOT:
            block = block[:first_empty]
        cursor = cursor + len(block)
        block_size = min(4 * len(block) + 1024, _MAX_SCAN_BLOCK)

        sort_keys = np.sort(
            predecessor_buckets.take(block).astype(np.int64) << 32
            | indices[: len(block)]
        )
        sort_keys = sort_keys[sort_keys.searchsorted(0) :]
        buckets = sort_keys >> 32
        positions = indices[: len(sort_keys)]
        run_starts = find_run_starts(buckets)
        bucket_heads[buckets[run_starts]] -= run_starts
        slots = bucket_heads[buckets] + positions
        suffix_array[slots] = block[sort_keys & 0xFFFFFFFF] - 1
        np.maximum.at(bucket_heads, buckets, slots + 1)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )
