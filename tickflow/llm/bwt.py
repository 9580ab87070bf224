"""Repeated substring detection in a byte string using the Burrows-Wheeler transform (BWT).

The string is treated as cyclic, so it needs no sentinel; the caller ignores positions whose substring crosses an end.
"""

import numpy as np

from tickflow.llm.arrays import changes, concat_ranges, run_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS
_INITIAL_DEPTH = 5


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007): each iteration sorts only the suffixes that are still tied.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"an index holds at most {MAX_BYTES} bytes")
    keys = np.zeros(size, np.int64)
    wrapped = np.resize(data, size + _INITIAL_DEPTH)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << 8 | wrapped[shift : shift + size]
    order = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    slots = tied = np.arange(size)
    sorted_depth = _INITIAL_DEPTH
    while True:
        packed = np.sort(keys << _POSITION_BITS | tied)
        order[slots] = tied = packed & (MAX_BYTES - 1)
        is_group_start = changes(packed >> _POSITION_BITS)
        ranks[tied] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if sorted_depth >= depth or not len(unresolved):
            return order
        slots, tied = slots[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] << _POSITION_BITS | ranks.take(
            tied + sorted_depth % size, mode="wrap"
        )
        sorted_depth *= 2


def find_lcp_boundaries(bwt: np.ndarray, min_length: int) -> np.ndarray:
    """Flag sorted suffixes whose longest common prefix (LCP) with the previous suffix is under ``min_length`` bytes.

    Follows Beller et al., "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler Transform" (2013).
    The frontier holds suffix array intervals for prefixes of the current length. Extending each interval backwards by
    every preceding byte gives the intervals for the next length. If an interval ends at a new boundary, the LCP there
    equals the previous length, and only those intervals stay in the frontier. LCP values are therefore found in
    increasing order, and the search stops at ``min_length``.
    """
    size = len(bwt)
    # Inverse LF mapping: row `i` of the sorted suffixes is row `inverse_lf[i]` with its preceding byte prepended.
    inverse_lf = np.argsort(bwt, kind="stable")
    first_bytes = bwt[inverse_lf].astype(np.int32)
    rank_keys = np.int32(first_bytes * size + inverse_lf)
    is_boundary = np.append(changes(first_bytes), True)
    lf_mapping = np.empty(size, np.int32)
    next_occurrence = np.empty(size, np.int32)
    lf_mapping[inverse_lf] = np.arange(size)
    # Rows that would extend to a known boundary are set to -1 so they are never selected again.
    next_occurrence[inverse_lf] = np.where(is_boundary[1:], -1, np.roll(inverse_lf, -1))

    boundaries = np.flatnonzero(is_boundary)
    lows, highs = boundaries[:-1], boundaries[1:]
    for _ in range(1, min_length):
        if not len(lows):
            break
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        last_occurrences = np.flatnonzero(
            next_occurrence[rows] >= np.repeat(highs, widths)
        )
        ends = rows[last_occurrences]
        starts = np.repeat(lows, widths)[last_occurrences]
        by_byte = np.argsort(bwt[ends], kind="stable")
        ends, starts = ends[by_byte], starts[by_byte]
        lows = np.searchsorted(
            rank_keys, np.int32(bwt[ends].astype(np.int32) * size + starts)
        )
        highs = lf_mapping[ends] + 1
        is_boundary[highs], next_occurrence[ends] = True, -1
    return is_boundary[:-1]


def find_repeat_starts(
    data: np.ndarray, weights: np.ndarray, min_length: int
) -> np.ndarray:
    """Return positions with positive weight whose ``min_length``-byte substring has a total weight of at least two."""
    order = suffix_array(data, min_length)
    group_offsets = run_offsets(find_lcp_boundaries(data[order - 1], min_length))
    sorted_weights = weights[order]
    totals = np.add.reduceat(sorted_weights, group_offsets[:-1], dtype=np.int64)
    return np.sort(
        order[np.repeat(totals > 1, np.diff(group_offsets)) & (sorted_weights > 0)]
    ).astype(np.int64)
