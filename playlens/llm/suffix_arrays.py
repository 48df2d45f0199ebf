"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays.

A text is an array of non-negative integers terminated by a unique sentinel, 0. A suffix is S-type
if it sorts before the next suffix, and L-type otherwise. A leftmost S-type (LMS) suffix is an
S-type suffix preceded by an L-type suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playlens.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Induced sorting orders the LMS substrings regardless of the initial order of LMS positions.
    sorted_lms = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = sorted_lms[is_lms[sorted_lms]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the S-type mask. The symbol after a run of equal symbols determines the run's type."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    run_is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(run_is_s_type, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    by_start = np.empty(len(text), np.int32)
    by_start[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_start[sorted_lms]
    candidates = np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & (np.diff(text[sorted_lms]) == 0)
    )
    candidate_lengths = lengths[candidates]
    mismatches = (
        text[concat_ranges(sorted_lms[candidates], candidate_lengths)]
        != text[concat_ranges(sorted_lms[candidates + 1], candidate_lengths)]
    )
    is_new = np.ones(len(sorted_lms), bool)
    is_new[candidates + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(candidate_lengths)[:-1]
    )
    by_start[sorted_lms] = np.cumsum(is_new) - 1
    return by_start[lms_positions]


def _place_in_buckets(
    suffixes: np.ndarray,
    symbols: np.ndarray,
    bucket_heads: np.ndarray,
    order: np.ndarray,
):
    """Insert suffixes into their buckets' next free slots, in input order; return those slots."""
    indices = np.arange(len(suffixes))
    keys = symbols.astype(np.int64) << 32 | indices
    keys.sort()
    symbols = keys >> 32
    group_starts = indices.copy()
    group_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = bucket_heads[symbols] + (indices - np.maximum.accumulate(group_starts))
    order[slots] = suffixes[keys & 0xFFFFFFFF]
    np.maximum.at(bucket_heads, symbols, slots + 1)
    return slots


def _induction_pass(
    order: np.ndarray,
    bucket_heads: np.ndarray,
    pending_mask: np.ndarray,
    previous_symbols: np.ndarray,
) -> None:
    """Scan `order` from left to right, inserting each suffix's predecessor into its bucket.

    `previous_symbols` holds each predecessor's first symbol, or -1 to skip it in this pass. All
    slots before the next pending slot are final, so they are processed in one vectorized step.
    """
    pending_bytes = bytearray(pending_mask.tobytes() + b"\1")
    is_pending = np.frombuffer(pending_bytes, bool)
    cursor = 0
    while cursor < len(order):
        next_pending = pending_bytes.index(1, cursor)
        suffixes = order[cursor:next_pending]
        cursor = next_pending
        symbols = previous_symbols.take(suffixes)
        induced = (symbols >= 0).nonzero()[0]
        if len(induced):
            is_pending[
                _place_in_buckets(
                    suffixes[induced] - 1, symbols[induced], bucket_heads, order
                )
            ] = False


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from LMS positions in a forward pass, then S-type ones in reverse."""
    sizes = np.bincount(text * 2 + is_s_type, minlength=2 * int(text.max()) + 2)
    bucket_bounds = lengths_to_offsets(sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    previous_symbols = np.roll(text, 1)
    follows_s_type = np.roll(is_s_type, 1)
    previous_symbols[0] = -1

    # Empty slots hold suffix 0, which has no predecessor.
    order = np.zeros(len(text), np.int32)
    reversed_order = order[::-1]
    _place_in_buckets(
        lms_positions[::-1],
        text[lms_positions[::-1]],
        len(text) - bucket_bounds[1:],
        reversed_order,
    )
    _induction_pass(
        order,
        bucket_bounds[:-1].copy(),
        ~is_s_slot,
        previous_symbols | -follows_s_type.view(np.int8),
    )
    is_s_slot[0] = False
    previous_s_symbols = previous_symbols | (follows_s_type.view(np.int8) - 1)
    _induction_pass(
        reversed_order,
        len(text) - bucket_bounds[1:],
        is_s_slot[::-1],
        previous_s_symbols,
    )
    return order


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its lexicographic predecessor, in text order.

    If both are preceded by the same symbol, the value is one less than at the previous position.
    Only the remaining, irreducible values need comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.append(len(text), order[:-1])
    previous_symbols = np.append(np.roll(text, 1), np.int32(-1))
    irreducible = np.flatnonzero(
        previous_symbols[:-1] != previous_symbols[predecessors]
    )
    ends = np.zeros(len(text), np.int32)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    padded = np.append(text, np.full(len(text) + 1, -1, text.dtype))
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    offset = 0
    width = 1
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left_starts[active] + offset]
            != windows[right_starts[active] + offset]
        )
        lengths[active] = offset + mismatches.argmax(axis=1)
        active = active[~mismatches.any(axis=1)]
        offset = offset + width
        width = max(1, offset // 8)
    return lengths


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose substring of `length` symbols also occurs elsewhere."""
    order = suffix_array(text)
    is_repeated = permuted_lcp_array(text, order) >= length
    is_repeated[order[:-1][is_repeated[order[1:]]]] = True
    return is_repeated
