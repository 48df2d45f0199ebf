"""Line similarity: candidate filtering by word overlap and verification by word edit distance."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, takewhile
from operator import eq

import numpy as np
import pyarrow as pa

from playlens.llm.arrays import (
    to_list_array,
    count_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

BITMAP_LONGS = 6
RANK_BITS = 6
MAX_RANK = 2**RANK_BITS - 1
OUTER_SEGMENTS = 5
OUTER_WORDS = 4
INNER_WORDS = 5
MAX_BIT_PARALLEL_WORDS = 4096
MAX_PAIRWISE_LINES = 6
SEGMENT_KINDS = ("outer", "inner")

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_word_bitmaps(words: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a bitmap per line, setting one bit per word. An unset bit proves a word is absent."""
    size = 64 * BITMAP_LONGS
    words = words.view(np.int64)
    bits = np.zeros(len(lengths) * size, bool)
    # In NumPy, floor division by a constant is much faster than modulo.
    bits[
        np.repeat(np.arange(0, len(bits), size), lengths)
        + (words - words // size * size)
    ] = True
    return to_list_array(
        np.arange(len(lengths) + 1) * BITMAP_LONGS, np.packbits(bits).view(np.int64)
    )


def flag_candidate_lines(
    group_ids: np.ndarray, lengths: np.ndarray, bitmaps: np.ndarray, min_percent: int
) -> np.ndarray:
    """Flag lines that may have a similar line in their group, based on bitmap overlap.

    Lines must be sorted by group and length, with one column per line in `bitmaps`. Each line is
    compared only with lines of compatible length, stopping at the first match.
    """
    group_keys = group_ids.astype(np.int64) << 40
    sort_keys = group_keys + lengths
    other_ids = sort_keys.searchsorted(group_keys + lengths * min_percent // 100)
    ends = sort_keys.searchsorted(
        group_keys + lengths * 100 // min_percent, side="right"
    )
    collisions = lengths - np.bitwise_count(bitmaps).sum(axis=0, dtype=np.int64)
    min_overlap = (lengths * min_percent + 99) // 100
    is_candidate = np.zeros(len(lengths), bool)
    line_ids = np.arange(len(lengths))
    while len(line_ids):
        bound = np.minimum(collisions[line_ids], collisions[other_ids])
        for block in bitmaps:
            bound += np.bitwise_count(block[line_ids] & block[other_ids])
        is_match = (bound >= min_overlap[np.maximum(line_ids, other_ids)]) & (
            line_ids != other_ids
        )
        is_candidate[line_ids[is_match]] = True
        is_pending = ~is_match & (other_ids + 1 < ends[line_ids])
        line_ids = line_ids[is_pending]
        other_ids = other_ids[is_pending] + 1
    return is_candidate


def hash_phrases(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each position, ignoring line boundaries."""
    hashes = words
    for offset in range(1, width):
        hashes = mix64(hashes) + np.roll(words, -offset)
    return hashes.view(np.int64)


def iter_segment_keys(
    words: np.ndarray,
    lengths: np.ndarray,
    max_lengths: np.ndarray,
    max_edits: np.ndarray,
    kinds: Sequence[str] = SEGMENT_KINDS,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield line indices, join keys, and a mask of the keys that are their line's own segments.

    A line of n words has `max_edits[n]` + 1 non-overlapping segments. Within that edit distance,
    at least one segment is unchanged, with no more edits than segments on either side of it (Li et
    al., 2011). Each line therefore also emits probe keys at every position to which a segment of a
    line of up to `max_lengths` words could have shifted. Any two similar lines then share a key
    that is a segment of the longer one.

    Outer segments are taken alternately from the start and end of the line. They can only shift
    slightly, so the key includes the segment index. This leaves room for wider inner segments,
    which match at any position.
    """
    line_starts = lengths_to_offsets(lengths)[:-1]
    sizes = np.arange(len(max_edits))
    num_segments = np.where(max_edits > 0, max_edits + 1, 0)
    outer_len = np.minimum(sizes // num_segments.clip(1), OUTER_WORDS)
    num_inner = (num_segments - OUTER_SEGMENTS).clip(0)
    inner_len = np.minimum(
        (sizes - OUTER_SEGMENTS * outer_len) // num_inner.clip(1), INNER_WORDS
    )

    def iter_probe_lines(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for width in np.unique(widths[widths > 0]).tolist():
            prefix_counts = lengths_to_offsets(widths == width)
            yield width, np.flatnonzero(
                prefix_counts[max_lengths + 1] > prefix_counts[lengths]
            )

    def hash_keys(
        index: int, line_ids: np.ndarray, pos: np.ndarray, width: int
    ) -> np.ndarray:
        hashes = np.full(len(line_ids), index + 1, np.uint64)
        starts = line_starts[line_ids] + pos
        for offset in range(width):
            hashes *= _WORD_HASH_MULTIPLIER
            hashes += words[offset:].take(starts)
        return mix64(hashes)

    for index in range(OUTER_SEGMENTS if "outer" in kinds else 0):
        num_preceding, from_end = divmod(index, 2)
        widths = np.where(num_segments > index, outer_len, 0)
        for width, line_ids in iter_probe_lines(widths):
            edge_offsets = num_preceding * width + np.arange(
                -num_preceding, num_preceding + 1
            )
            line_idx, offset_idx = np.nonzero(
                edge_offsets + width <= lengths[line_ids, None]
            )
            line_ids, edge_offsets = line_ids[line_idx], edge_offsets[offset_idx]
            pos = lengths[line_ids] - edge_offsets - width if from_end else edge_offsets
            is_own = (edge_offsets == num_preceding * width) & (
                widths[lengths[line_ids]] == width
            )
            yield line_ids, hash_keys(index, line_ids, pos, width), is_own

    if "inner" not in kinds:
        return
    num_leading, widths = (OUTER_SEGMENTS + 1) // 2, np.where(
        num_inner > 0, inner_len, 0
    )
    for width, line_ids in iter_probe_lines(widths):
        min_outer = outer_len[widths == width].min() - 1
        counts = (lengths[line_ids] - OUTER_SEGMENTS * min_outer - width + 1).clip(0)
        line_len = lengths[line_ids]
        offsets = lengths_to_offsets(counts)
        n_own = num_inner[line_len] * (widths[line_len] == width)
        first_own = offsets[:-1] + num_leading * (outer_len[line_len] - min_outer)
        is_own = np.zeros(offsets[-1], bool)
        is_own[
            first_own.repeat(n_own) + width * concat_ranges(np.zeros_like(n_own), n_own)
        ] = True
        line_ids, pos = np.repeat(line_ids, counts), concat_ranges(
            num_leading * min_outer, counts
        )
        yield line_ids, hash_keys(OUTER_SEGMENTS, line_ids, pos, width), is_own


def flag_prefix_phrases(
    ranks: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray, width: int
) -> np.ndarray:
    """Flag the phrases of each line to use for prefix filtering.

    Phrases are flagged up to the lowest rank that includes `max_edits` + 1 non-overlapping ones.
    An edit changes at most one of these, so at least one also occurs in any line within
    `max_edits`. Of two such lines, the one with the lower rank cutoff therefore has a phrase that
    is flagged in both. If a line has too few phrases, all are flagged. `ranks` holds the rank of
    the phrase starting at each word; any ranking works as long as equal phrases have equal ranks.
    """
    offsets = lengths_to_offsets(lengths)
    in_bounds = np.arange(offsets[-1]) + width <= np.repeat(offsets[1:], lengths)
    ranks = np.where(in_bounds, ranks.clip(0, MAX_RANK), MAX_RANK + 1).astype(np.uint8)
    # Regex matches never overlap, and greedily taking the leftmost maximises their number.
    pattern = re.compile(b"\1" + b"." * (width - 1))
    replacement = b"\1".ljust(width, b"\0")
    cutoffs = np.full(len(lengths), MAX_RANK, np.uint8)
    for bit in reversed(range(RANK_BITS)):
        trial_cutoffs = cutoffs - (1 << bit)
        mask = pattern.sub(
            replacement, (ranks <= np.repeat(trial_cutoffs, lengths)).tobytes()
        )
        num_disjoint = np.add.reduceat(
            np.frombuffer(mask, np.uint8), offsets[:-1], dtype=np.int32
        )
        cutoffs = np.where(num_disjoint > max_edits, trial_cutoffs, cutoffs)
    return ranks <= np.repeat(cutoffs, lengths)


def _common_prefix_length(left: Iterable, right: Iterable) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Each column of the edit matrix is stored as bit vectors of its positive and negative deltas.
    """
    match_masks: dict[str, int] = {}
    for i, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    vert_pos = full_mask = (1 << len(left)) - 1
    vert_neg = 0
    for word in right:
        matches = match_masks.get(word, 0)
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((diag_zero & vert_pos) << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _aligns_greedily(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether a greedy alignment with two-word lookahead stays within `max_edits`.

    This is sufficient for most near-duplicates.
    """
    i = 0
    j = 0
    left_len = len(left)
    right_len = len(right)
    while i < left_len and j < right_len:
        if left[i] != right[j]:
            if (max_edits := max_edits - 1) < 0:
                return False
            if left[i + 1 : i + 3] == right[j : j + 2]:
                j -= 1
            elif left[i : i + 2] == right[j + 1 : j + 3]:
                i -= 1
        i, j = i + 1, j + 1
    return left_len - i + right_len - j <= max_edits


def within_edits(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    prefix = _common_prefix_length(left, right)
    suffix = _common_prefix_length(reversed(left[prefix:]), reversed(right[prefix:]))
    left = left[prefix : len(left) - suffix]
    right = right[prefix : len(right) - suffix]
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= max_edits or _aligns_greedily(left, right, max_edits):
        return True
    if len(longer) - (Counter(shorter) & Counter(longer)).total() > max_edits:
        return False
    if len(longer) <= MAX_BIT_PARALLEL_WORDS:
        return _edit_distance(longer, shorter) <= max_edits
    return within_edits_diagonal(left, right, max_edits)


def within_edits_diagonal(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Equivalent to `within_edits`, in near-linear time for long, similar sequences.

    For each edit count, track the furthest row reached on each diagonal of the edit matrix
    (Ukkonen, 1985).
    """
    target_diag = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous = furthest
        furthest = {}
        slack = max_edits - edits
        for diag in range(
            max(-edits, target_diag - slack), min(edits, target_diag + slack) + 1
        ):
            substitution = previous.get(diag, -2) + 1
            deletion = previous.get(diag + 1, -2) + 1
            row = max(substitution, deletion, previous.get(diag - 1, -1))
            end = min(len(left), len(right) - diag)
            while row < end and left[row] == right[row + diag]:
                row += 1
            furthest[diag] = row
        if furthest.get(target_diag, -1) >= len(left):
            return True
    return False


class _WordBags:
    """Bag-of-words index that stores each line as its difference from the majority word set.

    Text shared by most lines therefore adds no cost when comparing one line with all others.
    """

    def __init__(self, lines: Sequence[np.ndarray]) -> None:
        count = len(lines)
        self._lengths = np.array([*map(len, lines)])
        words = np.int64(
            pa.array(np.concatenate(lines)).dictionary_encode().indices.to_numpy()
        )
        keys = np.sort(words << 32 | np.repeat(np.arange(count), self._lengths))
        distinct, freqs = count_sorted(keys)
        # Give each repeated occurrence of a word within a line its own word id.
        base_ids = lengths_to_offsets(
            np.maximum.reduceat(freqs, find_run_starts(distinct >> 32))
        )
        words = concat_ranges(base_ids[distinct >> 32], freqs)
        majority = np.flatnonzero(2 * np.bincount(words) > count)[
            :, None
        ] << 32 | np.arange(count)
        diff_keys = np.setxor1d(
            words << 32 | np.uint32(keys), majority.ravel(), assume_unique=True
        )
        words = diff_keys >> 32
        self._lines = diff_keys & 0xFFFFFFFF
        self._offsets = lengths_to_offsets(np.bincount(words))
        self.differences = np.bincount(self._lines, minlength=count)
        self._words = np.sort(self._lines << 32 | words) & 0xFFFFFFFF
        self._firsts = lengths_to_offsets(self.differences).tolist()

    def least_edits(self, line: int) -> np.ndarray:
        """Return a lower bound on the edit distance from `line` to every line.

        The bound is the number of words in the longer line that are missing from the shorter one.
        """
        words = self._words[self._firsts[line] : self._firsts[line + 1]]
        starts = self._offsets[words]
        postings = self._lines[concat_ranges(starts, self._offsets[words + 1] - starts)]
        diffs = self.differences - 2 * np.bincount(
            postings, minlength=len(self._lengths)
        )
        return (
            diffs + self.differences[line] + np.abs(self._lengths - self._lengths[line])
        ) // 2


def _cluster_pairwise(
    lines: Sequence[list[int]], max_edits: Sequence[int]
) -> list[int]:
    labels = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        threshold = max(max_edits[i], max_edits[j])
        if labels[i] != labels[j] and within_edits(lines[i], lines[j], threshold):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def cluster_similar_lines(
    lines: Sequence[np.ndarray], max_edits: Sequence[int], max_misses: int
) -> list[int] | None:
    """Return a cluster label per line, giving the same clusters as an all-pairs comparison.

    Each pair uses the larger of its two `max_edits` thresholds. The line closest to the majority
    word set is compared with all others first, followed by each line still outside its cluster.
    Edit distance is checked only for pairs that pass the bag-of-words lower bound, stopping at the
    first match in each cluster. Return None if more than `max_misses` of these checks fail.
    """
    if len(lines) <= MAX_PAIRWISE_LINES:
        return _cluster_pairwise([line.tolist() for line in lines], max_edits)
    bags = _WordBags(lines)
    max_edits = np.asarray(max_edits)
    labels = np.arange(len(lines))
    unvisited = np.ones(len(lines), bool)
    pivot_order = bags.differences.argsort(kind="stable").tolist()
    for pivot in pivot_order:
        if pivot != pivot_order[0] and labels[pivot] == labels[pivot_order[0]]:
            continue
        unvisited[pivot], thresholds = False, np.maximum(max_edits, max_edits[pivot])
        excess = bags.least_edits(pivot) - thresholds
        candidates = np.flatnonzero(
            unvisited & (excess <= 0) & (labels != labels[pivot])
        )
        if not len(candidates):
            continue
        candidates = candidates[excess[candidates].argsort(kind="stable")]
        pivot_words = lines[pivot].tolist()
        matched_labels = set()
        for candidate, label in zip(candidates.tolist(), labels[candidates].tolist()):
            if label in matched_labels:
                continue
            if within_edits(
                pivot_words, lines[candidate].tolist(), int(thresholds[candidate])
            ):
                matched_labels.add(label)
            elif (max_misses := max_misses - 1) < 0:
                return None
        if matched_labels:
            labels[np.isin(labels, list(matched_labels))] = labels[pivot]
    return labels.tolist()
