"""A byte-level BPE vocabulary with vectorised merging over batches of words."""

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.arrays import to_list_array, lengths_to_offsets, find_run_starts

NONE = -1


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is both its id and its merge priority.

    Two tokens can merge whenever their concatenated bytes form another token.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array([*pairs, (2**63 - 1, NONE)]).T.copy()

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NONE` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._pair_ranks[indices], NONE)

    def spell(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word as token ids. A word in the vocabulary maps directly to its id."""
        word_ids = pc.index_in(words, self.tokens)
        single_tokens = to_list_array(np.arange(len(words) + 1), word_ids)
        return pc.if_else(
            word_ids.is_valid(), single_tokens, _MergeReplayer(self, words).run()
        )

    def join(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        tokens = to_list_array(
            lengths_to_offsets(lengths),
            self.tokens.take(pc.if_else(in_range, flat_ids, None)),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


class _MergeReplayer:
    """Apply BPE merges to words stored as linked lists of tokens.

    An inverted index maps each merge rank to the positions of its pairs. Entries invalidated by
    another merge stay in the index and are skipped when their rank is processed. Each array ends
    with a sentinel entry, addressed by position `NONE`.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray) -> None:
        self.vocabulary = vocabulary
        self.offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        self.token = np.append(vocabulary.byte_ids[word_bytes], np.int32(NONE))
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = NONE
        self.due = np.full_like(self.token, NONE)
        self.index: dict[int, list[np.ndarray]] = {}
        self.turns: list[int] = []
        self._file_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        while self.turns:
            rank = heapq.heappop(self.turns)
            positions = np.concatenate(self.index.pop(rank))
            valid_positions = positions[self.due[positions] == rank]
            if len(valid_positions):
                self._merge(rank, self._ready(rank, np.sort(valid_positions)))
        is_active = self.token != NONE
        return to_list_array(
            lengths_to_offsets(is_active)[self.offsets], self.token[is_active]
        )

    def _file_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        self.due[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == NONE) :]
        ranks, positions = ranks[order], positions[order]
        run_starts = find_run_starts(ranks)
        bounds = pairwise([*run_starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), bounds):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.turns, rank)
            self.index[rank].append(positions[start:end])

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select pairs of this rank whose batch merge is equivalent to merging left to right."""
        if len(positions) == 1:
            return positions
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        disjoint = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

        new_ids = np.full(len(disjoint), rank)
        follows_merge = np.append(
            False, self.after[disjoint[:-1]] == self.before[disjoint[1:]]
        )
        prev_ids = np.where(follows_merge, rank, self.token[self.before[disjoint]])
        next_ids = self.token[self.after[self.after[disjoint]]]
        new_ranks = self.vocabulary.merged(
            np.append(prev_ids, new_ids), np.append(new_ids, next_ids)
        )
        if not np.any((new_ranks != NONE) & (new_ranks < rank)):
            return disjoint
        # A new pair would take priority over the rest of this rank, so merge only once per word.
        leftmost = find_run_starts(self.offsets.searchsorted(positions, side="right"))
        self._file_pairs(np.delete(positions, leftmost))
        return positions[leftmost]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.due[right_positions] = NONE
        self.after[positions] = self.after[right_positions]
        self.before[self.after[positions]] = positions
        prev_positions = self.before[positions]
        is_unmerged = (prev_positions != NONE) & (
            prev_positions != np.append(NONE, positions[:-1])
        )
        self._file_pairs(np.append(prev_positions[is_unmerged], positions))
