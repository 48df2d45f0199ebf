"""Vectorized case folding and word hashing for batches of texts stored as one code point array."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from playlens.llm.arrays import mix64, lengths_to_offsets, find_true_runs

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000
_SURROGATES = slice(0xD800, 0xE000)
_BASE = 0xD1342543DE82EF95
# Polynomial hashes modulo 2**64 collide on certain patterns of about a thousand characters.
_MAX_POLYNOMIAL_LENGTH = 32


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CaseFolder:
    """Lowercases characters in the regex character class `kept` and maps all others to 0."""

    def __init__(self, kept: str, normalize_digits: bool = False) -> None:
        code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
        code_points[_SURROGATES] = 0
        characters = code_points.tobytes().decode("utf-32-le")
        lowercased = pc.utf8_lower(characters).as_py()
        if normalize_digits:
            lowercased = regex.sub(r"\d", "0", lowercased)
        folded = _to_code_points(lowercased)
        self._table = np.zeros_like(code_points)
        for match in regex.finditer(f"{kept}+", characters):
            self._table[match.start() : match.end()] = folded[
                match.start() : match.end()
            ]
        self._powers = np.empty((2, 0), np.uint64)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated folded texts, each zero-padded at both ends, and their offsets."""
        code_points = _to_code_points("".join(f" {text} " for text in texts))
        offsets = lengths_to_offsets(
            np.array([len(text) + 2 for text in texts], np.int64)
        )
        return self._table.take(code_points, mode="clip"), offsets

    def hashed_words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word and the word count per text. Faster than `Words`."""
        folded, offsets = self(texts)
        if len(folded) > self._powers.shape[1]:
            bases = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
            self._powers = np.broadcast_to(bases, (2, len(folded) * 5 // 4)).cumprod(
                axis=1
            )
        powers, inverses = self._powers[:, : len(folded)]
        starts, ends = find_true_runs(folded != 0)
        sums = powers * folded
        np.cumsum(sums, out=sums)
        hashes = mix64(
            np.diff(sums.take(ends - 1), prepend=np.uint64(0)) * inverses.take(starts)
        )
        for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH).tolist():
            hashes[i] = xxh3_64_intdigest(folded[starts[i] : ends[i]])
        return hashes, np.diff(starts.searchsorted(offsets))

    def words(self, text: str) -> list[str]:
        """Split a single text into case-folded words."""
        folded = np.maximum(
            self._table.take(_to_code_points(text), mode="clip"), ord(" ")
        )
        return folded.tobytes().decode("utf-32-le").split()


class Words:
    """Word spans in a case-folded array, defined as runs of non-zero code points."""

    def __init__(self, folded: np.ndarray) -> None:
        self.starts, self.ends = find_true_runs(folded != 0)
        word_offsets = np.concatenate([[0], self.starts])
        positions = np.arange(len(folded))
        positions -= np.repeat(word_offsets, np.diff(word_offsets, append=len(folded)))
        positions <<= 32
        positions |= folded
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(mix64(positions.view(np.uint64)), out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first `prefix` characters if set."""
        ends = (
            self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        )
        return self._sums[ends] - self._sums[self.starts]
