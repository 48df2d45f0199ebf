"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take tens of bytes per character, so texts are chunked to fit the CPU cache.
CHUNK_BYTES = 1 << 17
BYTES_PER_ROW = 64


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `chunk_bytes` bytes each, without splitting any text."""
    if len(texts):
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + BYTES_PER_ROW
        starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        yield from (
            slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])
        )


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of all batches in order, in chunks of about `chunk_bytes` bytes."""
    return (
        texts[chunk]
        for texts in batches
        for chunk in iter_chunk_slices(texts, chunk_bytes)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `iter_text_chunks`, but for record batches with a `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of adjacent ranges, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    run_starts = find_run_starts(values)
    return values[run_starts], np.diff(run_starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ranges(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack adjacent ranges of `values` into an Arrow binary array, one element per range."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_ranges(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of `pack_ranges` into a flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
