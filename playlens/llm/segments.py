"""Minimizer-based text segmentation, which gives identical byte windows the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends
only on the window's bytes. Adjacent windows usually share an anchor, and such a run is a segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from playlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    find_run_starts,
)
from playlens.llm.rows import ROW_KEY_TYPE

_SEGMENTS_SCHEMA = (
    f"row {ROW_KEY_TYPE}, start bigint, windows bigint, "
    "anchor bigint, digest bigint, recurs boolean"
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the increments that grow `width` to `target_width`, at most doubling it each time."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _string_hashes(content: bytes, length: int) -> np.ndarray:
    """Hash the substring of `length` bytes at each position. `length` must be at least 8."""
    hashes = mix64(np.ndarray(len(content) - 7, "<u8", content, strides=(1,)))
    for step in _steps(8, length):
        hashes = hashes[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * step) ^ hashes[step:]
        hashes ^= hashes >> 29
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _segment_batch(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    content = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    hashes = _string_hashes(content, anchor_bytes)
    anchors = _sliding_minima(hashes, window_bytes - anchor_bytes + 1)
    anchor_hits = np.flatnonzero(anchors == hashes[window_bytes - anchor_bytes :])
    last_window_starts = offsets[1:] - window_bytes
    boundaries = np.unique(
        np.concatenate([find_run_starts(anchors), offsets[:-1], last_window_starts + 1])
    )
    # Periodic text can keep the same anchor indefinitely, so split long runs further.
    split_counts = -(-np.diff(boundaries) // window_bytes)
    starts = (
        np.repeat(boundaries[:-1], split_counts)
        + concat_ranges(np.zeros_like(split_counts), split_counts) * window_bytes
    )
    window_counts = np.diff(starts, append=boundaries[-1])
    row_idx = offsets.searchsorted(starts, side="right") - 1
    in_bounds = starts <= last_window_starts[row_idx]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    row_idx = row_idx[in_bounds]
    byte_ranges = zip(
        starts.tolist(), (starts + window_counts + window_bytes - 1).tolist()
    )
    digests = np.array(
        [xxh3_64_intdigest(content[start:end]) for start, end in byte_ranges], np.uint64
    )
    return pa.record_batch(
        {
            "row": batch["row"].take(row_idx),
            "start": starts - offsets[row_idx] + batch["start"].to_numpy()[row_idx],
            "windows": window_counts,
            "anchor": anchors[starts].view(np.int64),
            "digest": digests.view(np.int64),
            "recurs": anchor_hits.searchsorted(starts + window_counts)
            > anchor_hits.searchsorted(starts + 1),
        }
    )


def split_into_segments(
    fragments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Segment each binary `text` fragment, which begins at byte `start` of document `row`.

    Each window belongs to exactly one segment, described by the `start` of its first window, its
    number of `windows`, their `anchor`, and a `digest` of all its bytes. Two windows in the same
    segment can be equal only if the anchor `recurs` in it.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _segment_batch(batch, window_bytes, anchor_bytes)
            for batch in iter_row_chunks(batches)
        )

    eligible_fragments = fragments.select("row", "start", "text").filter(
        F.length("text") >= window_bytes
    )
    return eligible_fragments.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)
