"""Exact substring deduplication of a corpus, using sharded suffix arrays.

1. Split texts into segments and keep only their hashes. A segment whose anchor occurs once cannot
   contain a repeat and is filtered out.
2. Group identical segments into equivalence classes, each represented by its first and last
   occurrence. Searching a passage then costs the same whether it has two copies or a billion.
3. Shard the representatives' bytes, colocating segments with the same anchor. Each shard's suffix
   array and longest common prefix (LCP) array identify the repeated windows.
4. Join each class's results back to all its occurrences and remove those spans from the texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playlens.llm.arrays import lengths_to_offsets, find_run_starts
from playlens.llm.expressions import let
from playlens.llm.rows import join_results, limit_batch_bytes, row_key, bytes_or_empty
from playlens.llm.segments import split_into_segments
from playlens.llm.suffix_arrays import repeated_starts
from playlens.operators.frames import union_all
from playlens.sources.scratch import Materializer, materialize, scratch_tables

COLOCATION_BYTES = 4096
MAX_COLOCATED_OCCURRENCES = 64

_SEGMENT_CLASS_KEYS = ["anchor", "digest"]
_RUNS_SCHEMA = "anchor bigint, digest bigint, skipped bigint, repeated bigint"
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. Only `min_bytes`, the minimum repeat length, affects the result.

    Anchors are hashes of `anchor_bytes` bytes, and `shard_bytes` is the target shard size. An
    anchor with more than `max_variants` distinct segments is a hot key, too large for one shard,
    so its windows are partitioned individually.
    """

    min_bytes: int = 400
    anchor_bytes: int = 128
    shard_bytes: int = 1 << 20
    max_variants: int = 2048

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.min_bytes:
            raise ValueError("anchor_bytes must be between 8 and min_bytes")


def _filter_shared_anchors(
    segments: DataFrame, materializer: Materializer
) -> DataFrame:
    """Keep segments whose anchor occurs more than once, and add the partition key `home`.

    Nearby anchors in a document share a key, so the segments of a copied passage can be shuffled
    as one range without duplicating their overlap. A frequent anchor gets its own key.
    """
    locality_key = xxhash64("row", floor(col("start") / COLOCATION_BYTES))
    partition_key = when(col("n") > MAX_COLOCATED_OCCURRENCES, col("anchor")).otherwise(
        col("home")
    )
    anchors = (
        segments.groupBy("anchor")
        .agg(
            (count("*") + count_if("recurs")).alias("n"),
            F.min(locality_key).alias("home"),
        )
        .filter(col("n") > 1)
        .select("anchor", partition_key.alias("home"))
    )
    return materializer(segments.join(materializer(anchors), "anchor"))


def _group_equivalent_segments(segments: DataFrame) -> DataFrame:
    location = struct("row", "start")
    first_and_last = array(F.min(location), F.max(location))
    representatives = F.slice(first_and_last, 1, least(count("*"), lit(2)).cast("int"))
    return segments.groupBy(*_SEGMENT_CLASS_KEYS, "windows", "home").agg(
        representatives.alias("stand_ins")
    )


def _with_bytes(ranges: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `text` of each range, defined by its `start` and number of `windows`.

    Ranges are grouped by document before the join, so each document is shuffled only once.
    """
    range_columns = [name for name in ranges.columns if name != "row"]

    def extract_substrings(text: Column) -> Column:
        return transform(
            "stretches",
            lambda text_range: text_range.withField(
                "text",
                substring(
                    text,
                    (text_range["start"] + 1).cast("int"),
                    (text_range["windows"] + min_bytes - 1).cast("int"),
                ),
            ),
        )

    doc_ranges = ranges.groupBy("row").agg(
        collect_list(struct(*range_columns)).alias("stretches")
    )
    joined = doc_ranges.join(texts.dropDuplicates(["row"]), "row")
    return joined.select("row", inline(let(col("text"), extract_substrings)))


def _merge_adjacent_segments(classes: DataFrame) -> DataFrame:
    """Merge adjacent representatives with the same `home` into ranges listing their `segments`."""
    is_duplicate_row = (col("pos") == 1) & (col("place") == col("stand_ins")[0])
    representatives = classes.select(
        "*", posexplode("stand_ins").alias("pos", "place")
    ).select(
        "place.*",
        *_SEGMENT_CLASS_KEYS,
        "windows",
        "home",
        is_duplicate_row.alias("is_second_row")
    )
    group_keys = ["row", "home", "is_second_row"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*group_keys).orderBy("start")
    )
    return (
        representatives.repartition("row")
        .withColumn("gaps_before", col("start") + col("windows") - cumulative_windows)
        .groupBy(*group_keys, "gaps_before")
        .agg(
            F.min("start").alias("start"),
            F.sum("windows").alias("windows"),
            sort_array(collect_list(struct("start", *_SEGMENT_CLASS_KEYS))).alias(
                "segments"
            ),
        )
        .drop("is_second_row", "gaps_before")
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Group text fragments into shards without splitting a key. Input must be sorted by `home`."""
    shard, size = [], 0
    fragments = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(fragments, itemgetter("home")):
        for fragment in group:
            shard.append(fragment)
            size += len(fragment["text"])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_repeated_runs(shard: list[dict], min_bytes: int) -> pa.RecordBatch:
    """Return each segment's runs of repeated windows as offset `skipped` and length `repeated`."""
    offsets = lengths_to_offsets(
        np.array([len(fragment["text"]) + 1 for fragment in shard])
    )
    content = b"".join(fragment["text"] + b"\0" for fragment in shard)
    text = np.frombuffer(content, np.uint8).astype(np.int32) + len(shard)
    # End each fragment with a unique sentinel so no common prefix crosses a fragment boundary.
    text[offsets[1:] - 1] = np.arange(len(shard))[::-1]
    is_repeated = repeated_starts(text, min_bytes)

    segment_starts, anchors, digests = np.array(
        [
            (
                offset + segment["start"] - fragment["start"],
                segment["anchor"],
                segment["digest"],
            )
            for fragment, offset in zip(shard, offsets.tolist())
            for segment in fragment["segments"]
        ]
    ).T
    bounds = np.union1d(find_run_starts(is_repeated), segment_starts)
    starts = bounds[is_repeated[bounds]]
    lengths = np.diff(bounds, append=len(text))[is_repeated[bounds]]
    segment_idx = segment_starts.searchsorted(starts, side="right") - 1
    columns = [
        anchors[segment_idx],
        digests[segment_idx],
        starts - segment_starts[segment_idx],
        lengths,
    ]
    return pa.record_batch(columns, [*_SEGMENT_CLASS_KEYS, "skipped", "repeated"])


def _find_repeated_spans(
    texts: DataFrame, settings: RepeatSettings, materializer: Materializer
) -> DataFrame:
    """Return the repeated byte spans (`start`, `end`) of each `row`. Spans may overlap."""
    min_bytes = settings.min_bytes

    def find_shared_segments(fragments: DataFrame, anchor_bytes: int) -> DataFrame:
        return _filter_shared_anchors(
            materializer(split_into_segments(fragments, min_bytes, anchor_bytes)),
            materializer,
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, settings.shard_bytes):
            yield _find_repeated_runs(shard, min_bytes)

    segments = find_shared_segments(
        texts.withColumn("start", lit(0)), settings.anchor_bytes
    )
    classes = materializer(_group_equivalent_segments(segments))
    hot_anchors = materializer(
        classes.groupBy("anchor").count().filter(col("count") > settings.max_variants)
    )
    if not hot_anchors.isEmpty():
        variants = classes.join(hot_anchors, "anchor", "semi")
        first_occurrences = variants.select(
            inline(F.slice("stand_ins", 1, 1)), "windows"
        )
        single_windows = find_shared_segments(
            _with_bytes(first_occurrences, texts, min_bytes), min_bytes
        )
        duplicates = variants.filter(F.size("stand_ins") > 1).withColumn(
            "home", col("digest")
        )
        classes = union_all(
            [
                classes.join(hot_anchors, "anchor", "anti"),
                duplicates,
                _group_equivalent_segments(single_windows),
            ]
        )
        segments = segments.unionByName(single_windows)

    fragments = _with_bytes(_merge_adjacent_segments(classes), texts, min_bytes).drop(
        "row", "windows"
    )
    shards = fragments.repartition("home").sortWithinPartitions("home")
    runs = materializer(shards.mapInArrow(search_shards, _RUNS_SCHEMA).distinct())
    start = col("start") + col("skipped")
    end = start + col("repeated") + min_bytes - 1
    return segments.join(runs, _SEGMENT_CLASS_KEYS).select(
        "row", start.alias("start"), end.alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted `spans` array per document."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > coalesce(previous_max_end, lit(-1)))
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy("row", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add each text's maximal `removed_spans` (start, end) and the remaining `kept_bytes`.

    A byte of the UTF-8 text is removed if it lies in a substring of length `min_bytes` that also
    occurs elsewhere, in the same text or another. All occurrences are removed, including
    overlapping ones. Matches never cross text boundaries, but may split a multi-byte character.

    Null text is treated as empty. Each row is a separate text regardless of its id, so duplicate
    rows count as repeats of each other, and rows with a null or shared id remain distinct. Empty
    input produces empty output.
    """
    limit_batch_bytes(docs)
    content = bytes_or_empty()
    with scratch_tables(docs.sparkSession) as materializer:
        texts = docs.select(row_key(), content.alias("text"))
        doc_spans = materialize(
            _merge_spans(_find_repeated_spans(texts, settings, materializer))
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), row_spans.as_py()) for text, row_spans in zip(texts, spans)
        )
        return pa.array(
            [text and _remove_spans(text, row_spans) for text, row_spans in rows],
            pa.binary(),
        )

    def build_columns(result: Column) -> dict[str, Column]:
        remaining_bytes = remove_spans_udf(
            when(result.isNotNull(), content), result["spans"]
        )
        return {
            "removed_spans": coalesce(result["spans"], array().cast(_SPANS_TYPE)),
            "kept_bytes": coalesce(remaining_bytes, content),
        }

    return join_results(docs, doc_spans, build_columns)
