"""Exact and near-duplicate line removal for a text corpus.

Lines are normalised to lower-case words and exact duplicates are collapsed. Two distinct lines are
candidates if one contains a segment of the other, and match if their word edit distance is within
the threshold. A line has more segments than the allowed edits can alter, so the matches equal those
of an all-pairs comparison. Only the first occurrence in each connected component is kept.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from playlens.llm.arrays import (
    pack_ranges,
    iter_chunk_slices,
    count_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    find_run_starts,
    unpack_ranges,
)
from playlens.llm.components import connected_components
from playlens.llm.expressions import let
from playlens.llm.letters import LETTERS_AND_DIGITS, CaseFolder
from playlens.llm.line_similarity import (
    BITMAP_LONGS,
    SEGMENT_KINDS,
    flag_candidate_lines,
    flag_prefix_phrases,
    hash_phrases,
    iter_segment_keys,
    cluster_similar_lines,
    within_edits,
    build_word_bitmaps,
)
from playlens.llm.linking import (
    EDGES_PER_BATCH,
    Similarity,
    connected_groups,
    assign_pivot_order,
    find_shared_buckets,
)
from playlens.llm.rows import (
    ROW_KEY_TYPE,
    join_results,
    unique_column_name,
    limit_batch_bytes,
    row_key,
    text_or_empty,
)
from playlens.sources.scratch import Materializer, materialize, scratch_tables

PHRASE_WORDS = 3
WORDS_PER_SHARD = 1_000_000
PACK_BYTES = 1 << 22
# Larger buckets skip single-task filtering; all their lines are compared in slices instead.
MAX_SCREENED_LINES = 100_000
# A bucket also falls back to sliced comparison above this many words or failed comparisons.
MAX_LINKED_WORDS = 2_000_000
MAX_MISSES = 200_000

# A key's lowest bit flags a line's own segment. The tag (48 bits of the node) identifies the line.
_PACKED_KEY_DTYPE = np.dtype([("key", "<u4"), ("tag_high", "<i4"), ("tag_low", "<u2")])
_UNTAGGED_BITS = 16
_LINES_SCHEMA = f"row {ROW_KEY_TYPE}, line int, node bigint, words bigint, bitmap array<bigint>, codes binary"
# A phrase's frequency in one shard of lines (`home`), with the min and max tag of those lines.
_PHRASE_COUNT_DTYPE = np.dtype(
    [
        ("phrase", "<i8"),
        ("home", "<u4"),
        ("count", "<u4"),
        ("low", "<i4"),
        ("high", "<i4"),
    ]
)
_RANKED_PHRASE_DTYPE = np.dtype([("phrase", "<i8"), ("bucket", "<i8"), ("rank", "u1")])
_SHARDS_SCHEMA = "shard bigint, entries binary"


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    Lines match if their word edit distance is at most 100 - `min_percent` percent of the longer
    line. With `same_digits`, all digits are normalised to 0. If more than `crowded_above` lines
    share a segment, they are re-bucketed by their rarest phrases without losing any matches.
    """

    min_percent: int = 80
    same_digits: bool = True
    crowded_above: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    def folding(self) -> CaseFolder:
        return CaseFolder(LETTERS_AND_DIGITS, self.same_digits)

    def code_type(self) -> np.dtype:
        """Return the truncated word hash dtype: two bytes, or four if a key can be one word."""
        return np.dtype("<u4" if self.allowed_edits(3) else "<u2")

    def allowed_edits(self, words: int | np.ndarray) -> int | np.ndarray:
        return words * (100 - self.min_percent) // 100

    def most_edits(self, words: np.ndarray) -> np.ndarray:
        """Return the edit limit between a line of this length and its longest possible match."""
        return self.allowed_edits(words * 100 // self.min_percent)

    def phrase_widths(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each phrase width with a mask of the lines that need it.

        A pair uses a width small enough that its longer line fits more phrases than allowed edits.
        """
        max_lengths = words + self.most_edits(words)
        lengths = np.arange(max_lengths.max(initial=0) + 1)
        edits = self.allowed_edits(lengths)
        widths = np.where(
            edits > 0, np.minimum(lengths // (edits + 1), PHRASE_WORDS), 0
        )
        for width in range(1, PHRASE_WORDS + 1):
            prefix_counts = lengths_to_offsets(widths == width)
            yield width, prefix_counts[max_lengths + 1] > prefix_counts[words]


class _TokenizedLines:
    """Word hashes and node ids of the lines that contain words; `worded` holds their indices."""

    def __init__(self, lines: pa.Array, case_folder: CaseFolder) -> None:
        self.hashes, lengths = case_folder.hashed_words(
            lines.to_numpy(zero_copy_only=False)
        )
        self.worded = np.flatnonzero(lengths)
        self.lengths = lengths[self.worded]
        bounds = pairwise(lengths_to_offsets(self.lengths).tolist())
        digests = [xxh3_64_intdigest(self.hashes[start:end]) for start, end in bounds]
        self.nodes = np.array(digests, np.uint64).view(np.int64)


def fingerprint_lines(texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Return a fingerprint, keyed by `row` and `line`, for each line that contains words.

    It consists of the line hash (`node`), word count (`words`), word `bitmap` and word `codes`.
    Codes are truncated hashes used to build all keys; a collision only adds a candidate.
    """
    case_folder = settings.folding()

    def fingerprint_chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
        split_lines = pc.split_pattern(rows["text"], "\n")
        lines = _TokenizedLines(split_lines.flatten(), case_folder)
        row_indices = split_lines.value_parent_indices().to_numpy()[lines.worded]
        return pa.record_batch(
            {
                "row": rows["row"].take(row_indices),
                "line": np.int32(
                    lines.worded - split_lines.offsets.to_numpy()[row_indices]
                ),
                "node": lines.nodes,
                "words": lines.lengths,
                "bitmap": build_word_bitmaps(lines.hashes, lines.lengths),
                "codes": pack_ranges(
                    lines.hashes.astype(settings.code_type()), lines.lengths
                ),
            }
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_chunks(batches, PACK_BYTES):
            yield pa.concat_batches([*map(fingerprint_chunk, iter_row_chunks([batch]))])

    return texts.mapInArrow(fingerprint_batches, _LINES_SCHEMA)


def _node_tag() -> Column:
    return shiftright("node", _UNTAGGED_BITS).alias("tag")


def _shard_count(lines: DataFrame) -> int:
    return (lines.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_SHARD + 1


def _pack_by_shard(shards: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Pack the entries into one binary value per shard."""
    order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    shard_ids, sizes = count_sorted(shards[order])
    packed = pack_ranges(entries.take(order), sizes)
    return pa.table({"shard": shard_ids.astype(np.int64), "entries": packed})


def _bucket_ids(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Build bucket ids from the upper 32 bits of each bucket's min and max tag.

    Buckets with the same id merge. A common passage produces one key per word, all with nearly the
    same lines. Tags are random, so these buckets tend to merge and their lines are compared once.
    """
    return (low.astype(np.int64) << 32) + high


def _distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _find_shared_buckets_in_shard(packed: pa.Table, crowded_above: int) -> pa.Table:
    entries = unpack_ranges(packed["entries"], _PACKED_KEY_DTYPE)
    # Sorting keys with their indices in the low bits is several times faster than an argsort.
    indexed_keys = np.left_shift(entries["key"] >> 1, 32, dtype=np.int64)
    indexed_keys |= np.arange(len(entries))
    indexed_keys.sort()
    is_repeat = np.pad((indexed_keys[1:] ^ indexed_keys[:-1]) < 2**32, 1)
    entries = entries.take(indexed_keys[is_repeat[1:] | is_repeat[:-1]] & 0xFFFFFFFF)
    buckets = entries["key"] >> 1
    is_own_segment = entries["key"] & 1
    tags = entries["tag_high"].astype(np.int64) << 16 | entries["tag_low"]

    run_starts = find_run_starts(buckets)
    is_shared = np.minimum.reduceat(tags, run_starts) != np.maximum.reduceat(
        tags, run_starts
    )
    is_candidate = is_shared & np.logical_or.reduceat(is_own_segment, run_starts)
    order = np.flatnonzero(
        np.repeat(is_candidate, np.diff(run_starts, append=len(buckets)))
    )
    order = order[np.lexsort((tags[order], buckets[order]))]
    is_distinct = np.ones(len(order), bool)
    is_distinct[1:] = (np.diff(buckets[order]) != 0) | (np.diff(tags[order]) != 0)
    order = order[is_distinct]
    _, sizes = count_sorted(buckets[order])
    tags = tags[order]
    bounds = lengths_to_offsets(sizes)
    bucket_ids = _bucket_ids(tags[bounds[:-1]] >> 16, tags[bounds[1:] - 1] >> 16)
    bucket_ids = pa.array(
        np.repeat(bucket_ids, sizes), mask=np.repeat(sizes > crowded_above, sizes)
    )
    return _distinct(pa.table({"bucket": bucket_ids, "tag": tags}))


def _segment_buckets(
    encoded: DataFrame, n_shards: int, kind: str, settings: LineSettings
) -> DataFrame:
    """Return (`bucket`, `tag`) rows for lines that share a segment of the given kind.

    `bucket` is null for oversized buckets. There is a key for nearly every word, so keys are
    shuffled as one packed value per batch and shard rather than as rows. Within a shard they are
    truncated to 31 bits; a collision only adds a candidate.
    """

    def iter_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch = batch.take(np.unique(batch["node"].to_numpy(), return_index=True)[1])
        for rows in (
            batch[part] for part in iter_chunk_slices(batch["codes"], PACK_BYTES // 16)
        ):
            codes = unpack_ranges(rows["codes"], settings.code_type())
            lengths = rows["words"].to_numpy()
            tags = rows["node"].to_numpy() >> _UNTAGGED_BITS
            high = np.int32(tags >> 16)
            low = np.uint16(tags & 0xFFFF)
            max_lengths = lengths + settings.most_edits(lengths)
            edits = settings.allowed_edits(np.arange(max_lengths.max() + 1))
            for lines, hashes, is_own in iter_segment_keys(
                codes, lengths, max_lengths, edits, [kind]
            ):
                entries = np.empty(len(lines), _PACKED_KEY_DTYPE)
                lower = np.uint32(hashes)
                upper = np.uint32(hashes >> 33)
                entries["key"] = upper << 1 | is_own
                entries["tag_high"], entries["tag_low"] = high.take(lines), low.take(
                    lines
                )
                # A raw byte view lets NumPy copy whole entries rather than field by field.
                yield lower - lower // n_shards * n_shards, entries.view(
                    f"V{entries.itemsize}"
                )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (chunk for batch in batches for chunk in iter_keys(batch)):
            buffer.append(chunk)
            if sum(entries.nbytes for _, entries in buffer) >= PACK_BYTES:
                yield from _pack_by_shard(
                    *map(np.concatenate, zip(*buffer))
                ).to_batches()
                buffer = []
        if buffer:
            yield from _pack_by_shard(*map(np.concatenate, zip(*buffer))).to_batches()

    def find_buckets(packed: pa.Table) -> pa.Table:
        return _find_shared_buckets_in_shard(packed, settings.crowded_above)

    by_shard = encoded.mapInArrow(pack_keys, _SHARDS_SCHEMA).groupBy("shard")
    return by_shard.applyInArrow(find_buckets, "bucket bigint, tag bigint")


def _sum_phrase_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate sorted counts by phrase, returning the totals and the number of entries in each."""
    run_starts = find_run_starts(counts["phrase"])
    totals = counts.take(run_starts)
    totals["count"] = np.add.reduceat(counts["count"], run_starts, dtype=np.int64).clip(
        0, 2**31
    )
    totals["low"] = np.minimum.reduceat(counts["low"], run_starts)
    totals["high"] = np.maximum.reduceat(counts["high"], run_starts)
    return totals, np.diff(run_starts, append=len(counts))


def _rank_phrases_in_shard(packed: pa.Table) -> pa.Table:
    """Return each repeated phrase's rank and bucket for every line shard that contains it."""
    counts = unpack_ranges(packed["entries"], _PHRASE_COUNT_DTYPE)
    counts = counts.take(counts["phrase"].argsort())
    totals, sizes = _sum_phrase_counts(counts)
    is_repeated = totals["count"] > 1
    totals = totals.compress(is_repeated)
    ranked = np.empty(len(totals), _RANKED_PHRASE_DTYPE)
    ranked["phrase"] = totals["phrase"]
    ranked["bucket"] = _bucket_ids(totals["low"], totals["high"])
    ranked["rank"] = np.frexp(np.square(totals["count"], dtype=np.float64))[1]
    return _pack_by_shard(
        counts["home"][is_repeated.repeat(sizes)], ranked.repeat(sizes[is_repeated])
    )


def _rare_phrase_buckets(
    crowd: DataFrame, settings: LineSettings, store: Materializer
) -> DataFrame:
    """Re-bucket lines by their rarest phrases within `crowd`, returning (`bucket`, `tag`) rows.

    Lines with enough unique words are keyed by those and share no bucket. The others get about
    one row per shared passage, since its phrases map to the same bucket.
    """
    crowd = store(crowd)
    n_shards = _shard_count(crowd)

    def iter_phrases(
        lines: pa.Table,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        codes = unpack_ranges(lines["codes"], settings.code_type())
        lengths = lines["words"].to_numpy()
        tags = lines["tag"].to_numpy()
        for width, mask in settings.phrase_widths(lengths):
            word_hashes = mix64(
                np.uint64(codes[np.repeat(mask, lengths)]) + (width << 32)
            )
            yield width, tags[mask], lengths[mask], hash_phrases(word_hashes, width)

    def count_phrases(lines: pa.Table) -> pa.Table:
        tables = []
        for width, tags, lengths, phrases in iter_phrases(lines):
            n_phrases = (lengths - width + 1).clip(0)
            phrases = phrases[
                concat_ranges(lengths_to_offsets(lengths)[:-1], n_phrases)
            ]
            order = phrases.argsort()
            counts = np.ones(len(phrases), _PHRASE_COUNT_DTYPE)
            counts["phrase"], counts["home"] = phrases[order], lines["shard"][0].as_py()
            counts["low"] = counts["high"] = np.repeat(np.int32(tags >> 16), n_phrases)[
                order
            ]
            totals, _ = _sum_phrase_counts(counts)
            tables.append(_pack_by_shard(totals["phrase"] % n_shards, totals))
        return pa.concat_tables(tables)

    def assign_buckets(lines: pa.Table, packed: pa.Table) -> pa.Table:
        ranked = unpack_ranges(packed["entries"], _RANKED_PHRASE_DTYPE)
        tables = []
        # Phrases missing from the lookup occur only once: they rank first and get no bucket.
        lookup = pa.array(ranked["phrase"].copy())
        ranks = np.append(ranked["rank"], np.uint8(0))
        for width, tags, lengths, phrases in iter_phrases(lines):
            indices = pc.index_in(phrases, lookup).fill_null(-1).to_numpy()
            is_key = flag_prefix_phrases(
                ranks[indices], lengths, settings.most_edits(lengths), width
            )
            is_key &= indices >= 0
            key_tags = np.repeat(tags, lengths)[is_key]
            tables.append(
                pa.table({"bucket": ranked["bucket"][indices[is_key]], "tag": key_tags})
            )
        return _distinct(pa.concat_tables(tables))

    def shard_lines() -> GroupedData:
        return crowd.withColumn("shard", pmod("tag", lit(n_shards))).groupBy("shard")

    counts = shard_lines().applyInArrow(count_phrases, _SHARDS_SCHEMA).groupBy("shard")
    repeated = counts.applyInArrow(_rank_phrases_in_shard, _SHARDS_SCHEMA).groupBy(
        "shard"
    )
    return store(
        shard_lines()
        .cogroup(repeated)
        .applyInArrow(assign_buckets, "bucket bigint, tag bigint")
    )


def _build_similarity(settings: LineSettings) -> Similarity:
    def max_overlap(line: Column, other: Column) -> Column:
        bits, other_bits = line["bitmap"], other["bitmap"]
        unmatched = (
            bits[n].bitwiseAND(bitwise_not(other_bits[n])) for n in range(BITMAP_LONGS)
        )
        return line["words"] - reduce(operator.add, map(bit_count, unmatched))

    def is_candidate(left: Column, right: Column) -> Column:
        overlap = least(max_overlap(left, right), max_overlap(right, left))
        return 100 * overlap >= settings.min_percent * greatest(
            left["words"], right["words"]
        )

    def is_similar(left: list[str], right: list[str]) -> bool:
        return within_edits(
            left, right, settings.allowed_edits(max(len(left), len(right)))
        )

    return Similarity(is_candidate, settings.folding().words, is_similar)


def _place() -> Column:
    """Return a sort key that orders occurrences by document id (nulls last), then by line."""
    return struct(isnull("row.doc_id").alias("lacks_id"), "row", "line")


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `text` of each line's `first` occurrence, shuffling each document only once."""
    by_row = lines.groupBy(col("first.row").alias("row"))
    requested = by_row.agg(collect_list(struct(*lines.columns)).alias("wanted"))
    enriched = let(
        split("text", "\n"),
        lambda split_lines: transform(
            "wanted",
            lambda line: line.withField("text", split_lines[line["first"]["line"]]),
        ),
    )
    return (
        requested.hint("shuffle_hash")
        .join(texts, "row")
        .select(inline(enriched))
        .distinct()
    )


def _filter_candidates(
    members: DataFrame, settings: LineSettings, store: Materializer
) -> DataFrame:
    """Return each `node` that may have a match in its `bucket`, with its word count (`words`).

    Buckets with the same minimum node after filtering are merged, so its text is shuffled once.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["lines"].value_parent_indices().to_numpy()
            nodes, lengths, bitmaps = batch["lines"].flatten().flatten()
            order = np.lexsort((lengths.to_numpy(), groups))
            bitmaps = (
                bitmaps.flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_LONGS)
            )
            sketches = lengths.to_numpy()[order], bitmaps[order].T.copy()
            indices = order[
                flag_candidate_lines(groups, *sketches, settings.min_percent)
            ]
            _, sizes = count_sorted(groups[indices])
            nodes = nodes.to_numpy()[indices]
            min_nodes = np.minimum.reduceat(
                nodes, lengths_to_offsets(sizes)[:-1]
            ).repeat(sizes)
            yield pa.record_batch(
                {"bucket": min_nodes, "node": nodes, "words": lengths.take(indices)}
            )

    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    oversized = store(sizes.filter(col("size") > MAX_SCREENED_LINES))
    unfiltered = members.join(broadcast(oversized), "bucket").select(
        "bucket", "node", "sketch.words"
    )
    return store(
        members.join(broadcast(oversized), "bucket", "anti")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(
            collect_list(struct("node", "sketch.words", "sketch.bitmap")).alias("lines")
        )
        .mapInArrow(filter_batches, "bucket bigint, node bigint, words bigint")
        .union(unfiltered)
        .distinct()
    )


def _build_bucket_memberships(
    lines: DataFrame, encoded: DataFrame, settings: LineSettings, store: Materializer
) -> DataFrame:
    """Assign lines to buckets so that every similar pair shares one, with few false positives."""
    n_shards = _shard_count(encoded)
    # Process segment kinds sequentially so that only one kind's keys are on disk at a time.
    outer, inner = (
        store(_segment_buckets(encoded, n_shards, kind, settings))
        for kind in SEGMENT_KINDS
    )
    keys = outer.union(inner)
    is_oversized = isnull("bucket")

    skewed_tags = store(keys.filter(is_oversized).select("tag").distinct())
    skewed_lines = (
        encoded.select(_node_tag(), "words", "codes")
        .join(skewed_tags, "tag", "semi")
        .distinct()
    )
    bucket_tags = keys.filter(~is_oversized).union(
        _rare_phrase_buckets(skewed_lines, settings, store)
    )
    sketches = lines.select(_node_tag(), "node", "sketch")
    members = (
        bucket_tags.repartition("tag")
        .distinct()
        .hint("shuffle_hash")
        .join(sketches, "tag")
    )
    return _filter_candidates(store(members.drop("tag")), settings, store)


def _find_bucket_edges(members: DataFrame, settings: LineSettings) -> DataFrame:
    """Return edges from each `node` to the smallest node reachable in its bucket (`component`).

    Each task processes whole buckets, so pairs are never materialised. Buckets that exceed the
    limit on failed comparisons are reported in `unsettled`.
    """
    case_folder = settings.folding()
    max_misses = MAX_MISSES
    schema = pa.schema(dict.fromkeys(("node", "component", "unsettled"), pa.int64()))

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for rows in iter_row_chunks(batches):
            lines = _TokenizedLines(rows["text"], case_folder)
            bounds = pairwise(lengths_to_offsets(lines.lengths).tolist())
            words = (lines.hashes[start:end] for start, end in bounds)
            yield from zip(
                rows["bucket"].to_pylist(), lines.nodes.tolist(), words, strict=True
            )

    def iter_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, ...]]:
        for bucket, rows in groupby(tokenize(batches), operator.itemgetter(0)):
            _, nodes, lines = zip(*rows)
            edit_limits = [settings.allowed_edits(len(line)) for line in lines]
            min_nodes = {}
            if (
                clusters := cluster_similar_lines(lines, edit_limits, max_misses)
            ) is None:
                yield None, None, bucket
                continue
            for node, cluster in zip(nodes, clusters):
                if min_nodes.setdefault(cluster, node) != node:
                    yield node, min_nodes[cluster], None

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
            yield pa.record_batch([*zip(*edge_batch)], schema=schema)

    by_bucket = members.repartition("bucket").sortWithinPartitions("bucket", "node")
    return by_bucket.mapInArrow(
        iter_edge_batches, "node bigint, component bigint, unsettled bigint"
    )


def _find_connected_components(
    memberships: DataFrame,
    lines: DataFrame,
    candidates: DataFrame,
    settings: LineSettings,
    store: Materializer,
) -> DataFrame:
    """Map each `node` connected to a smaller one to the smallest such node (`component`)."""
    is_large = (count("*") > MAX_SCREENED_LINES) | (F.sum("words") > MAX_LINKED_WORDS)
    sizes = memberships.groupBy("bucket").agg(is_large.alias("is_large"))
    large = store(sizes.filter("is_large").select("bucket"))
    small = memberships.join(broadcast(large), "bucket", "anti")
    results = store(
        _find_bucket_edges(
            small.join(candidates.select("node", "text"), "node"), settings
        )
    )

    edges = results.select("node", "component").dropna()
    unresolved = large.union(results.select("unsettled").dropna())
    if not unresolved.isEmpty():
        pending = find_shared_buckets(
            memberships.join(broadcast(unresolved), "bucket", "semi"), store
        )
        pivot_order = lines.select("node", "sketch").join(
            assign_pivot_order(pending), "node"
        )
        pending = pending.join(pivot_order, "node")
        edges = edges.union(
            connected_groups(pending, candidates, _build_similarity(settings), store)
        )
    return connected_components(edges.distinct(), store)


def _find_near_duplicate_lines(
    lines: DataFrame,
    encoded: DataFrame,
    texts: DataFrame,
    settings: LineSettings,
    store: Materializer,
) -> DataFrame:
    """Return the first occurrence of each distinct line that is connected to an earlier line."""
    memberships = _build_bucket_memberships(lines, encoded, settings, store)
    bucketed = lines.select("node", "first").join(
        memberships.hint("shuffle_hash"), "node", "semi"
    )
    candidates = store(_with_text(bucketed, texts))
    components = _find_connected_components(
        memberships, lines, candidates, settings, store
    )

    component = coalesce("component", "node").alias("component")
    variants = store(
        candidates.join(components, "node", "left").select(component, "first")
    )
    canonical = store(variants.groupBy("component").agg(F.min("first").alias("first")))
    return variants.join(canonical, "first", "anti").select("first.row", "first.line")


def _find_lines_to_remove(
    docs: DataFrame, settings: LineSettings, store: Materializer
) -> DataFrame:
    """Return the `row` and `line` of every occurrence but the first in each duplicate group."""
    limit_batch_bytes(docs)
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    occurrences = store(fingerprint_lines(texts, settings))
    lines = store(
        occurrences.groupBy("node").agg(
            count("*").alias("copies"),
            F.min(_place()).alias("first"),
            any_value(struct("words", "bitmap")).alias("sketch"),
        )
    )
    repeated = (
        lines.filter(col("copies") > 1).select("node", "first").hint("shuffle_hash")
    )
    exact_duplicates = occurrences.join(repeated, "node").filter(
        _place() != col("first")
    )
    encoded = occurrences.select("node", "words", "codes")
    near_duplicates = _find_near_duplicate_lines(lines, encoded, texts, settings, store)
    return exact_duplicates.select("row", "line").union(near_duplicates)


def _collect_removed_lines(docs: DataFrame, settings: LineSettings) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        indices = sort_array(collect_set("line")).alias("lines")
        removals = materialize(
            _find_lines_to_remove(docs, settings, store).groupBy("row").agg(indices)
        )
    # Use a hash join on the small table of line numbers to avoid sorting the texts.
    return removals.hint("shuffle_hash")


def _kept_text(removals: Column) -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(lines) - 1), removals["lines"]
        )
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    deduplicated = when(
        removals.isNotNull(), let(split(text_or_empty(), "\n"), join_kept_lines)
    )
    return deduplicated.otherwise(col("text"))


def remove_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Add `removed_lines` (zero-based line numbers) and `kept_text` (the other lines, unchanged).

    Lines are split on line feeds and compared ignoring case, punctuation and spacing. Lines without
    letters or digits, such as blank lines, are always kept. Each duplicate group keeps its first
    occurrence in the document with the smallest `doc_id`; null ids sort last.

    Null and empty texts are preserved. Rows with the same id but different texts are separate
    documents, in an order determined by their texts. Rows with the same id and text count as one
    document and each receives its result. Empty input produces empty output.
    """
    return join_results(
        docs,
        _collect_removed_lines(docs, settings),
        lambda removals: {
            "removed_lines": coalesce(removals["lines"], array()),
            "kept_text": _kept_text(removals),
        },
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Remove duplicate lines from `text`, dropping rows that lose all their words as a result."""
    modified_col = unique_column_name(docs, "was_cut")
    deduplicated = join_results(
        docs,
        _collect_removed_lines(docs, settings),
        lambda removals: {
            "text": _kept_text(removals),
            modified_col: removals.isNotNull(),
        },
    )
    return deduplicated.filter(
        ~col(modified_col) | col("text").rlike(LETTERS_AND_DIGITS)
    ).drop(modified_col)
