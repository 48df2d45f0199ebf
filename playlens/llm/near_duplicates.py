"""Near-duplicate document clustering with b-bit MinHash (Li and König, 2010).

Documents with identical shingle sets are deduplicated first, then LSH banding generates candidate
pairs. The low bits of the MinHash values are packed into 64-bit words, so a popcount estimates each
pair's similarity. Pairs that may reach the threshold are verified against the full shingle sets.
Oversized LSH buckets are first split by their sets' rarest shingles, with no loss of recall.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    log2,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playlens.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    iter_row_chunks,
    find_run_starts,
    iter_text_chunks,
)
from playlens.llm.linking import (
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
    bytes_or_empty,
)
from playlens.operators.frames import union_all
from playlens.sources.scratch import Materializer, materialize, scratch_tables

SHINGLES_PER_BATCH = 512

_SIGNATURES_SCHEMA = (
    f"row {ROW_KEY_TYPE}, n_shingles bigint, set_digest binary, "
    "buckets array<bigint>, bits array<bigint>"
)

Count = int | Column


@dataclass(frozen=True)
class MinHashSettings:
    """Parameters for MinHash signatures, LSH banding and the similarity threshold.

    Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least
    `min_percent` percent. A signature stores the low `bits` bits of each of `permutations` MinHash
    values, and each band has `band_size` values. A candidate pair is pruned if its estimated
    similarity is more than `deviations` standard deviations below the threshold. With the defaults,
    the false negative rate is about 1 in 180,000 at the threshold and 1 in 400 million at 85%
    similarity. Buckets with more than `crowded_above` sets are split further.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    band_size: int = 6
    deviations: float = 5.0
    crowded_above: int = 8

    def __post_init__(self) -> None:
        if 64 % self.bits or self.permutations * self.bits % 64:
            raise ValueError("The kept bits must fill whole 64-bit words")


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes; fewer than `width` words form one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = mix64(shingles) + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return shingles[find_run_starts(shingles)]


def compute_minhashes(shingle_sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Compute each shingle set's MinHash values using 32-bit affine permutations."""
    seeds = mix64(np.arange(1, permutations + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    minhashes = np.full((len(shingle_sets), permutations), 2**32 - 1, np.uint32)
    for signature, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            np.minimum(signature, permuted.min(axis=0), out=signature)
    # Affine permutations leave the low bits correlated, so mix them before use.
    return mix64(minhashes + seeds)


def pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    fields = (minhashes & np.uint64(2**bits - 1)).reshape(
        len(minhashes), -1, 64 // bits
    )
    return np.bitwise_or.reduce(
        fields << np.arange(0, 64, bits, dtype=np.uint64), axis=2
    )


def _band_keys(minhashes: np.ndarray, band_size: int) -> np.ndarray:
    n_bands = minhashes.shape[1] // band_size
    return (
        minhashes[:, : n_bands * band_size]
        .reshape(len(minhashes), n_bands, band_size)
        .sum(axis=2)
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return to_list_array(offsets, matrix.view(np.int64).ravel())

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            shingle_sets = [
                shingle_set(text, settings.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            minhashes = compute_minhashes(shingle_sets, settings.permutations)
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": matrix_to_list_array(
                        _band_keys(minhashes, settings.band_size)
                    ),
                    "bits": matrix_to_list_array(
                        pack_low_bits(minhashes, settings.bits)
                    ),
                }
            )

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURES_SCHEMA)


def estimated_similarity(
    left: Column, right: Column, settings: MinHashSettings
) -> Column:
    """Estimate the Jaccard similarity from two packed signatures.

    Corrects for random collisions between the low bits of different MinHash values.
    """
    low_bit_mask = (
        np.uint64((2**64 - 1) // (2**settings.bits - 1)).view(np.int64).item()
    )

    def count_mismatches(word_index: int) -> Column:
        diff = left[word_index].bitwiseXOR(right[word_index])
        shifted = (shiftrightunsigned(diff, bit) for bit in range(settings.bits))
        return bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )

    word_indices = range(settings.permutations * settings.bits // 64)
    match_rate = (
        1
        - reduce(operator.add, map(count_mismatches, word_indices))
        / settings.permutations
    )
    collision_prob = 2.0**-settings.bits
    return (match_rate - collision_prob) / (1 - collision_prob)


def _meets_jaccard_threshold(
    overlap: Count, left_size: Count, right_size: Count, settings: MinHashSettings
):
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return 100 * overlap >= settings.min_percent * (left_size + right_size - overlap)


def _build_similarity(settings: MinHashSettings) -> Similarity:
    threshold = settings.min_percent / 100
    collision_prob = 2.0**-settings.bits
    match_prob = collision_prob + (1 - collision_prob) * threshold
    stddev = math.sqrt(match_prob * (1 - match_prob) / settings.permutations) / (
        1 - collision_prob
    )

    def passes_prefilter(left: Column, right: Column) -> Column:
        min_estimate = threshold - settings.deviations * stddev
        max_overlap = least(left["overlap"], right["overlap"])
        can_match = _meets_jaccard_threshold(
            max_overlap, left["n_shingles"], right["n_shingles"], settings
        )
        return can_match & (
            estimated_similarity(left["bits"], right["bits"], settings) >= min_estimate
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return _meets_jaccard_threshold(overlap, len(left), len(right), settings)

    return Similarity(
        passes_prefilter, partial(shingle_set, width=settings.shingle_words), is_similar
    )


def _rare_shingle_buckets(
    candidates: DataFrame, settings: MinHashSettings, store: Materializer
) -> DataFrame:
    """Bucket texts so that every similar pair shares the bucket of its rarest common shingle.

    `overlap` counts that shingle and the more frequent ones, an upper bound on the intersection
    size. A set is excluded from a shingle's bucket if the bound is too low to match even the
    smallest set containing the shingle (the prefix and positional filters of Xiao et al., 2008).
    Texts that share only a passage, or that differ too much from a common template, therefore
    share only small buckets or none.
    """

    @arrow_udf("array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            chunk_sets = [
                shingle_set(text, settings.shingle_words) for text in texts.to_pylist()
            ]
            offsets = lengths_to_offsets(
                np.array([len(shingles) for shingles in chunk_sets])
            )
            yield to_list_array(offsets, np.concatenate(chunk_sets).view(np.int64))

    shingle_sets = store(
        candidates.select("node", compute_shingles("text").alias("set"))
    )
    n_shingles = size("set").cast("bigint").alias("n_shingles")
    occurrences = shingle_sets.select(
        "node", n_shingles, explode("set").alias("shingle")
    )
    # Rarer shingles get lower bucket IDs, so a representative bucket has the highest overlaps.
    frequency_prefix = shiftleft(floor(2 * log2(count("*"))), 56)
    bucket = (frequency_prefix + shiftrightunsigned("shingle", 8)).alias("bucket")
    shared_shingles = store(
        occurrences.groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("n_shingles").alias("smallest"), bucket)
        .filter(col("sets") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("bucket"))
    best_match_size = greatest("smallest", "overlap")
    members = (
        occurrences.join(shared_shingles, "shingle")
        .withColumn("overlap", row_number().over(frequency_window).cast("bigint"))
        .filter(
            _meets_jaccard_threshold(
                col("overlap"), col("n_shingles"), best_match_size, settings
            )
        )
    )
    return find_shared_buckets(
        store(members.select("bucket", "node", "overlap")), store
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    store: Materializer,
) -> DataFrame:
    lsh_buckets = find_shared_buckets(
        shingle_sets.select("node", explode("buckets").alias("bucket")), store
    )
    candidate_sets = shingle_sets.select("node", "row", "n_shingles", "bits").join(
        assign_pivot_order(lsh_buckets), "node"
    )
    candidates = store(
        candidate_sets.join(texts, "row").drop("row").dropDuplicates(["node"])
    )
    is_oversized = col("size") > settings.crowded_above
    candidates_to_rebucket = candidates.join(
        lsh_buckets.filter(is_oversized), "node", "semi"
    )
    split_buckets = _rare_shingle_buckets(candidates_to_rebucket, settings, store)
    memberships = union_all([lsh_buckets.filter(~is_oversized), split_buckets])
    sketch = struct(
        "bits", "n_shingles", coalesce("overlap", "n_shingles").alias("overlap")
    )
    members = memberships.join(candidates, "node").withColumn("sketch", sketch)
    return connected_groups(members, candidates, _build_similarity(settings), store)


def _assign_components(
    docs: DataFrame, settings: MinHashSettings, store: Materializer
) -> DataFrame:
    """Return `n_shingles` and `component_id` for each `row` key."""
    limit_batch_bytes(docs)
    texts = docs.select(row_key(), bytes_or_empty().alias("text"))
    signatures = store(_compute_signatures(texts, settings))
    representative_row = coalesce(min_by("row", "row.doc_id"), F.min("row")).alias(
        "row"
    )
    shingle_sets = store(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles", "buckets", "bits")
        .agg(representative_row)
        .withColumn("node", monotonically_increasing_id())
    )
    components = _cluster_shingle_sets(shingle_sets, texts, settings, store)

    component = coalesce("component", "node").alias("component")
    labelled_sets = store(
        shingle_sets.join(components, "node", "left").select(
            "set_digest", "row", component
        )
    )
    component_ids = store(
        labelled_sets.groupBy("component").agg(
            F.min("row.doc_id").alias("component_id")
        )
    )
    component_lookup = labelled_sets.join(component_ids, "component").select(
        "set_digest", "component_id"
    )
    return (
        signatures.select("row", "n_shingles", "set_digest")
        .distinct()
        .join(component_lookup, "set_digest", "left")
        .select(
            "row",
            "n_shingles",
            coalesce("component_id", "row.doc_id").alias("component_id"),
        )
    )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest ID in the document's connected component, and `kept` is true for
    documents with that ID. Text is tokenized on ASCII whitespace, and only A-Z are lowercased.
    Text that is null or has no words produces no shingles and matches nothing.

    Rows that share an ID are each evaluated on their own text, and duplicate rows get the same
    result. A row with a null ID is matched like any other, but is kept only if every ID in its
    component is null. Empty input returns an empty DataFrame.
    """
    with scratch_tables(docs.sparkSession) as store:
        components = materialize(_assign_components(docs, settings, store))
    return join_results(
        docs,
        components,
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["component_id"],
            "kept": result["component_id"].eqNullSafe(col("doc_id")),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` keeps, deduplicated by ID and text."""
    join_key = unique_column_name(docs, "row")
    with scratch_tables(docs.sparkSession) as store:
        components = _assign_components(docs, settings, store)
        is_duplicate = ~col("component_id").eqNullSafe(col("row.doc_id"))
        duplicates = materialize(
            components.filter(is_duplicate).select(col("row").alias(join_key))
        )
    return (
        docs.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(duplicates, join_key, "anti")
        .drop(join_key)
    )
