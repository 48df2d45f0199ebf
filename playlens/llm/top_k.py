"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is
processed as one cogroup. Within it, candidates are sorted by magnitude in each dimension. Scanning
these lists tightens the lower and upper bounds on each score until no other candidate can enter
the top k (Fagin, Lotem and Naor, 2003). Spark then merges the per-block results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

BLOCK_ROWS = 8192
QUERIES_PER_BATCH = 64

_TOP_K_SCHEMA = "query_id bigint, query_digest bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector has any null or non-finite value.

    A null vector stays null.
    """
    values = embedding.cast("array<double>")
    all_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return when(all_finite, transform(values, lambda value: floor(value * scale)))


class SortedLists:
    """One list of candidates per dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.size = len(vectors)
        self._holders = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._holders, axis=0)

    def best(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the indices of each query's top k candidates, and the scan depth reached.

        Bounds are encoded as score * size - index, so ties go to the lower index.
        `excluded` candidates are selected only if there are too few others.
        """
        k = min(k, self.size)
        weights = queries * self.size
        partial_scores = np.where(
            excluded, -math.inf, -np.arange(self.size).astype(queries.dtype)
        )
        unread = np.ones_like(self._values)
        top_idx = np.empty((len(queries), k), np.int64)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            scan_range = slice(depth, self.size - (self.size - depth) // 3)
            depth = scan_range.stop
            entries = np.zeros_like(self._values)
            np.put_along_axis(
                entries, self._holders[scan_range], self._values[scan_range], axis=0
            )
            np.put_along_axis(unread, self._holders[scan_range], 0, axis=0)
            partial_scores += weights @ entries.T

            # The next entry in each list bounds the magnitude of all its unread entries.
            frontier = np.abs(self._values[min(depth, self.size - 1)])
            slack = (np.abs(weights) * frontier) @ unread.T
            lower_bounds = partial_scores - slack
            current_top_idx = np.argpartition(lower_bounds, -k, axis=1)[:, -k:]
            threshold = np.take_along_axis(lower_bounds, current_top_idx, axis=1).min(
                axis=1, keepdims=True
            )
            viable_counts = np.count_nonzero(
                partial_scores + slack >= threshold, axis=1
            )

            top_idx[active] = current_top_idx
            unresolved = (viable_counts > k) & (depth < self.size)
            active = active[unresolved]
            weights = weights[unresolved]
            partial_scores = partial_scores[unresolved]
        return top_idx, depth


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _to_exact_matrices(queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Convert both inputs to matrices: float64 if all bounds stay exact, else Python integers."""
    columns = [table["vector"].combine_chunks() for table in (queries, candidates)]
    dimensions = max(
        1, *(int(column.value_lengths().to_numpy().max()) for column in columns)
    )
    matrices = [_to_matrix(column, dimensions) for column in columns]
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    dtype = np.float64 if max_product * dimensions * len(candidates) < 2**52 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "query_digest", "vec_id", "score"]
    if not (len(queries) and len(candidates)):
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    digests = queries["query_digest"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    weights, vectors = _to_exact_matrices(queries, candidates)
    sorted_lists = SortedLists(vectors)
    results = []
    for offset in range(0, len(queries), QUERIES_PER_BATCH):
        batch_slice = slice(offset, offset + QUERIES_PER_BATCH)
        is_self_match = query_ids[batch_slice, None] == vec_ids
        top_idx, _ = sorted_lists.best(weights[batch_slice], is_self_match, k)
        query_idx, column_idx = np.nonzero(
            ~np.take_along_axis(is_self_match, top_idx, axis=1)
        )
        candidate_idx = top_idx[query_idx, column_idx]
        query_idx = query_idx + offset
        scores = pa.array(
            (weights[query_idx] * vectors[candidate_idx]).sum(axis=1), pa.int64()
        )
        results.append(
            pa.table(
                [
                    query_ids[query_idx],
                    digests[query_idx],
                    vec_ids[candidate_idx],
                    scores,
                ],
                column_names,
            )
        )
    return pa.concat_tables(results)


def _usable(vectors: DataFrame, id_col: str) -> DataFrame:
    typed = vectors.select(
        col(id_col).cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.filter(
        col(id_col).isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top k candidates by inner product: query_id, rank, vec_id and score.

    `queries` needs the columns `query_id` and `vector`, and `candidates` needs `vec_id` and
    `vector`. Other columns are ignored. Vectors hold integers, and shorter ones are zero-padded.
    A query never matches a candidate with the same id. Ties go to the smaller `vec_id`.

    Rows with a null id, vector or component are dropped. The result is empty if either input is.
    Duplicate candidates count separately. Duplicate queries are deduplicated, and distinct queries
    sharing an id are ranked independently. A top-k score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / block_rows))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))

    query_blocks = (
        _usable(queries, "query_id")
        .distinct()
        .withColumn("query_digest", xxhash64("query_id", "vector"))
        .withColumn("query_block", pmod("query_digest", lit(num_query_blocks)))
        .withColumn("candidate_block", explode_block_ids(num_candidate_blocks))
    )
    # At most k copies of a row can be returned, so cap duplicates at k to limit block skew.
    candidate_blocks = (
        _usable(candidates, "vec_id")
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(k)).cast("int").alias("copies"))
        .select(
            explode(array_repeat("vec_id", col("copies"))).alias("vec_id"), "vector"
        )
        .withColumn("query_block", explode_block_ids(num_query_blocks))
        .withColumn(
            "candidate_block", pmod(xxhash64("vec_id", "vector"), num_candidate_blocks)
        )
    )
    block_keys = ["query_block", "candidate_block"]
    block_results = (
        query_blocks.groupBy(block_keys)
        .cogroup(candidate_blocks.groupBy(block_keys))
        .applyInArrow(lambda left, right: _block_top_k(left, right, k), _TOP_K_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_digest").orderBy(
        desc("score"), "vec_id"
    )
    ranked = block_results.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
