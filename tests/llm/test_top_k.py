"""Test exact top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from playlens.llm.top_k import SortedLists, quantize, top_k
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import with_clashing_columns


def search(spark, queries, candidates, k, **options):
    def make_vectors(rows, id_column):
        vectors = create_local_frame(
            spark, rows, {id_column: "bigint", "vector": "array<bigint>"}
        )
        return with_clashing_columns(vectors, "score", "rank", "query_block")

    results = top_k(
        make_vectors(queries, "query_id"),
        make_vectors(candidates, "vec_id"),
        k,
        **options
    )
    return sorted(map(tuple, results.collect()))


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        eligible = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in eligible
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        ]
    return sorted(rows)


@pytest.mark.parametrize("largest", [1, 200, 2**29])
def test_blocked_search_is_exact_with_ties_and_large_scores(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-9, 150)
    ]
    queries = vectors[::3]
    assert search(spark, queries, vectors, 5, block_rows=40) == brute_force_top_k(
        queries, vectors, 5
    )


def test_scan_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(0).integers(-3, 4, (900, 8)).astype(float)
    vectors[[5, 700]] = 100
    top_indices, scan_depth = SortedLists(vectors).best(
        np.ones((1, 8)), np.zeros((1, 900), bool), 2
    )
    assert sorted(top_indices[0]) == [5, 700]
    assert scan_depth < 900


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [0, 0, 9])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    actual = search(spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10)
    assert actual == brute_force_top_k([valid_rows[0], *valid_rows[2:]], valid_rows, 10)


def test_empty_inputs_and_self_match_return_no_results(spark):
    single_row = [(1, [1])]
    assert search(spark, [], single_row, 3) == search(spark, single_row, [], 3) == []
    assert search(spark, single_row, single_row, 3) == []


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [[[0.5, -0.001]], [[math.nan]], [[1.0, -math.inf]], [[None]], [None]]
    embeddings = create_local_frame(spark, rows, {"embedding": "array<float>"})
    vectors = embeddings.select(quantize(col("embedding"), 256)).collect()
    assert [vector for (vector,) in vectors] == [[128, -1], None, None, None, None]
