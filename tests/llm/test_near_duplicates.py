"""Test near-duplicate clusters against an all-pairs comparison of full shingle sets."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from playlens.llm import linking
from playlens.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    estimated_similarity,
    find_near_duplicates,
    compute_minhashes,
    pack_low_bits,
    shingle_set,
)
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    brute_force_components,
    with_clashing_columns,
    words,
)


def reference_shingles(text, width=5):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def similar(first, second):
    return bool(first) and 100 * len(first & second) >= 80 * len(first | second)


@pytest.mark.parametrize("crowded_above", [1, 8, 1000])
def test_dense_clusters_chains_and_threshold_boundary_match_brute_force(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 16)
    rng = random.Random(0)
    passage = words(150, 1)
    chain_words = words(300, 2)
    boundary_words = words(104, 3)
    passage_variants = [
        [
            random_text(1, rng.random()) if rng.random() < 0.025 else word
            for word in passage[offset:]
        ]
        for offset in rng.choices([0, 0, 0, 5, 25], k=200)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    texts = [
        " ".join(text)
        for text in (
            *passage_variants,
            *sliding_windows,
            boundary_words,
            boundary_words[:84],
            boundary_words[21:],
        )
    ]
    rng.shuffle(texts)
    shingle_sets = [reference_shingles(text) for text in texts]
    component_ids = brute_force_components(shingle_sets, similar)
    settings = MinHashSettings(crowded_above=crowded_above)
    result_df = find_near_duplicates(make_numbered_documents(spark, texts), settings)
    assert sorted(
        result_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    ) == [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]
    assert 20 < len(set(component_ids)) < 150


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    settings = MinHashSettings(bits=bits)
    texts = [words(300, seed) for seed in range(40)]
    sketches = []
    for span in (slice(0, 200), slice(100, 300)):
        shingle_sets = [shingle_set(" ".join(text[span]).encode(), 1) for text in texts]
        packed = pack_low_bits(
            compute_minhashes(shingle_sets, settings.permutations), bits
        )
        sketches.append(packed.view(np.int64).tolist())
    pairs_df = create_local_frame(
        spark, zip(*sketches), {"a": "array<bigint>", "b": "array<bigint>"}
    )
    mean_similarity = pairs_df.agg(
        avg(estimated_similarity(col("a"), col("b"), settings))
    ).first()[0]
    assert mean_similarity == pytest.approx(1 / 3, abs=0.03)


def test_edge_case_rows(spark):
    long_text = random_text(100_000, seed=1)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, " \n"),
            (4, "a b"),
            (4, "a b"),
            (5, "A\tB"),
            (None, "a  b"),
        ],
        *[(6, "É"), (7, "é"), (7, "a\u00a0b"), (None, "alone")],
        *[(8, long_text), (9, f"new {long_text}")],
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept", "component_id")
    results = collect_and_check_passthrough(find_near_duplicates(docs))
    results_by_doc = {
        (row.doc_id, row.text): (row.n_shingles, row.component_id) for row in results
    }
    assert len(results) == len(rows)
    assert [results_by_doc[row] for row in rows] == [
        *[(0, 1), (0, 2), (0, 3), (1, 4), (1, 4), (1, 4), (1, 4)],
        *[(1, 6), (1, 7), (1, 7), (1, None), (99_996, 8), (99_997, 8)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    doc_ids = sorted(
        str(row.doc_id) for row in collect_and_check_passthrough(deduplicated_df)
    )
    assert doc_ids == ["1", "2", "3", "4", "6", "7", "7", "8", "None"]


def test_empty_table(spark):
    assert find_near_duplicates(make_numbered_documents(spark, [])).isEmpty()
