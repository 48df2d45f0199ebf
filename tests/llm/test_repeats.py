"""Test suffix arrays against naive sorting and substring removal against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm.repeats import RepeatSettings, remove_repeats
from playlens.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(texts, min_bytes):
    """Return a mapping from each text to its removed spans and remaining bytes."""

    def get_sliding_windows(content):
        return [
            content[offset : offset + min_bytes]
            for offset in range(len(content) - min_bytes + 1)
        ]

    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(window) for content in contents for window in get_sliding_windows(content)
    )
    results = {}
    for text, content in zip(texts, contents):
        repeat_mask = np.zeros(len(content), bool)
        for offset, window in enumerate(get_sliding_windows(content)):
            if window_counts[hash(window)] > 1:
                repeat_mask[offset : offset + min_bytes] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(content)), repeat_mask.item)
            if is_repeat
        ]
        kept_bytes = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        results[text] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def assert_matches_brute_force(rows, texts, min_bytes):
    expected = brute_force_remove_repeats(texts, min_bytes)
    assert len(rows) == len(texts)
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.text
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(period, repeats):
    text = [*period * repeats, 0]
    order = suffix_array(np.array(text, np.int32))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp_array(np.array(text, np.int32), order)[order].tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize("max_variants", [2, 1000])
def test_overlapping_passages_with_and_without_hot_anchors(spark, max_variants):
    rng = random.Random(0)
    passages = [
        random_text(rng.randint(2, 14), seed, "abcdé") for seed in range(12)
    ] + ["ab" * 40]

    def sample_fragment():
        passage = rng.choice(passages)
        return (
            passage[rng.randint(0, 9) :]
            if rng.random() < 0.6
            else random_text(4, rng.random())
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 5))) for _ in range(150)
    ]
    options = RepeatSettings(
        40, anchor_bytes=12, shard_bytes=2000, max_variants=max_variants
    )
    assert_matches_brute_force(
        remove_repeats(make_numbered_documents(spark, texts), options).collect(),
        texts,
        40,
    )


def test_handles_boundaries_and_edge_case_rows(spark):
    at_threshold, too_short, split_text, duplicated = (
        random_text(90, seed)[:400] for seed in range(4)
    )
    rows = [
        *[(1, f"<{at_threshold}>"), (1, f"[{at_threshold}]")],
        *[(2, f"<{too_short[:399]}>"), (None, f"[{too_short[:399]}]")],
        *[(3, split_text), (4, split_text[:200]), (5, split_text[200:])],
        *[(6, "x" * 400), (7, "y" * 401), (8, "\0" * 30_000)],
        *[
            (9, duplicated),
            (9, duplicated),
            (10, None),
            (11, ""),
            (12, random_text(40_000, seed=9) + at_threshold),
        ],
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept_bytes")
    actual = collect_and_check_passthrough(remove_repeats(docs))
    assert_matches_brute_force(actual, [text for _, text in rows], 400)
    assert {row.doc_id for row in actual if row.removed_spans} == {1, 7, 8, 9, 12}


def test_empty_table(spark):
    assert remove_repeats(make_numbered_documents(spark, [])).isEmpty()
