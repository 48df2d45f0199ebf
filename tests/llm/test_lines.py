"""Test fuzzy line deduplication against a brute-force baseline, using synthetic lines and typos."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import line_similarity, linking
from playlens.llm import lines as line_removal
from playlens.llm.arrays import mix64
from playlens.llm.line_similarity import (
    iter_segment_keys,
    within_edits_diagonal,
    within_edits,
)
from playlens.llm.lines import LineSettings, drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    brute_force_components,
    with_clashing_columns,
    words,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line, num_edits, rng):
    edited = list(line)
    for word in words(num_edits, rng.random()):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[], [word], [word, edited[pos]]])
    return edited


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance(source, target, max_edits):
    assert within_edits(source, target, max_edits) == (
        edit_distance(source, target) <= max_edits
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90), st.integers(0, 50))
def test_both_edit_distance_checks_match_reference_on_long_lines(
    source, target, max_edits
):
    expected = edit_distance(source, target) <= max_edits
    assert within_edits_diagonal(source, target, max_edits) == expected
    assert within_edits(source, target, max_edits) == expected


@pytest.mark.parametrize("options", [{}, {"crowded_above": 2}, {"min_percent": 50}])
def test_clusters_match_brute_force(spark, options):
    rng = random.Random(0)
    config = LineSettings(**options)
    originals = [words(length, seed=length) for length in (6, 12, 20, 30, 40)]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    lines += [
        rng.choices(["a", "bb", "cccc"], k=rng.randint(1, 14)) for _ in range(100)
    ]
    docs = make_numbered_documents(spark, map(" ".join, lines))

    def is_similar(one, other):
        max_length = max(len(one), len(other))
        return (
            100 * edit_distance(one, other) <= (100 - config.min_percent) * max_length
        )

    component_ids = brute_force_components(lines, is_similar)
    removed = collect_ordered_by_id(
        remove_repeated_lines(docs, config), "removed_lines"
    )
    assert removed == [
        [] if component_id == i else [0] for i, component_id in enumerate(component_ids)
    ]
    assert removed.count([]) < len(set(map(tuple, lines))) - 25


def test_lines_with_scattered_edits_are_removed_only_within_threshold(spark):
    rng = random.Random(1)
    cases = [
        (length, length * percent // 100)
        for length in (40, 100)
        for percent in (5, 10, 20, 25)
    ]
    lines = [words(length, seed) for seed, (length, _) in enumerate(cases * 25)]
    copies = [
        apply_random_edits(line, num_edits, rng)
        for line, (_, num_edits) in zip(lines, cases * 25)
    ]
    docs = make_numbered_documents(
        spark, ["\n".join(map(" ".join, text)) for text in (lines, copies)]
    )
    pairs = enumerate(zip(lines, copies))
    similar_indices = [
        i for i, pair in pairs if 5 * edit_distance(*pair) <= max(map(len, pair))
    ]
    assert 150 <= len(similar_indices) < len(lines)
    assert collect_ordered_by_id(remove_repeated_lines(docs), "removed_lines") == [
        [],
        similar_indices,
    ]


@pytest.mark.parametrize("min_percent", [30, 50, 75, 80, 90])
def test_line_shares_segment_key_with_every_longer_similar_line(min_percent):
    rng = random.Random(2)
    config = LineSettings(min_percent)
    for length in [*range(10 if min_percent > 80 else 5, 70)] * 4:
        line = list(range(1, length + 1))
        edited = list(line)
        for word in range(100, 100 + config.allowed_edits(length)):
            pos = rng.randrange(len(edited))
            replacements = [[], [word], [word, edited[pos]]]
            edited[pos : pos + 1] = rng.choice(
                replacements[: 2 + (len(edited) < length)]
            )
        lengths = np.array([length, len(edited)])
        max_lengths = lengths + config.most_edits(lengths)
        edits_by_length = config.allowed_edits(np.arange(max_lengths.max() + 1))
        key_batches = iter_segment_keys(
            mix64(np.array(line + edited, np.uint64)),
            lengths,
            max_lengths,
            edits_by_length,
        )
        line_indices, keys, is_own_segment = map(np.concatenate, zip(*key_batches))
        assert set(keys[(line_indices == 0) & is_own_segment]) & set(
            keys[line_indices == 1]
        )


def deduplicate_and_count_candidates(spark, monkeypatch, texts):
    """Return the removed lines per document and the number of candidate bucket memberships."""
    connected_groups = line_removal.connected_groups
    candidate_counts = []

    def spy(members, *args):
        candidate_counts.append(members.count())
        return connected_groups(members, *args)

    monkeypatch.setattr(line_removal, "connected_groups", spy)
    return collect_ordered_by_id(
        remove_repeated_lines(make_numbered_documents(spark, texts)), "removed_lines"
    ), sum(candidate_counts)


def test_lines_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    passage = random_text(40, seed=0)
    texts = [f"{random_text(25, seed)} {passage}" for seed in range(1, 401)]
    removed, num_candidates = deduplicate_and_count_candidates(
        spark, monkeypatch, [*texts, f"{texts[0]} more"]
    )
    assert removed == [[]] * 400 + [[0]]
    assert num_candidates < 20


def test_a_stranger_among_near_copies_does_not_make_them_all_pivots(spark, monkeypatch):
    candidate_pairs = linking._candidate_pairs
    pivot_counts = []

    def spy(members, similarity):
        pivot_counts.append(
            members.filter("is_pivot").select("node").distinct().count()
        )
        return candidate_pairs(members, similarity)

    monkeypatch.setattr(linking, "_candidate_pairs", spy)
    head = random_text(30, seed=0)
    tail = random_text(30, seed=1)
    texts = [f"{head} {tail} {random_text(2, seed)}" for seed in range(2, 202)]
    docs = make_numbered_documents(spark, [*texts, f"{tail} {head}"])
    assert collect_ordered_by_id(remove_repeated_lines(docs), "removed_lines") == [
        []
    ] + [[0]] * 199 + [[]]
    assert sum(pivot_counts) < 20


def test_buckets_over_screening_limit_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(line_removal, "MAX_SCREENED_LINES", 2)
    texts = [
        f"{random_text(prefix_len, seed=prefix_len)} {random_text(40, seed=0)}"
        for prefix_len in (8, 25, 9, 30, 10)
    ]
    assert deduplicate_and_count_candidates(spark, monkeypatch, texts)[0] == [
        [],
        [],
        [0],
        [],
        [0],
    ]


def are_alike(one, other):
    return 5 * edit_distance(one, other) <= max(len(one), len(other))


def make_near_threshold_lines(count):
    """Build lines with random prefixes and a shared suffix, just above or below the similarity threshold."""
    rng = random.Random(3)
    vocabulary = words(300, seed=1)
    return [
        rng.choices(vocabulary, k=rng.randint(3, 9)) + words(20, 0)
        for _ in range(count)
    ]


def brute_force_removed_lines(lines):
    component_ids = brute_force_components(lines, are_alike)
    return [
        [] if component_id == i else [0] for i, component_id in enumerate(component_ids)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=4, max_size=11), min_size=1, max_size=25
    )
)
def test_bucket_clusters_match_brute_force(lines):
    max_edits = [len(line) // 5 for line in lines]
    cluster_ids = line_similarity.cluster_similar_lines(
        [*map(np.array, lines)], max_edits, max_misses=1_000
    )
    assert [*map(cluster_ids.index, cluster_ids)] == list(
        brute_force_components(lines, are_alike)
    )


def test_near_threshold_lines_need_few_comparisons_per_line(monkeypatch):
    lines = make_near_threshold_lines(2_000)
    comparisons = []

    def spy(*args):
        comparisons.append(args)
        return within_edits(*args)

    monkeypatch.setattr(line_similarity, "within_edits", spy)
    max_edits = [len(line) // 5 for line in lines]
    cluster_ids = line_similarity.cluster_similar_lines(
        [*map(np.array, lines)], max_edits, max_misses=10**6
    )
    assert 1 < len(set(cluster_ids)) < len(lines) / 2 and len(comparisons) < 3 * len(
        lines
    )


def test_word_hashes_are_distinct_and_position_independent():
    thue_morse_words = [
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    ]
    vocabulary = sorted(
        {*thue_morse_words, *words(3_000, seed=0), "a", "aa", "ab", "ba", "語" * 33}
    )
    normalizer = LineSettings().folding()
    hashes, repeated_hashes = (
        normalizer.hashed_words(vocabulary * repeats)[0].tolist() for repeats in (1, 12)
    )
    assert repeated_hashes == hashes * 12 and len(set(hashes)) == len(vocabulary)


def test_near_duplicate_with_scattered_edits_skips_full_edit_distance(monkeypatch):
    monkeypatch.setattr(
        line_similarity, "_edit_distance", lambda *_: pytest.fail("A whole table")
    )
    line = words(100, seed=0)
    assert within_edits(
        line, ["typo", *line[1:30], *line[31:60], "extra", *line[60:99]], 4
    )


def test_near_threshold_lines_are_linked_without_candidate_pairs(spark, monkeypatch):
    lines = make_near_threshold_lines(80)
    removed, num_candidates = deduplicate_and_count_candidates(
        spark, monkeypatch, map(" ".join, lines)
    )
    assert removed == brute_force_removed_lines(lines) and not num_candidates


def test_buckets_over_miss_limit_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(line_removal, "MAX_MISSES", 0)
    lines = make_near_threshold_lines(40)
    lines += [line[-20:] + line[:-20] for line in lines[:10]]
    removed, num_candidates = deduplicate_and_count_candidates(
        spark, monkeypatch, map(" ".join, lines)
    )
    assert removed == brute_force_removed_lines(lines) and num_candidates


def test_slices_receive_only_screened_lines_and_use_few_pivots(spark, monkeypatch):
    monkeypatch.setattr(line_removal, "MAX_LINKED_WORDS", 0)
    test_lines_that_share_only_a_passage_are_not_compared(spark, monkeypatch)
    test_a_stranger_among_near_copies_does_not_make_them_all_pivots(spark, monkeypatch)


def test_shared_passage_yields_one_key_per_line_across_shards(spark, monkeypatch):
    rare_phrase_buckets = line_removal._rare_phrase_buckets
    key_counts = []

    def spy(*args):
        buckets = rare_phrase_buckets(*args)
        key_counts.append(buckets.count())
        return buckets

    monkeypatch.setattr(line_removal, "_rare_phrase_buckets", spy)
    monkeypatch.setattr(line_removal, "WORDS_PER_SHARD", 3_000)
    docs = make_numbered_documents(
        spark,
        [f"{random_text(8, seed)} {random_text(40, seed=0)}" for seed in range(1, 301)],
    )
    assert (
        collect_ordered_by_id(remove_repeated_lines(docs), "removed_lines")
        == [[]] + [[0]] * 299
    )
    assert 300 <= sum(key_counts) < 600


def test_high_recall_for_long_lines_with_one_typo(spark):
    lines = [random_text(50, seed) for seed in range(200)]
    docs = make_numbered_documents(
        spark, ["\n".join(lines), "\n".join(f"x{line}" for line in lines)]
    )
    removed_originals, removed_copies = collect_ordered_by_id(
        remove_repeated_lines(docs), "removed_lines"
    )
    assert not removed_originals and len(removed_copies) >= 194


def test_short_lines_with_typo_at_any_position_are_removed_within_threshold(spark):
    cases = [(length, pos) for length in (4, 6, 9, 10, 17, 32) for pos in range(length)]
    lines = [words(length, seed) for seed, (length, _) in enumerate(cases)]
    typos = [
        [*line[:pos], "typo", *line[pos + 1 :]] for line, (_, pos) in zip(lines, cases)
    ]
    docs = make_numbered_documents(
        spark, ["\n".join(map(" ".join, text)) for text in (lines, typos)]
    )
    assert collect_ordered_by_id(remove_repeated_lines(docs), "removed_lines") == [
        [],
        list(range(4, len(cases))),
    ]


def test_detects_insertions_deletions_and_spaced_edits_at_any_length(spark):
    pairs = []
    for length in (4, 5, 6, 8, 10, 17, 32, 33, 48):
        for pos in range(length + 1):
            line = words(length, len(pairs))
            longer_line = words(length + 1, len(pairs) + 1)
            pairs.append((line, [*line[:pos], "extra", *line[pos:]]))
            pairs.append((longer_line, [*longer_line[:pos], *longer_line[pos + 1 :]]))
        for offset in range(4):
            line = words(length, len(pairs))
            longer_line = words(length + 1, len(pairs) + 1)
            padded, replaced = list(line), list(longer_line)
            for step in range(length // 4):
                padded.insert(offset + 5 * step, "extra")
            for step in range(len(longer_line) // 5):
                replaced[offset + 5 * step] = "typo"
            pairs += [(line, padded), (longer_line, replaced)]
    docs = make_numbered_documents(
        spark, ["\n".join(map(" ".join, text)) for text in zip(*pairs)]
    )
    offset, removed_copies = collect_ordered_by_id(
        remove_repeated_lines(docs), "removed_lines"
    )
    assert (len(offset), len(removed_copies)) == (0, len(pairs))


def test_normalizes_text_and_keeps_blank_and_punctuation_only_lines(spark):
    texts = [
        "Page 12 of 30\n\n---\nÜber uns\nüber  UNS!",
        "page 47 of 99.\r\n\n---\nown line\n",
    ]
    result = remove_repeated_lines(make_numbered_documents(spark, texts))
    assert collect_ordered_by_id(result, "kept_text") == [
        "Page 12 of 30\n\n---\nÜber uns",
        "\n---\nown line\n",
    ]


def test_handles_edge_case_rows(spark):
    long_line = random_text(40_000, seed=1)
    rows = [
        *[
            (None, "a\nb"),
            (1, None),
            (2, ""),
            (3, "a\nc"),
            (3, "a\nc"),
            (4, "d"),
            (4, "D"),
        ],
        *[(5, long_line), (6, f"{long_line} more\n*"), (7, "e\n" * 50_000)],
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept_text")
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    result_rows = collect_and_check_passthrough(deduplicated)
    assert sorted(
        (str(row.doc_id), row.text and row.text.lower()) for row in result_rows
    ) == [
        *[("1", None), ("2", ""), ("3", "a\nc"), ("3", "a\nc"), ("4", "d")],
        *[("5", long_line), ("7", "e\n"), ("None", "b")],
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(make_numbered_documents(spark, [])).isEmpty()
