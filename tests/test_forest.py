"""Tests for random forests against a brute-force reference on synthetic data."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playlens.ml import forest, passes
from playlens.ml.examples import TrainingData
from playlens.ml.features import Scaling
from playlens.ml.kinds import RandomForest
from playlens.ml.trees import BINS, to_bins
from playlens.operators.frames import create_local_frame
from playlens.schemas import CATEGORY, LABELS, TRACK

# With only two features, both are split candidates at every node.
FEATURES = ["smooth", "tied"]
NUM_ROWS = 600


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(5)
    continuous = rng.random(NUM_ROWS)
    discrete = rng.integers(4, size=NUM_ROWS).astype(float)
    labels = np.digitize(
        2 * continuous + 0.5 * discrete + rng.normal(0, 0.3, NUM_ROWS), [1, 2]
    )
    rows = zip(
        map(str, range(NUM_ROWS)),
        np.take(LABELS, labels).tolist(),
        continuous,
        discrete,
    )
    schema = {TRACK: "string", CATEGORY: "string"} | dict.fromkeys(FEATURES, "double")
    tracks_df = create_local_frame(spark, rows, schema)
    return TrainingData(tracks_df, FEATURES, Scaling.identity(FEATURES)).examples(
        tracks=tracks_df
    )


def get_tree_sample(examples, bin_edges, grower, tree_index):
    partition_samples = []
    for rows in examples.frame.rdd.glom().collect():
        bins = to_bins(bin_edges, [[row[name] for row in rows] for name in FEATURES])
        labels = np.uint8([LABELS.index(row[CATEGORY]) for row in rows])
        partition_samples.append(grower.sample(np.vstack([bins, labels]), tree_index))
    return np.hstack(partition_samples)


@pytest.mark.parametrize("task_rows", [100, 10_000])
def test_every_split_is_optimal_for_its_bootstrap_sample(
    examples, monkeypatch, task_rows
):
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", task_rows)
    monkeypatch.setattr(passes, "MAX_FETCHED_PART_NUMBERS", 2_000)
    params = forest.Problem(2, 6, leaf_size=3, balanced=True)
    model = forest.fit(examples, params, seed=1)
    class_weights = np.array([*examples.class_weights(None, True).values()])

    def weighted_counts(rows):
        return np.bincount(rows[-2], rows[-1], 3) * class_weights

    def score_split(rows, right_mask):
        children = [rows[:, right_mask], rows[:, ~right_mask]]
        if min(child[-1].sum() for child in children) < params.leaf_size:
            children = [rows]
        return sum(
            (weighted_counts(child) ** 2).sum() / weighted_counts(child).sum()
            for child in children
        )

    def assert_optimal_subtree(tree, node, rows, depth):
        best_score = max(
            score_split(rows, bins > threshold)
            for bins in rows[:2]
            for threshold in range(BINS)
        )
        if (link := tree.links[node]) < 0:
            assert tree.chances[~link] == pytest.approx(
                weighted_counts(rows) / weighted_counts(rows).sum()
            )
            assert set(tree.leaves(rows)) == {node}
            assert depth == params.depth or score_split(
                rows, rows[0] > BINS
            ) == pytest.approx(best_score)
            return
        right_mask = rows[tree.features[node]] > tree.cuts[node]
        assert depth < params.depth and score_split(rows, right_mask) == pytest.approx(
            best_score
        )
        assert_optimal_subtree(tree, link, rows[:, ~right_mask], depth + 1)
        assert_optimal_subtree(tree, link + 1, rows[:, right_mask], depth + 1)

    for tree_index, tree in enumerate(model.trees):
        sample = get_tree_sample(
            examples,
            model.edges,
            forest._TreeGrower(params, class_weights, 2, 1),
            tree_index,
        )
        assert int(sample[-1].sum()) == pytest.approx(NUM_ROWS, rel=0.15)
        assert_optimal_subtree(tree, 0, sample, 0)


def test_splitting_large_nodes_does_not_copy_full_rows(monkeypatch):
    binned = np.random.default_rng(6).integers(BINS, size=(201, 20_000), dtype=np.uint8)
    binned[-1] %= len(LABELS)
    batch = pa.record_batch({"rows": [binned.tobytes()]})
    memory_peaks = []

    def aggregate_with_memory_tracing(
        rows, partitions, sizes, aggregate_fn, finalize_fn
    ):
        tracemalloc.start()
        sums = aggregate_fn([batch])
        memory_peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return [finalize_fn(index, part_sums) for index, part_sums in enumerate(sums)]

    monkeypatch.setattr(forest, "add_up_parts", aggregate_with_memory_tracing)
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 1_000)
    grower = forest._TreeGrower(
        forest.Problem(1, 3), np.ones(len(LABELS)), len(binned) - 1, 1
    )
    partial_tree = forest._PartialTree(0, grower, np.bincount(binned[-1]))
    while partial_tree.large:
        forest._split_large_nodes(None, 1, grower, [partial_tree])
    assert len(memory_peaks) == 3 and max(memory_peaks) < binned.nbytes / 2


def test_deep_forest_serializes_to_under_16_bytes_per_node(examples):
    model = RandomForest.fit(examples, {"trees": 20, "depth": None}, 42).fitted
    num_nodes = sum(len(tree.links) for tree in model.trees)
    assert num_nodes > 2_000
    assert len(pickle.dumps(model)) < 16 * num_nodes
