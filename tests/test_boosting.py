"""Test gradient-boosted trees against a row-by-row reference on synthetic examples."""

from dataclasses import replace

import numpy as np
import pytest

from playlens.ml import boosting
from playlens.ml.examples import TrainingData
from playlens.ml.features import Scaling
from playlens.ml.folds import FoldScheme
from playlens.ml.trees import BINS, Trees
from playlens.operators.frames import create_local_frame
from playlens.schemas import CATEGORY, LABELS, SPLIT, TRACK

FEATURES = ["smooth", "tied", "extreme", "constant"]
NUM_ROWS = 300


@pytest.fixture(scope="module")
def arrays():
    """Return features (including tied, extreme and constant values), noisy labels and block IDs (0 or 1)."""
    rng = np.random.default_rng(11)
    columns = (
        rng.random(NUM_ROWS),
        rng.integers(3, size=NUM_ROWS),
        1e200 * rng.normal(size=NUM_ROWS),
    )
    x = np.column_stack([*columns, np.zeros(NUM_ROWS)])
    signal = 2 * x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.2, NUM_ROWS)
    return x, np.digitize(signal, [1, 2]), rng.integers(2, size=NUM_ROWS)


@pytest.fixture(scope="module")
def examples(spark, arrays):
    x, labels, blocks = (array.tolist() for array in arrays)
    rows = [
        (f"t{i}", "train", LABELS[labels[i]], blocks[i], *x[i]) for i in range(NUM_ROWS)
    ]
    base_schema = {TRACK: "string", SPLIT: "string", CATEGORY: "string", "block": "int"}
    feature_matrix = create_local_frame(
        spark, rows, base_schema | dict.fromkeys(FEATURES, "double")
    )
    data = TrainingData(feature_matrix, FEATURES, Scaling.identity(FEATURES))
    return data.examples(FoldScheme(lambda tracks: tracks, {1: (0,)}))


def find_leaf_index(ensemble, step, label, row):
    features = ensemble.trees.features[step, label]
    split_bins = ensemble.trees.cuts[step, label]
    node = 0
    while node < len(split_bins):
        threshold = [*ensemble.edges[features[node]], np.inf][split_bins[node]]
        node = 2 * node + (2 if row[features[node]] > threshold else 1)
    return node - len(split_bins)


def replay_boosting_steps(ensemble, x, labels):
    """Yield each tree's leaf values, per-row leaf indices, and the gradients and Hessians it was fit to."""
    margins = np.zeros((len(x), len(LABELS)))
    for step, trees in enumerate(ensemble.trees.leaf_values):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for label, values in enumerate(trees):
            leaves = np.array(
                [find_leaf_index(ensemble, step, label, row) for row in x]
            )
            probability = probabilities[:, label]
            yield values, leaves, probability - (labels == label), probability * (
                1 - probability
            )
            margins[:, label] += values[leaves]


@pytest.mark.parametrize("depth", [1, 4])
def test_every_split_maximizes_gain_for_current_gradients(examples, arrays, depth):
    x, labels, _ = arrays
    [fit] = boosting.fit_all(examples, [boosting.FitSpec(3, depth, 0.5)], seed=1)
    splits = [
        column > edge
        for column, edges in zip(x.T, fit.ensemble.edges)
        for edge in edges
    ]

    def score_split(node_mask, right_mask, gradient, hessian):
        leaf_masks = (node_mask & right_mask, node_mask & ~right_mask)
        if min(hessian[mask].sum() for mask in leaf_masks) < boosting.MIN_LEAF_HESSIAN:
            leaf_masks = (node_mask,)
        return sum(
            gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in leaf_masks
        )

    for _, leaves, *derivatives in replay_boosting_steps(fit.ensemble, x, labels):
        for levels_below in range(depth):
            node_ids, went_right = divmod(leaves >> levels_below, 2)
            for node_mask in (node_ids == node_id for node_id in set(node_ids)):
                best_score = max(
                    score_split(node_mask, split, *derivatives) for split in splits
                )
                assert score_split(
                    node_mask, went_right == 1, *derivatives
                ) == pytest.approx(best_score)
    assert fit.ensemble.gains.argmax() == 0 and fit.ensemble.gains[-1] == 0


# Reporting a high partition count makes Spark aggregate the partial sums, as it does on a cluster.
@pytest.mark.parametrize("partitions", [3, 1000])
def test_leaf_values_are_newton_steps_on_training_blocks(
    examples, arrays, monkeypatch, partitions
):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 2)
    x, labels, blocks = arrays
    repartitioned = replace(
        examples, frame=examples.frame.repartition(3), partitions=partitions
    )
    full_spec = boosting.FitSpec(5, 3, 0.3, feature_share=0.5)
    fold_spec = boosting.FitSpec(2, 3, 0.3, fit_blocks=(0,), check_block=1)
    fits = boosting.fit_all(repartitioned, [full_spec, fold_spec], seed=1)

    for fit, train_mask in zip(fits, (blocks >= 0, blocks == 0)):
        for values, leaves, gradient, hessian in replay_boosting_steps(
            fit.ensemble, x[train_mask], labels[train_mask]
        ):
            newton_steps = -np.bincount(leaves, gradient, 8) / (
                np.bincount(leaves, hessian, 8) + 1
            )
            assert values == pytest.approx(0.3 * newton_steps, abs=1e-5)

    expected = np.zeros((3, 3), dtype=int)
    validation_mask = blocks == 1
    np.add.at(
        expected,
        (
            labels[validation_mask],
            fits[1].ensemble.margins(x[validation_mask].T).argmax(0),
        ),
        1,
    )
    assert fits[1].check_matrix == expected.tolist()


def test_per_partition_histograms_are_not_collected_with_many_partitions(
    examples, monkeypatch
):
    df_type = type(examples.frame)
    collected_bytes = []
    to_arrow = df_type.toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_type, "toArrow", spy_to_arrow)
    repartitioned = replace(examples, frame=examples.frame.repartition(8), partitions=8)
    boosting.fit_all(repartitioned, [boosting.FitSpec(1, 6, 0.3)], seed=1)
    assert len(collected_bytes) == 6 and sum(collected_bytes) < 2_000_000


def test_pass_over_small_partitions_runs_one_task_per_core(
    spark, examples, monkeypatch
):
    one_pass, task_counts = boosting._one_pass, []

    def spy_one_pass(chunks, *args):
        task_counts.append(chunks.rdd.getNumPartitions())
        return one_pass(chunks, *args)

    monkeypatch.setattr(boosting, "_one_pass", spy_one_pass)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    repartitioned = replace(examples, frame=examples.frame.repartition(6), partitions=6)
    boosting.fit_all(repartitioned, [boosting.FitSpec(1, 2, 0.3)], seed=1)
    assert task_counts == [2, 2]


@pytest.mark.parametrize(
    ("rows", "tasks"), [(8_000_000, 8), (10_000_000, 16), (17_000_000, 24)]
)
def test_large_pass_balances_tasks_across_cores(
    spark, examples, monkeypatch, rows, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    large_examples = replace(examples, counts={(0, LABELS[0]): rows}, partitions=34)
    assert boosting._tasks_per_pass(large_examples) == tasks


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_shallow_trees_predict_without_traversal(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    split_shape = (12, len(LABELS), 2**depth - 1)
    features, split_bins = (
        rng.integers(limit, size=split_shape, dtype=np.uint8) for limit in (4, BINS)
    )
    trees = Trees(features, split_bins, rng.normal(size=(12, len(LABELS), 2**depth)))
    edges = np.tile(np.arange(BINS - 1) + 0.5, (4, 1))
    ensemble = boosting.Ensemble(edges, trees, None)
    x = rng.integers(BINS, size=(NUM_ROWS, 4))

    expected = np.zeros((len(LABELS), NUM_ROWS))
    for step, label in np.ndindex(split_shape[:2]):
        leaves = [find_leaf_index(ensemble, step, label, row) for row in x]
        expected[label] += trees.leaf_values[step, label, leaves]
    monkeypatch.delattr(Trees, "places")
    assert np.array_equal(ensemble.margins(x.T), expected)


def test_seeded_sampling_is_independent_of_other_fits(examples):
    spec = boosting.FitSpec(2, 2, 0.3, row_share=0.5, feature_share=0.5)

    def fit_leaf_values(seed, *other_specs):
        fits = boosting.fit_all(examples, [*other_specs, spec], seed)
        return fits[-1].ensemble.trees.leaf_values.tolist()

    other_specs = (
        replace(spec, trees=4),
        boosting.FitSpec(1, 2, 0.1),
        boosting.FitSpec(1, 1, 0.1),
    )
    assert (
        fit_leaf_values(42, *other_specs) == fit_leaf_values(42) != fit_leaf_values(1)
    )


def test_max_depth_trees_fit_training_data(examples, arrays):
    x, labels, _ = arrays
    [fit] = boosting.fit_all(
        examples, [boosting.FitSpec(2, boosting.MAX_DEPTH, 0.5)], seed=1
    )
    assert (fit.ensemble.margins(x.T).argmax(axis=0) == labels).mean() >= 0.85


@pytest.mark.parametrize(
    "settings", [(0, 3, 0.1), (10, 11, 0.1), (10, 3, 0.0), (10, 3, 0.1, 1.5)]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        boosting.FitSpec(*settings)
