"""Test multilayer perceptron gradients, fold handling and convergence on synthetic data."""

import numpy as np
import pytest

from playlens.ml import network
from playlens.ml.examples import TrainingData
from playlens.ml.features import Scaling
from playlens.ml.folds import FoldScheme
from playlens.ml.kinds import NeuralNet
from playlens.operators.frames import create_local_frame
from playlens.schemas import CATEGORY, LABELS, TRACK

FEATURES = ["across", "along"]
NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def arrays():
    """Generate concentric classes that are not linearly separable, mislabelling all of block 2."""
    x = np.random.default_rng(7).normal(size=(2, NUM_ROWS))
    blocks = np.arange(NUM_ROWS) % 3
    return x, (np.digitize(np.hypot(*x), [0.9, 1.5]) + (blocks == 2)) % 3, blocks


@pytest.fixture(scope="module")
def examples(spark, arrays):
    x, labels, blocks = arrays
    rows = zip(
        map(str, range(NUM_ROWS)), np.take(LABELS, labels).tolist(), blocks.tolist(), *x
    )
    base_schema = {TRACK: "string", CATEGORY: "string", "block": "int"}
    tracks_df = create_local_frame(
        spark, rows, base_schema | dict.fromkeys(FEATURES, "double")
    )
    data = TrainingData(tracks_df, FEATURES, Scaling.identity(FEATURES))
    return data.examples(FoldScheme(lambda df: df, {1: (0,)}), tracks_df)


def test_learns_nonlinear_boundary_in_few_iterations(examples):
    [validation] = NeuralNet.cross_validate(
        examples, [{"hidden": (20,), "max_iterations": 12}], 42
    )
    [matrix] = validation.matrices
    assert np.sum(matrix) == NUM_ROWS / 3 and np.trace(matrix) >= 0.93 * np.sum(matrix)


def test_seeded_fit_is_identical_standalone_and_batched(examples, arrays):
    x, labels, blocks = arrays
    problem = network.Problem((5, 4), 2, fit_blocks=(0,), check_block=1)
    [single_fit] = network.fit_all(examples, [problem], 42)
    _, batched_fit = network.fit_all(examples, [network.Problem((3,), 3), problem], 42)
    assert single_fit.network.weights.tolist() == batched_fit.network.weights.tolist()

    expected = np.zeros((3, 3), dtype=int)
    val_mask = blocks == 1
    np.add.at(
        expected,
        (labels[val_mask], single_fit.network.margins(x[:, val_mask]).argmax(0)),
        1,
    )
    assert single_fit.check_matrix == expected.tolist()


def test_gradient_matches_finite_differences(arrays):
    x, labels = arrays[0][:, :50], arrays[1][:50]
    layer_sizes = [2, 4, 3, 3]
    weights = np.random.default_rng(8).normal(size=39)

    def loss(perturbed_weights):
        margins = network.Network(layer_sizes, perturbed_weights).margins(x)
        return (np.logaddexp.reduce(margins) - margins[labels, range(50)]).mean()

    optimizer = network._LocalOptimizer(network.Network(layer_sizes, weights), 0.01)
    optimizer.step(x.astype(np.float32), labels)
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(39)
    ]
    assert optimizer.gradient == pytest.approx(numerical_gradient, abs=1e-5)
