"""Train multiple multilayer perceptrons in a few shared passes over the data.

MLlib takes one optimizer step per pass, so each fold and candidate needs hundreds of passes
regardless of row count. Here each task runs mini-batch Adam (Kingma and Ba, 2015) on all its rows,
then weights are averaged across tasks (McMahan et al., 2017). More rows give more steps per pass.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.ml.examples import MIN_PARTITIONS, Examples
from playlens.ml.features import label_index
from playlens.ml.passes import (
    add_up,
    add_up_parts,
    iter_coalesced_chunks,
    coalesce_round_robin,
)
from playlens.ml.trees import softmax
from playlens.schemas import CATEGORY, LABELS
from playlens.sources.scratch import cached

LEARNING_RATE = 0.01
# Stop early after PATIENCE consecutive passes that fail to reduce the mean loss by TOLERANCE.
TOLERANCE = 1e-4
PATIENCE = 10
# Batch size scales with the rows per task, targeting this many optimizer steps per pass.
STEPS_PER_PASS = 100
BATCH_ROWS = (32, 1024)
MIN_TASK_ROWS = 20_000

_NUM_CLASSES = len(LABELS)
_CHUNK_ROWS = 50_000
_MOMENT_DECAYS = (0.9, 0.999)
# Clip inputs to avoid float32 overflow; activations saturate well below this bound.
_MAX_ABS_INPUT = 1e12


@dataclass(frozen=True)
class Problem:
    """Training configuration for one network, limited to `max_iterations` passes over its rows."""

    hidden: Sequence[int]
    max_iterations: int
    fit_blocks: Collection[int] | None = None
    check_block: int | None = None

    def __post_init__(self) -> None:
        if self.max_iterations < 0 or min(self.hidden, default=1) < 1:
            raise ValueError(
                "A layer needs at least one unit, and iterations cannot be negative"
            )


@dataclass(frozen=True)
class Network:
    """An MLP with the given layer `sizes`, tanh hidden activations and a flat weight vector."""

    sizes: Sequence[int]
    weights: np.ndarray

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weight matrix (outputs, inputs) and bias column vector."""
        shapes = [
            (fan_out, n)
            for fan_in, fan_out in pairwise(self.sizes)
            for n in (fan_in, 1)
        ]
        offsets = np.cumsum([*map(math.prod, shapes)])
        views = [*map(np.reshape, np.split(self.weights, offsets[:-1]), shapes)]
        return list(zip(views[::2], views[1::2]))

    def margins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return logits of shape (classes, rows) for the scaled feature columns.

        Terms are summed sequentially because a matrix product may round identical rows differently.
        """
        layers, logit_batches = self.layers(), []
        for activations in np.array_split(
            _prepare_inputs(columns), len(columns[0]) // 500 + 1, axis=1
        ):
            for matrix, biases in layers:
                z = np.repeat(biases, activations.shape[1], axis=1)
                for weights, activation in zip(matrix.T, activations):
                    z += weights[:, None] * activation
                activations = np.tanh(z)
            logit_batches.append(z)
        return np.hstack(logit_batches)


@dataclass(frozen=True)
class FitResult:
    """A trained network and its confusion matrix on the validation block."""

    network: Network
    check_matrix: list[list[int]]


def _prepare_inputs(columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(columns).clip(-_MAX_ABS_INPUT, _MAX_ABS_INPUT)


def _forward(
    layers: Sequence[tuple[np.ndarray, np.ndarray]], x: np.ndarray
) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, followed by the logits."""
    activations = [x]
    for layer_no, (matrix, biases) in enumerate(layers, 1):
        z = matrix @ activations[-1]
        z += biases
        activations.append(z if layer_no == len(layers) else np.tanh(z, out=z))
    return activations


class _LocalOptimizer:
    """Task-local Adam optimizer, initialized from a network's shared weights."""

    def __init__(self, network: Network, step_size: float) -> None:
        self.weights = network.weights.astype(np.float32)
        self._step_size = step_size
        self.gradient, self._mean, self._square = np.zeros(
            (3, len(self.weights)), np.float32
        )
        self._layers = Network(network.sizes, self.weights).layers()
        self._slopes = Network(network.sizes, self.gradient).layers()
        self.loss, self.rows, self._steps = 0.0, 0, 0

    def step(self, x: np.ndarray, labels: np.ndarray) -> None:
        *inputs, logits = _forward(self._layers, x)
        deltas = softmax(logits)
        target_idx = (labels, np.arange(len(labels)))
        self.loss -= float(np.log(deltas[target_idx] + 1e-30).sum())
        self.rows, self._steps = self.rows + len(labels), self._steps + 1
        deltas[target_idx] -= 1
        # Flush tiny deltas to zero because arithmetic on subnormal numbers is very slow.
        deltas *= (np.abs(deltas) > 1e-10) / np.float32(len(labels))
        for i in reversed(range(len(inputs))):
            np.matmul(deltas, inputs[i].T, out=self._slopes[i][0])
            deltas.sum(axis=1, keepdims=True, out=self._slopes[i][1])
            if i:
                deltas = self._layers[i][0].T @ deltas
                deltas *= np.subtract(
                    1, np.square(inputs[i], out=inputs[i]), out=inputs[i]
                )

        beta1, beta2 = _MOMENT_DECAYS
        self._mean += (1 - beta1) * (self.gradient - self._mean)
        self._square += (1 - beta2) * (np.square(self.gradient) - self._square)
        step_size = (
            self._step_size
            * math.sqrt(1 - beta2**self._steps)
            / (1 - beta1**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


class _NetworkTrainer:
    """Training state for one network. Halves the step size after two passes without improvement."""

    def __init__(
        self, examples: Examples, problem: Problem, num_tasks: int, seed: int
    ) -> None:
        sizes = [len(examples.features), *problem.hidden, _NUM_CLASSES]
        num_weights = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
        self.problem = problem
        self.network = Network(sizes, np.zeros(num_weights))
        self._seed = abs(seed)
        rng = np.random.default_rng(self._seed)
        for matrix, _ in self.network.layers():
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * math.sqrt(
                6 / sum(matrix.shape)
            )
        # Classes with no training rows start at probability 0 and therefore stay there.
        class_counts = examples.class_sizes(problem.fit_blocks)
        _, biases = self.network.layers()[-1]
        biases[[label not in (class_counts or LABELS) for label in LABELS]] = -1e9

        num_rows = sum(class_counts.values())
        self._batch_rows = int(
            np.clip(num_rows // (num_tasks * STEPS_PER_PASS), *BATCH_ROWS)
        )
        self.step_size = LEARNING_RATE
        self._least_loss = np.inf
        self._passes = 0
        self._stale = 0
        self.finished = len(class_counts) < 2 or not problem.max_iterations

    def descend(self, optimizer: _LocalOptimizer, chunk: np.ndarray) -> None:
        blocks = self.problem.fit_blocks
        # Seed from the chunk contents so a retried task processes rows in the same order.
        rng = np.random.default_rng([self._seed, self._passes, zlib.crc32(chunk[:100])])
        indices = rng.permutation(len(chunk))
        if blocks is not None:
            indices = indices[np.isin(chunk[:, 0], list(blocks))[indices]]
        for start in range(0, len(indices), self._batch_rows):
            batch = chunk.take(indices[start : start + self._batch_rows], axis=0)
            optimizer.step(batch[:, 2:].T, batch[:, 1].astype(np.intp))

    def advance(self, sums: np.ndarray) -> None:
        loss = sums[1] / sums[0]
        weights = sums[2:] / sums[0]
        self.network, self._passes = (
            Network(self.network.sizes, weights),
            self._passes + 1,
        )
        self._stale = 0 if loss < self._least_loss - TOLERANCE else self._stale + 1
        self._least_loss = min(loss, self._least_loss)
        if self._stale and self._stale % 2 == 0:
            self.step_size /= 2
        self.finished = (
            self._stale >= PATIENCE or self._passes >= self.problem.max_iterations
        )


def fit_all(
    examples: Examples, problems: Sequence[Problem], seed: int
) -> list[FitResult]:
    """Fit one network per problem on the examples' scaled features."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_coalesced_chunks(batches, _CHUNK_ROWS):
            payload = _prepare_inputs(columns).T.astype(np.float32).tobytes()
            yield pa.record_batch({"width": [len(columns)], "rows": [payload]})

    max_tasks = max(MIN_PARTITIONS, sum(examples.counts.values()) // MIN_TASK_ROWS)
    num_tasks = min(examples.partitions, max_tasks)
    label = label_index(LABELS, CATEGORY).alias("label")
    scaled_df = examples.frame.select(
        "block", label, *examples.scaling.columns(examples.features)
    )
    packed_df = scaled_df.mapInArrow(pack_batches, "width bigint, rows binary")
    trainers = [
        _NetworkTrainer(examples, problem, num_tasks, seed) for problem in problems
    ]
    with cached(
        coalesce_round_robin(packed_df, examples.partitions, num_tasks)
    ) as chunks_df:
        while active := [trainer for trainer in trainers if not trainer.finished]:
            for trainer, sums in zip(active, _one_pass(chunks_df, num_tasks, active)):
                trainer.advance(sums)
        matrices = _compute_confusion_matrices(chunks_df, num_tasks, trainers)
    return [
        FitResult(trainer.network, matrix)
        for trainer, matrix in zip(trainers, matrices)
    ]


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize chunks into arrays with one row per example: block, label, scaled features."""
    for batch in batches:
        for width, payload in zip(batch["width"].to_pylist(), batch["rows"]):
            yield np.frombuffer(payload.as_buffer(), np.float32).reshape(-1, width)


def _one_pass(
    chunks_df: DataFrame, num_tasks: int, trainers: Sequence[_NetworkTrainer]
) -> list[np.ndarray]:
    """Run one epoch and sum each trainer's row count, loss and row-weighted weights over tasks."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        optimizers = [
            _LocalOptimizer(trainer.network, trainer.step_size) for trainer in trainers
        ]
        for chunk in _unpack_batches(batches):
            for trainer, optimizer in zip(trainers, optimizers):
                trainer.descend(optimizer, chunk)
        return [
            np.r_[opt.rows, opt.loss, opt.rows * opt.weights.astype(float)]
            for opt in optimizers
        ]

    sizes = [2 + len(trainer.network.weights) for trainer in trainers]
    return add_up_parts(
        chunks_df, num_tasks, sizes, train_partition, lambda _, sums: sums
    )


def _compute_confusion_matrices(
    chunks_df: DataFrame, num_tasks: int, trainers: Sequence[_NetworkTrainer]
) -> list[list[list[int]]]:
    """Compute each network's confusion matrix on its validation block in a single pass."""
    shape = (len(trainers), _NUM_CLASSES, _NUM_CLASSES)
    if all(trainer.problem.check_block is None for trainer in trainers):
        return np.zeros(shape, int).tolist()

    def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = np.zeros(shape)
        for chunk in _unpack_batches(batches):
            for matrix, trainer in zip(matrices, trainers):
                if (block := trainer.problem.check_block) is not None:
                    holdout = chunk[chunk[:, 0] == block]
                    predictions = _forward(trainer.network.layers(), holdout[:, 2:].T)[
                        -1
                    ].argmax(axis=0)
                    np.add.at(matrix, (holdout[:, 1].astype(np.intp), predictions), 1)
        return matrices.ravel()

    return (
        add_up(chunks_df, num_tasks, math.prod(shape), evaluate_partition)
        .astype(int)
        .reshape(shape)
        .tolist()
    )
