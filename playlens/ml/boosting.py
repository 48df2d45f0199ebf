"""Train multiple multi-class gradient-boosted ensembles in shared passes over the data.

MLlib's gradient boosting classifier is binary only, and needs one pass per tree level for every
tree, class, fold and candidate. Here, one pass aggregates a level's gradient histograms for all
classes and fits at once, so a hyperparameter search takes as many passes as its longest fit. Every
split and leaf value uses gradients that account for all earlier trees. Splits are selected where
the histograms are aggregated, so only the splits are collected to the driver.
"""

import math
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from playlens.ml.examples import MAX_PARTITION_ROWS, Examples
from playlens.ml.features import label_index
from playlens.ml.passes import add_up, add_up_parts, iter_chunks, coalesce_round_robin
from playlens.ml.trees import BINS, Trees, level_nodes, softmax, to_bins
from playlens.schemas import CATEGORY, LABELS
from playlens.sources.scratch import cached, materialize

MAX_DEPTH = 10
# Maximum combined leaf count across the trees of fits that share passes. This caps the histograms
# of a single pass at 35 MB.
MAX_SHARED_LEAVES = 2 * 2**MAX_DEPTH
MAX_SHARED_FITS = 32
# Checkpoint interval for margins. In between, tasks apply newer trees to the checkpointed margins.
PASSES_PER_CHECKPOINT = 30

LEAF_PENALTY = 1.0
MIN_LEAF_HESSIAN = 0.5

_NUM_CLASSES = len(LABELS)
_CHUNK_ROWS = 10_000
_CHUNK_SCHEMA = "block bigint, labels binary, bins binary, margins binary"


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one ensemble, with `trees` trees per class.

    `row_share` is the fraction of rows sampled per boosting step, and `feature_share` is the
    fraction of features sampled per tree.
    """

    trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    fit_blocks: tuple[int, ...] | None = None
    check_block: int | None = None

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree, of a depth from 1 to {MAX_DEPTH}"
            )
        if not all(
            0 < x <= 1 for x in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "The learning rate and the shares must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class Ensemble:
    """Fitted trees with their bin edges and their split gains by boosting step and feature."""

    edges: np.ndarray
    trees: Trees
    step_gains: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """Total split gain per feature."""
        return self.step_gains.sum(axis=0)

    def first(self, num_steps: int) -> "Ensemble":
        """Return the ensemble truncated to its first `num_steps` boosting steps."""
        return Ensemble(self.edges, self.trees[:num_steps], self.step_gains[:num_steps])

    def margins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Compute raw margins (logits) from the feature columns, indexed by label and row."""
        return self.trees.margins(to_bins(self.edges, columns))


@dataclass(frozen=True)
class FitResult:
    """A fitted ensemble and its confusion matrix on the spec's validation block."""

    ensemble: Ensemble
    check_matrix: list[list[int]]


def fit_all(examples: Examples, specs: Sequence[FitSpec], seed: int) -> list[FitResult]:
    """Fit every spec on the examples. Specs that differ only in `trees` share one ensemble."""
    label = label_index(LABELS, CATEGORY).alias("label")
    rows = examples.frame.select("block", label, *examples.features)
    edges = bin_edges(examples)
    sorted_specs = sorted(specs, key=lambda spec: spec.trees)
    largest_specs = {replace(spec, trees=1): spec for spec in sorted_specs}
    trainers = {
        key: _EnsembleTrainer(examples, spec, edges, seed)
        for key, spec in largest_specs.items()
    }
    for group in _group_trainers(trainers.values()):
        _train_ensembles(rows, examples, edges, group)
    eval_pairs = [
        (spec.check_block, trainers[replace(spec, trees=1)].ensemble.first(spec.trees))
        for spec in specs
    ]
    matrices = _compute_confusion_matrices(rows, examples.partitions, eval_pairs)
    return [
        FitResult(ensemble, matrix)
        for (_, ensemble), matrix in zip(eval_pairs, matrices)
    ]


def bin_edges(examples: Examples, blocks: Collection[int] | None = None) -> np.ndarray:
    """Compute per-feature bin edges midway between evenly spaced quantiles, padded with `inf`."""
    fractions = expr(f"array({', '.join(map(str, np.linspace(0, 1, 4 * BINS + 1)))})")
    long_df = examples.rows(blocks).unpivot(
        [], list(examples.features), "feature", "value"
    )
    sketches = long_df.groupBy("feature").agg(
        percentile_approx("value", fractions, 16 * BINS)
    )
    edges = np.full((len(examples.features), BINS - 1), np.inf)
    for feature, quantiles in sketches.collect():
        # Deduplicate quantiles before downsampling, so a frequent value occupies only one bin.
        distinct = np.unique(quantiles)
        centres = np.unique(
            np.quantile(distinct, np.linspace(0, 1, BINS), method="nearest")
        )
        midpoints = (centres[:-1] + centres[1:]) / 2
        edges[examples.features.index(feature), : len(midpoints)] = midpoints
    return edges


@dataclass(frozen=True)
class _Chunk:
    """Binned examples from one block with their margins for each fit, serialized as one row."""

    block: int
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [self.block],
                "labels": [self.labels.astype(np.uint8).tobytes()],
                "bins": [self.bins.tobytes()],
                "margins": [self.margins.tobytes()],
            }
        )

    @classmethod
    def unpack(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["_Chunk"]:
        for batch in batches:
            for block, labels, bins, margins in zip(*batch.columns):
                labels = np.frombuffer(labels.as_buffer(), np.uint8)
                bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(
                    -1, len(labels)
                )
                margins = np.frombuffer(margins.as_buffer()).reshape(
                    -1, _NUM_CLASSES, len(labels)
                )
                yield cls(block.as_py(), labels, bins, margins)


@dataclass(frozen=True)
class _HistogramRequest:
    """One fit's request for the histograms at a `level` of its in-progress (`growing`) trees.

    `unstored` holds the completed trees not yet included in the checkpointed margins. `draw` seeds
    row subsampling, and `usable` is a mask of the features each in-progress tree may split on.
    """

    problem: FitSpec
    unstored: Trees
    growing: Trees
    level: int
    draw: tuple[int, int]
    usable: np.ndarray

    def covers(self, chunk: _Chunk) -> bool:
        blocks = self.problem.fit_blocks
        return blocks is None or chunk.block in blocks

    def margins(self, chunk: _Chunk, base_margins: np.ndarray) -> np.ndarray:
        return (
            base_margins + self.unstored.margins(chunk.bins)
            if self.covers(chunk)
            else base_margins
        )

    def add_to(
        self, histograms: np.ndarray, chunk: _Chunk, base_margins: np.ndarray
    ) -> None:
        """Accumulate gradients (real part) and Hessians (imaginary part) in one scatter-add."""
        probs = softmax(self.margins(chunk, base_margins))
        classes = np.arange(_NUM_CLASSES)[:, None]
        grad_hess = np.empty(probs.shape, complex)
        np.subtract(probs, chunk.labels == classes.astype(np.uint8), out=grad_hess.real)
        np.multiply(probs, 1 - probs, out=grad_hess.imag)
        if self.problem.row_share < 1:
            # Seed from the chunk contents, so a retried task samples the same rows.
            rng = np.random.default_rng([*self.draw, zlib.crc32(chunk.bins)])
            grad_hess *= rng.random(len(chunk.labels)) < self.problem.row_share
        bin_offsets = self.growing.places(chunk.bins, 0, self.level)
        bin_offsets += classes * 2**self.level
        bin_offsets *= BINS
        indices = np.empty_like(bin_offsets)
        for histogram, bins in zip(histograms.reshape(len(chunk.bins), -1), chunk.bins):
            np.add(bin_offsets, bins.astype(np.intp), out=indices)
            np.add.at(histogram, indices.ravel(), grad_hess.ravel())

    def best_splits(self, sums: np.ndarray) -> np.ndarray:
        """Find each node's highest-gain split, using a second-order approximation of the loss.

        For each class and node, return the flattened (feature, bin) index, the gain, and the Newton
        steps of the left and right children.
        """
        by_feature = sums.reshape(-1, _NUM_CLASSES, 2**self.level, BINS)
        left = by_feature.transpose(1, 2, 0, 3).cumsum(axis=-1)
        child_sums = np.stack([left, left[..., -1:] - left]).reshape(
            2, _NUM_CLASSES, 2**self.level, -1
        )
        is_valid = self.usable[0].repeat(BINS, axis=-1)[:, None]
        is_valid = is_valid & (child_sums.imag.min(axis=0) >= MIN_LEAF_HESSIAN)
        gains = np.where(
            is_valid, _gain(child_sums).sum(axis=0) - _gain(child_sums.sum(axis=0)), 0.0
        )
        best = np.where(gains.max(axis=-1) > 0, gains.argmax(axis=-1), BINS - 1)
        steps = _newton_step(
            np.take_along_axis(child_sums, best[None, ..., None], -1)[..., 0]
        )
        return np.stack([best, gains.max(axis=-1), *steps])


class _EnsembleTrainer:
    """Training state for one spec. Each pass splits one level of one boosting step's trees."""

    def __init__(
        self, examples: Examples, spec: FitSpec, edges: np.ndarray, seed: int
    ) -> None:
        trees = Trees.unsplit(spec.trees, _NUM_CLASSES, spec.depth)
        present_labels = examples.class_sizes(spec.fit_blocks) or LABELS
        # A class with no training rows starts at probability 0 and stays there.
        trees.leaf_values[0, [label not in present_labels for label in LABELS]] = (
            -np.inf
        )
        self.problem, self._seed = spec, abs(seed)
        self.ensemble = Ensemble(edges, trees, np.zeros((spec.trees, len(edges))))
        sort_keys = np.random.default_rng(self._seed).random(
            (spec.trees, _NUM_CLASSES, len(edges))
        )
        self._usable = sort_keys.argsort() < max(
            1, int(spec.feature_share * len(edges))
        )

    @property
    def passes(self) -> int:
        return self.problem.trees * self.problem.depth

    def request(self, pass_idx: int, checkpoint_pass: int) -> _HistogramRequest:
        (step, level), trees = divmod(pass_idx, self.problem.depth), self.ensemble.trees
        pending_trees = trees[checkpoint_pass // self.problem.depth : step]
        current_trees = trees[step : step + 1]
        mask = self._usable[step : step + 1]
        return _HistogramRequest(
            self.problem, pending_trees, current_trees, level, (self._seed, step), mask
        )

    def advance(self, pass_idx: int, splits: np.ndarray) -> None:
        step, level = divmod(pass_idx, self.problem.depth)
        best, gains, left, right = splits.reshape(-1, _NUM_CLASSES, 2**level)
        features, split_bins = np.divmod(best.astype(int), BINS)
        trees = self.ensemble.trees
        nodes = level_nodes(level)
        trees.features[step, :, nodes], trees.cuts[step, :, nodes] = (
            features,
            split_bins,
        )
        np.add.at(self.ensemble.step_gains[step], features, gains)
        if level == self.problem.depth - 1:
            leaves = np.dstack([left, right]).reshape(_NUM_CLASSES, -1)
            trees.leaf_values[step] += self.problem.learning_rate * leaves


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return -sums.real / (sums.imag + LEAF_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return -sums.real * _newton_step(sums)


def _group_trainers(
    trainers: Iterable[_EnsembleTrainer],
) -> list[list[_EnsembleTrainer]]:
    """Group trainers that can share passes, keeping those with similar pass counts together."""
    groups: list[list[_EnsembleTrainer]] = []
    leaf_budget = 0
    for trainer in sorted(trainers, key=lambda trainer: trainer.passes):
        if (
            leaf_budget < 2**trainer.problem.depth
            or len(groups[-1]) == MAX_SHARED_FITS
        ):
            groups.append([])
            leaf_budget = MAX_SHARED_LEAVES
        groups[-1].append(trainer)
        leaf_budget -= 2**trainer.problem.depth
    return groups


def _tasks_per_pass(examples: Examples) -> int:
    """Return the task count: one per core, unless that would make the tasks too large.

    Each task adds startup overhead and a set of histograms. Tasks are spread evenly across cores,
    since every pass would otherwise wait for the cores that have an extra task.
    """
    cores = examples.frame.sparkSession.sparkContext.defaultParallelism
    min_tasks = sum(examples.counts.values()) // (2 * MAX_PARTITION_ROWS)
    return min(examples.partitions, cores * max(1, math.ceil(min_tasks / cores)))


def _train_ensembles(
    rows: DataFrame,
    examples: Examples,
    edges: np.ndarray,
    trainers: Sequence[_EnsembleTrainer],
) -> None:
    passes = range(max(trainer.passes for trainer in trainers))
    chunks = _build_initial_chunks(rows, edges, len(trainers))
    partitions = _tasks_per_pass(examples)
    chunks = coalesce_round_robin(chunks, examples.partitions, partitions)
    for start in passes[::PASSES_PER_CHECKPOINT]:
        end = start + PASSES_PER_CHECKPOINT
        with cached(materialize(chunks)) as checkpoint_df:
            for pass_idx in passes[start:end]:
                requests = {
                    fit_idx: trainer.request(pass_idx, start)
                    for fit_idx, trainer in enumerate(trainers)
                    if pass_idx < trainer.passes
                }
                for fit_idx, splits in _one_pass(
                    checkpoint_df, partitions, len(edges), requests
                ).items():
                    trainers[fit_idx].advance(pass_idx, splits)
        chunks = _update_margins(
            checkpoint_df, [trainer.request(end, start) for trainer in trainers]
        )


def _build_initial_chunks(
    rows: DataFrame, edges: np.ndarray, num_fits: int
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, labels, *columns in iter_chunks(batches, _CHUNK_ROWS):
            bins = to_bins(edges, columns)
            for block in np.unique(blocks).tolist():
                mask = blocks == block
                margins = np.zeros((num_fits, _NUM_CLASSES, mask.sum()))
                yield _Chunk(block, labels[mask], bins[:, mask], margins).packed()

    return rows.mapInArrow(pack_partition, _CHUNK_SCHEMA)


def _update_margins(
    chunks: DataFrame, requests: Sequence[_HistogramRequest]
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _Chunk.unpack(batches):
            margins = [
                request.margins(chunk, base)
                for request, base in zip(requests, chunk.margins)
            ]
            yield _Chunk(
                chunk.block, chunk.labels, chunk.bins, np.stack(margins)
            ).packed()

    return chunks.mapInArrow(update_partition, _CHUNK_SCHEMA)


def _one_pass(
    chunks: DataFrame,
    partitions: int,
    features: int,
    requests: Mapping[int, _HistogramRequest],
) -> dict[int, np.ndarray]:
    """Find each fit's best splits from histograms flattened by feature, class, node and bin."""
    request_list = list(requests.values())
    sizes = [
        2 * features * _NUM_CLASSES * 2**request.level * BINS
        for request in request_list
    ]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        sums = [np.zeros(size) for size in sizes]
        for chunk in _Chunk.unpack(batches):
            for (fit_idx, request), histograms in zip(requests.items(), sums):
                if request.covers(chunk):
                    request.add_to(
                        histograms.view(complex), chunk, chunk.margins[fit_idx]
                    )
        return sums

    def select_splits(request_idx: int, sums: np.ndarray) -> np.ndarray:
        return request_list[request_idx].best_splits(sums.view(complex))

    return dict(
        zip(
            requests,
            add_up_parts(chunks, partitions, sizes, aggregate_partition, select_splits),
        )
    )


def _compute_confusion_matrices(
    rows: DataFrame, partitions: int, eval_pairs: Sequence[tuple[int | None, Ensemble]]
) -> list[list[list[int]]]:
    """Compute each ensemble's confusion matrix on its validation block in a single pass."""
    shape = (len(eval_pairs), _NUM_CLASSES, _NUM_CLASSES)
    if all(block is None for block, _ in eval_pairs):
        return np.zeros(shape, int).tolist()

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = np.zeros(shape)
        for blocks, labels, *columns in iter_chunks(batches, _CHUNK_ROWS):
            for matrix, (block, ensemble) in zip(matrices, eval_pairs):
                mask = blocks == block
                predictions = ensemble.margins(
                    [column[mask] for column in columns]
                ).argmax(axis=0)
                np.add.at(matrix, (labels[mask], predictions), 1)
        return matrices.ravel()

    return (
        add_up(rows, partitions, np.prod(shape), aggregate_partition)
        .astype(int)
        .reshape(shape)
        .tolist()
    )
