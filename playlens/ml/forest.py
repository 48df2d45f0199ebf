"""Random forests of compact trees, each trained on a bootstrap sample of all training rows.

MLlib builds every node on the driver, at hundreds of bytes each, and deep forests have tens of
millions of nodes. Here, distributed passes over the data split only the large nodes. The rows of
each remaining node are then shuffled to a single task, which builds its whole subtree (Panda et
al., 2009). Both phases use the same split criterion, and a finished node takes six bytes.
"""

import io
import math
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playlens.ml.boosting import bin_edges
from playlens.ml.examples import MAX_PARTITION_ROWS, Examples
from playlens.ml.features import label_index
from playlens.ml.passes import add_up_parts, iter_coalesced_chunks
from playlens.ml.trees import BINS, to_bins
from playlens.schemas import CATEGORY, LABELS
from playlens.sources.scratch import cached, releasing_shuffles

# Nodes with more sampled rows than this are split in a distributed pass, the rest in a single task.
MAX_TASK_ROWS = 250_000
# Trees are completed in batches to limit each shuffle to about this many rows (~12 bytes each).
SHUFFLED_ROWS = 50_000_000

_NUM_CLASSES = len(LABELS)
_NODES_PER_BATCH = 64
# Maps a uniform 16-bit integer to a row's bootstrap count, which is Poisson with mean 1.
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(8)]), np.arange(2**16)
).astype(np.uint8)


@dataclass(frozen=True)
class Problem:
    """Training settings for one forest. Each leaf holds at least `leaf_size` sampled rows."""

    trees: int
    depth: int
    leaf_size: int = 1
    balanced: bool = False
    fit_blocks: Collection[int] | None = None

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.leaf_size) < 1:
            raise ValueError(
                "The trees, depth and leaf size of a forest must be at least 1"
            )


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as flat arrays.

    `links` holds each node's left child. A row goes to the right child, at the next index, if its
    bin for the split feature exceeds the threshold in `cuts`. A leaf has a negative link, whose
    bitwise complement indexes the class probabilities in `chances`. `gains` holds the total
    impurity decrease per feature.
    """

    features: np.ndarray
    cuts: np.ndarray
    links: np.ndarray
    chances: np.ndarray
    gains: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        num_rows = np.intp(bins.shape[1])
        bins = bins.ravel()
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        leaves = np.zeros(num_rows, np.intp)
        while len(rows):
            links = self.links.take(nodes)
            if links.min() < 0:
                leaves[rows], active = nodes, np.flatnonzero(links >= 0)
                rows = rows.take(active)
                nodes = nodes.take(active)
                links = links.take(active)
            goes_right = bins.take(
                self.features.take(nodes) * num_rows + rows
            ) > self.cuts.take(nodes)
            nodes = np.add(links, goes_right, dtype=np.intp)
        return leaves

    def rows_at(
        self, nodes: Sequence[int], bins: np.ndarray, rows: np.ndarray
    ) -> list[np.ndarray]:
        """Return the subset of `rows` that reaches each given leaf, skipping unrelated subtrees."""
        links = self.links.tolist()
        parents = {}
        queue = [0]
        for node in queue:
            if (left := links[node]) >= 0:
                parents[left] = parents[left + 1] = node
                queue += left, left + 1
        rows_by_node = {0: rows}
        for node in nodes:
            path = [node]
            while path[-1] not in rows_by_node:
                path.append(parents[path[-1]])
            for ancestor in reversed(path[1:]):
                rows = rows_by_node.pop(ancestor)
                left = links[ancestor]
                goes_right = (
                    bins[self.features[ancestor]].take(rows) > self.cuts[ancestor]
                )
                rows_by_node[left], rows_by_node[left + 1] = map(
                    rows.compress, (~goes_right, goes_right)
                )
        return [rows_by_node[node] for node in nodes]

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a new tree with the given leaves replaced by their subtrees."""
        trees = [self, *subtrees.values()]
        roots = np.cumsum([0, *(len(tree.links) for tree in trees[:-1])])
        prob_offsets = np.cumsum([0, *(len(tree.chances) for tree in trees[:-1])])
        reindexed = [
            (
                tree.features,
                tree.cuts,
                np.int32(tree.links + np.where(tree.links < 0, -offset, root)),
            )
            for tree, root, offset in zip(trees, roots, prob_offsets)
        ]
        node_arrays = [*map(np.concatenate, zip(*reindexed))]
        for array in node_arrays:
            array[list(subtrees)] = array[roots[1:]]
        probs = np.concatenate([tree.chances for tree in trees])
        return Tree(*node_arrays, probs, sum(tree.gains for tree in trees))

    def packed(self) -> bytes:
        buffer = io.BytesIO()
        for array in vars(self).values():
            np.save(buffer, array)
        return zlib.compress(buffer.getvalue(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> "Tree":
        buffer = io.BytesIO(zlib.decompress(packed))
        return cls(*(np.load(buffer) for _ in cls.__dataclass_fields__))


@dataclass(frozen=True)
class Forest:
    """Fitted trees and their feature bin edges."""

    edges: np.ndarray
    trees: Sequence[Tree]

    def votes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the class probabilities summed over all trees, with shape (rows, classes)."""
        bins = to_bins(self.edges, columns)
        votes = np.zeros((bins.shape[1], _NUM_CLASSES))
        for tree in self.trees:
            votes += tree.chances.take(~tree.links.take(tree.leaves(bins)), axis=0)
        return votes

    @property
    def importances(self) -> np.ndarray:
        """Normalized gain per feature, averaged over the trees with nonzero gain."""
        normalized_gains = [
            tree.gains / tree.gains.sum() for tree in self.trees if tree.gains.any()
        ]
        return np.mean(normalized_gains or [np.zeros(len(self.edges))], axis=0)


def broadcast_vote_function(
    spark: SparkSession, forest: Forest
) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Broadcast the trees and return a function that computes `forest.votes` on executors.

    Only plain arrays are broadcast, so they can be deserialized without this package.
    """
    edges = forest.edges
    broadcast_trees = spark.sparkContext.broadcast([*map(vars, forest.trees)])
    return lambda columns: Forest(
        edges, [Tree(**tree) for tree in broadcast_trees.value]
    ).votes(columns)


@dataclass(frozen=True)
class _TreeGrower:
    """Bootstrap sampling, split selection and tree construction.

    A sample array has one column per training row: its feature bins, label and bootstrap count.
    """

    problem: Problem
    class_weights: np.ndarray
    features: int
    seed: int

    def times_drawn(
        self, binned: np.ndarray, trees: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """Yield the per-row bootstrap counts for each of the given trees."""
        # Seed from a checksum of the data so that every pass and task retry samples the same rows.
        checksum = zlib.crc32(binned)
        for tree in trees:
            rng = np.random.default_rng([self.seed, tree, checksum, 1])
            yield _BOOTSTRAP_COUNT_LOOKUP.take(
                rng.integers(2**16, size=binned.shape[1], dtype=np.uint16)
            )

    def sample(self, binned: np.ndarray, tree: int) -> np.ndarray:
        [bootstrap_counts] = self.times_drawn(binned, [tree])
        return np.vstack([binned, bootstrap_counts]).take(
            np.flatnonzero(bootstrap_counts > 0), axis=1
        )

    def dice(self, tree: int, node: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, tree, node])

    def draw_features(self, rng: np.random.Generator, num_nodes: int) -> np.ndarray:
        """Sample ceil(sqrt(number of features)) candidate split features for each node."""
        return rng.random((num_nodes, self.features)).argsort()[
            :, : math.ceil(self.features**0.5)
        ]

    def histograms(
        self, sample: np.ndarray, nodes: np.ndarray, feature_subsets: np.ndarray
    ) -> np.ndarray:
        """Count the sampled rows by class, node, candidate feature and bin."""
        size = _NUM_CLASSES * len(feature_subsets) * BINS
        rows = np.arange(len(nodes))
        offsets = (sample[-2] * np.intp(len(feature_subsets)) + nodes) * BINS
        weights = sample[-1].astype(float)
        bins = sample.ravel()
        counts = [
            np.bincount(
                offsets + bins.take((feature * len(rows)).take(nodes) + rows),
                weights,
                size,
            )
            for feature in feature_subsets.T
        ]
        return np.stack(
            [count.reshape(_NUM_CLASSES, -1, BINS) for count in counts], axis=2
        )

    def best_splits(
        self, histograms: np.ndarray, feature_subsets: np.ndarray
    ) -> np.ndarray:
        """Return each node's best split: Gini gain, feature, threshold and child class counts."""
        left_counts = histograms.cumsum(axis=-1)
        child_counts = np.stack(
            [left_counts, left_counts[..., -1:] - left_counts]
        ).reshape(2, _NUM_CLASSES, len(feature_subsets), -1)
        weighted = child_counts * self.class_weights[:, None, None]
        purity = (
            np.square(weighted).sum(axis=1) / weighted.sum(axis=1).clip(1e-30)
        ).sum(axis=0)
        parent_purity = purity[:, -1:]
        is_valid = child_counts.sum(axis=1).min(axis=0) >= self.problem.leaf_size
        gains = np.where(
            is_valid & (purity > parent_purity * (1 + 1e-12)),
            purity - parent_purity,
            0.0,
        )
        nodes = np.arange(len(feature_subsets))
        best = gains.argmax(axis=1)
        counts = child_counts[:, :, nodes, best].reshape(-1, len(feature_subsets))
        return np.stack(
            [
                gains[nodes, best],
                feature_subsets[nodes, best // BINS],
                best % BINS,
                *counts,
            ],
            1,
        )

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        """Flag impure nodes that the leaf size and depth limits allow to split, by class counts."""
        has_enough_rows = counts.sum(axis=1) >= 2 * self.problem.leaf_size
        return (
            has_enough_rows
            & (np.count_nonzero(counts, axis=1) > 1)
            & (depth < self.problem.depth)
        )

    def tree(
        self, root_counts: np.ndarray, parents: Sequence[int], splits: np.ndarray
    ) -> Tree:
        """Build a tree from root class counts and the splits of `parents` (two children each)."""
        weighted = (
            np.vstack([root_counts, splits[:, 3:].reshape(-1, _NUM_CLASSES)])
            * self.class_weights
        )
        features, thresholds = np.zeros((2, len(weighted)), np.uint8)
        links = np.zeros(len(weighted), np.int32)
        features[parents], thresholds[parents] = splits[:, 1], splits[:, 2]
        links[parents] = np.arange(1, len(weighted), 2)
        node_probs = np.float32(
            weighted / weighted.sum(axis=1, keepdims=True).clip(1e-30)
        )
        leaf_probs, prob_indices = np.unique(
            node_probs[links == 0], axis=0, return_inverse=True
        )
        links[links == 0] = ~prob_indices.ravel()
        gains = np.bincount(features[parents], splits[:, 0], self.features)
        return Tree(features, thresholds, links, leaf_probs, gains)

    def branch(self, sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
        """Grow the full subtree of a node at the given depth, keeping rows sorted by node."""
        root_counts = np.bincount(sample[-2], sample[-1], _NUM_CLASSES)
        frontier_idx = np.zeros(sample.shape[1], np.intp)
        frontier = np.flatnonzero([root_counts.any()])
        parents = []
        splits = [np.empty((0, 3 + 2 * _NUM_CLASSES))]
        while len(frontier):
            feature_subsets = self.draw_features(rng, len(frontier))
            depth = depth + 1
            split_batches = []
            for start in range(0, len(frontier), _NODES_PER_BATCH):
                rows = slice(
                    *frontier_idx.searchsorted([start, start + _NODES_PER_BATCH])
                )
                batch_features = feature_subsets[start : start + _NODES_PER_BATCH]
                histograms = self.histograms(
                    sample[:, rows], frontier_idx[rows] - start, batch_features
                )
                split_batches.append(self.best_splits(histograms, batch_features))
            best = np.concatenate(split_batches)
            is_split = best[:, 0] > 0
            left_children = 2 * (len(parents) + is_split.cumsum()) - 1
            parents += frontier[is_split].tolist()
            splits.append(best[is_split])

            child_counts = np.vstack(np.hsplit(best[:, 3:], 2))
            is_open = np.tile(is_split, 2) & self.may_split(child_counts, depth)
            features, thresholds = best[:, 1:3].T.astype(np.intp)
            bins = sample.take(
                (features * len(frontier_idx)).take(frontier_idx)
                + np.arange(len(frontier_idx))
            )
            goes_right = bins > thresholds.take(frontier_idx)
            frontier_idx += goes_right * len(frontier)
            is_active = is_open.take(frontier_idx)
            rows = np.hstack(
                [np.flatnonzero(is_active & side) for side in (~goes_right, goes_right)]
            )
            sample = sample.take(rows, axis=1)
            frontier_idx = (is_open.cumsum() - 1).take(frontier_idx[rows])
            frontier = np.concatenate([left_children, left_children + 1])[is_open]
        return self.tree(root_counts, parents, np.concatenate(splits))


class _PartialTree:
    """A partially grown tree. `open` maps each leaf awaiting a split to its depth and row count."""

    def __init__(self, number: int, grower: _TreeGrower, counts: np.ndarray) -> None:
        self.number, self._rules = number, grower
        self.tree = grower.tree(counts, [], np.empty((0, 3 + 2 * _NUM_CLASSES)))
        self.open = {0: (0, counts.sum())}

    @property
    def large(self) -> list[int]:
        return [
            node
            for node, (_, num_rows) in self.open.items()
            if num_rows > MAX_TASK_ROWS
        ]

    def drawn(self, nodes: Sequence[int]) -> np.ndarray:
        grower = self._rules
        return np.vstack(
            [grower.draw_features(grower.dice(self.number, node), 1) for node in nodes]
        )

    def histograms(
        self,
        nodes: Sequence[int],
        feature_subsets: np.ndarray,
        binned: np.ndarray,
        bootstrap_counts: np.ndarray,
    ) -> np.ndarray:
        """Like `_TreeGrower.histograms`, but read only each given leaf's candidate features."""
        counts = np.zeros((_NUM_CLASSES, *feature_subsets.shape, BINS))
        for node_idx, rows in enumerate(
            self.tree.rows_at(nodes, binned, np.flatnonzero(bootstrap_counts > 0))
        ):
            offsets = binned[-1].take(rows) * np.intp(BINS)
            weights = bootstrap_counts.take(rows) * 1.0
            for feature_idx, feature in enumerate(feature_subsets[node_idx]):
                flat_indices = offsets + binned[feature].take(rows)
                counts[:, node_idx, feature_idx].flat = np.bincount(
                    flat_indices, weights, _NUM_CLASSES * BINS
                )
        return counts

    def split(self, nodes: Sequence[int], splits: np.ndarray) -> None:
        stumps = {}
        for node, split in zip(nodes, splits.reshape(len(nodes), -1)):
            (depth, _), child_counts = self.open.pop(node), split[3:].reshape(
                2, _NUM_CLASSES
            )
            if split[0] > 0:
                left = len(self.tree.links) + 3 * len(stumps) + 1
                stumps[node] = self._rules.tree(
                    child_counts.sum(axis=0), [0], split[None]
                )
                for side in np.flatnonzero(
                    self._rules.may_split(child_counts, depth + 1)
                ).tolist():
                    self.open[left + side] = depth + 1, child_counts[side].sum()
        self.tree = self.tree.grafted(stumps)


def fit(examples: Examples, problem: Problem, seed: int) -> Forest:
    """Fit a random forest on the examples in `problem.fit_blocks`."""
    sizes = examples.class_sizes(problem.fit_blocks)
    weights = examples.class_weights(problem.fit_blocks, problem.balanced)
    counts, weights = (
        np.array([by_label.get(label, 0) for label in LABELS])
        for by_label in (sizes, weights)
    )
    grower = _TreeGrower(problem, weights, len(examples.features), abs(seed))
    partial_trees = [
        _PartialTree(number, grower, counts) for number in range(problem.trees)
    ]
    edges = bin_edges(examples, problem.fit_blocks)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *columns, labels in iter_coalesced_chunks(batches, MAX_PARTITION_ROWS // 4):
            binned = np.vstack([to_bins(edges, columns), labels.astype(np.uint8)])
            yield pa.record_batch({"rows": [binned.tobytes()]})

    label = label_index(LABELS, CATEGORY).alias("label")
    train_df = examples.rows(problem.fit_blocks).select(*examples.features, label)
    trees = []
    trees_per_batch = max(1, SHUFFLED_ROWS // counts.sum())
    with cached(train_df.mapInArrow(pack_batches, "rows binary")) as binned_df:
        while trees_to_split := [
            partial_tree for partial_tree in partial_trees if partial_tree.large
        ]:
            _split_large_nodes(binned_df, examples.partitions, grower, trees_to_split)
        for start in range(0, problem.trees, trees_per_batch):
            trees += _complete_trees(
                binned_df, grower, partial_trees[start : start + trees_per_batch]
            )
    return Forest(edges, trees)


def _unpack_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed in batch["rows"]:
            yield np.frombuffer(packed.as_buffer(), np.uint8).reshape(width, -1)


def _split_large_nodes(
    binned_df: DataFrame,
    partitions: int,
    grower: _TreeGrower,
    partial_trees: Sequence[_PartialTree],
) -> None:
    nodes = [partial_tree.large for partial_tree in partial_trees]
    feature_subsets = [
        partial_tree.drawn(large_nodes)
        for partial_tree, large_nodes in zip(partial_trees, nodes)
    ]
    shapes = [(_NUM_CLASSES, *features.shape, BINS) for features in feature_subsets]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        histograms = [np.zeros(shape) for shape in shapes]
        for rows in _unpack_batches(batches, grower.features + 1):
            for i, bootstrap_counts in enumerate(
                grower.times_drawn(
                    rows, [partial_tree.number for partial_tree in partial_trees]
                )
            ):
                histograms[i] += partial_trees[i].histograms(
                    nodes[i], feature_subsets[i], rows, bootstrap_counts
                )
        return histograms

    def select_splits(tree_idx: int, histograms: np.ndarray) -> np.ndarray:
        return grower.best_splits(
            histograms.reshape(shapes[tree_idx]), feature_subsets[tree_idx]
        )

    best_splits = add_up_parts(
        binned_df,
        partitions,
        [*map(math.prod, shapes)],
        aggregate_partition,
        select_splits,
    )
    for partial_tree, large_nodes, splits in zip(partial_trees, nodes, best_splits):
        partial_tree.split(large_nodes, splits)


def _complete_trees(
    binned_df: DataFrame, grower: _TreeGrower, partial_trees: Sequence[_PartialTree]
) -> list[Tree]:
    """Complete the trees by shuffling each open leaf's rows to one task that grows its subtree."""

    def assign_rows_to_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _unpack_batches(batches, grower.features + 1):
            for tree_idx, partial_tree in enumerate(partial_trees):
                if nodes := list(partial_tree.open):
                    sample = grower.sample(rows, partial_tree.number)
                    rows_by_node = partial_tree.tree.rows_at(
                        nodes, sample, np.arange(sample.shape[1])
                    )
                    packed_rows = [
                        sample.take(indices, axis=1).tobytes()
                        for indices in rows_by_node
                    ]
                    yield pa.record_batch(
                        {
                            "at": [tree_idx] * len(nodes),
                            "node": nodes,
                            "rows": packed_rows,
                        }
                    )

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree_idx = group["at"][0].as_py()
        node = group["node"][0].as_py()
        sample = np.hstack([*_unpack_batches([group], grower.features + 2)])
        depth, _ = partial_trees[tree_idx].open[node]
        subtree = grower.branch(
            sample, depth, grower.dice(partial_trees[tree_idx].number, node)
        )
        return pa.table(
            {"at": [tree_idx], "node": [node], "branch": [subtree.packed()]}
        )

    spark = binned_df.sparkSession
    total_rows = sum(
        num_rows
        for partial_tree in partial_trees
        for _, num_rows in partial_tree.open.values()
    )
    num_partitions = min(
        int(total_rows // MAX_TASK_ROWS) + 1, 3 * spark.sparkContext.defaultParallelism
    )
    with releasing_shuffles(spark):
        node_rows_df = binned_df.mapInArrow(
            assign_rows_to_nodes, "at bigint, node bigint, rows binary"
        )
        by_node = node_rows_df.repartition(num_partitions, "at", "node").groupBy(
            "at", "node"
        )
        subtrees = by_node.applyInArrow(
            grow_subtree, "at bigint, node bigint, branch binary"
        ).collect()
    subtrees.sort()
    return [
        partial_tree.tree.grafted(
            {
                node: Tree.unpack(packed)
                for tree_idx, node, packed in subtrees
                if tree_idx == i
            }
        )
        for i, partial_tree in enumerate(partial_trees)
    ]
