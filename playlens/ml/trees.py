"""Decision trees over binned features, stored as arrays for vectorized batch inference."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
# For this many top levels, evaluating every split on all rows is faster than per-row node lookups.
NARROW_LEVELS = 5
# Up to this depth, all split outcomes of a tree fit in a one-byte bitmask.
SHALLOW_DEPTH = 3

_STEPS_PER_BATCH = 5


def to_bins(edges: np.ndarray, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices of shape (features, rows). `edges` has `BINS - 1` columns."""
    return np.stack([*map(np.searchsorted, edges, columns)]).astype(np.uint8)


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins of shape (classes, rows) to class probabilities."""
    scores = margins - margins.max(axis=0)
    np.exp(scores, out=scores)
    return np.divide(scores, scores.sum(axis=0), out=scores)


@dataclass(frozen=True)
class Trees:
    """One complete binary tree per boosting step and class, with nodes stored in level order.

    A row goes right if its bin for the split feature exceeds the node's threshold in `cuts`.
    Unsplit nodes use the last bin as their threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def unsplit(cls, num_steps: int, num_classes: int, depth: int) -> "Trees":
        split_shape = (num_steps, num_classes, 2**depth - 1)
        leaf_shape = (num_steps, num_classes, 2**depth)
        return cls(
            np.zeros(split_shape, np.uint8),
            np.full(split_shape, BINS - 1, np.uint8),
            np.zeros(leaf_shape),
        )

    def __getitem__(self, steps: slice) -> "Trees":
        return Trees(self.features[steps], self.cuts[steps], self.leaf_values[steps])

    def places(self, bins: np.ndarray, step: int, level: int) -> np.ndarray:
        """Return each row's node index within `level` for one step, with shape (classes, rows)."""
        num_classes, num_nodes = self.cuts[step].shape
        positions = np.zeros((num_classes, bins.shape[1]), np.uint8)
        for depth in range(min(level, NARROW_LEVELS)):
            split_idx = step, slice(None), level_nodes(depth)
            goes_right = (
                bins[self.features[split_idx]] > self.cuts[split_idx][..., None]
            )
            goes_right &= (
                positions[:, None] == np.arange(2**depth, dtype=np.uint8)[:, None]
            )
            positions += positions + goes_right.any(axis=1).view(np.uint8)
        positions = positions.astype(np.intp)
        if level <= NARROW_LEVELS:
            return positions

        row_idx = np.arange(bins.shape[1])
        root_offsets = num_nodes * np.arange(num_classes)[:, None]
        feature_offsets = self.features[step].astype(np.intp) * len(row_idx)
        for depth in range(NARROW_LEVELS, level):
            node = positions + (root_offsets + level_nodes(depth).start)
            goes_right = bins.take(feature_offsets.take(node) + row_idx) > self.cuts[
                step
            ].take(node)
            positions = 2 * positions + goes_right
        return positions

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Return leaf values summed over all boosting steps, with shape (classes, rows)."""
        _, num_classes, num_leaves = self.leaf_values.shape
        depth = num_leaves.bit_length() - 1
        if depth <= SHALLOW_DEPTH:
            return self._shallow_margins(bins, depth)
        leaf_offsets = num_leaves * np.arange(num_classes)[:, None]
        margins = np.zeros((num_classes, bins.shape[1]))
        for step, values in enumerate(self.leaf_values):
            margins += values.take(leaf_offsets + self.places(bins, step, depth))
        return margins

    def _shallow_margins(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """Compute margins without traversal by looking up leaf values by split-outcome bitmask."""
        num_steps, num_classes, num_nodes = self.cuts.shape
        all_bitmasks = np.arange(2**num_nodes)
        leaf_nodes = 0
        for _ in range(depth):
            leaf_nodes = 2 * leaf_nodes + 1 + (all_bitmasks >> leaf_nodes & 1)

        margins = np.zeros((num_classes, bins.shape[1]))
        for start in range(0, num_steps, _STEPS_PER_BATCH):
            tree_batch = self[start : start + _STEPS_PER_BATCH]
            bitmasks = np.zeros((len(tree_batch.cuts), *margins.shape), np.uint8)
            for node in reversed(range(num_nodes)):
                goes_right = (
                    bins[tree_batch.features[..., node]]
                    > tree_batch.cuts[..., node, None]
                )
                bitmasks += bitmasks
                bitmasks += goes_right.view(np.uint8)
            values = tree_batch.leaf_values.take(leaf_nodes - num_nodes, axis=-1)
            for step, label in np.ndindex(bitmasks.shape[:2]):
                margins[label] += values[step, label].take(bitmasks[step, label])
        return margins


def level_nodes(level: int) -> slice:
    """Return the slice that selects one level from a tree's level-order node array."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)
