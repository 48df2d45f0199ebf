"""Labelled tracks, partitioned and checkpointed for iterative training."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlens.config import DEFAULTS, TrainingSettings
from playlens.ml.features import FITTING_SPLITS, Scaling, training_matrix
from playlens.ml.folds import NO_FOLDS, FoldScheme
from playlens.ml.passes import MAX_COLLECTED_PARTITIONS
from playlens.schemas import CATEGORY, FEATURES, LABELS, SPLIT, TRACK
from playlens.sources.scratch import materialize

# Each partition emits fixed-size statistics on every pass. A few small partitions are fine and keep
# cores busy, but at higher partition counts each must be large to amortize that overhead.
MIN_PARTITIONS = 2
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class Examples:
    """Checkpointed rows of features, label and fold block, with counts per block and label."""

    frame: DataFrame
    features: Sequence[str]
    scaling: Scaling
    scheme: FoldScheme
    counts: Mapping[tuple[int, str], int]
    partitions: int

    def rows(self, blocks: Collection[int] | None = None) -> DataFrame:
        """Return the rows in the given blocks (all blocks by default)."""
        return (
            self.frame
            if blocks is None
            else self.frame.filter(col("block").isin(list(blocks)))
        )

    def class_sizes(self, blocks: Collection[int] | None = None) -> dict[str, int]:
        """Return the row count for each label present in the blocks, in alphabetical order."""
        sizes = dict.fromkeys(LABELS, 0)
        for (block, label), count in self.counts.items():
            if blocks is None or block in blocks:
                sizes[label] += count
        return {label: size for label, size in sizes.items() if size}

    def class_weights(
        self, blocks: Collection[int] | None, balanced: bool
    ) -> dict[str, float]:
        """Return class weights: inversely proportional to class size if `balanced`, otherwise 1."""
        sizes = self.class_sizes(blocks)
        total = sum(sizes.values())
        return {
            label: total / (len(sizes) * size) if balanced else 1.0
            for label, size in sizes.items()
        }


@dataclass(frozen=True)
class TrainingData:
    """A training matrix with its feature names and scaling statistics from the train split."""

    matrix: DataFrame
    features: Sequence[str]
    scaling: Scaling

    @classmethod
    def of(
        cls, gold: DataFrame, settings: TrainingSettings = DEFAULTS.training
    ) -> "TrainingData":
        matrix = training_matrix(gold, settings)
        features = [name for name in FEATURES if name in matrix.columns]
        scaling = (
            Scaling.of(matrix.filter(col(SPLIT) == "train"), features)
            or Scaling.of(matrix.filter(col(SPLIT) == "validation"), features)
            or Scaling.identity(features)
        )
        return cls(matrix, features, scaling)

    @property
    def fitting(self) -> DataFrame:
        return self.matrix.filter(col(SPLIT).isin(*FITTING_SPLITS))

    @property
    def test(self) -> DataFrame:
        return self.matrix.filter(col(SPLIT) == "test")

    def examples(
        self, scheme: FoldScheme = NO_FOLDS, tracks: DataFrame | None = None
    ) -> Examples:
        """Assign `tracks` from the matrix (default: train and validation splits) to fold blocks.

        The partition count depends only on the row count, and rows are partitioned and sorted by
        key, so seeded sampling is reproducible across runs and clusters.
        """
        tracks = (self.fitting if tracks is None else tracks).filter(
            col(CATEGORY).isin(*LABELS)
        )
        row_count = tracks.count()
        base_partitions = min(MAX_COLLECTED_PARTITIONS, row_count // MIN_PARTITION_ROWS)
        partitions = max(
            MIN_PARTITIONS, base_partitions, math.ceil(row_count / MAX_PARTITION_ROWS)
        )
        sorted_df = (
            scheme.assign(tracks)
            .repartition(partitions, TRACK)
            .sortWithinPartitions(TRACK)
        )
        df = materialize(sorted_df.select(*self.features, CATEGORY, "block"))
        grouped_counts = df.groupBy("block", CATEGORY).count().collect()
        counts = {(block, label): count for block, label, count in grouped_counts}
        return Examples(df, self.features, self.scaling, scheme, counts, partitions)
