"""Train text classifiers on a bounded sample using iterative parameter mixing.

The sample is partitioned into shards. In each pass, every shard updates the current parameters
independently and the results are averaged (McDonald, Hall and Mann, 2010). Sampling, shard
assignment and row order are all hash-based, so the fitted model does not depend on the cluster.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from playlens.llm.arrays import iter_row_chunks
from playlens.llm.sparse import SparseRows
from playlens.ml.passes import add_up
from playlens.sources.scratch import cached

SHARD_EXAMPLES = 2500

Featurize = Callable[[list[str]], SparseRows]
ShardFunction = Callable[[SparseRows, np.ndarray], np.ndarray]
UpdateFunction = Callable[
    [np.ndarray, SparseRows, np.ndarray, np.random.Generator], None
]

_SAMPLING_RANGE = 1 << 40
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Sample:
    """Training examples with a `text` and an integer `label`, one partition per shard."""

    rows: DataFrame
    shards: int

    def total(
        self, featurize: Featurize, shard_fn: ShardFunction, size: int
    ) -> np.ndarray:
        """Apply `shard_fn` to each shard's features and labels; sum the length-`size` results."""

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            featurized_chunks = [
                (featurize(chunk["text"].to_pylist()), chunk["label"].to_numpy().copy())
                for chunk in iter_row_chunks(batches)
            ]
            if not featurized_chunks:
                return np.zeros(size)
            features, labels = zip(*featurized_chunks)
            return shard_fn(SparseRows.stack(features), np.concatenate(labels))

        return add_up(self.rows, self.shards, size, aggregate_partition)

    def fit(
        self,
        featurize: Featurize,
        update_fn: UpdateFunction,
        params: np.ndarray,
        num_passes: int,
    ) -> np.ndarray:
        """Return the parameters after `num_passes` passes; `update_fn` mutates a copy per shard."""

        def run_pass(global_params: np.ndarray, seed: int) -> np.ndarray:
            def train_shard(features: SparseRows, labels: np.ndarray) -> np.ndarray:
                local_params = global_params.copy()
                update_fn(local_params, features, labels, np.random.default_rng(seed))
                return np.append(local_params, 1) * len(labels)

            sums = self.total(featurize, train_shard, global_params.size + 1)
            return (
                sums[:-1].reshape(global_params.shape) / sums[-1]
                if sums[-1]
                else global_params
            )

        for pass_idx in range(num_passes):
            params = run_pass(params, pass_idx)
        return params


@contextmanager
def bounded_sample(labelled: DataFrame, max_examples: int) -> Iterator[Sample]:
    """Yield a sample of up to `max_examples` distinct (`text`, `label`) pairs, cached for reuse."""
    row_count = max(labelled.count(), 1)
    num_shards = math.ceil(min(row_count, max_examples) / SHARD_EXAMPLES)
    row_hash = pmod(xxhash64("text", "label"), lit(_SAMPLING_RANGE))
    sample_df = (
        labelled.select("text", "label")
        .filter(row_hash < _SAMPLING_RANGE * max_examples / row_count)
        .distinct()
        .repartitionById(num_shards, (row_hash % num_shards).cast("int"))
        .sortWithinPartitions(row_hash)
        .filter(
            monotonically_increasing_id() % _IDS_PER_PARTITION
            < max_examples // num_shards
        )
    )
    with cached(sample_df):
        yield Sample(sample_df, num_shards)


def mini_batches(
    indices: np.ndarray, steps: int, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return `steps` batches of `batch_size` row indices from as many shuffled epochs as needed."""
    epochs = [
        rng.permutation(indices)
        for _ in range(math.ceil(steps * batch_size / len(indices)))
    ]
    return np.concatenate(epochs)[: steps * batch_size].reshape(steps, batch_size)
