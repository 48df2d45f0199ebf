"""Single-pass aggregation of fixed-length statistics vectors over the examples."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from playlens.sources.scratch import releasing_shuffles

# Above either limit, per-partition vectors are summed on the executors before being collected.
MAX_COLLECTED_PARTITIONS = 32
MAX_COLLECTED_VALUES = 8_000_000
# Equivalent limit for `add_up_parts`, which is used by fits that run hundreds of passes.
MAX_FETCHED_PART_NUMBERS = 100_000
VALUES_PER_REDUCE_TASK = 2_000_000

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def add_up(
    rows: DataFrame, partitions: int, size: int, tally: PartitionAggregator
) -> np.ndarray:
    """Apply `tally` to each partition of `rows` and sum the resulting vectors of length `size`."""

    def aggregate_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [tally(batches).astype(np.float64).tobytes()]})

    def aggregate_sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = tally(batches)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero_idx, "value": sums[nonzero_idx]})

    totals = np.zeros(size)
    if (
        partitions <= MAX_COLLECTED_PARTITIONS
        and partitions * size <= MAX_COLLECTED_VALUES
    ):
        partials = rows.mapInArrow(aggregate_dense, "sums binary").toArrow()["sums"]
        return sum((np.frombuffer(sums.as_buffer()) for sums in partials), totals)
    sparse_df = rows.mapInArrow(aggregate_sparse, "slot bigint, value double")
    summed = sparse_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    totals[summed["slot"].to_numpy()] = summed["value"].to_numpy()
    return totals


def add_up_parts(
    rows: DataFrame,
    partitions: int,
    sizes: Sequence[int],
    tally: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    finalize: Callable[[int, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Sum several vectors across partitions and return `finalize(index, sum)` for each, flattened.

    `tally` produces vectors of the given `sizes` for each partition. Unless they are small, they
    are summed and finalized on the executors, so the collected data does not grow with the
    partition count. Both paths sum in partition order, making the results deterministic.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed = [sums.astype(np.float64).tobytes() for sums in tally(batches)]
        yield pa.record_batch({"part": range(len(packed)), "sums": packed})

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_buffer())
        for part, total in totals.items():
            yield pa.record_batch(
                {"part": [part], "sums": [finalize(part, total).tobytes()]}
            )

    schema = "part bigint, sums binary"
    num_values = partitions * sum(sizes)
    if num_values <= MAX_FETCHED_PART_NUMBERS:
        results = merge_partials(
            rows.mapInArrow(aggregate_partition, schema).toArrow().to_batches()
        )
    else:
        num_tasks = min(len(sizes), num_values // VALUES_PER_REDUCE_TASK + 1)
        with releasing_shuffles(rows.sparkSession):
            results = (
                rows.mapInArrow(aggregate_partition, schema)
                .selectExpr("*", "spark_partition_id() AS source")
                .repartitionById(num_tasks, expr("int(part)"))
                .sortWithinPartitions("source")
                .mapInArrow(merge_partials, schema)
                .toArrow()
                .to_batches()
            )
    by_part = {
        row["part"]: row["sums"] for batch in results for row in batch.to_pylist()
    }
    return [np.frombuffer(by_part[part]) for part in range(len(sizes))]


def coalesce_round_robin(df: DataFrame, partitions: int, num_tasks: int) -> DataFrame:
    """Merge whole partitions round-robin down to `num_tasks`, deterministically on any cluster."""
    if num_tasks >= partitions:
        return df
    position_cols = {
        "_source": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    repartitioned_df = df.withColumns(position_cols).repartitionById(
        num_tasks, "_source"
    )
    return repartitioned_df.sortWithinPartitions("_place").drop(*position_cols)


def iter_coalesced_chunks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[np.ndarray]]:
    """Like `iter_chunks`, but concatenate small batches into chunks of about `rows` rows."""
    buffer = []
    for columns in iter_chunks(batches, rows):
        buffer.append(columns)
        if sum(len(first_col) for first_col, *_ in buffer) >= rows:
            yield [*map(np.concatenate, zip(*buffer))]
            buffer = []
    if buffer:
        yield [*map(np.concatenate, zip(*buffer))]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[np.ndarray]]:
    """Yield each batch's columns as NumPy arrays, at most `rows` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_numpy() for column in batch.slice(start, rows).columns]
