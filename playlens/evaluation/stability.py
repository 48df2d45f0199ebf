"""Stability of model quality across consecutive time periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    stddev_pop,
    when,
)

from playlens.evaluation.pairs import PAIR_WEIGHTS, sum_pair_weights
from playlens.evaluation.quality import build_confusion_matrices, with_quality_metrics
from playlens.functions.numeric import total
from playlens.operators.ordered import running_total
from playlens.schemas import PREDICTED, TRACK

NUM_CHUNKS = 3


def _split_into_chunks(labeled: DataFrame, model_col: str, time_col: str) -> DataFrame:
    """Split each model's pairs into equal time-ordered chunks, with any remainder in the last."""
    aggregated = sum_pair_weights(labeled, model_col, time_col, TRACK, PREDICTED)
    weighted = aggregated.withColumn("pairs", total(map(col, PAIR_WEIGHTS)))
    cumulative = running_total(
        weighted, [model_col], [time_col, TRACK, PREDICTED], "pairs"
    )
    chunk = col("chunk")
    total_pairs = col("pairs_total")
    chunk_size = expr(f"pairs_total div {NUM_CHUNKS}")
    chunk_start = (chunk - 1) * chunk_size
    chunk_end = when(chunk < NUM_CHUNKS, chunk * chunk_size).otherwise(total_pairs)

    # A row's pairs occupy consecutive positions in label order and may span a chunk boundary.
    overlaps, start = {}, col("pairs_before")
    for weight_col in PAIR_WEIGHTS:
        end = start + col(weight_col)
        overlap = least(end, chunk_end) - greatest(start, chunk_start)
        overlaps[weight_col] = greatest(overlap, lit(0))
        start = end
    return (
        cumulative.filter(total_pairs >= NUM_CHUNKS)
        .withColumn("chunk", explode(sequence(lit(1), lit(NUM_CHUNKS))))
        .withColumns(overlaps)
    )


def compute_stability(labeled: DataFrame, model_col: str, time_col: str) -> DataFrame:
    """Compute each model's accuracy and macro F1 in three time-ordered chunks, and their spread."""
    matrices = build_confusion_matrices(
        _split_into_chunks(labeled, model_col, time_col), [model_col, "chunk"]
    )
    chunk_aggs = [
        F.max(when(col("chunk") == chunk, col(metric))).alias(f"{metric}_{chunk}")
        for metric in ("accuracy", "f1_macro")
        for chunk in range(1, NUM_CHUNKS + 1)
    ]
    accuracy_stddev = stddev_pop("accuracy")
    f1_stddev = stddev_pop("f1_macro")
    return (
        with_quality_metrics(matrices)
        .groupBy(model_col)
        .agg(
            F.sum("pair_count").alias("pair_count"),
            *chunk_aggs,
            avg("accuracy").alias("mean_accuracy"),
            accuracy_stddev.alias("std_accuracy"),
            avg("f1_macro").alias("mean_f1"),
            f1_stddev.alias("std_f1"),
            (1 - (accuracy_stddev + f1_stddev) / 2).alias("stability_score"),
        )
    )
