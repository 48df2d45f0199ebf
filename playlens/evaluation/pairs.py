"""Join predictions to ground-truth labels.

A prediction and a label for the same track form a pair, so duplicates make the join many-to-many.
Pairs are never materialized, because their number grows quadratically for a hot key. Instead, a
*labeled* prediction has three weights: its pair counts for the labels High, Low and Medium.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnotnull,
    size,
    when,
)

from playlens.operators.skew import skew_join
from playlens.schemas import ACTUAL, LABELS, PREDICTED, TRACK

PAIR_WEIGHTS = ("actual_high", "actual_low", "actual_medium")


def count_labels_by_track(ground_truth: DataFrame) -> DataFrame:
    """Return one row per track with the count of each valid label."""
    actual = col(ACTUAL)
    counts = [
        count_if(actual == label).alias(name)
        for label, name in zip(LABELS, PAIR_WEIGHTS)
    ]
    return (
        ground_truth.filter(isnotnull(TRACK) & actual.isin(*LABELS))
        .groupBy(TRACK)
        .agg(*counts)
    )


def get_unanimous_labels(ground_truth: DataFrame) -> DataFrame:
    """Return the label of each track whose valid labels all agree."""
    distinct_labels = array_compact(
        array(
            *[when(col(name) > 0, label) for label, name in zip(LABELS, PAIR_WEIGHTS)]
        )
    )
    return (
        count_labels_by_track(ground_truth)
        .filter(size(distinct_labels) == 1)
        .select(TRACK, distinct_labels[0].alias(ACTUAL))
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(isnotnull(TRACK) & col(PREDICTED).isin(*LABELS))


def count_predictions(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count valid predictions by track, predicted label and `group_cols`, as column `answers`."""
    grouped = _filter_valid_predictions(predictions).groupBy(
        TRACK, PREDICTED, *group_cols
    )
    return grouped.agg(count("*").alias("answers"))


def weigh_pairs(matched: DataFrame) -> DataFrame:
    """Compute pair weights by multiplying the joined label counts and prediction counts."""
    weights = {name: col(name) * col("answers") for name in PAIR_WEIGHTS}
    return matched.withColumns(weights).drop("answers")


def sum_pair_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the weights of labeled predictions or label counts by key."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in PAIR_WEIGHTS])


def join_labels_aggregated(
    predictions: DataFrame, ground_truth: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate predictions and join them to label counts.

    Use with low-cardinality `group_cols`, where pre-aggregation removes the skew from hot keys.
    """
    return weigh_pairs(
        count_predictions(predictions, group_cols).join(
            count_labels_by_track(ground_truth), TRACK
        )
    )


def join_labels_detailed(
    predictions: DataFrame, ground_truth: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Join predictions to label counts, keeping columns such as timestamps or probabilities.

    Uses a skew join, because pre-aggregating on these columns would not shrink a hot key.
    """
    valid_predictions = _filter_valid_predictions(predictions).select(
        TRACK, PREDICTED, *detail_cols
    )
    return skew_join(valid_predictions, count_labels_by_track(ground_truth), [TRACK])


def add_weights_from_label(predictions: DataFrame, label_col: str) -> DataFrame:
    """One-hot encode the true label in `label_col` as pair weights, dropping invalid labels."""
    weights = {
        name: (col(label_col) == label).cast("bigint")
        for label, name in zip(LABELS, PAIR_WEIGHTS)
    }
    return predictions.filter(col(label_col).isin(*LABELS)).withColumns(weights)
