"""Prediction confidence metrics, where confidence is the highest class probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, stddev_pop

from playlens.functions.numeric import all_finite
from playlens.operators.histogram import histogram, value_range
from playlens.operators.quantiles import summarize
from playlens.operators.skew import join_group_summary
from playlens.schemas import PROBABILITY_COLUMNS

LOW_CONFIDENCE = 0.6
HIGH_CONFIDENCE = 0.8


def _extract_confidences(predictions: DataFrame, model_col: str) -> DataFrame:
    valid_predictions = predictions.filter(all_finite(PROBABILITY_COLUMNS))
    return valid_predictions.select(
        model_col, greatest(*PROBABILITY_COLUMNS).alias("value")
    )


def summarize_confidence(predictions: DataFrame, model_col: str) -> DataFrame:
    """Compute confidence statistics per model, including the exact median."""
    confidence = col("value")
    statistics = summarize(
        _extract_confidences(predictions, model_col),
        [model_col],
        "value",
        {"median_confidence": 0.5},
        count("*").alias("prediction_count"),
        avg(confidence).alias("mean_confidence"),
        stddev_pop(confidence).alias("std_confidence"),
        F.min(confidence).alias("min_confidence"),
        F.max(confidence).alias("max_confidence"),
        count_if(confidence < LOW_CONFIDENCE).alias("low_confidence_count"),
        count_if(confidence > HIGH_CONFIDENCE).alias("high_confidence_count"),
    )
    return statistics.select(
        model_col,
        "prediction_count",
        "mean_confidence",
        "median_confidence",
        "std_confidence",
        "min_confidence",
        "max_confidence",
        "low_confidence_count",
        "high_confidence_count",
    )


def build_confidence_histogram(
    predictions: DataFrame, model_col: str, num_bins: int = 30
) -> DataFrame:
    """Build an equal-width histogram over each model's confidence range, including its mean."""
    confidences = _extract_confidences(predictions, model_col)
    ranges = confidences.groupBy(model_col).agg(
        *value_range("value", 0.5), avg("value").alias("mean_confidence")
    )
    with_ranges = join_group_summary(confidences, ranges, [model_col])
    return histogram(
        with_ranges, [model_col, "mean_confidence"], "value", num_bins
    ).select(
        model_col,
        "bin_no",
        "bin_from",
        "bin_to",
        col("rows").alias("prediction_count"),
        "mean_confidence",
    )
