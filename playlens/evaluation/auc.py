"""One-vs-rest ROC AUC, computed exactly or approximated within an error tolerance."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from playlens.evaluation.pairs import PAIR_WEIGHTS, join_labels_detailed
from playlens.functions.numeric import all_finite, total, has_variation
from playlens.operators.ordered import SLICE_COLUMN, with_slices
from playlens.operators.skew import broadcast_if_small
from playlens.schemas import PROBABILITY_COLUMNS
from playlens.sources.scratch import materialize

CLASS_AUC_COLUMNS = ("auc_high", "auc_low", "auc_medium")

# Bins have equal width in log-odds, so they are finest near 0 and 1, where probabilities cluster.
_BINS_PER_LOG_ODDS = 256
_MIN_PROBABILITY = 1e-16


def join_probabilities_with_labels(
    predictions: DataFrame, ground_truth: DataFrame, model_col: str
) -> DataFrame:
    """Join predictions to label counts, keeping rows whose three probabilities are all finite."""
    valid_predictions = predictions.filter(all_finite(PROBABILITY_COLUMNS))
    return join_labels_detailed(
        valid_predictions, ground_truth, [model_col, *PROBABILITY_COLUMNS]
    )


def _explode_one_vs_rest(labeled: DataFrame, model_col: str) -> DataFrame:
    total_weight = total(map(col, PAIR_WEIGHTS))
    class_structs = [
        struct(
            lit(index).alias("label_no"),
            col(probability_col).alias("score"),
            col(weight_col).alias("positives"),
            (total_weight - col(weight_col)).alias("negatives"),
        )
        for index, (probability_col, weight_col) in enumerate(
            zip(PROBABILITY_COLUMNS, PAIR_WEIGHTS)
        )
    ]
    return labeled.select(model_col, inline(array(*class_structs)))


def _class_counts() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def _pair_count(negatives_per_positive: Column) -> Column:
    # Cast to double: the product of the positive and negative counts can overflow a long.
    return col("positives").cast("double") * negatives_per_positive


def _negatives_before(window: WindowSpec) -> Column:
    return F.sum("negatives").over(window) - col("negatives")


def _compute_class_auc(bins: DataFrame, model_col: str) -> DataFrame:
    """Compute per-class AUC from ordered score bins.

    `wins` counts the correctly ranked positive-negative pairs within a bin, and `doubt` is the
    error bound on that count.
    """
    negatives_below = _negatives_before(
        Window.partitionBy(model_col, "label_no").orderBy("bin")
    )
    comparison_count = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        bins.withColumn("wins", col("wins") + _pair_count(negatives_below))
        .groupBy(model_col, "label_no")
        .agg(
            F.sum(col("positives") + col("negatives")).alias("pair_count"),
            try_divide(F.sum("wins"), comparison_count).alias("area"),
            try_divide(F.sum("doubt"), comparison_count).alias("error"),
        )
    )


def _pivot_class_auc(
    class_auc: DataFrame, model_col: str, *extra_aggs: Column
) -> DataFrame:
    class_aggs = [
        F.max(when(col("label_no") == index, col("area"))).alias(name)
        for index, name in enumerate(CLASS_AUC_COLUMNS)
    ]
    pivoted = class_auc.groupBy(model_col).agg(
        F.max("pair_count").alias("pair_count"), *class_aggs, *extra_aggs
    )
    return pivoted.withColumn(
        "auc_ovr", total(map(col, CLASS_AUC_COLUMNS)) / len(CLASS_AUC_COLUMNS)
    )


def compute_exact_auc(labeled: DataFrame, model_col: str) -> DataFrame:
    """Compute each model's exact per-class AUC and its macro average, counting ties as half.

    A class with no positives or no negatives has a null AUC, which makes the average null too.
    Scores are range-partitioned into slices of similar size, and each is ranked independently.
    """
    scores = (
        _explode_one_vs_rest(labeled, model_col)
        .groupBy(model_col, "label_no", "score")
        .agg(*_class_counts())
    )
    negatives_below = _negatives_before(
        Window.partitionBy(model_col, "label_no", SLICE_COLUMN).orderBy("score")
    )
    slices = (
        with_slices(scores, model_col, "label_no", "score")
        .withColumn("wins", _pair_count(negatives_below + col("negatives") / 2))
        .groupBy(model_col, "label_no", col(SLICE_COLUMN).alias("bin"))
        .agg(*_class_counts(), F.sum("wins").alias("wins"), lit(0.0).alias("doubt"))
    )
    return _pivot_class_auc(_compute_class_auc(slices, model_col), model_col)


def estimate_auc(
    labeled: DataFrame, model_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate `compute_exact_auc` within `tolerance` by binning scores instead of sorting.

    Uses fewer than 19,000 bins per class. Positive-negative pairs within a bin count as ties, so
    each is off by at most 0.5, and is exact if the bin holds a single distinct score. Models whose
    error bound reaches `tolerance` fall back to the exact computation.
    """
    score = col("score")
    epsilon = lit(_MIN_PROBABILITY)
    clipped = least(greatest(score, epsilon), lit(1.0))
    log_odds = log(clipped / greatest(1 - clipped, epsilon))
    bins = (
        _explode_one_vs_rest(labeled, model_col)
        .groupBy(
            model_col, "label_no", floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
        )
        .agg(*_class_counts(), has_variation(score).alias("mixed"))
    )
    half_pairs = _pair_count(col("negatives") / 2)
    class_auc = _compute_class_auc(
        bins.withColumns({"wins": half_pairs, "doubt": when(col("mixed"), half_pairs)}),
        model_col,
    )
    needs_exact = (count_if(col("error") >= tolerance) > 0).alias("unsure")
    estimates = materialize(_pivot_class_auc(class_auc, model_col, needs_exact))

    within_tolerance = estimates.filter(~col("unsure")).drop("unsure")
    outside_tolerance = estimates.filter("unsure")
    if outside_tolerance.isEmpty():
        return within_tolerance
    rows_to_recompute = labeled.join(
        broadcast_if_small(outside_tolerance), model_col, "semi"
    )
    return within_tolerance.unionByName(compute_exact_auc(rows_to_recompute, model_col))
