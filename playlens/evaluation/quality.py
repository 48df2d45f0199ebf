"""Accuracy, precision, recall and F1, derived from a 3x3 confusion matrix per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from playlens.config import DEFAULTS, TrainingSettings
from playlens.evaluation.pairs import PAIR_WEIGHTS
from playlens.functions.numeric import holds, null_to_zero, round_for_comparison
from playlens.schemas import ACTUAL, LABELS, PREDICTED

MATRIX = "confusion_matrix"
QUALITY_METRICS = (
    "accuracy",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "f1_macro",
)
_CLASS_METRICS = ("class_precision", "class_recall", "class_f1")


def build_confusion_matrices(
    labeled: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build one matrix per group: rows are actual and columns predicted labels, alphabetically."""
    predicted_flags = [col(PREDICTED) == label for label in LABELS]
    rows = [
        array(
            *[
                null_to_zero(F.sum(when(flag, col(weight_col))))
                for flag in predicted_flags
            ]
        )
        for weight_col in PAIR_WEIGHTS
    ]
    return labeled.groupBy(*group_cols).agg(array(*rows).alias(MATRIX))


def explode_confusion_matrices(
    matrices: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each confusion matrix into nine rows, one per cell."""
    labels = lit(list(LABELS))
    return (
        matrices.select(*group_cols, posexplode(MATRIX).alias("row", "counts"))
        .select(*group_cols, "row", posexplode("counts").alias("column", "pair_count"))
        .select(
            *group_cols,
            labels[col("row")].alias(ACTUAL),
            labels[col("column")].alias(PREDICTED),
            "pair_count",
        )
    )


def _array_sum(values: Column, data_type: str = "bigint") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _with_class_metrics(matrices: DataFrame) -> DataFrame:
    """Add `pair_count` and `_classes`, the metrics of each label seen as actual or predicted."""

    def build_class_counts(row: Column, index: Column) -> Column:
        return struct(
            lit(list(LABELS))[index].alias("label"),
            row[index].alias("right"),
            _array_sum(row).alias("actual"),
            _array_sum(transform(MATRIX, lambda matrix_row: matrix_row[index])).alias(
                "predicted"
            ),
        )

    def compute_class_metrics(counts: Column) -> Column:
        true_positives = counts["right"]
        actual = counts["actual"]
        predicted = counts["predicted"]
        return struct(
            counts["label"].alias("report_line"),
            null_to_zero(try_divide(true_positives, predicted)).alias(
                "class_precision"
            ),
            null_to_zero(try_divide(true_positives, actual)).alias("class_recall"),
            (2 * true_positives / (predicted + actual)).alias("class_f1"),
            actual.alias("support"),
        )

    class_counts = transform(MATRIX, build_class_counts)
    observed_classes = F.filter(
        class_counts, lambda counts: counts["actual"] + counts["predicted"] > 0
    )
    return matrices.withColumns(
        {
            "_classes": transform(observed_classes, compute_class_metrics),
            "pair_count": _array_sum(flatten(MATRIX)),
        }
    )


def _macro_mean(metric: str) -> Column:
    return try_divide(_array_sum(col("_classes")[metric], "double"), size("_classes"))


def _weighted_mean(metric: str) -> Column:
    weighted_scores = transform(
        "_classes", lambda scores: scores[metric] * scores["support"]
    )
    return try_divide(_array_sum(weighted_scores, "double"), "pair_count")


def with_quality_metrics(matrices: DataFrame) -> DataFrame:
    """Add `pair_count`, `correct_count` and the quality metrics (null if there are no pairs)."""
    correct_count = _array_sum(transform(MATRIX, lambda row, index: row[index]))
    metrics = {
        "correct_count": correct_count,
        "accuracy": try_divide(correct_count, "pair_count"),
        "precision_weighted": _weighted_mean("class_precision"),
        "recall_weighted": _weighted_mean("class_recall"),
        "f1_weighted": _weighted_mean("class_f1"),
        "f1_macro": _macro_mean("class_f1"),
    }
    return _with_class_metrics(matrices).withColumns(metrics).drop("_classes")


def build_classification_report(
    matrices: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return a row per observed label, plus `macro avg` and `weighted avg`, for each group."""
    averages = [
        struct(
            lit(row_name).alias("report_line"),
            *[mean_fn(metric).alias(metric) for metric in _CLASS_METRICS],
            col("pair_count").alias("support"),
        )
        for row_name, mean_fn in (
            ("macro avg", _macro_mean),
            ("weighted avg", _weighted_mean),
        )
    ]
    report_rows = concat("_classes", array(*averages))
    return _with_class_metrics(matrices).select(*group_cols, inline(report_rows))


def meets_criteria(settings: TrainingSettings = DEFAULTS.training) -> Column:
    """Check whether a row's `accuracy` and `f1_macro` meet the deployment thresholds."""
    meets_accuracy = round_for_comparison("accuracy") >= settings.min_accuracy
    return holds(
        meets_accuracy & (round_for_comparison("f1_macro") >= settings.min_f1_macro)
    ).alias("meets_criteria")
