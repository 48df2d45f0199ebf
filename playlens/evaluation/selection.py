"""Model comparison and selection. Input DataFrames have one row per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from playlens.config import DEFAULTS, TrainingSettings
from playlens.evaluation.quality import QUALITY_METRICS, meets_criteria
from playlens.functions.numeric import (
    finite_or_null,
    is_finite,
    null_to_zero,
    round_for_comparison,
    total,
)

FALLBACK_MODEL = "random_forest"
# Metric weights in the composite score used to select the default model.
COMPOSITE_WEIGHTS = {"accuracy": 0.4, "f1_macro": 0.4, "f1_weighted": 0.2}
TOP_FEATURES = 10


def composite_score() -> Column:
    """Return the weighted score used to select the default model."""
    return total(weight * col(metric) for metric, weight in COMPOSITE_WEIGHTS.items())


def _fill_undefined_metrics(metrics: DataFrame) -> DataFrame:
    """Replace null and non-finite metrics with 0.

    The input is small, so it is coalesced to one partition to avoid a shuffle when aggregating.
    """
    metric_cols = (*QUALITY_METRICS, "auc_ovr")
    return metrics.coalesce(1).withColumns(
        {name: null_to_zero(finite_or_null(name)) for name in metric_cols}
    )


def _best_model_value(value: Column | str, score: Column) -> Column:
    """Aggregate to the `value` of the highest-scoring model, breaking ties by list position."""
    return min_by(value, struct(0.0 - score, "list_pos", "model_name"))


def best_model(
    metrics: DataFrame, settings: TrainingSettings = DEFAULTS.training
) -> DataFrame:
    """Return one row with the best model by composite score and the number of available models.

    Falls back to `FALLBACK_MODEL` if no model has a positive score.
    """
    composite = col("composite")
    scored = _fill_undefined_metrics(metrics).select(
        "*",
        round_for_comparison(composite_score()).alias("composite"),
        meets_criteria(settings),
    )
    is_fallback = null_to_zero(F.max(composite)) <= 0

    def best_or_fallback(column: str, fallback: object) -> Column:
        return when(is_fallback, fallback).otherwise(
            _best_model_value(column, composite)
        )

    return scored.agg(
        best_or_fallback("model_name", FALLBACK_MODEL).alias("best_model"),
        best_or_fallback("composite", 0.0).alias("composite"),
        best_or_fallback("meets_criteria", False).alias("meets_criteria"),
        is_fallback.alias("is_fallback"),
        count("*").alias("models_available"),
    )


def with_selection_criteria(
    metrics: DataFrame, settings: TrainingSettings = DEFAULTS.training
) -> DataFrame:
    """Add `composite`, `is_best` and `meets_criteria` to newly computed metrics."""
    best_name = metrics.agg(
        _best_model_value(
            "model_name", null_to_zero(round_for_comparison(composite_score()))
        )
    ).scalar()
    return metrics.select(
        "*",
        composite_score().alias("composite"),
        (col("model_name") == best_name).alias("is_best"),
        meets_criteria(settings),
    )


def get_most_accurate_model(metrics: DataFrame) -> DataFrame:
    """Return one row with the most accurate model's name, accuracy and macro F1.

    The row also includes the number of available models.
    """
    accuracy = col("accuracy")
    return _fill_undefined_metrics(metrics).agg(
        _best_model_value("model_name", accuracy).alias("best_model_name"),
        F.max(accuracy).alias("best_model_accuracy"),
        _best_model_value("f1_macro", accuracy).alias("best_model_f1"),
        count("*").alias("models_available"),
    )


def _top_feature_names() -> Column:
    def sort_key(entry: Column, index: Column) -> Column:
        negated_importance = 0.0 - entry["importance"]
        return struct(
            negated_importance.alias("rank"),
            index.alias("at"),
            entry["feature"].alias("name"),
        )

    entries = transform("feature_importance", sort_key)
    valid_entries = F.filter(
        entries, lambda entry: entry["name"].isNotNull() & is_finite(entry["rank"])
    )
    top_features = F.slice(array_sort(valid_entries), 1, TOP_FEATURES)
    return concat_ws(",", top_features["name"])


def compare_models(metrics: DataFrame) -> DataFrame:
    """Build a model comparison table, including the top features of the most accurate model."""
    best_name = get_most_accurate_model(metrics).select("best_model_name").scalar()
    flagged = _fill_undefined_metrics(metrics).withColumn(
        "is_best", col("model_name") == best_name
    )
    return flagged.select(
        "model_name",
        *QUALITY_METRICS,
        col("auc_ovr").alias("auc_score"),
        "is_best",
        when(col("is_best"), _top_feature_names()).alias("top_features"),
    )


def rank_models(
    quality: DataFrame, stored_metrics: DataFrame, model_col: str
) -> DataFrame:
    """Rank models by accuracy and macro F1, and add the baseline accuracy from `stored_metrics`."""
    baselines = stored_metrics.select(
        col("model_name").alias(model_col),
        "list_pos",
        finite_or_null("accuracy").alias("baseline_accuracy"),
    )

    def rank_by(metric: str) -> Column:
        window = Window.orderBy(
            round_for_comparison(metric).desc(), asc_nulls_last("list_pos"), model_col
        )
        return row_number().over(window)

    current_metrics = quality.select(model_col, "accuracy", "f1_macro")
    return current_metrics.join(baselines, model_col, "left").select(
        *current_metrics.columns,
        rank_by("accuracy").alias("accuracy_place"),
        rank_by("f1_macro").alias("f1_place"),
        avg("accuracy").over(Window.partitionBy()).alias("mean_accuracy"),
        "baseline_accuracy",
    )
