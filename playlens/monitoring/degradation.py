"""Detect degradation by comparing each model's recent accuracy with its training baseline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, nullif, when

from playlens.config import DEFAULTS, MonitoringSettings
from playlens.functions.numeric import finite_or_null, is_finite, round_for_comparison
from playlens.functions.times import days, time_literal
from playlens.monitoring.history import filter_by_log_type
from playlens.operators.skew import broadcast_if_small, skew_join
from playlens.operators.trailing import compute_trailing_totals

MIN_HISTORY_RECORDS = 2


def accuracy_drop() -> Column:
    """Return `baseline_accuracy` minus `recent_accuracy`, rounded for comparison."""
    return round_for_comparison(
        finite_or_null("baseline_accuracy") - finite_or_null("recent_accuracy")
    )


def alert_level(drop: Column, settings: MonitoringSettings) -> Column:
    """Map an accuracy drop to a severity level; a null drop is treated as normal."""
    critical = when(drop > settings.critical_drop, "critical")
    return critical.when(drop > settings.warning_drop, "warning").otherwise("normal")


def _with_baselines(models_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    baselines_df = metrics_df.select(
        "model_name",
        finite_or_null("accuracy").alias("baseline_accuracy"),
        finite_or_null("f1_macro").alias("baseline_f1"),
    )
    joined_df = models_df.join(baselines_df, "model_name", "left")
    return joined_df.fillna(0.0, ["baseline_accuracy", "baseline_f1"])


def check_degradation(
    log_df: DataFrame,
    metrics_df: DataFrame,
    now: datetime | None,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Return accuracy and alert level in the window before `now` for each model with predictions.

    `check_status` indicates whether there was enough history; if not, the metrics are null.
    """
    has_accuracy = is_finite("accuracy")
    is_recent = has_accuracy & (
        col("logged_at") > time_literal(now) - days(settings.window_days)
    )
    confidence = nullif(finite_or_null("avg_confidence"), lit(0.0))
    model_stats_df = (
        filter_by_log_type(log_df, "predictions")
        .dropna(subset="model_name")
        .groupBy("model_name")
        .agg(
            count_if(has_accuracy).alias("history_records"),
            count_if(is_recent).alias("recent_records"),
            avg(when(is_recent, col("accuracy"))).alias("recent_accuracy"),
            avg(when(is_recent, finite_or_null("f1_macro"))).alias("recent_f1"),
            avg(when(is_recent, confidence)).alias("recent_confidence"),
        )
    )
    status = (
        when(col("history_records") < MIN_HISTORY_RECORDS, "insufficient_history")
        .when(col("recent_records") == 0, "no_recent_data")
        .otherwise("checked")
    )
    metric_cols = {
        "baseline_accuracy": col("baseline_accuracy"),
        "recent_accuracy": col("recent_accuracy"),
        "accuracy_drop": accuracy_drop(),
        "baseline_f1": col("baseline_f1"),
        "recent_f1": col("recent_f1"),
        "f1_drop": round_for_comparison(col("baseline_f1") - col("recent_f1")),
        "recent_confidence": col("recent_confidence"),
        "alert_level": alert_level(accuracy_drop(), settings),
    }
    return _with_baselines(model_stats_df, metrics_df).select(
        "model_name",
        "history_records",
        "recent_records",
        status.alias("check_status"),
        *[
            when(status == "checked", value).alias(name)
            for name, value in metric_cols.items()
        ],
    )


def replay_degradation(
    log_df: DataFrame,
    metrics_df: DataFrame,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Recompute the degradation check as of each logged scoring call that has an accuracy."""
    predictions_df = filter_by_log_type(log_df, "predictions").filter(
        isnotnull("model_name") & is_finite("accuracy")
    )
    trailing_df = compute_trailing_totals(
        predictions_df, ["model_name"], "logged_at", "accuracy", settings.window_days
    )
    recent_df = trailing_df.withColumn(
        "recent_accuracy", col("window_sum") / col("window_rows")
    )
    insufficient_history = when(
        col("rows_so_far") < MIN_HISTORY_RECORDS, "insufficient_history"
    )
    checks_df = _with_baselines(recent_df, broadcast_if_small(metrics_df)).select(
        "model_name",
        "logged_at",
        col("window_rows").alias("recent_records"),
        "recent_accuracy",
        "baseline_accuracy",
        insufficient_history.otherwise(alert_level(accuracy_drop(), settings)).alias(
            "alert_level"
        ),
    )
    join_keys = ["model_name", "logged_at"]
    replayed_df = skew_join(
        predictions_df.select("log_no", *join_keys), checks_df, join_keys
    )
    return replayed_df.select("log_no", *checks_df.columns)
