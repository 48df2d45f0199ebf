"""Alerts and operator-facing views derived from the latest monitoring records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    size,
    struct,
    when,
)

from playlens.config import DEFAULTS, MonitoringSettings
from playlens.evaluation.selection import best_model
from playlens.functions.numeric import finite_or_null
from playlens.monitoring.degradation import accuracy_drop, alert_level
from playlens.monitoring.history import is_low_confidence, filter_by_log_type
from playlens.operators.frames import union_all, with_scalars
from playlens.operators.ranking import top_k

NO_ALERT = "none"
RECOMMENDATIONS = {
    "performance_degradation": ("consider retraining", "check input quality"),
    "data_drift": ("investigate source changes", "assess model update"),
    "low_confidence": ("review confidence thresholds", "analyze low-confidence cases"),
    NO_ALERT: ("continue monitoring", "keep data current"),
}
# Number of records per log type shown on the operations dashboard.
DASHBOARD_RECORDS = {"predictions": 10, "performance": 5, "drift": 3}


def recommendations_for(alert_type: Column) -> Column:
    """Return the array of recommended actions for an alert type."""
    return coalesce(
        *[
            when(alert_type == name, lit(list(actions)))
            for name, actions in RECOMMENDATIONS.items()
        ]
    )


def _latest_record_fields(log_type: str, *fields: Column | str) -> Column:
    """Aggregate to a struct of the type's latest `log_no` and `fields`, aliased as `log_type`."""
    sort_key = when(col("log_type") == log_type, struct("logged_at", "log_no"))
    return max_by(struct("log_no", *fields), sort_key).alias(log_type)


def _log_status(log_df: DataFrame, settings: MonitoringSettings) -> DataFrame:
    """Summarize the log in one scan as a single row: `records` counts by type, active `alerts`."""
    counts = [count_if(col("log_type") == log_type) for log_type in DASHBOARD_RECORDS]
    latest_df = log_df.agg(
        map_from_arrays(lit(list(DASHBOARD_RECORDS)), array(*counts)).alias("records"),
        _latest_record_fields(
            "performance", "model_name", accuracy_drop().alias("value")
        ),
        _latest_record_fields("drift", "model_name", "drift_scores"),
        _latest_record_fields(
            "predictions", "model_name", finite_or_null("avg_confidence").alias("value")
        ),
    )

    def build_alert(
        name: str, log_type: str, condition: Column, value: Column, severity: Column
    ) -> Column:
        fields = (
            lit(name).alias("alert_type"),
            severity.alias("severity"),
            *[col(log_type)[field].alias(field) for field in ("log_no", "model_name")],
            value.cast("double").alias("measured"),
        )
        return when(condition, struct(*fields))

    def has_drifted(entry: Column) -> Column:
        return finite_or_null(entry["score"]) > settings.drift_threshold

    drop = col("performance.value")
    confidence = col("predictions.value")
    level = alert_level(drop, settings)
    warning = lit("warning")
    num_drifted = array_size(F.filter("drift.drift_scores", has_drifted))
    low_confidence = is_low_confidence(confidence, settings)
    alerts = array(
        build_alert(
            "performance_degradation", "performance", level != "normal", drop, level
        ),
        build_alert("data_drift", "drift", num_drifted > 0, num_drifted, warning),
        build_alert(
            "low_confidence", "predictions", low_confidence, confidence, warning
        ),
    )
    return latest_df.select("records", array_compact(alerts).alias("alerts"))


def _alert_count() -> Column:
    return array_size("alerts").cast("bigint").alias("active_alerts")


def active_alerts(
    log_df: DataFrame, settings: MonitoringSettings = DEFAULTS.monitoring
) -> DataFrame:
    """Return up to three alerts, each based only on the latest record of its log type."""
    return _log_status(log_df, settings).select(inline("alerts"))


def recommendations(alerts_df: DataFrame) -> DataFrame:
    """Return recommended actions for the alerts, or the default actions if there are none."""
    active_types = collect_set("alert_type")
    types_df = alerts_df.agg(
        when(size(active_types) > 0, active_types)
        .otherwise(lit([NO_ALERT]))
        .alias("all")
    )
    return types_df.select(explode("all").alias("alert_type")).select(
        explode(recommendations_for(col("alert_type"))).alias("recommendation"),
        "alert_type",
    )


def recent_records(
    log_df: DataFrame, settings: MonitoringSettings = DEFAULTS.monitoring
) -> DataFrame:
    """Return the latest records of each log type, with totals, for the operations dashboard."""
    latest_df = union_all(
        top_k(
            filter_by_log_type(log_df, log_type), k, desc("logged_at"), desc("log_no")
        )
        for log_type, k in DASHBOARD_RECORDS.items()
    )
    return with_scalars(latest_df, _log_status(log_df, settings)).select(
        "log_type",
        col("place").alias("recency"),
        "log_no",
        "logged_at",
        "model_name",
        "total_predictions",
        *[
            finite_or_null(name).alias(name)
            for name in ("avg_confidence", "accuracy", "recent_accuracy")
        ],
        col("records")[col("log_type")].alias("type_total"),
        _alert_count(),
    )


def model_alert_states(
    log_df: DataFrame, settings: MonitoringSettings = DEFAULTS.monitoring
) -> DataFrame:
    """Return each model's alert state from its latest records. Supports streaming DataFrames."""
    confidence = col("predictions.value")
    drop = col("performance.value")
    return (
        log_df.filter(
            col("log_type").isin("predictions", "performance") & isnotnull("model_name")
        )
        .groupBy("model_name")
        .agg(
            _latest_record_fields(
                "predictions", finite_or_null("avg_confidence").alias("value")
            ),
            _latest_record_fields("performance", accuracy_drop().alias("value")),
        )
        .select(
            "model_name",
            col("predictions.log_no").alias("predictions_log_no"),
            confidence.alias("avg_confidence"),
            is_low_confidence(confidence, settings).alias("confidence_alert"),
            col("performance.log_no").alias("performance_log_no"),
            drop.alias("accuracy_drop"),
            alert_level(drop, settings).alias("alert_level"),
        )
    )


def deployment_health(
    metrics_df: DataFrame,
    log_df: DataFrame,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Return a single row with the default model, log record counts and alert status."""
    record_counts = col("records")
    num_alerts = array_size("alerts")
    return with_scalars(_log_status(log_df, settings), best_model(metrics_df)).select(
        "models_available",
        col("best_model").alias("default_model"),
        record_counts["predictions"].alias("prediction_records"),
        record_counts["drift"].alias("drift_checks"),
        record_counts["performance"].alias("performance_checks"),
        _alert_count(),
        when(num_alerts > 0, "warning").otherwise("healthy").alias("monitor_status"),
    )
