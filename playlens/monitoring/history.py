"""Monitoring history records and the batch statistics they are built from."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from playlens.config import DEFAULTS, MonitoringSettings
from playlens.evaluation.pairs import join_labels_aggregated
from playlens.evaluation.quality import (
    QUALITY_METRICS,
    build_confusion_matrices,
    with_quality_metrics,
)
from playlens.functions.labels import label_counts
from playlens.functions.numeric import finite_or_null, holds
from playlens.schemas import HISTORY, LABELS, PREDICTED

ALERT_LEVELS = ["normal", "warning", "critical"]

_IDENTITY_BITS = 61


def is_low_confidence(avg_confidence: Column, settings: MonitoringSettings) -> Column:
    """Check whether mean confidence is below the threshold, ignoring 0 (not reported)."""
    return holds((avg_confidence < settings.low_confidence) & (avg_confidence != 0))


def filter_by_log_type(log: DataFrame, log_type: str) -> DataFrame:
    """Filter the history to `predictions`, `drift` or `performance` records."""
    return log.filter(col("log_type") == log_type)


def batch_statistics(
    predictions: DataFrame,
    batch_cols: Sequence[str],
    ground_truth: DataFrame | None = None,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Compute size, confidence and label counts per batch, plus quality given `ground_truth`."""
    confidence = finite_or_null("confidence")
    batch_stats = predictions.groupBy(*batch_cols).agg(
        count("*").alias("total_predictions"),
        avg(confidence).alias("avg_confidence"),
        count_if(confidence < settings.low_confidence).alias("low_confidence_count"),
        *label_counts(col(PREDICTED), LABELS),
    )
    if ground_truth is None:
        return batch_stats
    quality = with_quality_metrics(
        build_confusion_matrices(
            join_labels_aggregated(predictions, ground_truth, batch_cols), batch_cols
        )
    )
    metrics = quality.select(*batch_cols, "pair_count", *QUALITY_METRICS)
    return batch_stats.join(metrics, list(batch_cols), "left").fillna({"pair_count": 0})


def _to_history_records(
    metrics: DataFrame,
    log_type: str,
    logged_at: Column,
    entry_tag: str,
    severity: Column,
) -> DataFrame:
    """Conform metrics to the history schema, leaving the columns of other record types null.

    `log_no` is a hash of the entry tag and the record key, so concurrent writers need no shared
    counter. Its high bits hold `severity` (0 to 3) as a tie-breaker: alerts use the latest record,
    and the most severe one should take precedence when timestamps are equal.
    """
    records = metrics.withColumns({"log_type": lit(log_type), "logged_at": logged_at})
    fields = {
        name: col(name) if name in records.columns else lit(None) for name in HISTORY
    }
    record_hash = xxhash64(
        lit(entry_tag), "log_type", "logged_at", fields["model_name"]
    )
    severity_bits = shiftleft(severity.cast("bigint"), _IDENTITY_BITS)
    fields["log_no"] = severity_bits + shiftrightunsigned(
        record_hash, 64 - _IDENTITY_BITS
    )
    return records.select(
        *[fields[name].cast(dtype).alias(name) for name, dtype in HISTORY.items()]
    )


def prediction_records(
    statistics: DataFrame,
    logged_at: Column,
    entry_tag: str,
    settings: MonitoringSettings,
) -> DataFrame:
    """Build one record per `batch_statistics` row, flagging whether any ground truth matched."""
    label_distribution = struct(
        *[col(f"{label.lower()}_count").alias(label.lower()) for label in LABELS]
    )
    has_ground_truth = (
        col("pair_count") > 0 if "pair_count" in statistics.columns else lit(False)
    )
    metrics = statistics.withColumnRenamed("model_used", "model_name").withColumns(
        {
            "engagement_distribution": label_distribution,
            "has_ground_truth": has_ground_truth,
        }
    )
    low_confidence = is_low_confidence(col("avg_confidence"), settings)
    return _to_history_records(
        metrics, "predictions", logged_at, entry_tag, low_confidence
    )


def drift_records(
    drift_results: DataFrame, logged_at: Column, entry_tag: str
) -> DataFrame:
    """Build one record per drift result, including its per-feature scores."""
    return _to_history_records(drift_results, "drift", logged_at, entry_tag, lit(0))


def performance_records(
    checks: DataFrame, logged_at: Column, entry_tag: str
) -> DataFrame:
    """Build one record per completed degradation check."""
    completed = checks.filter(col("check_status") == "checked")
    severity = array_position(lit(ALERT_LEVELS), col("alert_level"))
    return _to_history_records(completed, "performance", logged_at, entry_tag, severity)
