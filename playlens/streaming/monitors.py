"""Streaming queries that keep the monitoring tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    try_divide,
)

from playlens.config import DEFAULTS, MonitoringSettings, Settings
from playlens.functions.labels import label_counts
from playlens.functions.numeric import finite_or_null, round_for_comparison
from playlens.monitoring import drift
from playlens.monitoring.alerts import is_low_confidence, model_alert_states
from playlens.operators.skew import broadcast_if_small
from playlens.schemas import LABELS, PREDICTED
from playlens.sources.workspace import Workspace
from playlens.streaming.runtime import RunningStream, refresh_table, start

_WINDOW_COUNTS = ("low_confidence_count", "high_count", "low_count", "medium_count")


def _aggregate_daily_totals(
    predictions: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    confidence = finite_or_null("confidence")
    return predictions.groupBy(
        "model_used", col("scored_at").cast("date").alias("day")
    ).agg(
        count("*").alias("rows"),
        F.sum(confidence).alias("confidence_sum"),
        count(confidence).alias("confidences"),
        count_if(confidence < settings.low_confidence).alias("low_confidence_count"),
        *label_counts(col(PREDICTED), LABELS),
    )


def _aggregate_sliding_windows(
    daily_totals: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    offsets = explode(sequence(lit(0), lit(settings.window_days - 1)))
    mean = try_divide(F.sum("confidence_sum"), F.sum("confidences"))
    return (
        daily_totals.withColumn("offset", offsets)
        .groupBy("model_used", date_sub("day", "offset").alias("window_start"))
        .agg(
            F.sum("rows").alias("total_predictions"),
            mean.alias("avg_confidence"),
            *[F.sum(name).alias(name) for name in _WINDOW_COUNTS],
            is_low_confidence(round_for_comparison(mean), settings).alias(
                "confidence_alert"
            ),
        )
    )


def stream_windows(
    workspace: Workspace,
    predictions: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningStream:
    """Maintain per-model volume, label distribution and confidence in windows that slide daily.

    The state is one row per model and day, so each prediction is counted once, not once per window.
    """
    table = workspace.snapshot("streams/windows/windows.parquet")

    def process_batch(batch: DataFrame, tag: str) -> None:
        refresh_table(table, _aggregate_sliding_windows(batch, settings.monitoring))

    daily_totals = _aggregate_daily_totals(predictions, settings.monitoring)
    query = start(
        daily_totals, workspace, "windows", process_batch, interval, "complete"
    )
    return RunningStream(query, table.read)


def stream_alerts(
    workspace: Workspace,
    log: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningStream:
    """Maintain each model's alert status, keeping its latest record of each type in state."""
    table = workspace.snapshot("streams/alerts/states.parquet")

    def process_batch(batch: DataFrame, tag: str) -> None:
        refresh_table(table, batch)

    alert_states = model_alert_states(log, settings.monitoring)
    query = start(
        alert_states, workspace, "alerts", process_batch, interval, "complete"
    )
    return RunningStream(query, table.read)


def stream_drift(
    workspace: Workspace,
    features: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningStream:
    """Maintain exact drift scores per batch date against a gold baseline taken on the first run.

    Each micro-batch appends its value counts. Only the affected dates are rescored.
    """
    reference = workspace.snapshot("streams/drift/reference_counts.parquet")
    counts = workspace.log("streams/drift/value_counts.parquet")
    scores = workspace.snapshot("streams/drift/scores.parquet")
    sample = drift.reference_sample(workspace.gold.read(), settings.training.seed)
    feature_names = drift.shared_features(sample, features)
    if not reference.exists():
        reference.replace(drift.value_counts(sample, feature_names))

    def process_batch(batch: DataFrame, tag: str) -> None:
        if scores.holds(tag):
            return
        counts.append(drift.value_counts(batch, feature_names, ["batch_date"]), tag)
        batch_dates = broadcast_if_small(batch.select("batch_date").distinct())
        min_date, max_date = batch_dates.agg(
            F.min("batch_date"), F.max("batch_date")
        ).first()
        affected_counts = (
            counts.read()
            .filter(col("batch_date").between(min_date, max_date))
            .join(batch_dates, "batch_date", "semi")
        )
        distances = drift.ks_distances(
            reference.read(), affected_counts, ["batch_date"]
        )
        date_features = batch_dates.withColumn("feature", explode(lit(feature_names)))
        updated = drift.flag_drift(
            date_features, distances, settings.monitoring.drift_threshold
        )
        if scores.exists():
            updated = updated.unionByName(
                scores.read().join(batch_dates, "batch_date", "anti")
            )
        refresh_table(scores, updated, tag)

    query = start(
        features, workspace, "drift", process_batch, interval, adds_to=[counts]
    )
    return RunningStream(query, scores.read)
