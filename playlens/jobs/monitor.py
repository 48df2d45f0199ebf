"""Monitoring jobs: append to the history, check for drift and degradation, and raise alerts."""

import hashlib
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playlens.config import DEFAULTS, MonitoringSettings
from playlens.functions.numeric import holds, round_for_comparison
from playlens.functions.times import time_literal
from playlens.monitoring import alerts, drift, history
from playlens.monitoring.degradation import check_degradation
from playlens.operators.frames import (
    checksum,
    create_single_row_frame,
    create_local_frame,
    union_all,
    with_scalars,
)
from playlens.schemas import GROUND_TRUTH, HISTORY
from playlens.session import run_concurrently
from playlens.sources.scratch import materialize
from playlens.sources.tables import new_tag
from playlens.sources.workspace import Workspace

FOLDER = "monitoring"
CYCLE_LOG = f"{FOLDER}/cycles.json"
CYCLE_STATUS_SCHEMA = {"cycle_id": "string", "status": "string", "message": "string"}

_EMPTY_DRIFT_SCHEMA = {
    "drifted_features": "bigint",
    "overall_drift_score": "double",
    "drift_scores": HISTORY["drift_scores"],
}


def log_daily_predictions(
    workspace: Workspace,
    predictions: DataFrame,
    truth: DataFrame,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Append one prediction record per model and day, and return the daily statistics."""
    dated_predictions = predictions.withColumn(
        "scored_date", col("scored_at").cast("date")
    )
    group_keys = ["model_used", "scored_date"]
    daily_statistics = materialize(
        history.batch_statistics(dated_predictions, group_keys, truth, settings)
    )
    entry_id = new_tag()
    records = history.prediction_records(
        daily_statistics, col("scored_date"), entry_id, settings
    )
    workspace.history.append(records, entry_id)
    return daily_statistics


def log_daily_drift(
    workspace: Workspace,
    reference: DataFrame,
    features: DataFrame,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Append one drift record per batch date in `features`, and return the daily drift results."""
    threshold = settings.drift_threshold
    scores = drift.drift_scores_per_batch(reference, features, "batch_date", threshold)
    daily_drift = materialize(drift.drift_verdicts(scores, ["batch_date", "row_count"]))
    entry_id = new_tag()
    workspace.history.append(
        history.drift_records(daily_drift, col("batch_date"), entry_id), entry_id
    )
    return daily_drift


def log_degradation(
    workspace: Workspace,
    log: DataFrame,
    metrics: DataFrame,
    settings: MonitoringSettings = DEFAULTS.monitoring,
) -> DataFrame:
    """Check each model for degradation as of the latest log record; append the completed checks."""
    as_of = log.agg(F.max("logged_at")).first()[0]
    checks = materialize(check_degradation(log, metrics, as_of, settings))
    entry_id = new_tag()
    workspace.history.append(
        history.performance_records(checks, time_literal(as_of), entry_id), entry_id
    )
    return checks


@dataclass(frozen=True)
class CycleInput:
    """Inputs to a monitoring cycle. Checks whose input is missing are skipped.

    `metrics` holds the baselines and defaults to those from the workspace's last training run.
    `earlier_log` is monitoring history stored outside the workspace.
    """

    predictions: DataFrame
    truth: DataFrame | None = None
    features: DataFrame | None = None
    metrics: DataFrame | None = None
    earlier_log: DataFrame | None = None


def run_cycle(
    workspace: Workspace,
    inputs: CycleInput,
    settings: MonitoringSettings = DEFAULTS.monitoring,
    cycle_id: str | None = None,
) -> DataFrame:
    """Run one monitoring cycle as of the latest prediction and return the results per model.

    Outputs are keyed by `cycle_id` (derived from that timestamp by default) and an input
    fingerprint, so reruns are idempotent. If the input has changed, e.g. due to late-arriving
    labels, the cycle is stored as a new revision whose records supersede the earlier ones.
    The status is written to the cycle log; exceptions are logged there and re-raised.
    """

    def log_status(status: str, message: str | None, tag: str | None) -> None:
        status_df = create_local_frame(
            workspace.spark, [(cycle_id, status, message)], CYCLE_STATUS_SCHEMA
        )
        workspace.log(CYCLE_LOG).append(status_df, tag)

    try:
        if inputs.metrics is None:
            inputs = replace(inputs, metrics=workspace.stored_metrics())
        as_of, fingerprint = _compute_time_and_fingerprint(workspace, inputs, settings)
        cycle_name = cycle_id or (
            f"cycle-{as_of:%Y%m%dT%H%M%S.%f}" if as_of else new_tag()
        )
        cycle_id = workspace.history.revision(cycle_name, fingerprint)
        results = _execute_cycle(workspace, inputs, settings, cycle_id, as_of)
    except Exception as error:
        log_status("error", str(error), None)
        raise
    log_status("completed", None, cycle_id)
    return results


def _compute_time_and_fingerprint(
    workspace: Workspace, inputs: CycleInput, settings: MonitoringSettings
) -> tuple[datetime | None, str]:
    input_dfs = {name: df for name, df in vars(inputs).items() if df is not None}
    if inputs.features is not None:
        input_dfs["reference"] = drift.reference_sample(workspace.gold.read())
    as_of_col = inputs.predictions.agg(F.max("scored_at")).scalar()
    checksums = {name: checksum(df) for name, df in input_dfs.items()}
    summary = create_single_row_frame(
        workspace.spark, {"now": as_of_col, **checksums}
    ).first()
    return (
        summary.now,
        hashlib.sha256(repr((summary, settings)).encode()).hexdigest()[:16],
    )


def _execute_cycle(
    workspace: Workspace,
    inputs: CycleInput,
    settings: MonitoringSettings,
    cycle_id: str,
    as_of: datetime | None,
) -> DataFrame:
    cycle_at = time_literal(as_of)
    statistics, drift_result = run_concurrently(
        workspace.spark,
        lambda: _compute_model_statistics(inputs, settings),
        lambda: _check_drift(workspace, inputs.features, settings),
    )
    prediction_records = history.prediction_records(
        statistics, cycle_at, cycle_id, settings
    )
    prior_logs = [workspace.history.read(without=cycle_id)]
    if inputs.earlier_log is not None:
        prior_logs.append(inputs.earlier_log)
    checks = materialize(
        check_degradation(
            union_all([*prior_logs, prediction_records]),
            inputs.metrics,
            as_of,
            settings,
        )
    )

    records = [
        prediction_records,
        history.drift_records(drift_result, cycle_at, cycle_id),
        history.performance_records(checks, cycle_at, cycle_id),
    ]
    workspace.history.append(union_all(records), cycle_id)
    full_log = union_all([*prior_logs, workspace.history.read_entry(cycle_id)])

    results = _build_cycle_results(
        statistics.withColumn("cycle_at", cycle_at), checks, drift_result, settings
    )
    reports = {
        "results": lambda: results,
        "alerts": lambda: _build_cycle_alerts(results),
        "dashboard": lambda: alerts.recent_records(full_log, settings),
    }
    return workspace.publish_reports(FOLDER, reports, cycle_id)["results"]


def _compute_model_statistics(
    inputs: CycleInput, settings: MonitoringSettings
) -> DataFrame:
    truth = inputs.truth
    if truth is None:
        truth = create_local_frame(inputs.predictions.sparkSession, [], GROUND_TRUTH)
    return materialize(
        history.batch_statistics(inputs.predictions, ["model_used"], truth, settings)
    )


def _check_drift(
    workspace: Workspace, features: DataFrame | None, settings: MonitoringSettings
) -> DataFrame:
    if features is None:
        return create_local_frame(workspace.spark, [], _EMPTY_DRIFT_SCHEMA)
    reference = drift.reference_sample(workspace.gold.read())
    scores = drift.drift_scores(reference, features, settings.drift_threshold)
    return materialize(drift.drift_verdicts(scores))


def _build_cycle_results(
    statistics: DataFrame,
    checks: DataFrame,
    drift_result: DataFrame,
    settings: MonitoringSettings,
) -> DataFrame:
    model_results = statistics.withColumnRenamed("model_used", "model_name").join(
        checks, "model_name"
    )
    return with_scalars(
        model_results, drift_result.select("drifted_features", "overall_drift_score")
    ).select(
        "model_name",
        "cycle_at",
        "total_predictions",
        "avg_confidence",
        "low_confidence_count",
        "accuracy",
        "f1_macro",
        "check_status",
        "accuracy_drop",
        "alert_level",
        "drifted_features",
        "overall_drift_score",
        holds(col("alert_level") != "normal").alias("degradation_alert"),
        holds(col("drifted_features") > 0).alias("drift_alert"),
        history.is_low_confidence(
            round_for_comparison("avg_confidence"), settings
        ).alias("confidence_alert"),
    )


def _build_cycle_alerts(results: DataFrame) -> DataFrame:
    """Return one row per model and triggered alert, with its severity and recommendations."""
    flag_to_alert_type = {
        "degradation_alert": "performance_degradation",
        "drift_alert": "data_drift",
        "confidence_alert": "low_confidence",
    }
    alert_type = col("alert_type")
    unpivoted = results.withColumnsRenamed(flag_to_alert_type).unpivot(
        ["model_name", "cycle_at", "alert_level"],
        list(flag_to_alert_type.values()),
        "alert_type",
        "raised",
    )
    degradation_severity = when(
        alert_type == "performance_degradation", col("alert_level")
    )
    return unpivoted.filter("raised").select(
        "model_name",
        "cycle_at",
        "alert_type",
        degradation_severity.otherwise("warning").alias("severity"),
        alerts.recommendations_for(alert_type).alias("recommendations"),
    )
