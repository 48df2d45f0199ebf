"""Queries that monitor the deployed models and their input data."""

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs import monitor
from playlens.jobs.deploy import check_health
from playlens.monitoring import alerts, drift
from playlens.monitoring.degradation import replay_degradation
from playlens.monitoring.trends import weekly_alerts
from playlens.plans.inputs import build_gold_from_dir, table, create_workspace_with_gold
from playlens.schemas import FEATURES, TRACK
from playlens.sources.workspace import Workspace


def _load_drift_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    reference_df = drift.reference_sample(build_gold_from_dir(spark, data_dir))
    return reference_df, table(spark, data_dir, "track_features")


def _load_log_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "monitor_log"), table(
        spark, data_dir, "model_metrics"
    )


def run_monitoring_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each model's predictions, check drift and degradation, and raise alerts."""
    log_df, metrics_df = _load_log_and_metrics(spark, data_dir)
    cycle_input = monitor.CycleInput(
        predictions=table(spark, data_dir, "predictions"),
        truth=table(spark, data_dir, "ground_truth"),
        features=table(spark, data_dir, "track_features"),
        metrics=metrics_df,
        earlier_log=log_df,
    )
    return monitor.run_cycle(create_workspace_with_gold(spark, data_dir), cycle_input)


def deployment_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default model and whether any monitoring alerts are active."""
    log_df, metrics_df = _load_log_and_metrics(spark, data_dir)
    return check_health(Workspace.scratch(spark), metrics=metrics_df, log=log_df)


def prediction_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each model's daily statistics and live quality metrics to the monitoring history."""
    predictions_df = table(spark, data_dir, "predictions")
    ground_truth_df = table(spark, data_dir, "ground_truth")
    return monitor.log_daily_predictions(
        Workspace.scratch(spark), predictions_df, ground_truth_df
    )


def feature_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming feature's exact Kolmogorov-Smirnov distance from the train split."""
    return drift.drift_scores(*_load_drift_samples(spark, data_dir))


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distances to within 0.005 using quantile sketches."""
    return drift.estimated_drift_scores(*_load_drift_samples(spark, data_dir))


def feature_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming feature's mean shift in training standard deviations."""
    return drift.mean_shifts(*_load_drift_samples(spark, data_dir))


def daily_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one drift check result per batch date to the monitoring history."""
    daily_drift_df = monitor.log_daily_drift(
        Workspace.scratch(spark), *_load_drift_samples(spark, data_dir)
    )
    return daily_drift_df.drop("drift_scores")


def drift_reference_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random 80% of tracks used as the drift reference when there is no time split."""
    return drift.random_reference(build_gold_from_dir(spark, data_dir)).select(
        TRACK, *FEATURES
    )


def performance_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's trailing seven-day accuracy with its baseline and log the severity."""
    return monitor.log_degradation(
        Workspace.scratch(spark), *_load_log_and_metrics(spark, data_dir)
    )


def degradation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the seven-day degradation check as of each logged scoring run."""
    return replay_degradation(*_load_log_and_metrics(spark, data_dir))


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts, based on the latest monitoring record of each type."""
    return alerts.active_alerts(table(spark, data_dir, "monitor_log"))


def volume_and_confidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sharp changes in prediction volume and drops in confidence per model and week."""
    return weekly_alerts(table(spark, data_dir, "monitor_log"))


def alert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended actions for the active alerts."""
    return alerts.recommendations(monitoring_alerts(spark, data_dir))


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monitoring records of each type, with totals."""
    return alerts.recent_records(table(spark, data_dir, "monitor_log"))
