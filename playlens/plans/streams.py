"""Queries that read tables as streams, process all available data and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from playlens import schemas
from playlens.plans.inputs import (
    table_path,
    create_workspace_with_gold,
    create_workspace_with_model,
)
from playlens.schemas import CATEGORY, SCORE, SPLIT, TRACK
from playlens.sources.workspace import Workspace
from playlens.streaming.accuracy import stream_accuracy
from playlens.streaming.monitors import stream_alerts, stream_drift, stream_windows
from playlens.streaming.plays import stream_gold, stream_scores, stream_silver
from playlens.streaming.runtime import read_stream

_SCHEMAS = {
    "plays": schemas.PLAYS,
    "new_plays": schemas.PLAYS,
    "track_features": schemas.TRACK_FEATURES,
    "predictions": schemas.PREDICTIONS,
    "ground_truth": schemas.GROUND_TRUTH,
    "monitor_log": schemas.MONITOR_LOG,
}


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), _SCHEMAS[name])


def stream_silver_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the new plays as they arrive."""
    return stream_silver(
        Workspace.scratch(spark), _read_table_stream(spark, data_dir, "new_plays")
    ).result()


def stream_track_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each track's play count, engagement score and label as plays arrive."""
    plays_stream = _read_table_stream(spark, data_dir, "plays")
    gold_df = stream_gold(Workspace.scratch(spark), plays_stream, names=False).result()
    return gold_df.select(
        TRACK, "total_plays", "ts_min", "ts_max", SCORE, CATEGORY, SPLIT
    )


def stream_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows with a saved model as they arrive."""
    features_stream = _read_table_stream(spark, data_dir, "track_features")
    return stream_scores(
        create_workspace_with_model(spark, data_dir), features_stream
    ).result()


def stream_prediction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, label distribution and confidence per model in 7-day windows sliding daily."""
    predictions_stream = _read_table_stream(spark, data_dir, "predictions")
    return stream_windows(Workspace.scratch(spark), predictions_stream).result()


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and ground truth streams and update daily quality metrics per model."""
    predictions_stream = _read_table_stream(spark, data_dir, "predictions")
    ground_truth_stream = _read_table_stream(spark, data_dir, "ground_truth")
    return stream_accuracy(
        Workspace.scratch(spark), predictions_stream, ground_truth_stream
    ).result()


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily drift scores as feature rows arrive."""
    features_stream = _read_table_stream(spark, data_dir, "track_features")
    return stream_drift(
        create_workspace_with_gold(spark, data_dir), features_stream
    ).result()


def stream_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's alert state as monitoring records arrive."""
    return stream_alerts(
        Workspace.scratch(spark), _read_table_stream(spark, data_dir, "monitor_log")
    ).result()
