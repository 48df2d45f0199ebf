"""Column names, class labels and table schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

TRACK = "track_uri"
SCORE = "final_engagement_score"
CATEGORY = "engagement_category"
SPLIT = "data_split"
PREDICTED = "predicted_engagement"
ACTUAL = "actual_engagement"

# Label codes, probabilities and confusion matrices all follow this alphabetical order.
LABELS = ("High", "Low", "Medium")
LABELS_HIGH_TO_LOW = ("High", "Medium", "Low")
PROBABILITY_COLUMNS = ("prob_high", "prob_low", "prob_medium")
PREDICTION_COLUMNS = (PREDICTED, "confidence", *PROBABILITY_COLUMNS)

MODEL_NAMES = ("random_forest", "boosted_trees", "logistic_regression", "mlp")

NAME_COLUMNS = ("track_name", "artist_name", "album_name")

PLAY_FIELDS: Schema = {
    "track_uri": "string",
    "ts": "timestamp_ntz",
    "platform": "string",
    "ms_played": "bigint",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "reason_start": "string",
    "reason_end": "string",
    "shuffle": "boolean",
    "skipped": "boolean",
}
PLAYS: Schema = {"row_no": "bigint", **PLAY_FIELDS}

PLAY_FILES: Schema = {
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}
# Exports may contain fractional milliseconds. Files are ordered by `arrival_no` when it is set.
BRONZE: Schema = {
    "file_id": "bigint",
    "record_no": "bigint",
    **PLAY_FIELDS,
    "ms_played": "double",
    "arrival_no": "bigint",
}

FEATURE_FIELDS: Schema = {
    "completion_rate_score": "double",
    "skip_resistance_score": "double",
    "context_preference_score": "double",
    "consistency_score": "double",
    "platform_appeal_score": "double",
    "total_plays": "bigint",
    "popularity_score": "double",
    "weekend_listening_rate": "double",
    "hour_variability": "double",
    "ms_played_mean": "double",
    "ms_played_std": "double",
}
FEATURES = tuple(FEATURE_FIELDS)

GOLD: Schema = {
    "track_uri": "string",
    "track_name_first": "string",
    "artist_name_first": "string",
    "album_name_first": "string",
    **FEATURE_FIELDS,
    "completion_rate_std": "double",
    "final_engagement_score": "double",
    "engagement_category": "string",
    "data_split": "string",
}
# Time-ordered folds and the yearly trend require each track's play time range.
STORED_GOLD: Schema = {**GOLD, "ts_min": "timestamp_ntz", "ts_max": "timestamp_ntz"}

TRACK_FEATURES: Schema = {"track_uri": "string", "batch_date": "date", **FEATURE_FIELDS}

PREDICTIONS: Schema = {
    "track_uri": "string",
    "scored_at": "timestamp_ntz",
    "model_used": "string",
    "predicted_engagement": "string",
    "confidence": "double",
    "prob_high": "double",
    "prob_low": "double",
    "prob_medium": "double",
}

GROUND_TRUTH: Schema = {"track_uri": "string", "actual_engagement": "string"}

MONITOR_LOG: Schema = {
    "log_no": "bigint",
    "log_type": "string",
    "logged_at": "timestamp_ntz",
    "model_name": "string",
    "total_predictions": "bigint",
    "avg_confidence": "double",
    "low_confidence_count": "bigint",
    "engagement_distribution": "struct<high:bigint,low:bigint,medium:bigint>",
    "accuracy": "double",
    "f1_macro": "double",
    "drift_scores": "array<struct<feature:string,score:double>>",
    "baseline_accuracy": "double",
    "recent_accuracy": "double",
}
# Records appended by the jobs include extra columns that the monitoring checks do not read.
HISTORY: Schema = {
    **MONITOR_LOG,
    "has_ground_truth": "boolean",
    "precision_weighted": "double",
    "recall_weighted": "double",
    "f1_weighted": "double",
    "overall_drift_score": "double",
    "alert_level": "string",
}

MODEL_METRICS: Schema = {
    "model_name": "string",
    "list_pos": "bigint",
    "accuracy": "double",
    "precision_weighted": "double",
    "recall_weighted": "double",
    "f1_weighted": "double",
    "f1_macro": "double",
    "auc_ovr": "double",
    "confusion_matrix": "array<array<bigint>>",
    "feature_importance": "array<struct<feature:string,importance:double>>",
}


class InvalidInputError(ValueError):
    """Raised when a job's input fails validation."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `InvalidInputError` listing any columns missing from `df`, before a Spark job starts."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInputError(
            f"Missing columns in {dataset_name}: {', '.join(missing)}"
        )
