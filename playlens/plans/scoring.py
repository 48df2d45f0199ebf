"""Queries that score new data and post-process the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from playlens.jobs import score
from playlens.jobs.dashboard import export_latest_predictions, upsert_latest_predictions
from playlens.layers.gold import build_gold
from playlens.plans.inputs import table, table_path, create_workspace_with_model
from playlens.schemas import PREDICTED, TRACK
from playlens.scoring.advice import with_recommendations
from playlens.scoring.features import compute_batch_features, compute_feature_skew
from playlens.scoring.validation import validate_files
from playlens.session import run_concurrently
from playlens.sources.workspace import Workspace


def score_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted label and investment recommendation per track in the new plays."""
    workspace = create_workspace_with_model(spark, data_dir)
    output_path = workspace.path("predictions.csv")
    return score.score_plays(workspace, table_path(data_dir, "new_plays"), output_path)


def score_feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted label for each row of precomputed features."""
    workspace = create_workspace_with_model(spark, data_dir)
    output_path = workspace.path("predictions.csv")
    return score.score_features(
        workspace, table_path(data_dir, "track_features"), output_path
    )


def score_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted label and investment recommendation per track in each valid raw export."""
    workspace = create_workspace_with_model(spark, data_dir)
    output_path = workspace.path("predictions.csv")
    return score.score_exports(
        workspace, table_path(data_dir, "play_files"), output_path
    )


def validate_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw export and report any errors that prevent scoring."""
    return validate_files(table(spark, data_dir, "play_files"))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-track features from the new plays using the scoring-time formulas."""
    return compute_batch_features(table(spark, data_dir, "new_plays"))


def scoring_features_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring features per raw export, allowing for missing optional columns."""
    return score.prepare_exports(
        Workspace.scratch(spark), table(spark, data_dir, "play_files")
    )


def investment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with an investment recommendation, risk score and confidence band."""
    columns = [TRACK, "scored_at", "model_used", PREDICTED, "confidence"]
    return with_recommendations(table(spark, data_dir, "predictions").select(columns))


def latest_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert morning and afternoon batches and return the latest prediction per model and track."""
    workspace = Workspace.scratch(spark)
    predictions_df = table(spark, data_dir, "predictions")
    before_noon = hour("scored_at") < 12
    upsert_latest_predictions(workspace, predictions_df.filter(before_noon), "mornings")
    upsert_latest_predictions(
        workspace, predictions_df.filter(~before_noon), "afternoons"
    )
    return export_latest_predictions(workspace)


def train_serve_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving feature skew on the new plays."""
    training_df, scoring_df = run_concurrently(
        spark,
        lambda: build_gold(table(spark, data_dir, "new_plays"), names=False),
        lambda: scoring_features(spark, data_dir),
    )
    return compute_feature_skew(training_df, scoring_df)
