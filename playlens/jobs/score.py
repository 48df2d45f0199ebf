"""Scoring jobs: run batch inference on new plays or precomputed features with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from playlens.config import DEFAULTS, Settings
from playlens.functions.times import time_literal, utc_now
from playlens.ml.classifier import Classifier
from playlens.ml.features import fill_with_zero
from playlens.ml.store import ModelStore
from playlens.monitoring.history import batch_statistics, prediction_records
from playlens.schemas import PREDICTION_COLUMNS, FEATURES, TRACK, TRACK_FEATURES
from playlens.scoring import validation
from playlens.scoring.advice import with_recommendations
from playlens.scoring.features import (
    compute_batch_features,
    compute_features_per_file,
    has_negative_duration,
)
from playlens.session import run_concurrently
from playlens.sources.exports import read_exports
from playlens.sources.plays import read_plays
from playlens.sources.scratch import materialize
from playlens.sources.tables import SnapshotTable, split_and_append, new_tag
from playlens.sources.workspace import Workspace

BEST = "best"
VALIDATED_RECORDS = "scoring/records.parquet"
QUARANTINED_PLAYS = "quarantine/scoring_plays.parquet"
QUARANTINED_FILES = "quarantine/scoring_files.parquet"


def load_model(workspace: Workspace, name: str = BEST) -> Classifier:
    """Load a saved model by name; `best` selects the top-ranked model in the stored metrics."""
    store = ModelStore(workspace.spark, workspace.models_path)
    return store.load(
        store.best_name(workspace.stored_metrics()) if name == BEST else name
    )


def score_plays(
    workspace: Workspace,
    input_path: str,
    output_path: str,
    model_name: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict a label and add recommendations per track in a Parquet or CSV batch of raw plays.

    Plays with a negative duration are quarantined.
    """
    plays = read_plays(
        workspace.spark, input_path, settings, strict=("ts", "ms_played")
    )
    validation.require_scorable(plays, validation.REQUIRED_PLAY_COLUMNS, input_path)
    model = load_model(workspace, model_name or settings.default_model)
    features, _ = run_concurrently(
        workspace.spark,
        lambda: compute_batch_features(plays, settings.engagement.song_ms),
        lambda: workspace.log(QUARANTINED_PLAYS).append(
            plays.filter(has_negative_duration())
        ),
    )
    return _write_predictions(
        workspace,
        with_recommendations(_predict(model, features)),
        output_path,
        settings,
    )


def score_features(
    workspace: Workspace,
    input_path: str,
    output_path: str,
    model_name: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict a label for each Parquet or CSV feature row, filling missing values with 0."""
    features = workspace.read_input(input_path, TRACK_FEATURES)
    features = features.withColumnsRenamed(dict(settings.column_names))
    validation.require_scorable(features, FEATURES, input_path)
    model = load_model(workspace, model_name or settings.default_model)
    return _write_predictions(
        workspace, _predict(model, fill_with_zero(features)), output_path, settings
    )


def score_exports(
    workspace: Workspace,
    input_path: str,
    output_path: str,
    model_name: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score multiple raw exports like `score_plays`, each as a batch with its own schema."""
    model = load_model(workspace, model_name or settings.default_model)
    features = prepare_exports(
        workspace, read_exports(workspace.spark, input_path), settings
    )
    return _write_predictions(
        workspace,
        with_recommendations(_predict(model, features)),
        output_path,
        settings,
    )


def prepare_exports(
    workspace: Workspace, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid raw exports with their errors, and return features for the valid ones."""
    records_table = workspace.log(VALIDATED_RECORDS, validation.SCORABLE_RECORDS)
    quarantine = workspace.log(QUARANTINED_FILES, validation.INVALID_FILES)
    validated_rows = validation.screen_for_scoring(files)
    batch_id = split_and_append(
        validated_rows, isnull("errors"), records_table, quarantine
    )
    return compute_features_per_file(
        records_table.read_entry(batch_id), settings.engagement.song_ms
    )


def _predict(model: Classifier, features: DataFrame) -> DataFrame:
    keys = [
        name for name in ("file_id", TRACK, "batch_date") if name in features.columns
    ]
    predictions = model.predict(features.select(*keys, *FEATURES))
    return predictions.select(
        *keys, *PREDICTION_COLUMNS, lit(model.name).alias("model_used"), *FEATURES
    )


def _write_predictions(
    workspace: Workspace, predictions: DataFrame, output_path: str, settings: Settings
) -> DataFrame:
    """Write timestamped predictions and append their statistics to the monitoring history.

    A path ending in `.csv` is written as CSV with a header.
    """
    # Checkpoint so that inference runs once and the output CSV does not have to be parsed again.
    checkpointed = materialize(predictions)
    scored_at = time_literal(utc_now())
    SnapshotTable(workspace.spark, output_path).replace(
        checkpointed.withColumn("scored_at", scored_at)
    )
    if settings.monitoring.enabled:
        entry_id = new_tag()
        statistics = batch_statistics(
            checkpointed, ["model_used"], settings=settings.monitoring
        )
        records = prediction_records(
            statistics, scored_at, entry_id, settings.monitoring
        )
        workspace.history.append(records, entry_id)
    return checkpointed
