"""The training job: tune the classifiers, test them, and save models and metrics."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playlens.config import DEFAULTS, TrainingSettings
from playlens.evaluation.selection import with_selection_criteria
from playlens.jobs.process import read_gold
from playlens.ml.assessment import predict_with_models, model_metrics
from playlens.ml.classifier import Classifier
from playlens.ml.examples import TrainingData
from playlens.ml.features import Scaling, label_code, training_matrix
from playlens.ml.search import fit_models
from playlens.ml.store import ModelStore
from playlens.operators.frames import row_count, create_local_frame
from playlens.schemas import CATEGORY, FEATURES, SPLIT, TRACK
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace

CONFIGURATION = "models/training_configuration"
SCALING = "models/scaling"


def standardize(
    workspace: Workspace,
    gold: DataFrame,
    settings: TrainingSettings = DEFAULTS.training,
) -> DataFrame:
    """Fit and save a scaler on the train split, then scale the matrix; empty if none can be fit."""
    matrix = training_matrix(gold, settings)
    features = [name for name in FEATURES if name in matrix.columns]
    scaling = Scaling.of(matrix.filter(col(SPLIT) == "train"), features)
    if scaling is None:
        return matrix.select(TRACK, SPLIT, label_code(gold), *features).filter(
            lit(False)
        )
    workspace.publish_document(SCALING, asdict(scaling))
    return matrix.select(TRACK, SPLIT, label_code(gold), *scaling.columns(features))


def fit_and_save(
    workspace: Workspace,
    data: TrainingData,
    settings: TrainingSettings = DEFAULTS.training,
) -> list[Classifier]:
    """Tune the configured models and save each with its scaling, label order and settings."""
    models = fit_models(data, settings)
    ModelStore(workspace.spark, workspace.models_path).save(models)
    return models


def _build_model_cards(workspace: Workspace, models: Sequence[Classifier]) -> DataFrame:
    cards = {model.name: model.card for model in models}
    rows = [
        (name, card.fit_tracks, json.dumps(card.settings), card.validation_f1)
        for name, card in cards.items()
    ]
    schema = {
        "model_name": "string",
        "fit_tracks": "bigint",
        "settings": "string",
        "validation_f1": "double",
    }
    return create_local_frame(workspace.spark, rows, schema)


def train_models(
    workspace: Workspace,
    settings: TrainingSettings = DEFAULTS.training,
    gold_path: str | None = None,
) -> DataFrame:
    """Train on the stored gold table and return the training report, one row per model."""
    data = TrainingData.of(read_gold(workspace, gold_path), settings)
    models = fit_and_save(workspace, data, settings)
    workspace.publish_document(
        CONFIGURATION, {**asdict(settings), "features": data.features}
    )

    predictions = materialize(predict_with_models(models, data.test, [CATEGORY]))
    workspace.metrics.replace(model_metrics(models, predictions))

    def build_report() -> DataFrame:
        metrics_with_criteria = with_selection_criteria(
            workspace.metrics.read(), settings
        )
        report = metrics_with_criteria.join(
            _build_model_cards(workspace, models), "model_name"
        )
        return report.withColumn("test_tracks", row_count(data.test))

    return workspace.publish_reports("reports", {"training": build_report})["training"]
