"""Evaluation job: score the same tracks with every saved model and store the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlens.config import DEFAULTS
from playlens.evaluation.confidence import (
    build_confidence_histogram,
    summarize_confidence,
)
from playlens.evaluation.pairs import add_weights_from_label
from playlens.evaluation.quality import (
    build_classification_report,
    build_confusion_matrices,
    with_quality_metrics,
)
from playlens.evaluation.selection import rank_models
from playlens.evaluation.stability import compute_stability
from playlens.jobs.process import read_gold
from playlens.ml.assessment import (
    predict_with_models,
    importance_ranking,
    model_metrics,
)
from playlens.ml.classifier import Classifier
from playlens.ml.features import fill_with_medians, usable_features
from playlens.ml.store import ModelStore
from playlens.schemas import CATEGORY, SPLIT, TRACK
from playlens.session import run_concurrently
from playlens.sources.scratch import materialize
from playlens.sources.tables import new_tag
from playlens.sources.workspace import Report, Workspace

log = logging.getLogger(__name__)

FOLDER = "reports/evaluation"
_MODEL = "model_name"


def evaluate_models(
    workspace: Workspace,
    tracks_path: str | None = None,
    split: str = DEFAULTS.evaluation_split,
    run_id: str | None = None,
) -> DataFrame:
    """Score one split of gold, or the tracks at `tracks_path`, and return all models' predictions.

    Missing feature values are imputed with the median over the scored tracks. Results are stored
    under `run_id`, alongside earlier runs. Quality metrics are skipped if there is no label column.
    """
    run_id = run_id or new_tag()
    tracks = read_gold(workspace, tracks_path)
    if SPLIT in tracks.columns:
        tracks = tracks.filter(col(SPLIT) == split)
    models, imputed_tracks = run_concurrently(
        workspace.spark,
        ModelStore(workspace.spark, workspace.models_path).load_all,
        lambda: fill_with_medians(tracks, usable_features(tracks)),
    )

    passthrough_columns = [
        name
        for name in (TRACK, "batch_date", "ts_min", CATEGORY)
        if name in tracks.columns
    ]
    predictions_table = workspace.log(f"{FOLDER}/answers.parquet")
    predictions_table.append(
        predict_with_models(models, imputed_tracks, passthrough_columns), run_id
    )
    predictions = predictions_table.read_entry(run_id)

    reports = {
        "confidence": lambda: summarize_confidence(predictions, _MODEL),
        "confidence_histogram": lambda: build_confidence_histogram(predictions, _MODEL),
        "feature_importance": lambda: importance_ranking(workspace.spark, models),
    }
    if CATEGORY in passthrough_columns:
        reports.update(
            _build_quality_reports(models, predictions, workspace.stored_metrics())
        )
    else:
        log.info("The tracks have no column %s, so quality is not measured", CATEGORY)
    workspace.publish_reports(FOLDER, reports, run_id)
    return predictions


def _build_quality_reports(
    models: Sequence[Classifier], predictions: DataFrame, baselines: DataFrame
) -> dict[str, Report]:
    labelled_predictions = add_weights_from_label(predictions, CATEGORY)
    matrices = materialize(build_confusion_matrices(labelled_predictions, [_MODEL]))
    reports = {
        "metrics": lambda: model_metrics(models, predictions, matrices),
        "class_report": lambda: build_classification_report(matrices, [_MODEL]),
        "comparison": lambda: rank_models(
            with_quality_metrics(matrices), baselines, _MODEL
        ),
    }
    if {TRACK, "ts_min"} <= set(predictions.columns):
        reports["stability"] = lambda: compute_stability(
            labelled_predictions, _MODEL, "ts_min"
        )
    return reports
