"""Evaluate multiple fitted models on the same dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, lit

from playlens.evaluation.auc import compute_exact_auc
from playlens.evaluation.pairs import add_weights_from_label
from playlens.evaluation.quality import (
    MATRIX,
    build_confusion_matrices,
    with_quality_metrics,
)
from playlens.ml.classifier import Classifier
from playlens.operators.frames import create_local_frame, union_all
from playlens.schemas import PREDICTION_COLUMNS, CATEGORY, LABELS, MODEL_METRICS


def predict_with_models(
    models: Sequence[Classifier], tracks: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model and track with `model_name`, `keep_cols` and the prediction."""
    return union_all(
        model.predict(tracks).select(
            lit(model.name).alias("model_name"), *keep_cols, *PREDICTION_COLUMNS
        )
        for model in models
    )


def model_metrics(
    models: Sequence[Classifier],
    predictions: DataFrame,
    matrices: DataFrame | None = None,
) -> DataFrame:
    """Build the model metrics table from materialized predictions for labelled tracks.

    Pass precomputed confusion `matrices` for the predictions to avoid recomputing them.
    """
    models_df = create_local_frame(
        predictions.sparkSession,
        [
            (model.name, position, list(model.importances().items()))
            for position, model in enumerate(models, 1)
        ],
        {
            name: MODEL_METRICS[name]
            for name in ("model_name", "list_pos", "feature_importance")
        },
    )
    weighted_df = add_weights_from_label(predictions, CATEGORY)
    if matrices is None:
        matrices = build_confusion_matrices(weighted_df, ["model_name"])
    zero_matrix = array_repeat(array_repeat(lit(0), len(LABELS)), len(LABELS))
    metrics_df = (
        models_df.join(matrices, "model_name", "left")
        .join(
            compute_exact_auc(weighted_df, "model_name").select(
                "model_name", "auc_ovr"
            ),
            "model_name",
            "left",
        )
        .withColumn(MATRIX, coalesce(MATRIX, zero_matrix))
    )
    return with_quality_metrics(metrics_df).select(*MODEL_METRICS)


def importance_ranking(spark: SparkSession, models: Sequence[Classifier]) -> DataFrame:
    """Rank features by importance for each model that reports it; ties keep the feature order."""
    rows = []
    for model in models:
        ranked = sorted(model.importances().items(), key=lambda item: -item[1])
        for rank, (feature, importance) in enumerate(ranked, 1):
            rows.append((model.name, feature, importance, rank, rank <= 5))
    schema = {
        "model_name": "string",
        "feature": "string",
        "importance": "double",
        "place": "int",
        "in_top_five": "boolean",
    }
    return create_local_frame(spark, rows, schema)
