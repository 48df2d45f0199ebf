"""Queries that evaluate and compare models."""

from pyspark.sql import DataFrame, SparkSession

from playlens.evaluation import auc, confidence, pairs, quality, selection
from playlens.evaluation.stability import compute_stability
from playlens.jobs.evaluate import evaluate_models
from playlens.plans.inputs import (
    build_gold_from_dir,
    save_untuned_models,
    table,
    table_path,
    create_workspace_with_gold,
)
from playlens.schemas import MODEL_NAMES
from playlens.sources.workspace import Workspace

_MODEL = "model_used"


def _load_predictions_and_ground_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "predictions"), table(spark, data_dir, "ground_truth")


def _compute_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled_df = pairs.join_labels_aggregated(
        *_load_predictions_and_ground_truth(spark, data_dir), [_MODEL]
    )
    return quality.build_confusion_matrices(labeled_df, [_MODEL])


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload all four models, score the test split and write the detailed results."""
    workspace = create_workspace_with_gold(spark, data_dir)
    save_untuned_models(workspace, workspace.gold.read(), *MODEL_NAMES)
    return evaluate_models(workspace).drop("ts_min")


def score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return side-by-side predictions from all four models for unlabeled candidate tracks."""
    workspace = Workspace.scratch(spark)
    save_untuned_models(workspace, build_gold_from_dir(spark, data_dir), *MODEL_NAMES)
    return evaluate_models(workspace, table_path(data_dir, "track_features"))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of each deployed model."""
    return quality.explode_confusion_matrices(
        _compute_confusion_matrices(spark, data_dir), [_MODEL]
    )


def model_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per deployed model and check acceptance criteria."""
    metrics_df = quality.with_quality_metrics(
        _compute_confusion_matrices(spark, data_dir)
    )
    return metrics_df.select(
        _MODEL, "pair_count", *quality.QUALITY_METRICS, quality.meets_criteria()
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with their averages."""
    return quality.build_classification_report(
        _compute_confusion_matrices(spark, data_dir), [_MODEL]
    )


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and class, and its mean."""
    labeled_df = auc.join_probabilities_with_labels(
        *_load_predictions_and_ground_truth(spark, data_dir), _MODEL
    )
    return auc.compute_exact_auc(labeled_df, _MODEL)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-vs-rest ROC AUC to within 0.005 without sorting the predictions."""
    labeled_df = auc.join_probabilities_with_labels(
        *_load_predictions_and_ground_truth(spark, data_dir), _MODEL
    )
    return auc.estimate_auc(labeled_df, _MODEL)


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction confidence per deployed model."""
    return confidence.summarize_confidence(
        table(spark, data_dir, "predictions"), _MODEL
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of prediction confidence per deployed model."""
    return confidence.build_confidence_histogram(
        table(spark, data_dir, "predictions"), _MODEL
    )


def model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each deployed model's performance is stable across three time periods."""
    labeled_df = pairs.join_labels_detailed(
        *_load_predictions_and_ground_truth(spark, data_dir), [_MODEL, "scored_at"]
    )
    return compute_stability(labeled_df, _MODEL, "scored_at")


def live_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed models by live accuracy and macro F1, alongside their baselines."""
    live_metrics_df = quality.with_quality_metrics(
        _compute_confusion_matrices(spark, data_dir)
    )
    return selection.rank_models(
        live_metrics_df, table(spark, data_dir, "model_metrics"), _MODEL
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the default scoring model from the stored training metrics."""
    return selection.best_model(table(spark, data_dir, "model_metrics")).drop(
        "models_available"
    )
