"""Queries that prepare training data and fit models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlens.config import Settings, TrainingSettings
from playlens.evaluation.quality import MATRIX, QUALITY_METRICS
from playlens.evaluation.selection import best_model
from playlens.jobs.dashboard import publish_datasets
from playlens.jobs.process import read_gold
from playlens.jobs.retrain import train_on_observed_labels, retrain_on_alerts
from playlens.jobs.score import load_model
from playlens.jobs.stages import run_stages
from playlens.jobs.train import fit_and_save, standardize, train_models
from playlens.ml import features, folds, studies
from playlens.ml.assessment import importance_ranking
from playlens.ml.examples import TrainingData
from playlens.ml.grids import settings_without_search
from playlens.ml.search import fit_models
from playlens.plans.inputs import (
    build_gold_from_dir,
    save_untuned_models,
    table,
    table_path,
    create_workspace_with_gold,
)
from playlens.schemas import (
    PREDICTION_COLUMNS,
    CATEGORY,
    FEATURES,
    GOLD,
    MODEL_NAMES,
    SPLIT,
    TRACK,
)
from playlens.sources.workspace import Workspace


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.of(build_gold_from_dir(spark, data_dir))


def _load_training_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = build_gold_from_dir(spark, data_dir).filter(
        col(SPLIT).isin(*features.FITTING_SPLITS)
    )
    return training_df.select(TRACK, SPLIT, CATEGORY, "ts_min")


def _predict_with_tuned_model(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    training_data = _load_training_data(spark, data_dir)
    [model] = fit_and_save(
        Workspace.scratch(spark), training_data, TrainingSettings(models=(name,))
    )
    return model.predict(training_data.test).select(
        TRACK, CATEGORY, *PREDICTION_COLUMNS
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix with each track's imputed features, encoded label and split."""
    gold_df = build_gold_from_dir(spark, data_dir)
    matrix_df = features.training_matrix(gold_df)
    return matrix_df.select(
        TRACK, SPLIT, CATEGORY, features.label_code(gold_df), *FEATURES
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features using train split statistics, which are saved for later scoring."""
    return standardize(Workspace.scratch(spark), build_gold_from_dir(spark, data_dir))


def expanding_window_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three expanding-window folds, each of which trains only on earlier tracks."""
    return folds.expanding_window_roles(_load_training_tracks(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three folds stratified by label, with balanced class weights."""
    return folds.stratified_roles(_load_training_tracks(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a random forest, and return its test set predictions."""
    return _predict_with_tuned_model(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a boosted trees model, and return its test set predictions."""
    return _predict_with_tuned_model(spark, data_dir, "boosted_trees")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a logistic regression, and return its test set predictions."""
    return _predict_with_tuned_model(spark, data_dir, "logistic_regression")


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a multilayer perceptron, and return its test set predictions."""
    return _predict_with_tuned_model(spark, data_dir, "mlp")


def train_and_select_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and evaluate all four classifiers, select the best, and save models and metrics."""
    return train_models(create_workspace_with_gold(spark, data_dir)).select(
        "model_name",
        "fit_tracks",
        "test_tracks",
        MATRIX,
        *QUALITY_METRICS,
        "auc_ovr",
        "composite",
        "is_best",
        "meets_criteria",
    )


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation score of each candidate in the logistic regression grid."""
    return studies.grid_scores(_load_training_data(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an L2-regularized logistic regression fitted to convergence."""
    return studies.coefficients(_load_training_data(spark, data_dir))


def sparse_logistic_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the logistic regression retains as its L1 penalty increases."""
    return studies.l1_regularization_path(_load_training_data(spark, data_dir))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the two tree models and the linear model."""
    settings = settings_without_search(
        "random_forest", "boosted_trees", "logistic_regression"
    )
    return importance_ranking(
        spark, fit_models(_load_training_data(spark, data_dir), settings)
    )


def yearly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training on older tracks and testing on each year's new tracks."""
    return studies.yearly_backtest(_load_training_data(spark, data_dir))


def retrain_on_observed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ground truth labels instead of derived labels and return test set predictions."""
    ground_truth_df = table(spark, data_dir, "ground_truth")
    return train_on_observed_labels(
        Workspace.scratch(spark), build_gold_from_dir(spark, data_dir), ground_truth_df
    )


def alert_driven_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """On a degradation or drift alert, retrain on all plays and promote the better model.

    `data_dir` contains the deployed models' metrics but not their artifacts, so the best deployed
    model is first refitted on its original training data.
    """
    metrics_df = table(spark, data_dir, "model_metrics")
    deployed_model_name = (
        best_model(metrics_df.filter(col("model_name").isin(*MODEL_NAMES)))
        .first()
        .best_model
    )
    return retrain_on_alerts(
        save_untuned_models(
            Workspace.scratch(spark),
            build_gold_from_dir(spark, data_dir),
            deployed_model_name,
        ),
        plays=table(spark, data_dir, "plays").unionByName(
            table(spark, data_dir, "new_plays")
        ),
        truth=table(spark, data_dir, "ground_truth"),
        log=table(spark, data_dir, "monitor_log"),
        metrics=metrics_df,
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six stages, from raw plays to the deployment check, without hyperparameter search."""
    training_settings = TrainingSettings(search="none")
    settings = Settings(
        plays_path=table_path(data_dir, "plays"), training=training_settings
    )
    return run_stages(Workspace.scratch(spark), settings)


def run_from_gold_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and publish using only a gold CSV file, then score its test tracks."""
    gold_csv = Workspace.scratch(spark).gold_csv
    gold_csv.replace(build_gold_from_dir(spark, data_dir, names=True).select(*GOLD))
    workspace = Workspace.scratch(spark)
    gold_path = gold_csv.root.path

    train_models(workspace, settings_without_search("logistic_regression"), gold_path)
    export_df = publish_datasets(workspace, gold_path)
    model = load_model(workspace)
    fit_track_count = lit(model.card.fit_tracks).cast("bigint")
    matrix_df = features.training_matrix(read_gold(workspace, gold_path))
    predictions_df = model.predict(
        matrix_df.filter((col(SPLIT) == "test") & (fit_track_count > 0))
    )
    output_columns = (
        TRACK,
        "track_name",
        "artist_name",
        "engagement_score",
        CATEGORY,
        "total_plays",
        SPLIT,
    )
    return (
        export_df.toDF(*[header.lower() for header in export_df.columns])
        .select(*output_columns, fit_track_count.alias("fit_tracks"))
        .join(predictions_df.select(TRACK, *PREDICTION_COLUMNS), TRACK, "left")
    )
