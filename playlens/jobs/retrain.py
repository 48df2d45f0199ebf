"""Retraining jobs: train on observed labels and retrain a model flagged by monitoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, year

from playlens.config import (
    DEFAULTS,
    EngagementSettings,
    MonitoringSettings,
    Settings,
    TrainingSettings,
)
from playlens.evaluation.pairs import join_labels_aggregated, get_unanimous_labels
from playlens.evaluation.quality import build_confusion_matrices, with_quality_metrics
from playlens.jobs.score import BEST
from playlens.layers.gold import build_gold
from playlens.ml.assessment import predict_with_models, model_metrics
from playlens.ml.classifier import Classifier
from playlens.ml.examples import TrainingData
from playlens.ml.kinds import LogisticRegression
from playlens.ml.store import ModelStore
from playlens.monitoring.alerts import active_alerts
from playlens.monitoring.degradation import check_degradation
from playlens.operators.frames import create_local_frame
from playlens.schemas import (
    ACTUAL,
    PREDICTION_COLUMNS,
    CATEGORY,
    MODEL_METRICS,
    SPLIT,
    TRACK,
)
from playlens.session import map_concurrently
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace

OBSERVED_MODELS = "models/observed"
DECISIONS = "reports/retraining.json"

# Observed labels are noisy and imbalanced, so use L2 regularization and balanced class weights.
OBSERVED_LABEL_SETTINGS = {"inverse_strength": 1.0, "penalty": "l2", "balanced": True}

DECISION_SCHEMA = {
    "model_name": "string",
    "triggers": "string",
    "decision": "string",
    "held_out_pairs": "bigint",
    "deployed_fit_tracks": "bigint",
    "deployed_accuracy": "double",
    "deployed_f1": "double",
    "candidate_fit_tracks": "bigint",
    "candidate_accuracy": "double",
    "candidate_f1": "double",
}


def train_on_observed_labels(
    workspace: Workspace,
    gold: DataFrame,
    truth: DataFrame,
    settings: TrainingSettings = DEFAULTS.training,
) -> DataFrame:
    """Train and save a model on observed labels; return its predictions for labelled test tracks.

    The computed label is derived from the features. Observed labels are not, so this model measures
    the features' real predictive power. Only tracks whose observed labels all agree are used.
    """
    data = TrainingData.of(gold, settings)
    observed_labels = get_unanimous_labels(truth).withColumnRenamed(ACTUAL, CATEGORY)
    data = replace(
        data,
        matrix=materialize(data.matrix.drop(CATEGORY).join(observed_labels, TRACK)),
    )
    model = LogisticRegression.fit(
        data.examples(), OBSERVED_LABEL_SETTINGS, settings.seed
    )
    if model.card.fit_tracks:
        ModelStore(workspace.spark, workspace.path(OBSERVED_MODELS)).save([model])
    predictions = model.predict(data.test).select(
        TRACK,
        col(CATEGORY).alias(ACTUAL),
        lit(model.card.fit_tracks).cast("bigint").alias("fit_tracks"),
        *PREDICTION_COLUMNS,
    )
    return predictions.filter(col("fit_tracks") > 0)


def get_retraining_triggers(
    model_name: str, log: DataFrame, metrics: DataFrame, settings: MonitoringSettings
) -> list[str]:
    """Return the alert types that trigger retraining.

    Covers active degradation and drift alerts, plus degradation in this model's recent predictions.
    """
    as_of = log.agg(F.max("logged_at")).first()[0]
    degraded = check_degradation(log, metrics, as_of, settings).filter(
        (col("model_name") == model_name) & (col("alert_level") != "normal")
    )
    triggers = (
        active_alerts(log, settings)
        .select("alert_type")
        .filter(col("alert_type") != "low_confidence")
        .union(degraded.select(lit("performance_degradation")))
    )
    return sorted({row.alert_type for row in triggers.collect()})


def roll_splits_forward(gold: DataFrame, settings: EngagementSettings) -> DataFrame:
    """If any tracks postdate the test years, test on the latest year and train on earlier years."""
    first_play_year = year("ts_min")
    last_test_year = max(settings.test_years, default=0)
    latest_year = gold.agg(F.max(first_play_year)).first()[0]
    if latest_year is None or latest_year <= last_test_year:
        return gold
    is_test_or_later = (col(SPLIT) == "test") | (first_play_year > last_test_year)
    split = when(first_play_year == latest_year, "test").when(
        is_test_or_later, "validation"
    )
    return gold.withColumn(SPLIT, split.otherwise(col(SPLIT)))


def retrain_on_alerts(
    workspace: Workspace,
    plays: DataFrame,
    truth: DataFrame,
    log: DataFrame,
    metrics: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the default model on current plays if alerts trigger it, and keep the better model.

    The splits are rolled forward to the latest year of plays, and both models are evaluated on the
    observed labels of tracks first played that year. New plays can only make a track's first-play
    year earlier, so neither model was trained on those tracks. The candidate is promoted, along
    with its test metrics, only if its macro F1 is higher. The decision is logged and returned.
    """
    store = ModelStore(workspace.spark, workspace.models_path)
    model_name = (
        store.best_name(metrics)
        if settings.default_model == BEST
        else settings.default_model
    )
    triggers = get_retraining_triggers(model_name, log, metrics, settings.monitoring)
    outcome = {
        "model_name": model_name,
        "triggers": ",".join(triggers),
        "decision": "not_needed",
    }
    if triggers:
        deployed = store.load(model_name)
        gold = build_gold(plays, settings.engagement, names=False)
        data = TrainingData.of(
            roll_splits_forward(gold, settings.engagement), settings.training
        )
        candidate = deployed.fit(
            data.examples(), deployed.card.settings, settings.training.seed
        )
        outcome.update(_evaluate_candidate(deployed, candidate, data.test, truth))
        if outcome["decision"] == "promoted":
            baselines = _update_baselines(candidate, data.test, metrics)
            store.save([candidate])
            workspace.metrics.replace(baselines)
    decision = create_local_frame(
        workspace.spark,
        [[outcome.get(key) for key in DECISION_SCHEMA]],
        DECISION_SCHEMA,
    )
    workspace.log(DECISIONS).append(decision)
    return decision


def _update_baselines(
    model: Classifier, test_df: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return `metrics` with the test metrics of `model` upserted by model name."""
    is_same_model = col("model_name") == model.name
    position = coalesce(F.min(when(is_same_model, col("list_pos"))), count("*") + 1)
    test_metrics = model_metrics(
        [model], materialize(predict_with_models([model], test_df, [CATEGORY]))
    )
    new_baseline = test_metrics.withColumn("list_pos", metrics.agg(position).scalar())
    return materialize(
        metrics.filter(~is_same_model).select(*MODEL_METRICS).unionByName(new_baseline)
    )


def _evaluate_candidate(
    deployed: Classifier, candidate: Classifier, test_df: DataFrame, truth: DataFrame
) -> dict:
    def compute_metrics(model: Classifier) -> Row:
        labelled_predictions = join_labels_aggregated(model.predict(test_df), truth, [])
        return with_quality_metrics(
            build_confusion_matrices(labelled_predictions, [])
        ).first()

    deployed_metrics, candidate_metrics = map_concurrently(
        test_df.sparkSession, compute_metrics, (deployed, candidate)
    )
    return {
        "decision": (
            "promoted"
            if candidate_metrics.pair_count
            and candidate_metrics.f1_macro > deployed_metrics.f1_macro
            else "kept"
        ),
        "held_out_pairs": candidate_metrics.pair_count,
        "deployed_fit_tracks": deployed.card.fit_tracks,
        "deployed_accuracy": deployed_metrics.accuracy,
        "deployed_f1": deployed_metrics.f1_macro,
        "candidate_fit_tracks": candidate.card.fit_tracks,
        "candidate_accuracy": candidate_metrics.accuracy,
        "candidate_f1": candidate_metrics.f1_macro,
    }
