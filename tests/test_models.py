"""Test the four classifier types: held-out accuracy, persistence, tuning and degenerate input."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, explode, lit

from playlens.config import TrainingSettings
from playlens.ml import grids
from playlens.ml.assessment import predict_with_models, importance_ranking
from playlens.ml.examples import TrainingData
from playlens.ml.features import fill_with_medians
from playlens.ml.kinds import CLASSIFIER_TYPES
from playlens.ml.search import fit_models
from playlens.ml.store import ModelStore
from playlens.operators.frames import create_local_frame
from playlens.plans import scoring, training
from playlens.plans.catalog import load_reference_sql
from playlens.plans.inputs import table
from playlens.schemas import CATEGORY, FEATURES, MODEL_NAMES, TRACK
from tests.answers import assert_valid_predictions, formula_agreement_rate, macro_f1
from tests.compare import assert_same_rows, run_sql
from tests.made_up import INF, NAN

TINY_PARAM_GRIDS = {
    "random_forest": [{"trees": 2, "depth": None, "balanced": True}],
    "boosted_trees": [
        {"trees": 2, "depth": 2, "learning_rate": 0.2, "feature_share": 0.8}
    ],
    "logistic_regression": [{"penalty": "l1", "inverse_strength": 0.01}],
    "mlp": [{"hidden": (3, 2), "max_iterations": 3}],
}


def test_every_classifier_is_accurate_on_held_out_tracks(compact_models, training_data):
    predictions = predict_with_models(
        compact_models, training_data.test, [CATEGORY]
    ).collect()
    assert_valid_predictions(predictions)
    for name in MODEL_NAMES:
        model_predictions = [row for row in predictions if row.model_name == name]
        pairs = [(row[CATEGORY], row.predicted_engagement) for row in model_predictions]
        assert (
            sum(actual == predicted for actual, predicted in pairs) / len(pairs) >= 0.9
        )
        assert macro_f1(pairs) >= 0.9


def test_every_classifier_generalizes_to_feature_batches(
    spark, compact_models, sample_dir
):
    features_df = fill_with_medians(
        table(spark, sample_dir, "track_features"), FEATURES
    )
    for model in compact_models:
        assert (
            formula_agreement_rate(model.predict(features_df).collect(), sample_dir)
            >= 0.9
        )


def test_batch_scoring_covers_all_rows_and_agrees_with_formula(spark, sample_dir):
    predictions = scoring.score_feature_batches(spark, sample_dir).collect()
    assert len(predictions) == table(spark, sample_dir, "track_features").count()
    assert formula_agreement_rate(predictions, sample_dir) >= 0.9


def test_save_and_load_preserves_predictions(
    spark, compact_models, training_data, saved_models
):
    loaded = ModelStore(spark, saved_models).load_all()
    expected = predict_with_models(
        compact_models, training_data.test, [TRACK]
    ).collect()
    assert sorted(
        predict_with_models(loaded, training_data.test, [TRACK]).collect()
    ) == sorted(expected)


def test_store_skips_or_raises_on_missing_models(spark, compact_models, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(FileNotFoundError, match="no saved models"):
        store.load_all()
    store.save(model for model in compact_models if model.name == "logistic_regression")
    assert [model.name for model in store.load_all()] == ["logistic_regression"]
    with pytest.raises(FileNotFoundError, match="'mlp'"):
        store.load("mlp")


def test_feature_importances_rank_main_engagement_components_first(
    spark, compact_models
):
    rows = importance_ranking(spark, compact_models).collect()
    assert len(rows) == 33 and min(row.importance for row in rows) >= 0
    assert {row.feature for row in rows if row.place == 1} <= {
        *FEATURES[:3],
        "ms_played_mean",
    }
    for name in ("random_forest", "boosted_trees"):
        assert sum(
            row.importance for row in rows if row.model_name == name
        ) == pytest.approx(1)


def test_tuning_selects_best_candidate(training_data):
    candidates = {
        "random_forest": [{"trees": 3, "depth": 1}, {"trees": 3, "depth": 6}],
        "logistic_regression": [{"inverse_strength": 0.001}, {"inverse_strength": 0.1}],
    }
    settings = TrainingSettings(models=tuple(candidates), candidates=candidates)
    for model in fit_models(training_data, settings):
        assert model.card.settings == candidates[model.name][1]
        assert 0.8 < model.card.validation_f1 <= 1
        assert model.card.fit_tracks == training_data.fitting.count()


def test_default_grid_is_subset_of_full_grid():
    for name in MODEL_NAMES:
        full_grid = grids.candidates_for(name, TrainingSettings(search="full"))
        default_grid = grids.candidates_for(name, TrainingSettings())
        assert len(default_grid) >= 2 and all(
            candidate in full_grid for candidate in default_grid
        )


@pytest.mark.parametrize(
    ("name", "setting"),
    [
        ("random_forest", "depth"),
        ("boosted_trees", "trees"),
        ("boosted_trees", "depth"),
        ("boosted_trees", "learning_rate"),
        ("mlp", "hidden"),
    ],
)
def test_default_grid_varies_model_capacity(name, setting):
    assert (
        len(
            {
                params[setting]
                for params in grids.candidates_for(name, TrainingSettings())
            }
        )
        > 1
    )


def test_rejects_unknown_hyperparameter():
    settings = TrainingSettings(
        candidates={"random_forest": [{"trees": 1, "leaf_sise": 2}]}
    )
    with pytest.raises(ValueError, match="leaf_sise"):
        grids.candidates_for("random_forest", settings)


def test_seeded_forest_is_deterministic_across_parallelism(
    spark, training_data, monkeypatch
):
    def compute_importances(data, seed):
        settings = {"trees": 3, "depth": 3}
        return (
            CLASSIFIER_TYPES["random_forest"]
            .fit(data.examples(), settings, seed)
            .importances()
        )

    replicated_df = training_data.matrix.withColumn(
        "copy", explode(lit(list("abcdefghij")))
    )
    large_data = replace(
        training_data, matrix=replicated_df.withColumn(TRACK, concat(TRACK, "copy"))
    )
    baseline = compute_importances(large_data, 42)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    repartitioned = replace(large_data, matrix=large_data.matrix.repartition(5))
    assert (
        compute_importances(repartitioned, 42)
        == baseline
        != compute_importances(large_data, 1)
    )


@pytest.mark.parametrize("classes", [[], ["Medium"], ["High", "Medium"]])
def test_unseen_classes_get_zero_probability(training_data, classes):
    data = replace(
        training_data, matrix=training_data.matrix.filter(col(CATEGORY).isin(classes))
    )
    models = fit_models(data, TrainingSettings(candidates=TINY_PARAM_GRIDS))
    predictions = predict_with_models(models, training_data.test, []).collect()
    assert_valid_predictions(predictions)
    assert {row.prob_low for row in predictions} == {0.0 if classes else 1 / 3}


def test_missing_feature_is_logged_and_skipped(sample_gold, caplog):
    data = TrainingData.of(sample_gold.drop("popularity_score"))
    assert "popularity_score" in caplog.text
    assert len(data.features) == 10


def test_median_imputation_can_use_train_split_only(spark):
    values = [1.0, 3.0, 50.0, None, NAN, INF]
    rows = [(i, value, None) for i, value in enumerate(values)]
    tracks_df = create_local_frame(
        spark, rows, {"at": "int", "some": "double", "none": "double"}
    )
    for train_filter, median in ((None, 3.0), (col("at") < 2, 2.0)):
        imputed = (
            fill_with_medians(tracks_df, ["some", "none"], train_filter)
            .filter("at > 2")
            .collect()
        )
        assert_same_rows(imputed, [(i, median, 0.0) for i in (3, 4, 5)])


def test_retraining_on_observed_labels_beats_majority_baseline(spark, sample_dir):
    labelled = run_sql(
        sample_dir,
        f"""
        SELECT track_uri, data_split, min(actual_engagement) AS label
        FROM ({load_reference_sql("training_matrix")}) JOIN ground_truth USING (track_uri)
        WHERE actual_engagement IN ('High', 'Low', 'Medium')
        GROUP BY ALL HAVING count(DISTINCT actual_engagement) = 1
        """,
    )
    train_labels = [row["label"] for row in labelled if row["data_split"] != "test"]
    test_rows = [
        (row[TRACK], row["label"]) for row in labelled if row["data_split"] == "test"
    ]
    predictions = training.retrain_on_observed_labels(spark, sample_dir).collect()
    assert_valid_predictions(predictions)
    assert sorted(row[:3] for row in predictions) == sorted(
        (*row, len(train_labels)) for row in test_rows
    )
    majority_label = max(set(train_labels), key=train_labels.count)
    model_f1 = macro_f1(
        [(row.actual_engagement, row.predicted_engagement) for row in predictions]
    )
    assert (
        model_f1 >= macro_f1([(label, majority_label) for _, label in test_rows]) + 0.15
    )
