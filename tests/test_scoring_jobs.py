"""Tests for the scoring, evaluation and dashboard publishing jobs using saved models."""

import csv
import json
from pathlib import Path

import pytest

from playlens.jobs import dashboard, score
from playlens.jobs.evaluate import FOLDER, evaluate_models
from playlens.ml.store import ModelStore
from playlens.plans.catalog import load_reference_sql
from playlens.plans.inputs import table, table_path
from playlens.schemas import CATEGORY, FEATURES, TRACK, InvalidInputError
from playlens.scoring.features import compute_batch_features
from tests import made_up
from tests.answers import assert_valid_predictions, formula_agreement_rate, macro_f1
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import make_play


def read_csv_rows(folder):
    rows = []
    for file in Path(folder).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            rows += csv.DictReader(handle)
    return rows


def read_json_rows(folder):
    files = Path(folder).rglob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_raw_plays_are_scored_stored_and_logged(deployed, sample_dir):
    source = table_path(sample_dir, "new_plays")
    output = deployed.snapshot("out.csv")
    predictions = score.score_plays(deployed, source, output.root.path)
    prediction_rows = predictions.collect()
    assert_valid_predictions(prediction_rows)
    assert formula_agreement_rate(prediction_rows, sample_dir) >= 0.9
    features = predictions.select(TRACK, *FEATURES)
    assert_matches_sql(features, sample_dir, load_reference_sql("scoring_features"))

    def get_recommendations(rows):
        return {row[TRACK]: row["investment_recommendation"] for row in rows}

    assert get_recommendations(
        read_csv_rows(output.current_path())
    ) == get_recommendations(prediction_rows)
    negative_duration_plays = run_sql(
        sample_dir, "SELECT * FROM new_plays WHERE ms_played < 0"
    )
    assert (
        deployed.log(score.QUARANTINED_PLAYS).read().count()
        == len(negative_duration_plays)
        > 0
    )
    [record] = deployed.history.read().collect()
    assert (record.log_type, record.model_name) == (
        "predictions",
        "logistic_regression",
    )
    assert (
        record.total_predictions
        == sum(record.engagement_distribution)
        == len(prediction_rows)
    )


def test_feature_scores_match_for_csv_and_parquet_input(spark, deployed, odd_dir):
    deployed.snapshot("features.csv").replace(table(spark, odd_dir, "track_features"))
    from_parquet, from_csv = (
        score.score_features(deployed, source, deployed.path("out.csv")).collect()
        for source in (
            table_path(odd_dir, "track_features"),
            deployed.path("features.csv"),
        )
    )
    assert len(from_parquet) == len(made_up.make_edge_case_tables()["track_features"])
    assert all(0 <= row[name] <= 4 for row in from_parquet for name in FEATURES)
    assert_valid_predictions(from_parquet)
    assert_same_rows(from_csv, from_parquet)


@pytest.mark.parametrize(
    ("job", "text", "complaint"),
    [
        (score.score_plays, "track_uri,ms_played\n", "no rows"),
        (score.score_plays, "ts\n2020-01-01 00:00:00\n", "track_uri, ms_played"),
        (score.score_features, ",".join(FEATURES) + "\n", "no rows"),
        (score.score_features, ",".join(FEATURES[:-1]) + "\n1\n", ": ms_played_std"),
    ],
)
def test_rejects_invalid_input(workspace, tmp_path, job, text, complaint):
    (tmp_path / "input.csv").write_text(text)
    with pytest.raises(InvalidInputError, match=complaint):
        job(workspace, str(tmp_path / "input.csv"), workspace.path("out.csv"))


def test_missing_optional_columns_use_defaults(spark):
    plays = made_up.frame(spark, "plays", [make_play(1)]).select(TRACK, "ms_played")
    features = compute_batch_features(plays).first()
    assert features == ("a", 0.5, 0.8, 0.3, 1.0, 0.3, 1, 1.0, 0.3, 0.5, 105_000.0, 0.0)


def test_best_model_selection_ignores_unsaved_models(spark, saved_models):
    scores = {"never_saved": 0.99, "mlp": 0.95, "boosted_trees": 0.9}
    rows = [
        {"model_name": name, "list_pos": 1, "accuracy": scores[name]} for name in scores
    ]
    store = ModelStore(spark, saved_models)
    assert store.best_name(made_up.frame(spark, "model_metrics", rows)) == "mlp"
    assert store.best_name(made_up.frame(spark, "model_metrics", [])) == "random_forest"


def test_evaluations_are_stored_per_run_and_metrics_require_labels(
    deployed, sample_dir
):
    prediction_rows = evaluate_models(deployed, run_id="labelled").collect()
    evaluate_models(
        deployed, table_path(sample_dir, "track_features"), run_id="unlabelled"
    )

    assert (
        len(prediction_rows)
        == deployed.gold.read().filter("data_split = 'test'").count()
    )
    assert len(read_json_rows(deployed.path(f"{FOLDER}/confidence.json"))) == 2
    [metrics] = read_json_rows(deployed.path(f"{FOLDER}/metrics.json"))
    label_pairs = [(row[CATEGORY], row.predicted_engagement) for row in prediction_rows]
    assert metrics["f1_macro"] == pytest.approx(macro_f1(label_pairs))
    assert metrics["confusion_matrix"][2][2] == label_pairs.count(("Medium", "Medium"))
    [stability] = read_json_rows(deployed.path(f"{FOLDER}/stability.json"))
    assert stability["pair_count"] == len(prediction_rows)


def test_published_json_matches_reference_sql(spark, deployed, sample_dir):
    deployed.metrics.replace(table(spark, sample_dir, "model_metrics"))
    assert dashboard.publish_datasets(deployed).columns[:2] == [
        "Track_URI",
        "Track_Name",
    ]

    def read_published(name):
        return read_json_rows(
            deployed.snapshot(f"dashboard/{name}.json").current_path()
        )

    def get_expected(name):
        return run_sql(sample_dir, load_reference_sql(name))

    [analysis], [kpis] = read_published("engagement_analysis"), read_published(
        "business_kpis"
    )
    sections = {
        **analysis,
        "executive_summary": read_published("executive_summary"),
        "model_performance_dataset": read_published("model_performance"),
        "yearly_engagement_trend": read_published("yearly_trend"),
        "portfolio_returns": kpis.pop("returns"),
    }
    assert len(sections) == 7
    for name, rows in sections.items():
        assert_same_rows(
            [[*r.values()] for r in rows], [[*r.values()] for r in get_expected(name)]
        )
    assert kpis == pytest.approx(
        get_expected("portfolio_kpis")[0] | get_expected("market_insights")[0]
    )


def test_prediction_upsert_handles_duplicate_and_out_of_order_batches(
    spark, workspace, odd_dir
):
    rows = made_up.make_edge_case_tables()["predictions"]
    for batch_index, batch_id in (
        (2, "c"),
        (0, "a"),
        (2, "c"),
        (1, "b"),
        (0, "a-resent"),
    ):
        predictions = made_up.frame(spark, "predictions", rows[batch_index::3])
        dashboard.upsert_latest_predictions(workspace, predictions, batch_id)
    latest = dashboard.export_latest_predictions(workspace)
    assert_matches_sql(latest, odd_dir, load_reference_sql("latest_predictions_upsert"))
    csv_export = workspace.snapshot(f"{dashboard.LATEST_PREDICTIONS}.csv")
    assert len(read_csv_rows(csv_export.current_path())) == latest.count()


def test_upserting_one_prediction_rewrites_one_bucket(spark, workspace):
    rows = made_up.make_edge_case_tables()["predictions"]
    files = []
    for batch_id, batch_rows in (("all", rows), ("one", [{**rows[0], TRACK: "hot"}])):
        predictions = made_up.frame(spark, "predictions", batch_rows)
        dashboard.upsert_latest_predictions(workspace, predictions, batch_id)
        files.append(
            set(workspace.bucketed(dashboard.LATEST_PREDICTIONS).read().inputFiles())
        )
    assert len(files[0]) > 2 and len(files[1] - files[0]) == 1
