"""End-to-end CLI tests for the six pipeline stages and the deployment commands."""

import json
from collections import Counter

import pytest
import yaml

from playlens.cli import main
from playlens.jobs import deploy, stages
from playlens.jobs.dashboard import LATEST_PREDICTIONS, TRACK_PREDICTIONS
from playlens.jobs.train import CONFIGURATION
from playlens.plans.catalog import get_named_queries, load_reference_sql
from playlens.plans.inputs import table_path
from playlens.schemas import GOLD, LABELS
from playlens.sources.formats import write_files
from playlens.sources.tables import read_dataset
from tests import made_up
from tests.compare import assert_matches_sql, run_sql

PARAM_GRIDS = {
    "random_forest": [{"trees": 1, "depth": 1}],
    "logistic_regression": [{"inverse_strength": 1}],
}


@pytest.fixture
def playlens(workspace, sample_dir, tmp_path):
    config_path = tmp_path / "settings.yaml"
    settings = {
        "workspace": workspace.root,
        "plays_path": table_path(sample_dir, "plays"),
        "training": {"models": list(PARAM_GRIDS), "candidates": PARAM_GRIDS},
    }
    config_path.write_text(yaml.safe_dump(settings))
    return lambda *args: main(["--config", str(config_path), *map(str, args)])


def read_stage_records(workspace, run_id):
    return workspace.read_document(stages.get_summary_name(run_id))["stages"]


def test_run_resumes_after_failure_and_deploys_usable_models(
    playlens, workspace, sample_dir
):
    assert (
        playlens("run", "--run-id", "first", "--stages", "training", "eda", "dashboard")
        == 1
    )
    failed_run_records = read_stage_records(workspace, "first")
    assert {
        stage: record["status"] for stage, record in failed_run_records.items()
    } == {
        "eda": "completed",
        "training": "failed",
    }
    assert "Nothing has been stored" in failed_run_records["training"]["error"]

    assert playlens("run", "--run-id", "first") == 0
    records = read_stage_records(workspace, "first")
    gold_rows = run_sql(sample_dir, load_reference_sql("gold_tracks"))
    play_count = len(run_sql(sample_dir, "SELECT row_no FROM plays"))
    split_counts = Counter(row["data_split"] for row in gold_rows)
    assert records["eda"] == failed_run_records["eda"]
    assert {
        stage: (row["rows_in"], row["rows_out"]) for stage, row in records.items()
    } == {
        "eda": (play_count, 1),
        "processing": (play_count, len(gold_rows)),
        "training": (split_counts["train"] + split_counts["validation"], 2),
        "evaluation": (split_counts["test"], 2 * split_counts["test"]),
        "dashboard": (len(gold_rows), len(gold_rows)),
        "deployment": (2, 2),
    }

    forest, logistic = (
        workspace.snapshot("reports/training.json").read().sort("list_pos").collect()
    )
    test_labels = [
        row["engagement_category"] for row in gold_rows if row["data_split"] == "test"
    ]
    assert list(map(sum, forest.confusion_matrix)) == list(
        map(test_labels.count, LABELS)
    )
    assert (forest.is_best, forest.meets_criteria) == (False, False)
    assert (logistic.is_best, logistic.meets_criteria) == (True, True)
    assert forest.auc_ovr < logistic.auc_ovr <= 1
    assert workspace.read_document(CONFIGURATION)["candidates"] == PARAM_GRIDS
    assert (
        workspace.read_document(deploy.STATUS)["default_model"] == "logistic_regression"
    )

    plays_path = table_path(sample_dir, "new_plays")
    truth_path = table_path(sample_dir, "ground_truth")
    assert (
        playlens(
            "predict", "--data-type", "raw", "--input", plays_path, "--model", "mlp"
        )
        == 1
    )
    assert playlens("predict", "--data-type", "raw", "--input", plays_path) == 0
    predictions_path = workspace.path("predictions.csv")
    for _ in range(2):
        assert (
            playlens("monitor", "--input", predictions_path, "--truth", truth_path) == 0
        )
    assert playlens("health") == playlens("trends") == 0
    health = workspace.snapshot(f"{deploy.FOLDER}/health.json").read().first()
    assert (
        health.models_available,
        health.prediction_records,
        health.drift_checks,
    ) == (2, 2, 1)


def test_merge_upserts_delivery_into_processed_csv_history(
    playlens, workspace, tmp_path
):
    for name, tracks in (("history", "aab"), ("delivery", "bc")):
        plays = [
            made_up.make_play(row_no, track) for row_no, track in enumerate(tracks)
        ]
        (tmp_path / f"{name}.csv").write_text(made_up.csv_text(plays), newline="")
    assert (
        playlens("run", "--stages", "processing", "--input", tmp_path / "history.csv")
        == 0
    )
    assert (
        playlens("merge", "--delivery", "monday", "--input", tmp_path / "delivery.csv")
        == 0
    )
    totals = (
        workspace.gold.read()
        .select("track_uri", "total_plays", "change_kind")
        .collect()
    )
    assert sorted(totals) == [
        ("a", 2, "kept"),
        ("b", 2, "updated"),
        ("c", 1, "inserted"),
    ]


def test_processes_history_with_iso_timestamps(spark, playlens, workspace, tmp_path):
    history_path = str(tmp_path / "history.csv")
    write_files(
        made_up.frame(spark, "plays", [made_up.make_play(1)]), history_path, "csv"
    )
    assert playlens("load", "--input", history_path) == 0
    assert playlens("run", "--stages", "processing", "--input", history_path) == 0
    assert workspace.gold.read().first().ts_min == made_up.make_play(1)["ts"]


def test_train_and_publish_require_only_gold_file(
    playlens, workspace, sample_gold, tmp_path
):
    gold_path = str(tmp_path / "gold.csv")
    write_files(sample_gold.select(*GOLD), gold_path, "csv")
    assert (
        playlens("train", "--gold", gold_path)
        == playlens("publish", "--gold", gold_path)
        == 0
    )
    summary = workspace.snapshot("dashboard/executive_summary.json").read().first()
    assert (summary.total_songs, summary.models_available) == (sample_gold.count(), 2)
    assert (
        workspace.snapshot("dashboard/yearly_trend.json").read().first().available
        is False
    )
    coverage_df = (
        workspace.snapshot(TRACK_PREDICTIONS).read().groupBy("coverage").count()
    )
    assert coverage_df.collect() == [("unscored", sample_gold.count())]


def test_streamed_plays_are_written_to_gold(playlens, workspace, odd_dir):
    assert playlens("stream", "gold", "--input", table_path(odd_dir, "plays")) == 0
    assert playlens("rescore") == 0
    assert_matches_sql(
        workspace.gold.read().select(*GOLD), odd_dir, load_reference_sql("gold_tracks")
    )
    assert len(workspace.gold.tags()) == 1


def test_ingested_exports_are_processed(playlens, workspace, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name, tracks in (("monday", "aab"), ("tuesday", "bc")):
        plays = [
            made_up.make_play(row_no, track) for row_no, track in enumerate(tracks)
        ]
        (exports_dir / f"{name}.csv").write_text(made_up.csv_text(plays), newline="")
        assert playlens("ingest", "--input", exports_dir) == 0
    assert playlens("run", "--stages", "processing", "--input", "bronze") == 0
    totals = workspace.gold.read().select("track_uri", "total_plays").collect()
    assert sorted(totals) == [("a", 2), ("b", 2), ("c", 1)]


def test_latest_stores_one_prediction_per_track(playlens, deployed, odd_dir):
    assert playlens("predict", "--input", table_path(odd_dir, "track_features")) == 0
    assert (
        playlens(
            "latest", "--input", deployed.path("predictions.csv"), "--delivery", "a"
        )
        == 0
    )
    latest_rows = deployed.bucketed(LATEST_PREDICTIONS).read().collect()
    input_uris = {
        row.get("track_uri")
        for row in made_up.make_edge_case_tables()["track_features"]
    }
    assert sorted(row.track_uri for row in latest_rows) == sorted(input_uris - {None})


def test_named_query_writes_result_to_output(spark, playlens, odd_dir, tmp_path):
    output = tmp_path / "usage.parquet"
    assert (
        playlens("query", "platform_usage", "--input", odd_dir, "--output", output) == 0
    )
    assert_matches_sql(
        read_dataset(spark, str(output)), odd_dir, load_reference_sql("platform_usage")
    )


def test_stream_processes_available_input_and_terminates(playlens, workspace, odd_dir):
    assert (
        playlens("stream", "alerts", "--input", table_path(odd_dir, "monitor_log")) == 0
    )
    states_df = workspace.snapshot("streams/alerts/states.parquet").read()
    assert_matches_sql(states_df, odd_dir, load_reference_sql("stream_model_alerts"))


def test_init_and_evaluate_fail_without_models(playlens):
    assert playlens("init") == 1
    assert playlens("evaluate") == 1


def test_settings_prints_effective_config(playlens, capsys):
    assert playlens("settings") == 0
    assert json.loads(capsys.readouterr().out)["training"]["seed"] == 42


def test_queries_lists_every_query_with_description(playlens, capsys):
    assert playlens("queries") == 0
    descriptions = json.loads(capsys.readouterr().out)
    assert descriptions.keys() == get_named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
