"""Test monitoring job history and alert-triggered retraining."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from playlens.jobs import monitor
from playlens.jobs.deploy import check_health
from playlens.jobs.retrain import DECISIONS, retrain_on_alerts
from playlens.ml.kinds import LogisticRegression
from playlens.ml.store import ModelStore
from playlens.monitoring import drift
from playlens.monitoring.alerts import active_alerts
from playlens.monitoring.trends import weekly_alerts
from playlens.operators.frames import create_local_frame
from playlens.plans.inputs import table
from playlens.schemas import ACTUAL, CATEGORY, FEATURES, TRACK
from tests.made_up import frame, make_play

NOON = datetime(2025, 1, 6, 12)


def make_degraded_predictions(spark, day):
    """Build a cycle input with two low-confidence predictions (one wrong) and a high baseline."""
    base_row = {
        "scored_at": NOON.replace(day=day),
        "model_used": "mlp",
        "confidence": 0.5,
    }
    rows = [
        {**base_row, TRACK: "a", "predicted_engagement": label}
        for label in ("High", "Low")
    ]
    return monitor.CycleInput(
        predictions=frame(spark, "predictions", rows),
        truth=frame(spark, "ground_truth", [{TRACK: "a", ACTUAL: "High"}]),
        metrics=frame(spark, "model_metrics", [{"model_name": "mlp", "accuracy": 0.9}]),
    )


def test_cycles_accumulate_history_and_reruns_are_idempotent(spark, workspace):
    results = [
        monitor.run_cycle(workspace, make_degraded_predictions(spark, d)).first()
        for d in (6, 6, 7)
    ]
    assert [(row.check_status, row.accuracy_drop) for row in results] == [
        ("insufficient_history", None),
        ("insufficient_history", None),
        ("checked", 0.4),
    ]
    history = workspace.history.read().collect()
    assert Counter(row.log_type for row in history) == {
        "predictions": 2,
        "performance": 1,
    }
    assert len({row.log_no for row in history}) == 3
    alerts = workspace.log("monitoring/alerts.json").read().collect()
    assert sorted(
        (row.alert_type, row.severity, row.recommendations[0]) for row in alerts
    ) == [
        ("low_confidence", "warning", "review confidence thresholds"),
        ("low_confidence", "warning", "review confidence thresholds"),
        ("performance_degradation", "critical", "consider retraining"),
    ]


def test_late_arriving_labels_update_cycle_without_duplicates(spark, workspace):
    labelled = make_degraded_predictions(spark, 6)
    inputs = [replace(labelled, truth=None), labelled, labelled]
    results = [
        monitor.run_cycle(workspace, cycle_input).first() for cycle_input in inputs
    ]
    assert [row.accuracy for row in results] == [None, 0.5, 0.5]
    history_df = workspace.history.read().select("log_type", "accuracy")
    assert history_df.collect() == [("predictions", 0.5)]
    assert len(workspace.history.tags()) == 2


def test_single_degraded_model_triggers_critical_alert(spark, workspace):
    model_names = [f"model {i}" for i in range(12)]
    base_record = {"log_type": "predictions", "logged_at": NOON}
    records = [
        {**base_record, "model_name": name, "accuracy": 0.9} for name in model_names
    ]
    metrics_df = frame(spark, "model_metrics", records)
    records[5]["accuracy"] = 0.5
    monitor.log_degradation(
        workspace, frame(spark, "monitor_log", records * 2), metrics_df
    )
    [alert] = active_alerts(workspace.history.read()).collect()
    assert (alert.model_name, alert.severity) == ("model 5", "critical")
    assert check_health(workspace).first().monitor_status == "warning"


def test_weekly_alerts_use_strict_thresholds_and_end_inclusive_windows(spark):
    base_record = {"log_type": "predictions", "model_name": "mlp"}
    records = [
        {
            **base_record,
            "logged_at": NOON - timedelta(days_ago),
            "total_predictions": n,
            "avg_confidence": mean,
        }
        for days_ago, n, mean in [
            (21, 100, 0.9),
            (14, 130, 0.8),
            (0, 1, 0.74),
            (6.9, 1, 0.0),
        ]
    ]
    alerts_df = weekly_alerts(frame(spark, "monitor_log", records))
    columns = ("weeks_back", "volume", "volume_alert", "confidence_drop_alert")
    assert sorted(alerts_df.select(*columns).collect()) == [
        (0, 2, False, True),
        (1, 0, True, False),
        (2, 130, False, False),
        (3, 100, False, False),
    ]


def test_partially_failed_cycle_is_logged_and_can_be_retried(
    spark, workspace, monkeypatch
):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(type(workspace), "publish_reports", simulate_outage)
        monitor.run_cycle(workspace, make_degraded_predictions(spark, 6))
    result = monitor.run_cycle(workspace, make_degraded_predictions(spark, 6)).first()

    assert (workspace.history.read().count(), result.check_status) == (
        1,
        "insufficient_history",
    )
    outcomes = (
        workspace.log(monitor.CYCLE_LOG).read().select("status", "message").collect()
    )
    assert sorted(outcomes) == [("completed", None), ("error", "made-up outage")]


def test_daily_records_are_written_to_history(spark, workspace, odd_dir, sample_gold):
    predictions_df = table(spark, odd_dir, "predictions")
    truth_df = table(spark, odd_dir, "ground_truth")
    batches = monitor.log_daily_predictions(
        workspace, predictions_df, truth_df
    ).collect()
    daily_drift_df = monitor.log_daily_drift(
        workspace, sample_gold, table(spark, odd_dir, "track_features")
    )

    history = workspace.history.read().collect()
    prediction_logs = [row for row in history if row.log_type == "predictions"]
    actual = [
        (row.model_name, row.logged_at.date(), row.has_ground_truth)
        for row in prediction_logs
    ]
    expected = [
        (row.model_used, row.scored_date, row.pair_count > 0) for row in batches
    ]
    assert sorted(actual) == sorted(expected)
    scored_features = [
        [entry.feature for entry in row.drift_scores]
        for row in history
        if row.drift_scores
    ]
    assert scored_features == [list(FEATURES)] * daily_drift_df.count()


def test_ks_statistic_is_symmetric_and_handles_ties(spark):
    first_df, second_df = (
        create_local_frame(spark, zip(values), {"total_plays": "bigint"})
        for values in ([1, 1, 2, 3], [1, 2, 2, 2, 9, None])
    )
    for samples in ((first_df, second_df), (second_df, first_df)):
        assert drift.drift_scores(*samples).first().drift_score == pytest.approx(
            2 / 4 - 1 / 5
        )


@pytest.mark.parametrize(
    ("recent", "severities"),
    [
        (0.9, []),
        (0.899, ["warning"]),
        (0.85, ["warning"]),
        (0.849, ["critical"]),
        (None, []),
    ],
)
def test_only_latest_check_triggers_alert(spark, recent, severities):
    check = {"log_type": "performance", "logged_at": NOON, "baseline_accuracy": 0.95}
    checks = [
        {**check, "log_no": i, "recent_accuracy": x}
        for i, x in enumerate([0.1, recent])
    ]
    alerts = active_alerts(frame(spark, "monitor_log", checks)).collect()
    assert [alert.severity for alert in alerts] == severities


def test_retraining_requires_alert_and_promotes_only_better_model(
    spark, workspace, training_data, sample_gold, sample_dir
):
    without_high_df = training_data.fitting.filter(col(CATEGORY) != "High")
    store = ModelStore(spark, workspace.models_path)
    store.save(
        [LogisticRegression.fit(training_data.examples(tracks=without_high_df), {}, 42)]
    )
    truth_df = sample_gold.select(TRACK, col(CATEGORY).alias(ACTUAL))

    def retrain(drift_score):
        record = {
            "log_no": 1,
            "log_type": "drift",
            "drift_scores": [("total_plays", drift_score)],
        }
        log_df = frame(spark, "monitor_log", [{**record, "logged_at": NOON}])
        plays_df = table(spark, sample_dir, "plays")
        metrics_df = workspace.stored_metrics()
        row = retrain_on_alerts(
            workspace, plays_df, truth_df, log_df, metrics_df
        ).first()
        return row.triggers, row.decision, len(store.load(row.model_name).card.classes)

    assert retrain(0.15) == ("", "not_needed", 2)
    assert retrain(0.16) == ("data_drift", "promoted", 3)
    assert retrain(0.16) == ("data_drift", "kept", 3)
    assert workspace.log(DECISIONS).read().count() == 3
    [baseline] = workspace.stored_metrics().collect()
    assert (baseline.model_name, baseline.accuracy > 0.9) == (
        "logistic_regression",
        True,
    )


def test_retraining_holds_out_latest_year_and_trains_on_prior_years(
    spark, deployed, training_data, sample_dir
):
    new_plays = [
        make_play(year, f"of {year}", ts=datetime(year, 1, 9)) for year in (2025, 2026)
    ]
    history_df = table(spark, sample_dir, "plays").filter("year(ts) < 2025")
    truth_df = frame(spark, "ground_truth", [{TRACK: "of 2026", ACTUAL: "High"}])
    record = {"log_no": 1, "log_type": "drift", "drift_scores": [("total_plays", 1.0)]}
    log_df = frame(spark, "monitor_log", [{**record, "logged_at": NOON}])
    plays_df = history_df.unionByName(frame(spark, "plays", new_plays))
    outcome = retrain_on_alerts(
        deployed, plays_df, truth_df, log_df, deployed.stored_metrics()
    ).first()
    assert outcome.held_out_pairs == 1
    assert outcome.candidate_fit_tracks == training_data.matrix.count() + 1
