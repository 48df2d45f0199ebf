"""Tests that streaming output matches batch SQL across micro-batches, a restart and a replay."""

import itertools
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playlens.jobs.score import load_model
from playlens.ml.features import fill_with_zero
from playlens.plans.catalog import load_reference_sql
from playlens.plans.inputs import build_gold_from_dir, table
from playlens.schemas import GOLD
from playlens.streaming.accuracy import stream_accuracy
from playlens.streaming.monitors import stream_alerts, stream_drift, stream_windows
from playlens.streaming.plays import (
    CLEANING_AUDIT_PATH,
    stream_gold,
    stream_scores,
    stream_silver,
)
from playlens.streaming.runtime import RETAINED_VERSIONS, read_stream
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

ARRIVAL_ORDER = (2, 0, 1)


class StreamFeeder:
    """Writes each edge-case table to a file source in three batches, out of event-time order."""

    def __init__(self, workspace, folder):
        self.workspace = workspace
        self.folder = folder
        self.tables = made_up.make_edge_case_tables()
        self.clock = itertools.count(int(time.time()))

    def deliver(self, name, batch_index):
        file = self.folder / name / f"{batch_index}.parquet"
        made_up.write_file(file, name, self.tables[name][batch_index::3])
        # Spark orders files by modification time. Set it explicitly, as consecutive writes may tie.
        mtime = next(self.clock)
        os.utime(file, (mtime, mtime))

    def stream(self, name):
        (self.folder / name).mkdir(parents=True, exist_ok=True)
        return read_stream(
            self.workspace.spark, str(self.folder / name), made_up.SCHEMAS[name], 1
        )

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        [commits_dir] = Path(self.workspace.root).glob("streams/*/checkpoint/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_with_restart(self, job, name):
        *initial_batches, final_batch = ARRIVAL_ORDER
        for batch_index in initial_batches:
            self.deliver(name, batch_index)
        job(self.workspace, self.stream(name)).result()
        self.forget_last_commit()
        self.deliver(name, final_batch)
        return job(self.workspace, self.stream(name)).result()


@pytest.fixture
def inbox(workspace, tmp_path):
    return StreamFeeder(workspace, tmp_path / "inbox")


def test_silver_stream_and_audit_match_batch_sql(inbox, workspace, odd_dir):
    silver = inbox.run_with_restart(stream_silver, "plays")
    assert_matches_sql(silver, odd_dir, load_reference_sql("silver_plays"))
    [expected] = run_sql(odd_dir, load_reference_sql("silver_cleaning_audit"))
    audit_rows = workspace.log(CLEANING_AUDIT_PATH).read().collect()
    assert len(audit_rows) == 3
    for name in ("critical_null_rows", "invalid_duration_rows", "final_rows"):
        assert sum(row[name] for row in audit_rows) == expected[name]


def test_gold_stream_resolves_names_by_arrival_order(inbox, tmp_path):
    gold = inbox.run_with_restart(stream_gold, "plays")
    plays_by_arrival = [
        {**row, "row_no": 10_000 * arrival_index + row["row_no"]}
        for arrival_index, batch_index in enumerate(ARRIVAL_ORDER)
        for row in inbox.tables["plays"][batch_index::3]
    ]
    folder = made_up.write_folder(tmp_path / "as_arrived", {"plays": plays_by_arrival})
    assert_matches_sql(gold.select(*GOLD), folder, load_reference_sql("gold_tracks"))


def test_score_stream_matches_batch_predictions(spark, inbox, deployed, odd_dir):
    streamed = inbox.run_with_restart(stream_scores, "track_features")
    expected = load_model(deployed).predict(
        fill_with_zero(table(spark, odd_dir, "track_features"))
    )
    assert_same_rows(streamed.collect(), expected.select(streamed.columns).collect())


def test_window_stream_matches_batch_sql(inbox, odd_dir):
    windows = inbox.run_with_restart(stream_windows, "predictions")
    assert_matches_sql(
        windows, odd_dir, load_reference_sql("stream_prediction_windows")
    )


def test_alert_stream_matches_batch_sql(inbox, odd_dir):
    states = inbox.run_with_restart(stream_alerts, "monitor_log")
    assert_matches_sql(states, odd_dir, load_reference_sql("stream_model_alerts"))


def test_drift_stream_matches_batch_sql(spark, inbox, workspace, odd_dir):
    workspace.gold.replace(build_gold_from_dir(spark, odd_dir))
    scores = inbox.run_with_restart(stream_drift, "track_features")
    assert_matches_sql(scores, odd_dir, load_reference_sql("stream_feature_drift"))


def test_accuracy_stream_handles_early_and_late_labels(inbox, workspace, odd_dir):
    def process_batches(**batches_by_table):
        for name, batch_indices in batches_by_table.items():
            for batch_index in batch_indices:
                inbox.deliver(name, batch_index)
        streams = inbox.stream("predictions"), inbox.stream("ground_truth")
        return stream_accuracy(workspace, *streams).result()

    assert process_batches(ground_truth=[0]).isEmpty()
    process_batches(predictions=[0, 1], ground_truth=[1])
    inbox.forget_last_commit()
    daily_accuracy = process_batches(predictions=[2], ground_truth=[2])
    assert_matches_sql(
        daily_accuracy, odd_dir, load_reference_sql("stream_live_accuracy")
    )


@pytest.mark.parametrize("job", [stream_silver, stream_gold])
def test_restart_fails_when_checkpoint_is_missing(inbox, workspace, job):
    inbox.deliver("plays", 0)
    job(workspace, inbox.stream("plays")).result()
    [checkpoint] = Path(workspace.root).glob("streams/*/checkpoint")
    checkpoint.rename(checkpoint.with_name("mislaid"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job(workspace, inbox.stream("plays")).result()


def test_one_label_rewrites_one_bucket_of_counts(inbox, workspace):
    def run_and_list_files():
        streams = inbox.stream("predictions"), inbox.stream("ground_truth")
        stream_accuracy(workspace, *streams).result()
        return set(
            Path(workspace.root).glob("streams/accuracy/*_tallies/rows/*/*/*.parquet")
        )

    for name in ("predictions", "ground_truth"):
        inbox.deliver(name, 0)
    files_before = run_and_list_files()
    label = {"track_uri": "hot", "actual_engagement": "Low"}
    made_up.write_file(
        inbox.folder / "ground_truth/late.parquet", "ground_truth", [label]
    )
    assert len(files_before) > 2 and len(run_and_list_files() - files_before) == 1


def test_running_stream_enforces_version_retention(inbox, workspace):
    for i, row in enumerate(inbox.tables["predictions"][: RETAINED_VERSIONS + 2]):
        made_up.write_file(
            inbox.folder / f"predictions/{i}.parquet", "predictions", [row]
        )
    stream = stream_windows(
        workspace, inbox.stream("predictions"), interval="0 seconds"
    )
    try:
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert sum(row.total_predictions for row in stream.read().collect()) == 7 * (
        RETAINED_VERSIONS + 2
    )
    assert (
        len(list(Path(workspace.root).glob("streams/windows/*.parquet/v*")))
        == RETAINED_VERSIONS
    )
