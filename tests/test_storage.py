"""Tests for table storage, file formats, the shared scratch directory and settings."""

import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from playlens.config import DEFAULTS, Settings, load_settings
from playlens.operators.frames import create_local_frame
from playlens.session import map_concurrently
from playlens.sources.scratch import new_scratch_path, scratch_tables, get_shared_folder
from playlens.sources.tables import read_dataset
from playlens.sources.workspace import Workspace
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_NAMES


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(3).select(
        raise_error("made-up failure").cast("bigint").alias("id")
    )


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_every_format_round_trips_edge_case_values(spark, workspace, suffix):
    schema = {
        "text": "string",
        "number": "double",
        "at": "timestamp_ntz",
        "again": "string",
    }
    special_strings = map("".join, itertools.product('a,"\\\n\r ', repeat=3))
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 1 / 3, timestamp, text)
        for text in [*EDGE_CASE_NAMES, *special_strings, None]
    ]
    rows.append(("no values", None, None, None))
    table = workspace.snapshot(f"table.{suffix}", schema)
    table.replace(create_local_frame(spark, rows, schema))
    assert_same_rows(table.read().collect(), rows)


def test_replace_is_atomic_and_retains_previous_versions(spark, workspace):
    table = workspace.snapshot("table.parquet")
    table.replace(spark.range(2))
    first_version = Path(table.current_path())
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_ids(table.read()) == [0, 1]

    table.replace(table.read().withColumn("id", col("id") + 10))
    assert collect_sorted_ids(read_dataset(spark, workspace.path("table.parquet"))) == [
        10,
        11,
    ]
    assert first_version.exists()


def test_tagged_writes_are_idempotent(spark, workspace):
    snapshot = workspace.snapshot("snapshot.parquet")
    log = workspace.log("log.parquet")
    for row_count, tag in ((1, "batch-1"), (2, "batch-10"), (3, "batch-1")):
        snapshot.replace(spark.range(row_count), tag)
        log.append(spark.range(row_count), tag)
    assert collect_sorted_ids(snapshot.read()) == [0, 1]
    assert collect_sorted_ids(log.read()) == [0, 0, 1]
    assert collect_sorted_ids(log.read(without="batch-10")) == [0]
    with pytest.raises(ValueError, match="may hold only"):
        log.append(spark.range(1), "../elsewhere")


def test_failed_append_commits_no_rows_and_can_be_retried(spark, workspace):
    log = workspace.log("log.json", {"id": "bigint"})
    with pytest.raises(PySparkException, match="made-up failure"):
        log.append(make_failing_df(spark), "delivery")
    assert collect_sorted_ids(log.read()) == []
    log.append(spark.range(2), "delivery")
    assert collect_sorted_ids(log.read()) == [0, 1]


def test_concurrent_appends_are_all_committed(spark, workspace):
    log = workspace.log("log.json", {"id": "bigint"})
    map_concurrently(
        spark, lambda row_id: log.append(spark.range(row_id, row_id + 1)), range(6)
    )
    assert collect_sorted_ids(log.read()) == list(range(6))


def test_cleanup_deletes_only_versions_from_same_writer(spark, workspace):
    workspace.snapshot("table.parquet").replace(spark.range(1))
    table = workspace.snapshot("table.parquet")
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    table.discard_own_versions(keep=1)
    assert table.root.folders("v*") == ["v00000001", "v00000003"]


def test_cleanup_deletes_only_superseded_buckets_from_same_writer(spark, workspace):
    tracks = spark.range(50).withColumn("track_uri", col("id").cast("string"))
    workspace.bucketed("table").replace(tracks)
    table = workspace.bucketed("table")
    for i in range(3):
        table.merge(
            tracks.filter("id = 7"),
            lambda existing, new: existing.union(new),
            f"part-{i}",
        )
        table.discard_own_versions(keep=1)
    assert collect_sorted_ids(table.read()) == sorted([*range(50), 7, 7, 7])
    assert (
        len(table.root.folders("rows/*/bucket=*")) == len(table.read().inputFiles()) + 1
    )


def test_scratch_context_deletes_only_its_tables_on_exit(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    (shared_dir / "neighbour").touch()
    with scratch_tables(spark) as materialize:
        file = Path(materialize(spark.range(2)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists() and (shared_dir / "neighbour").exists()


def test_reads_all_files_with_version_like_names(spark, tmp_path):
    folder = tmp_path / "deliveries.csv"
    folder.mkdir()
    for day in (1, 2):
        (folder / f"v2024010{day}.csv").write_text(f"id\n{day}\n")
    assert collect_sorted_ids(read_dataset(spark, str(folder), {"id": "bigint"})) == [
        1,
        2,
    ]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_fake_session(master, None))


def test_cluster_rejects_local_workspace_path(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    for root in ("workspace", str(tmp_path)):
        with pytest.raises(ValueError, match="all executors share"):
            Workspace.configured(spark, Settings(workspace=root))
    assert Workspace.configured(spark, Settings(workspace=tmp_path.as_uri()))


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_input_is_splittable_unless_multiline(spark, tmp_path, line_breaks):
    file = tmp_path / "labels.csv"
    file.write_text("track_uri\n" + f"{'a' * 99}\n" * 100_000)
    workspace = Workspace.configured(spark, Settings(csv_line_breaks=line_breaks))
    assert (
        workspace.read_input(str(file), {}).rdd.getNumPartitions() == 1
    ) == line_breaks


def test_example_config_matches_defaults(tmp_path):
    assert (
        load_settings(str(Path(__file__).parents[1] / "conf" / "playlens.yaml"))
        == DEFAULTS
    )
    assert load_settings(str(tmp_path / "absent.yaml")) == DEFAULTS


def test_config_overrides_only_specified_keys(tmp_path):
    file = tmp_path / "settings.json"
    file.write_text('{"monitoring": {"window_days": 3}}')
    settings = load_settings(str(file))
    assert (settings.monitoring.window_days, settings.monitoring.drift_threshold) == (
        3,
        0.15,
    )


@pytest.mark.parametrize(
    "text",
    ["trainig: {}", "training: {models: [svm]}", "engagement: {medium_threshold: 0.9}"],
)
def test_rejects_invalid_config(tmp_path, text):
    file = tmp_path / "settings.yaml"
    file.write_text(text)
    with pytest.raises(ValueError):
        load_settings(str(file))
