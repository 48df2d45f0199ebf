"""The shared storage location where jobs read and write each other's results."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playlens.config import DEFAULTS, Settings
from playlens.operators.frames import create_local_frame
from playlens.schemas import BRONZE, HISTORY, MODEL_METRICS, STORED_GOLD, Schema
from playlens.session import map_concurrently, is_local_mode
from playlens.sources.buckets import BucketedTable
from playlens.sources.files import Location
from playlens.sources.scratch import new_scratch_path
from playlens.sources.tables import (
    AppendTable,
    RevisedTable,
    SnapshotTable,
    VersionedFolder,
    read_dataset,
)

Report = Callable[[], DataFrame]

_DOCUMENT_FILE = "document.json"


@dataclass(frozen=True)
class Workspace:
    """A catalog of the tables shared between jobs, stored under one root folder."""

    spark: SparkSession
    root: str
    csv_line_breaks: bool = DEFAULTS.csv_line_breaks
    track_buckets: int = DEFAULTS.track_buckets

    @classmethod
    def configured(cls, spark: SparkSession, settings: Settings) -> "Workspace":
        """Create a workspace from the settings.

        On a cluster, a local file system path is rejected unless it starts with `file:`,
        which declares that the folder is mounted on every node.
        """
        root = settings.workspace
        is_shared = (
            root.startswith("file:") or not Location(spark, root).is_on_local_disk()
        )
        if not (is_shared or is_local_mode(spark)):
            raise ValueError(
                f"The workspace {root!r} must be a folder that all executors share"
            )
        return cls(spark, root, settings.csv_line_breaks, settings.track_buckets)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def snapshot(self, name: str, schema: Schema | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema)

    def log(self, name: str, schema: Schema | None = None) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def bucketed(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name), self.track_buckets)

    def read_input(self, path: str, schema: Schema) -> DataFrame:
        """Read a file, folder or table at any path, inferring the format from the extension."""
        return read_dataset(self.spark, path, schema, self.csv_line_breaks)

    @property
    def bronze(self) -> AppendTable:
        return self.log("data/bronze.parquet", BRONZE)

    @property
    def silver(self) -> SnapshotTable:
        return self.snapshot("data/silver.parquet")

    @property
    def gold(self) -> SnapshotTable:
        return self.snapshot("data/gold.parquet")

    @property
    def gold_csv(self) -> SnapshotTable:
        return self.snapshot("data/gold.csv", STORED_GOLD)

    @property
    def models_path(self) -> str:
        return self.path("models/trained")

    @property
    def metrics(self) -> SnapshotTable:
        return self.snapshot("models/metrics.json", MODEL_METRICS)

    def stored_metrics(self) -> DataFrame:
        """Return the latest training run's metrics, or an empty DataFrame if there are none."""
        metrics = self.metrics
        return (
            metrics.read()
            if metrics.exists()
            else create_local_frame(self.spark, [], MODEL_METRICS)
        )

    @property
    def history(self) -> RevisedTable:
        path = self.path("monitoring/history.json")
        return RevisedTable(self.spark, path, HISTORY, key=["log_type", "model_name"])

    def publish_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write a small set of settings or metrics as the next version of a JSON document."""
        VersionedFolder(self.spark, self.path(name)).publish(
            lambda path: Location(self.spark, f"{path}/{_DOCUMENT_FILE}").write_json(
                document
            )
        )

    def read_document(self, name: str) -> dict[str, Any] | None:
        """Return the current version of a document, or None if it does not exist."""
        versions = VersionedFolder(self.spark, self.path(name))
        if not versions.exists():
            return None
        return Location(
            self.spark, f"{versions.current_path()}/{_DOCUMENT_FILE}"
        ).read_json()

    def publish_reports(
        self, folder: str, reports: Mapping[str, Report], run_id: str | None = None
    ) -> dict[str, DataFrame]:
        """Build reports concurrently, write each as JSON, and return the stored reports by name.

        Each report replaces the previous run's, or is appended if a `run_id` is given.
        """

        def publish_report(name: str) -> DataFrame:
            df = reports[name]()
            path = f"{folder}/{name}.json"
            if run_id is None:
                table = self.snapshot(path, dict(df.dtypes))
                table.replace(df)
                return table.read()
            runs_table = self.log(path, dict(df.dtypes))
            runs_table.append(df, run_id)
            return runs_table.read_entry(run_id)

        return dict(zip(reports, map_concurrently(self.spark, publish_report, reports)))
