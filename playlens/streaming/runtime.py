"""Helpers for reading file streams and starting queries that are safe to stop at any point.

On restart from a checkpoint, Spark replays at most the last micro-batch. Incremental writes are
tagged with their stream and batch IDs, and tables skip tags they have already committed, so each
batch is applied exactly once. No stream uses a watermark, so late rows are never dropped.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlens.schemas import InvalidInputError, Schema, to_ddl
from playlens.sources.files import Location
from playlens.sources.tables import AppendTable, SnapshotTable, VersionedFolder
from playlens.sources.workspace import Workspace

# Number of its own table versions that a running stream retains for in-flight readers.
RETAINED_VERSIONS = 3

BatchHandler = Callable[[DataFrame, str], None]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob matching just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(to_ddl(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: BatchHandler,
    interval: str | None,
    output_mode: str = "append",
    adds_to: Sequence[AppendTable | VersionedFolder] = (),
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its tag to `process_batch`.

    With a trigger `interval` such as `1 minute`, the query runs until stopped. Without one, it
    processes all available input and terminates.

    Losing the checkpoint would cause all input to be reprocessed. To prevent this, the query fails
    if a table in `adds_to` contains batches this stream wrote under a different checkpoint.
    """
    checkpoint_path = workspace.path(f"streams/{name}/checkpoint")

    @cache
    def resolve_stream_id() -> str:
        tag_prefix = f"stream-{name}-"
        stream_id = (
            tag_prefix
            + Location(workspace.spark, f"{checkpoint_path}/metadata").read_json()["id"]
        )
        for table in adds_to:
            if any(
                tag.startswith(tag_prefix) and not tag.startswith(stream_id)
                for tag in table.tags()
            ):
                raise InvalidInputError(
                    f"{table.root.path} holds batches of a stream with another checkpoint; "
                    f"restore {checkpoint_path} or start both anew"
                )
        return stream_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"{resolve_stream_id()}-batch-{batch_id}"
            )
        )
        .start()
    )


def refresh_table(table: SnapshotTable, df: DataFrame, tag: str | None = None) -> None:
    """Overwrite a table from a stream and prune the old versions that the stream wrote.

    A stateful stream in complete output mode needs no tag: the overwrite is idempotent, and Spark
    restores the state of a replayed batch only if that batch is actually computed.
    """
    table.replace(df, tag)
    table.discard_own_versions(RETAINED_VERSIONS)
