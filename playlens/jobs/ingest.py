"""Ingestion job: load raw CSV exports into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, isnull

from playlens.layers.bronze import validate_exports
from playlens.operators.frames import union_all
from playlens.schemas import PLAY_FILES
from playlens.sources.scratch import materialize
from playlens.sources.tables import AppendTable, split_and_append
from playlens.sources.workspace import Workspace

QUARANTINE = "quarantine/play_files.parquet"
MAX_BROADCAST_IDS = 2_000_000


def _filter_new_files(files: DataFrame, *tables: AppendTable) -> DataFrame:
    """Return the files that are not yet in any of `tables`.

    Only IDs are compared, so file contents are not shuffled unless there are millions of new files.
    """
    existing_ids = [
        table.read().select("file_id") for table in tables if table.exists()
    ]
    if not existing_ids:
        return files
    new_ids = materialize(
        files.select("file_id").join(
            union_all(existing_ids).distinct(), "file_id", "anti"
        )
    )
    lookup_ids = broadcast(new_ids) if new_ids.count() <= MAX_BROADCAST_IDS else new_ids
    return files.join(lookup_ids, "file_id", "semi")


def _get_quarantine_table(workspace: Workspace) -> AppendTable:
    return workspace.log(QUARANTINE, {**PLAY_FILES, "reason": "string"})


def ingest_exports(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Append records from new exports, quarantine invalid exports, and return the bronze table.

    Each file is parsed once. The bronze and quarantine tables also track ingestion state: a file
    already in either is never written again, regardless of where a previous run stopped.
    """
    bronze = workspace.bronze
    quarantine = _get_quarantine_table(workspace)
    validated_rows = validate_exports(_filter_new_files(files, bronze, quarantine))
    split_and_append(validated_rows, isnull("reason"), bronze, quarantine)
    return bronze.read()


def summarize_quarantine(workspace: Workspace) -> DataFrame:
    """Return the quarantined file count and latest arrival time for each rejection reason."""
    by_reason = _get_quarantine_table(workspace).read().groupBy("reason")
    return by_reason.agg(
        count("*").alias("files"), F.max("received_at").alias("last_received")
    )
