"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlens.session import is_local_mode
from playlens.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors; it must be set outside local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once into a reliable checkpoint that survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize as Parquet, so that readers of a wide DataFrame scan only what they need.

    The table is deleted when the application exits.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    Location(frame.sparkSession, path).remove_at_exit()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query built and run in this context completes.

    Only the thread that enabled the setting disables it, so it is never left enabled.
    """
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    if not was_enabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, False)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table.

    Shuffle files are no longer needed once a table is written, so they are released immediately.
    The tables are deleted on exit; any result needed later must be materialized in the context.
    """
    folder = Location(spark, new_scratch_path(spark, "steps"))

    def write_temp_table(frame: DataFrame) -> DataFrame:
        path = f"{folder.path}/{uuid.uuid4().hex}"
        with releasing_shuffles(spark):
            frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield write_temp_table
    finally:
        folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
