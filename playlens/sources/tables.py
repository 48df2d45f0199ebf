"""Tables with atomic writes that an interrupted or retried job cannot corrupt.

Spark writes each result to a hidden staging folder, which is renamed on completion. Readers
never see a partial write, and data from earlier runs is never deleted. An optional tag, such as
a batch name, makes a write idempotent: the tag becomes part of the folder name, and a second
write with the same tag is skipped.
"""

import re
import uuid
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from playlens.functions.numeric import holds
from playlens.functions.times import utc_now
from playlens.operators.frames import create_local_frame
from playlens.schemas import Schema
from playlens.sources.files import Location
from playlens.sources.formats import infer_format, read_files, read_stored, write_files

_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS
_ENTRY = "entry"
_REVISION_SEPARATOR = "--r"


def new_tag() -> str:
    """Generate a unique tag that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


def validate_tag(tag: str) -> str:
    """Return the tag, or raise `ValueError` if it is unsafe to use in a folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", tag):
        raise ValueError(f"{tag!r} may hold only letters, digits, '_', '.' and '-'")
    return tag


def _new_staging_location(root: Location) -> Location:
    return root / f"_pending-{new_tag()}"


class VersionedFolder:
    """A folder of numbered versions, where the highest is current. Supports a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._own_versions: list[Location] = []

    def _versions(self) -> list[str]:
        return self.root.folders(f"{_VERSION_PATTERN}*")

    def exists(self) -> bool:
        return bool(self._versions())

    def tags(self) -> list[str]:
        """Return the tags published since the last untagged version, which is a full refresh."""
        newest_first = (name.partition("-")[2] for name in reversed(self._versions()))
        return list(takewhile(bool, newest_first))[::-1]

    def holds(self, tag: str) -> bool:
        """Check whether the current version includes the write with this tag."""
        return validate_tag(tag) in self.tags()

    def current_name(self) -> str:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self.root.path}")
        return versions[-1]

    def current_path(self) -> str:
        return f"{self.root.path}/{self.current_name()}"

    def publish(self, write_fn: Callable[[str], None], tag: str | None = None) -> None:
        """Call `write_fn` on a staging folder, then commit it as the current version."""
        if tag is not None and self.holds(tag):
            return
        version_numbers = [
            int(name[1 : _VERSION_DIGITS + 1]) for name in self._versions()
        ]
        name = f"v{max(version_numbers, default=0) + 1:0{_VERSION_DIGITS}d}"
        staging = _new_staging_location(self.root)
        version = self.root / (f"{name}-{tag}" if tag else name)
        write_fn(staging.path)
        staging.rename(version)
        self._own_versions.append(version)

    def discard_own_versions(self, keep: int) -> None:
        """Delete all but the latest `keep` versions published by this instance."""
        while len(self._own_versions) > max(keep, 1):
            self._own_versions.pop(0).remove()


class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on each write. The path's extension sets the format."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema | None = None
    ) -> None:
        super().__init__(spark, path)
        self.file_format = infer_format(path)
        self.schema = schema

    def replace(self, frame: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `frame`, which may be derived from the current version."""
        self.publish(lambda path: write_files(frame, path, self.file_format), tag)

    def read(self) -> DataFrame:
        return read_stored(
            self.spark, self.current_path(), self.file_format, self.schema
        )


class AppendTable:
    """An append-only table with one partition per write, so that writers never conflict."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.file_format = infer_format(path)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self.tags())

    def tags(self) -> list[str]:
        return [name.partition("=")[2] for name in self.root.folders(f"{_ENTRY}=*")]

    def entry(self, tag: str) -> Location:
        """Return the partition folder for a tag."""
        return self.root / f"{_ENTRY}={validate_tag(tag)}"

    def append(self, frame: DataFrame, tag: str | None = None) -> None:
        partition = self.entry(tag or new_tag())
        if not partition.exists():
            staging = _new_staging_location(self.root)
            write_files(frame, staging.path, self.file_format)
            staging.rename(partition)

    def read(self, without: str | None = None) -> DataFrame:
        """Read all rows, optionally excluding those appended under the tag `without`."""
        if self.schema and not self.exists():
            return create_local_frame(self.spark, [], self.schema)
        df = read_stored(self.spark, self.root.path, self.file_format, self.schema)
        return self._current(df, col(_ENTRY).cast("string"), without).drop(_ENTRY)

    def _current(self, df: DataFrame, tag: Column, without: str | None) -> DataFrame:
        return df if without is None else df.filter(tag != without)

    def read_entry(self, tag: str) -> DataFrame:
        """Read the rows appended under one tag."""
        partition = self.entry(tag)
        if self.schema and not partition.exists():
            return create_local_frame(self.spark, [], self.schema)
        return read_stored(self.spark, partition.path, self.file_format, self.schema)


class RevisedTable(AppendTable):
    """An append-only table in which an entry can be revised when its input changes.

    On read, a revision's rows supersede rows with the same `key` in the entry's earlier revisions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: list[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = key

    def revision(self, name: str, fingerprint: str) -> str:
        """Return entry `name`'s latest tag if the input fingerprint matches, else the next tag."""
        revisions = [
            tag for tag in self.tags() if tag.startswith(name + _REVISION_SEPARATOR)
        ]
        if revisions and revisions[-1].endswith(f"-{fingerprint}"):
            return revisions[-1]
        return f"{name}{_REVISION_SEPARATOR}{len(revisions) + 1:0{_VERSION_DIGITS}d}-{fingerprint}"

    def _current(self, df: DataFrame, tag: Column, without: str | None) -> DataFrame:
        entry_name = substring_index(tag, _REVISION_SEPARATOR, 1)
        if without is not None:
            df = df.filter(entry_name != without.partition(_REVISION_SEPARATOR)[0])
        entry_names = [tag.partition(_REVISION_SEPARATOR)[0] for tag in self.tags()]
        if len(set(entry_names)) == len(entry_names):
            return df
        is_latest = tag == F.max(tag).over(Window.partitionBy(entry_name, *self._key))
        return (
            df.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .drop("_is_latest")
        )


def split_and_append(
    frame: DataFrame, condition: Column, if_true: AppendTable, if_false: AppendTable
) -> str:
    """Route the rows of `frame` to two Parquet tables in one pass and return the write's tag.

    Each table exposes only the columns in its own schema.
    """
    tag = new_tag()
    staging = _new_staging_location(if_true.root)
    frame.withColumn("side", holds(condition)).write.partitionBy("side").parquet(
        staging.path
    )
    for side, table in (("true", if_true), ("false", if_false)):
        partition = staging / f"side={side}"
        if partition.exists():
            partition.rename(table.entry(tag))
    staging.remove()
    return tag


def read_dataset(
    spark: SparkSession, path: str, schema: Schema | None = None, multiline: bool = True
) -> DataFrame:
    """Read a file, a folder or a table's current version, inferring the format from the extension.

    With `multiline` disabled, a plain CSV file can be split across tasks.
    """
    versions = VersionedFolder(spark, path)
    if versions.exists():
        return read_files(spark, versions.current_path(), infer_format(path), schema)
    return read_files(spark, path, infer_format(path), schema, multiline)
