"""Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def folders(self, pattern: str) -> list[str]:
        """Return the sorted subfolder names matching a glob; empty if this path does not exist."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(
            match.getPath().getName() for match in matches if match.isDirectory()
        )

    def rename(self, target: "Location") -> None:
        """Move this folder to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders that the caller wrote itself."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())
