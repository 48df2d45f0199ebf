"""A table bucketed by track, where a merge rewrites only the affected buckets."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from playlens.schemas import TRACK, to_ddl
from playlens.sources.files import Location
from playlens.sources.tables import VersionedFolder, new_tag

_BUCKET = "bucket"
_MANIFEST_FILE = "contents.json"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class BucketedTable(VersionedFolder):
    """A Parquet table hash-partitioned by track. Each version is a manifest of bucket folders.

    The number of `buckets` is set on each full write and stays fixed across merges.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        super().__init__(spark, path)
        self._buckets = buckets
        self._own_folders: set[str] = set()

    def read(self) -> DataFrame:
        manifest = self._contents(self.current_path())
        return self._read(manifest, manifest["folders"])

    def read_near(self, delivery: DataFrame) -> DataFrame:
        """Read only the buckets that the tracks in `delivery` hash to."""
        manifest = self._contents(self.current_path())
        affected = (
            delivery.select(_bucket_id(manifest).cast("string")).distinct().collect()
        )
        return self._read(manifest, {bucket for (bucket,) in affected})

    def replace(self, frame: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `frame`."""
        self._write(frame, {"buckets": self._buckets, "folders": {}}, tag)

    def merge(self, delivery: DataFrame, merge_fn: MergeFunction, tag: str) -> None:
        """Overwrite the affected buckets with `merge_fn(existing_rows, delivery)`.

        `merge_fn` must preserve every track. The first batch is written as is, and a batch whose
        tag is already committed is skipped. `delivery` is read twice.
        """
        if not self.exists():
            self.replace(delivery, tag)
        elif not self.holds(tag):
            merged = merge_fn(self.read_near(delivery), delivery)
            self._write(merged, self._contents(self.current_path()), tag)

    def discard_own_versions(self, keep: int) -> None:
        """Delete the old versions and unreferenced bucket folders written by this instance."""
        super().discard_own_versions(keep)
        retained = (
            self._contents(version.path)["folders"] for version in self._own_versions
        )
        in_use = {folder for folders in retained for folder in folders.values()}
        parents_in_use = {folder.rpartition("/")[0] for folder in in_use}
        for folder in self._own_folders - in_use:
            parent = folder.rpartition("/")[0]
            (self.root / (folder if parent in parents_in_use else parent)).remove()
        self._own_folders &= in_use

    def _contents(self, version_path: str) -> dict:
        return Location(self.spark, f"{version_path}/{_MANIFEST_FILE}").read_json()

    def _read(self, manifest: dict, buckets: Collection[str]) -> DataFrame:
        folders = [
            folder
            for bucket, folder in manifest["folders"].items()
            if bucket in buckets
        ]
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(manifest["schema"]).parquet(*paths)

    def _write(self, frame: DataFrame, manifest: dict, tag: str | None) -> None:
        def write_version(version_path: str) -> None:
            data_dir = f"rows/{new_tag()}"
            by_bucket = frame.withColumn(_BUCKET, _bucket_id(manifest)).hint(
                "rebalance", _BUCKET
            )
            by_bucket.write.partitionBy(_BUCKET).parquet((self.root / data_dir).path)
            new_folders = {
                folder.partition("=")[2]: f"{data_dir}/{folder}"
                for folder in (self.root / data_dir).folders(f"{_BUCKET}=*")
            }
            self._own_folders.update(new_folders.values())
            updates = {
                "schema": to_ddl(dict(frame.dtypes)),
                "folders": manifest["folders"] | new_folders,
            }
            Location(self.spark, f"{version_path}/{_MANIFEST_FILE}").write_json(
                manifest | updates
            )

        self.publish(write_version, tag)


def _bucket_id(manifest: dict) -> Column:
    return pmod(xxhash64(TRACK), lit(manifest["buckets"]))
