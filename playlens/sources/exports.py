"""Raw CSV exports of plays: one row per file, with the file contents in the `csv_text` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    size,
    struct,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from playlens.functions import csv_text
from playlens.operators.frames import ensure_min_partitions
from playlens.schemas import PLAY_FIELDS, InvalidInputError

# Each export is a single value, and the task that parses it holds several copies in memory.
MAX_EXPORT_BYTES = 128 << 20

_FILES_PER_MILLISECOND = 1 << 20
_PARSERS = {
    "ts": csv_text.parse_time,
    "ms_played": csv_text.parse_number,
    "shuffle": csv_text.parse_flag,
    "skipped": csv_text.parse_flag,
}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exports from a `.parquet` table, or recursively from a folder of CSV files.

    `file_id` is a hash of the path, size and modification time, so a rewritten file counts as
    a new export. `arrival_no` increases with the modification time.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    if (
        oversized := files.filter(col("length") > MAX_EXPORT_BYTES)
        .select("path")
        .first()
    ):
        raise InvalidInputError(
            f"{oversized.path} is too large to ingest; load it as a history"
        )
    file_id = xxhash64("path", "length", "modificationTime")
    arrival_base = unix_millis("modificationTime") * _FILES_PER_MILLISECOND
    return files.select(
        file_id.alias("file_id"),
        (arrival_base + pmod(file_id, lit(_FILES_PER_MILLISECOND))).alias("arrival_no"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def parse_field(name: str, text: Column) -> Column:
    """Parse CSV text as the type of play column `name`; empty or malformed text becomes null."""
    parser = _PARSERS.get(name)
    return parser(text) if parser else when(text != "", text)


def is_unparseable(name: str, text: Column) -> Column:
    """Check whether a field is non-empty but cannot be parsed as play column `name`."""
    return text.isNotNull() & (text != "") & parse_field(name, text).isNull()


def split_exports(files: DataFrame) -> DataFrame:
    """Add each file's `header` and `records`, an array of structs of unparsed play columns.

    Columns are resolved by name; missing columns and missing trailing fields are null. Each file
    is a single value, so one task reads it anyway. Keeping the records nested in the file's row
    lets file-level validation run in the same pass without shuffling them.
    """
    lines = col("_lines")
    positions = col("_positions")
    header = coalesce(
        csv_text.split_fields(get(lines, 0)), array().cast("array<string>")
    )
    expected_columns = lit(list(PLAY_FIELDS))

    def get_header_index(name: Column) -> Column:
        return (array_position("header", name) - 1).cast("int")

    def to_record(fields: Column) -> Column:
        return struct(
            *[
                get(fields, positions[i]).alias(name)
                for i, name in enumerate(PLAY_FIELDS)
            ]
        )

    field_lists = transform(F.slice(lines, 2, size(lines)), csv_text.split_fields)
    return (
        ensure_min_partitions(files)
        .withColumn("_lines", csv_text.split_records(col("csv_text")))
        .withColumn("header", header)
        .withColumn("_positions", transform(expected_columns, get_header_index))
        .withColumn("records", transform(field_lists, to_record))
        .drop("_lines", "_positions")
    )


def any_unparseable(name: str) -> Column:
    """Check whether any record from `split_exports` has a malformed value in column `name`."""
    return exists("records", lambda record: is_unparseable(name, record[name]))


def parse_records_and_rejects(
    exports: DataFrame, error_col: str, *extra_cols: str
) -> DataFrame:
    """Explode the split exports whose `error_col` is null into one typed row per record.

    Records are numbered within their file. Each rejected file yields one row with its raw text.
    """
    rejected = isnotnull(error_col)
    reject_cols = {
        name: when(rejected, col(name)) for name in ("received_at", "csv_text")
    }
    passthrough_cols = [*extra_cols, *reject_cols, error_col]
    records = posexplode_outer(when(~rejected, col("records"))).alias("_at", "_record")
    return (
        exports.withColumns(reject_cols)
        .select("file_id", *passthrough_cols, records)
        .filter(rejected | isnotnull("_at"))
        .select(
            "file_id",
            (col("_at") + 1).cast("bigint").alias("record_no"),
            *[
                parse_field(name, col("_record")[name]).alias(name)
                for name in PLAY_FIELDS
            ],
            *passthrough_cols,
        )
    )
