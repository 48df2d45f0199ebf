"""Lossless Parquet, CSV and JSON I/O, with the format inferred from the file extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlens.schemas import Schema, to_ddl

_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIME_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIME_OPTIONS},
}
# With the default `nullValue`, the reader turns a quoted empty string into null. With a sentinel
# that never occurs in text (a Unicode noncharacter), only unquoted empty fields are null.
_NULL_MARKER = "\ufdd0"


def infer_format(path: str) -> str:
    """Infer `csv` or `json` from the extension, ignoring compression; default to `parquet`."""
    name = path.rstrip("/").lower().removesuffix(".gz").removesuffix(".bz2")
    suffix = name.rpartition(".")[2]
    return suffix if suffix in ("csv", "json") else "parquet"


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write the DataFrame to a folder, failing if it already exists."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Schema | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a file or folder.

    Parquet uses its embedded schema. CSV columns are matched to `schema` by header name, so they
    may be missing or in any order; undeclared columns stay strings and malformed values become
    null. Reading a folder with inconsistent headers fails. With `multiline`, CSV fields may
    contain line breaks and each file is read by a single task.
    """
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format == "json":
        return spark.read.json(path, schema=to_ddl(schema) if schema else None)
    raw_df = spark.read.csv(
        path,
        multiLine=multiline,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        **_CSV_OPTIONS
    )
    dtypes = {
        name: dtype for name, dtype in (schema or {}).items() if name in raw_df.columns
    }
    return raw_df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def read_stored(
    spark: SparkSession, path: str, file_format: str, schema: Schema | None = None
) -> DataFrame:
    """Read the output of `write_files`. Passing a schema skips Parquet's schema inference job."""
    if file_format == "parquet" and schema:
        return spark.read.schema(to_ddl(schema)).parquet(path)
    return read_files(spark, path, file_format, schema)
