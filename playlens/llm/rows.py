"""Helpers for reading text columns, building row keys, and joining results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

ROW_KEY_TYPE = "struct<doc_id:bigint,digest:bigint>"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

ResultColumns = Callable[[Column], Mapping[str, Column]]


def limit_batch_bytes(docs: DataFrame) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def bytes_or_empty() -> Column:
    """Return the raw bytes of the `text` column, replacing null with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b""))


def row_key() -> Column:
    """Build the composite key `row`, which identifies a document even if its id is null or shared.

    Rows share a key only if both id and text match, so duplicate text alone cannot cause skew.
    """
    # Match the type the key has when read back, so joins avoid a cast and an extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame, results: DataFrame, build_columns: ResultColumns
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `build_columns`.

    `results` must have at most one row per `row_key`. `build_columns` receives that row as a
    struct, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "row")
    result_col = unique_column_name(docs, "found")
    result_struct = struct(*(name for name in results.columns if name != "row"))
    keyed_results = results.select(
        col("row").alias(key_col), result_struct.alias(result_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(keyed_results, key_col, "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )
