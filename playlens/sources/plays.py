"""Read a play history from Parquet or from CSV files with the same header."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from playlens.config import DEFAULTS, Settings
from playlens.functions.csv_text import parse_iso_time
from playlens.schemas import PLAY_FIELDS
from playlens.sources.exports import parse_field
from playlens.sources.formats import infer_format
from playlens.sources.tables import read_dataset


def read_plays(
    spark: SparkSession,
    path: str,
    settings: Settings = DEFAULTS,
    strict: Collection[str] = ("ts",),
) -> DataFrame:
    """Read the plays at `path` and rename columns as configured. Missing columns are not added.

    CSV timestamps may use a `T` or space separator, fractional seconds and a trailing `Z`.
    A malformed value fails the job if its column is in `strict` and becomes null otherwise.
    Unlike ingestion, Spark's reader also normalizes the file's line endings to LF inside fields.
    """
    schema = {"row_no": "bigint"} if infer_format(path) == "csv" else None
    plays = read_dataset(spark, path, schema, settings.csv_line_breaks)
    plays = plays.withColumnsRenamed(dict(settings.column_names))
    if infer_format(path) == "parquet":
        return plays
    present_cols = [name for name in PLAY_FIELDS if name in plays.columns]
    return plays.withColumns(
        {name: _parse_column(name, name in strict) for name in present_cols}
    )


def _parse_column(name: str, strict: bool) -> Column:
    text = col(name).cast("string")
    value = parse_iso_time(text) if name == "ts" else parse_field(name, text)
    if not strict:
        return value
    parse_error = raise_error(concat(lit(f"Unreadable {name}: "), text))
    return when((text != "") & value.isNull(), parse_error).otherwise(value)
