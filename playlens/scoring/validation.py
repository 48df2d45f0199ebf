"""Input validation for scoring."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    col,
    exists,
    greatest,
    lit,
    size,
    when,
)

from playlens.functions.csv_text import parse_number
from playlens.functions.numeric import holds
from playlens.schemas import (
    BRONZE,
    FEATURES,
    PLAY_FILES,
    TRACK,
    InvalidInputError,
    require_columns,
)
from playlens.sources.exports import (
    any_unparseable,
    parse_records_and_rejects,
    split_exports,
)

REQUIRED_PLAY_COLUMNS = (TRACK, "ms_played")
OPTIONAL_PLAY_COLUMNS = ("skipped", "shuffle", "platform", "ts")
# Schema that scoring requires for records from a valid export.
SCORABLE_RECORDS = {
    **{
        name: BRONZE[name]
        for name in ("file_id", *REQUIRED_PLAY_COLUMNS, *OPTIONAL_PLAY_COLUMNS)
    },
    **{f"has_{name}": "boolean" for name in OPTIONAL_PLAY_COLUMNS},
}
INVALID_FILES = {**PLAY_FILES, "errors": "array<string>"}
FILE_ERRORS = (
    "missing_required",
    "incomplete_features",
    "non_numeric_duration",
    "negative_duration",
    "bad_time",
    "is_empty",
)


def require_scorable(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise an error if the input is missing a required column or is empty."""
    require_columns(df, columns, input_name)
    if df.isEmpty():
        raise InvalidInputError(f"There are no rows in {input_name}")


def with_file_checks(files: DataFrame) -> DataFrame:
    """Split exports and add `record_count`, one flag per validation error, and `is_valid`."""

    def count_in_header(columns: Iterable[str]) -> Column:
        return size(array_intersect("header", lit(list(columns))))

    any_negative = exists(
        "records", lambda record: holds(parse_number(record["ms_played"]) < 0)
    )
    checked = split_exports(files).withColumns(
        {
            "record_count": size("records").cast("bigint"),
            "missing_required": count_in_header(REQUIRED_PLAY_COLUMNS)
            < len(REQUIRED_PLAY_COLUMNS),
            "incomplete_features": count_in_header(FEATURES).between(
                1, len(FEATURES) - 1
            ),
            "non_numeric_duration": any_unparseable("ms_played"),
            "bad_time": any_unparseable("ts"),
            "is_empty": size("records") == 0,
        }
    )
    flagged = checked.withColumn(
        "negative_duration", ~col("non_numeric_duration") & any_negative
    )
    return flagged.withColumn("is_valid", ~greatest(*FILE_ERRORS))


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row of validation results per export."""
    return with_file_checks(files).select(
        "file_id", "record_count", *FILE_ERRORS, "is_valid"
    )


def screen_for_scoring(files: DataFrame) -> DataFrame:
    """Return the records of valid exports, with a `has_<column>` flag per optional column.

    Each invalid file is returned as one row with its raw text and the failed checks in `errors`.
    """
    errors = array_compact(array(*[when(col(name), name) for name in FILE_ERRORS]))
    flags = {
        f"has_{name}": array_contains("header", name) for name in OPTIONAL_PLAY_COLUMNS
    }
    validated = with_file_checks(files).withColumn(
        "errors", when(~col("is_valid"), errors)
    )
    rows = parse_records_and_rejects(validated.withColumns(flags), "errors", *flags)
    return rows.select(*(SCORABLE_RECORDS | INVALID_FILES))
