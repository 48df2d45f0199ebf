"""Bronze: typed records parsed from the raw exports that pass validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    concat,
    explode,
    lit,
    size,
    when,
)

from playlens.schemas import PLAY_FIELDS
from playlens.sources.exports import (
    any_unparseable,
    parse_records_and_rejects,
    split_exports,
)


def _rejection_reason() -> Column:
    missing_cols = array_except(lit(list(PLAY_FIELDS)), "header")
    message = concat(lit("missing columns: "), array_join(missing_cols, ", "))
    return when(size(missing_cols) > 0, message).when(
        any_unparseable("ts"), "unreadable ts"
    )


def validate_exports(files: DataFrame) -> DataFrame:
    """Parse records from the files that have all play columns and no invalid timestamps.

    Each rejected file is returned as a single row with its rejection `reason`.
    """
    validated = split_exports(files).withColumn("reason", _rejection_reason())
    return parse_records_and_rejects(
        validated, "reason", *({"arrival_no"} & set(files.columns))
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, each with its rejection `reason`."""
    # Use explode instead of a filter, which Spark would push down, splitting each file again.
    reasons = explode(array_compact(array(_rejection_reason())))
    return split_exports(files).select(
        "file_id", "received_at", reasons.alias("reason")
    )
