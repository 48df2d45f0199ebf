"""Resolve each track's name columns from its earliest plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from playlens.functions.text import strip
from playlens.layers.silver import CRITICAL_COLUMNS, is_valid
from playlens.schemas import NAME_COLUMNS, TRACK

_RECORDS_PER_FILE = 10**10


def _play_order(plays: DataFrame) -> Column:
    """Return a fixed-width sort key: file order if available, otherwise the timestamp."""
    if "row_no" in plays.columns:
        return col("row_no")
    if {"file_id", "record_no"} <= set(plays.columns):
        file_no = coalesce(
            *(name for name in ("arrival_no", "file_id") if name in plays.columns)
        )
        return file_no.cast("decimal(20)") * _RECORDS_PER_FILE + col("record_no")
    return col("ts")


def get_earliest_names(plays: DataFrame) -> DataFrame:
    """Return each track's first non-null names among valid plays, breaking ties alphabetically.

    A string in the aggregation buffer forces Spark to use a sort aggregate. Plays are therefore
    first deduplicated to distinct name variants with a hash aggregate, so only those are sorted.
    """
    by_variant = plays.filter(is_valid()).groupBy(TRACK, *NAME_COLUMNS)
    name_variants = by_variant.agg(F.min(_play_order(plays)).alias("first_play"))
    sort_key = struct("first_play", *NAME_COLUMNS)

    def first_non_null(name: str) -> Column:
        # Critical columns are never null here, so they share one aggregate to reduce shuffle size.
        candidate = (
            sort_key if name in CRITICAL_COLUMNS else when(isnotnull(name), sort_key)
        )
        return strip(F.min(candidate)[name]).alias(f"{name}_first")

    return name_variants.groupBy(TRACK).agg(*map(first_non_null, NAME_COLUMNS))
