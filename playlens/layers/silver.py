"""Silver: valid plays with trimmed names and derived calendar, context and engagement columns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnotnull,
    month,
    weekday,
    when,
    year,
)

from playlens.config import DEFAULTS, EngagementSettings
from playlens.functions.numeric import cap_at_one, percent
from playlens.functions.text import strip
from playlens.functions.times import is_weekend
from playlens.operators.distinct import Vocabulary
from playlens.schemas import NAME_COLUMNS, PLAY_FIELDS, TRACK, require_columns

CRITICAL_COLUMNS = ("track_uri", "ts", "ms_played", "track_name", "artist_name")
MAX_PLAY_MS = 1_800_000

# Defaults used to fill nulls.
FILL_VALUES = {
    "platform": "unknown",
    "reason_start": "unknown",
    "reason_end": "unknown",
    "shuffle": True,
    "skipped": True,
}
# Reason codes for listener-initiated plays and for plays that ended without interruption.
INTENTIONAL_STARTS = ("clickrow", "search", "playlist")
NATURAL_ENDS = ("trackdone", "endplay")


def _has_critical_fields() -> Column:
    return reduce(operator.and_, map(isnotnull, CRITICAL_COLUMNS))


def _has_valid_duration() -> Column:
    return col("ms_played").between(0, MAX_PLAY_MS)


def is_valid() -> Column:
    """Return whether a raw play has all critical fields and a valid duration."""
    return _has_critical_fields() & _has_valid_duration()


def completion_rate(duration_col: str, song_ms: int) -> Column:
    """Return the duration as a fraction of the typical song length, capped at 1."""
    return cap_at_one(col(duration_col) / song_ms)


def vocabulary(plays: DataFrame, column: str) -> Vocabulary:
    """Return the distinct values that a column of raw plays can have after cleaning.

    Invalid plays are not filtered out first, so the scan is pruned to this one column.
    """
    require_columns(plays, PLAY_FIELDS, "plays")
    return Vocabulary.of(plays.select(column).fillna(FILL_VALUES[column]), column)


def clean_plays(
    plays: DataFrame, settings: EngagementSettings = DEFAULTS.engagement
) -> DataFrame:
    """Filter and enrich valid plays and trim names, without deduplicating. Supports streaming."""
    return enrich_plays(plays, settings).withColumns(
        {name: strip(name) for name in NAME_COLUMNS}
    )


def enrich_plays(plays: DataFrame, settings: EngagementSettings) -> DataFrame:
    """Like `clean_plays`, but leave names untrimmed for callers that trim after aggregating."""
    require_columns(plays, PLAY_FIELDS, "plays")
    valid_plays = plays.filter(is_valid()).fillna(FILL_VALUES)
    completion = completion_rate("ms_played", settings.song_ms)
    is_intentional = ~col("shuffle")
    skip_resistance = (~col("skipped")).cast("int")
    context = is_intentional.cast("int")
    return valid_plays.withColumns(
        {
            "year": year("ts"),
            "month": month("ts"),
            "day_of_week": weekday("ts"),
            "hour": hour("ts"),
            "is_weekend": is_weekend("ts"),
            "is_intentional": is_intentional,
            "intentional_start": col("reason_start").isin(*INTENTIONAL_STARTS),
            "natural_end": col("reason_end").isin(*NATURAL_ENDS),
            "completion_rate": completion,
            "skip_resistance": skip_resistance,
            "context_score": context,
            "individual_engagement_score": 0.5 * completion
            + 0.3 * skip_resistance
            + 0.2 * context,
        }
    )


def cleaning_counts() -> list[Column]:
    """Return aggregates over raw plays that reconcile row counts before and after cleaning."""
    initial_rows = count("*")
    critical_null_rows = count_if(~_has_critical_fields())
    invalid_duration_rows = count_if(_has_critical_fields() & ~_has_valid_duration())
    removed_rows = critical_null_rows + invalid_duration_rows
    return [
        initial_rows.alias("initial_rows"),
        critical_null_rows.alias("critical_null_rows"),
        invalid_duration_rows.alias("invalid_duration_rows"),
        removed_rows.alias("removed_rows"),
        percent(removed_rows, initial_rows).alias("removed_pct"),
        (initial_rows - removed_rows).alias("final_rows"),
    ]


def build_cleaning_audit(plays: DataFrame) -> DataFrame:
    """Return a single audit row with dropped play counts by reason and the final track count."""
    valid_track = when(is_valid(), col(TRACK))
    return plays.agg(*cleaning_counts(), count_distinct(valid_track).alias("gold_rows"))
