"""Data profiling for raw, uncleaned plays, including duplicates and anomalous durations.

Most reports start from the output of `aggregate_plays`. An aggregate grouped by several columns
can be reused by any report that needs one of them, so the whole profile can share a scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    year,
)

from playlens.config import DEFAULTS
from playlens.functions.numeric import MS_PER_MINUTE, null_to_zero, percent
from playlens.functions.text import truncate_label
from playlens.operators.frames import create_single_row_frame, row_count, with_scalars
from playlens.operators.histogram import histogram, value_range
from playlens.operators.ordered import running_total
from playlens.operators.quantiles import quantile, value_counts
from playlens.operators.ranking import top_k
from playlens.schemas import PLAY_FIELDS, TRACK, Schema
from playlens.sources.scratch import materialize

CATALOGUE_COLUMNS = {"tracks": TRACK, "artists": "artist_name", "albums": "album_name"}
CHART_LABEL_LENGTH = 20


def aggregate_plays(plays: DataFrame, *group_keys: str) -> DataFrame:
    """Compute mergeable aggregates grouped by any of the play columns, `year` and `hour`.

    Spark prunes the aggregates and input columns that a downstream report does not use.
    """
    with_time_parts = plays.withColumns({"year": year("ts"), "hour": hour("ts")})
    return with_time_parts.groupBy(*group_keys).agg(
        count("*").alias("plays"),
        F.sum(col("ms_played").cast("double")).alias("ms_sum"),
        count_if("skipped").alias("skipped_true"),
        count_if("shuffle").alias("shuffle_true"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[count(name).alias(f"{name}_filled") for name in PLAY_FIELDS],
    )


def _total_plays() -> Column:
    return null_to_zero(F.sum("plays"))


def _play_pct(play_aggs: DataFrame) -> Column:
    return percent("play_count", play_aggs.agg(_total_plays()).scalar()).alias(
        "play_pct"
    )


def _to_minutes(mean_ms: Column) -> Column:
    return (mean_ms / MS_PER_MINUTE).alias("mean_minutes")


def _mean_minutes() -> Column:
    return _to_minutes(try_divide(F.sum("ms_sum"), F.sum("ms_played_filled")))


def _flag_rate(flag: str) -> Column:
    return try_divide(F.sum(f"{flag}_true"), F.sum(f"{flag}_filled"))


def summarize_listening_by(
    play_aggs: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute play count, mean listening time and `extra_aggs` per non-null value of `column`."""
    grouped = play_aggs.dropna(subset=column).groupBy(column)
    return grouped.agg(_total_plays().alias("play_count"), _mean_minutes(), *extra_aggs)


def aggregate_by_artist(plays: DataFrame) -> DataFrame:
    """Compute play count and mean listening time per artist."""
    by_artist = plays.dropna(subset="artist_name").groupBy("artist_name")
    return by_artist.agg(count("*").alias("play_count"), _to_minutes(avg("ms_played")))


def compute_catalogue_size(plays: DataFrame, artist_aggs: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of tracks, artists and albums.

    The artist count comes from `artist_aggs`, the output of `aggregate_by_artist`.
    """

    # Single-column scans are cheaper than a multi-distinct aggregate, which expands every row once
    # per column.
    def count_distinct(column: str) -> Column:
        return row_count(plays.select(column).dropna().distinct())

    counts = count_distinct(TRACK), row_count(artist_aggs), count_distinct("album_name")
    return create_single_row_frame(
        plays.sparkSession, dict(zip(CATALOGUE_COLUMNS, counts))
    )


def build_overview(play_aggs: DataFrame, catalogue_size: DataFrame) -> DataFrame:
    """Return one row with the play count, time range and `compute_catalogue_size` counts.

    `play_aggs` may be grouped by any columns.
    """
    overview = play_aggs.agg(
        _total_plays().alias("total_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return with_scalars(overview, catalogue_size)


def profile_columns(play_aggs: DataFrame, schema: Schema) -> DataFrame:
    """Report the stored data type and null count of each play column.

    `play_aggs` may be grouped by any columns.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(schema[name]).alias("data_type"),
            null_to_zero(F.sum(f"{name}_filled")).alias("non_null_count"),
        )
        for name in PLAY_FIELDS
    ]
    missing_count = col("rows") - col("non_null_count")
    return (
        play_aggs.agg(
            _total_plays().alias("rows"), array(*column_stats).alias("columns")
        )
        .select("rows", inline("columns"))
        .withColumns(
            {
                "missing_count": missing_count,
                "missing_pct": percent(missing_count, "rows"),
                "has_missing": missing_count > 0,
            }
        )
        .drop("rows")
    )


def platform_usage(play_aggs: DataFrame) -> DataFrame:
    """Compute each platform's share of all plays, listening time, and skip and shuffle rates.

    The grouping keys of `play_aggs` must include `platform`.
    """
    rates = _flag_rate("skipped").alias("skip_rate"), _flag_rate("shuffle").alias(
        "shuffle_rate"
    )
    return summarize_listening_by(play_aggs, "platform", *rates).select(
        "platform",
        "play_count",
        _play_pct(play_aggs),
        "mean_minutes",
        "skip_rate",
        "shuffle_rate",
    )


def summarize_yearly_listening(play_aggs: DataFrame) -> DataFrame:
    """Compute each year's play count, share of all plays and skip rate.

    The grouping keys of `play_aggs` must include `year`.
    """
    yearly_stats = summarize_listening_by(
        play_aggs, "year", (100 * _flag_rate("skipped")).alias("skip_pct")
    )
    return yearly_stats.select("year", "play_count", _play_pct(play_aggs), "skip_pct")


def build_summary(
    play_aggs: DataFrame,
    catalogue_size: DataFrame,
    song_ms: int = DEFAULTS.engagement.song_ms,
) -> DataFrame:
    """Return one row of headline metrics from play aggregates and `compute_catalogue_size` output.

    The grouping keys of `play_aggs` must include `year`.
    """
    year_summary = summarize_listening_by(play_aggs, "year").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count("*").alias("years"),
        max_by("year", struct("play_count", -col("year"))).alias("peak_year"),
        avg("play_count").alias("mean_plays_per_year"),
    )
    listening_stats = play_aggs.agg(
        _total_plays().alias("total_plays"),
        _mean_minutes(),
        (100 * (1 - _flag_rate("skipped"))).alias("skip_resistance_pct"),
        (100 * (1 - _flag_rate("shuffle"))).alias("intentional_pct"),
    )
    return with_scalars(
        with_scalars(year_summary, listening_stats), catalogue_size
    ).select(
        "total_plays",
        "tracks",
        "artists",
        "first_year",
        "last_year",
        "years",
        "mean_minutes",
        percent("mean_minutes", lit(song_ms / MS_PER_MINUTE)).alias("completion_pct"),
        "skip_resistance_pct",
        "intentional_pct",
        "peak_year",
        "mean_plays_per_year",
    )


def get_top_artists(artist_aggs: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` most played artists from `aggregate_by_artist`, with short chart labels."""
    top_artists = top_k(artist_aggs, k, desc("play_count"), "artist_name")
    return top_artists.withColumn(
        "chart_label", truncate_label(col("artist_name"), CHART_LABEL_LENGTH)
    )


def get_top_reasons(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent start reasons and the `k` most frequent end reasons."""
    reasons = plays.select(
        col("reason_start").alias("start"), col("reason_end").alias("end")
    )
    by_reason = reasons.unpivot([], None, "reason_kind", "reason").groupBy(
        "reason_kind", "reason"
    )
    counts = materialize(by_reason.agg(count("*").alias("play_count")))
    total_plays = counts.agg(F.sum("play_count") / len(reasons.columns)).scalar()
    rank_window = Window.partitionBy("reason_kind").orderBy(
        desc("play_count"), "reason"
    )
    return (
        counts.dropna(subset="reason")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("reason_kind", "place", "reason", "play_count")
        .withColumn("play_pct", percent("play_count", total_plays))
    )


def count_by_duration(plays: DataFrame) -> DataFrame:
    """Return the number of plays per duration in a `rows` column."""
    return value_counts(plays, [], "ms_played")


def _mean_duration() -> Column:
    return try_divide(
        F.sum(col("ms_played").cast("double") * col("rows")), F.sum("rows")
    )


def summarize_durations(duration_counts: DataFrame, play_aggs: DataFrame) -> DataFrame:
    """Return one row with exact duration quartiles and the shuffle and skip rates.

    `duration_counts` comes from `count_by_duration`; `play_aggs` may be grouped by any columns.
    """
    median = quantile("ms_played", 0.5)
    statistics = running_total(duration_counts, [], ["ms_played"], "rows").agg(
        null_to_zero(F.sum("rows")).alias("durations"),
        F.min("ms_played").alias("min_ms"),
        quantile("ms_played", 0.25).alias("q1_ms"),
        median.alias("median_ms"),
        _mean_duration().alias("mean_ms"),
        quantile("ms_played", 0.75).alias("q3_ms"),
        F.max("ms_played").alias("max_ms"),
        (median / MS_PER_MINUTE).alias("median_minutes"),
        _to_minutes(_mean_duration()),
    )
    rates = play_aggs.agg(100 * _flag_rate("shuffle"), 100 * _flag_rate("skipped"))
    return with_scalars(statistics, rates.toDF("shuffle_pct", "skip_pct"))


def build_duration_histogram(duration_counts: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram in minutes from `count_by_duration`, with a mean marker."""
    range_aggs = [
        *value_range("ms_played", MS_PER_MINUTE / 2),
        _to_minutes(_mean_duration()),
    ]
    with_bounds = with_scalars(duration_counts, duration_counts.agg(*range_aggs))
    bin_counts = histogram(
        with_bounds, ["mean_minutes"], "ms_played", bins, settle=False, weight="rows"
    )
    return bin_counts.select(
        "bin_no",
        (col("bin_from") / MS_PER_MINUTE).alias("from_minutes"),
        (col("bin_to") / MS_PER_MINUTE).alias("to_minutes"),
        col("rows").alias("play_count"),
        "mean_minutes",
    )
