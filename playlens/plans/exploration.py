"""Queries that profile the raw plays using exact aggregates or approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from playlens.analytics import profile, sketches
from playlens.jobs.explore import explore
from playlens.layers.silver import clean_plays
from playlens.plans.inputs import table
from playlens.sources.workspace import Workspace


def explore_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles of the raw plays and return the summary report."""
    return explore(Workspace.scratch(spark), table(spark, data_dir, "plays"))


def plays_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, time range and catalogue size of the play history."""
    plays_df = table(spark, data_dir, "plays")
    catalogue_size = profile.compute_catalogue_size(
        plays_df, profile.aggregate_by_artist(plays_df)
    )
    return profile.build_overview(profile.aggregate_plays(plays_df), catalogue_size)


def plays_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null rate of each play column."""
    plays_df = table(spark, data_dir, "plays")
    return profile.profile_columns(
        profile.aggregate_plays(plays_df), dict(plays_df.dtypes)
    )


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize share of plays, listening time, and skip and shuffle rates per platform."""
    return profile.platform_usage(
        profile.aggregate_plays(table(spark, data_dir, "plays"), "platform")
    )


def top_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent play start reasons and end reasons."""
    return profile.get_top_reasons(table(spark, data_dir, "plays"))


def play_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact play duration quartiles and the overall shuffle and skip rates."""
    plays_df = table(spark, data_dir, "plays")
    return profile.summarize_durations(
        profile.count_by_duration(plays_df), profile.aggregate_plays(plays_df)
    )


def play_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of play durations with 50 equal-width bins."""
    return profile.build_duration_histogram(
        profile.count_by_duration(table(spark, data_dir, "plays"))
    )


def yearly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play count and skip rate per calendar year."""
    return profile.summarize_yearly_listening(
        profile.aggregate_plays(table(spark, data_dir, "plays"), "year")
    )


def hourly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean listening time by hour of day."""
    return profile.summarize_listening_by(
        profile.aggregate_plays(table(spark, data_dir, "plays"), "hour"), "hour"
    )


def shuffle_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean listening time with shuffle mode on and off."""
    aggregates_df = profile.aggregate_plays(table(spark, data_dir, "plays"), "shuffle")
    return profile.summarize_listening_by(aggregates_df, "shuffle")


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists by play count."""
    return profile.get_top_artists(
        profile.aggregate_by_artist(table(spark, data_dir, "plays"))
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track, artist and album counts per year and overall."""
    return sketches.estimate_catalogue_counts(table(spark, data_dir, "plays"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration quartiles per platform."""
    return sketches.estimate_duration_quartiles(table(spark, data_dir, "plays"))


def approx_track_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median play duration and completion rate per track."""
    return sketches.estimate_track_medians(clean_plays(table(spark, data_dir, "plays")))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists by estimated play count."""
    return sketches.estimate_top_artists(table(spark, data_dir, "plays"))
