"""Compute model features for new plays at scoring time.

The formulas intentionally differ from the gold layer's: they require neither cleaning nor the full
catalogue, and tolerate missing columns. `compute_feature_skew` measures the resulting
training-serving skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    inline,
    isnotnull,
    lit,
    log1p,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from playlens.config import DEFAULTS
from playlens.functions.numeric import cap_at_one, holds, null_to_zero, true_fraction
from playlens.functions.times import is_weekend
from playlens.layers.silver import completion_rate
from playlens.operators.distinct import Vocabulary
from playlens.operators.frames import create_local_frame
from playlens.schemas import FEATURES, PLAY_FIELDS, TRACK
from playlens.sources.scratch import materialize

ASSUMED_PLATFORMS = 6
# Default feature values to use when an optional play column is missing.
MISSING_COLUMN_DEFAULTS = {
    "skipped": {"skip_resistance_score": 0.8},
    "shuffle": {"context_preference_score": 0.3},
    "platform": {"platform_appeal_score": 0.3},
    "ts": {"weekend_listening_rate": 0.3, "hour_variability": 0.5},
}
SKEW_TOLERANCE = 1e-6


def has_negative_duration() -> Column:
    """Flag plays with a negative duration, which cannot be scored. Null durations are valid."""
    return holds(col("ms_played") < 0)


def _aggregate_track_features(
    plays_df: DataFrame, group_keys: Sequence[str], platform_count: Column, song_ms: int
) -> DataFrame:
    """Compute all features except popularity, which depends on the other tracks in the batch."""
    aggregates_df = (
        plays_df.dropna(subset=TRACK)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("total_plays"),
            avg("ms_played").alias("ms_played_mean"),
            stddev_samp("ms_played").alias("ms_played_std"),
            true_fraction(~holds(col("skipped"))).alias("skip_resistance_score"),
            true_fraction(holds(~col("shuffle"))).alias("context_preference_score"),
            cap_at_one(platform_count / ASSUMED_PLATFORMS).alias(
                "platform_appeal_score"
            ),
            true_fraction(holds(is_weekend("ts"))).alias("weekend_listening_rate"),
            stddev_samp(hour("ts")).alias("hour_variability"),
        )
    )
    coefficient_of_variation = try_divide(
        null_to_zero("ms_played_std"), "ms_played_mean"
    )
    return aggregates_df.withColumns(
        {
            "completion_rate_score": completion_rate("ms_played_mean", song_ms),
            "consistency_score": 1 / (1 + coefficient_of_variation),
        }
    )


def _build_feature_columns(
    max_plays: Column, has_column: Callable[[str], Column]
) -> list[Column]:
    feature_exprs = {name: null_to_zero(name) for name in FEATURES}
    feature_exprs["popularity_score"] = log1p("total_plays") / log1p(max_plays)
    for column, defaults in MISSING_COLUMN_DEFAULTS.items():
        for name, default in defaults.items():
            feature_exprs[name] = when(
                has_column(column), feature_exprs[name]
            ).otherwise(default)
    return [expr.alias(name) for name, expr in feature_exprs.items()]


def compute_batch_features(
    plays_df: DataFrame, song_ms: int = DEFAULTS.engagement.song_ms
) -> DataFrame:
    """Compute per-track features for a batch of raw plays, excluding negative durations."""
    missing_columns = [
        name for name in MISSING_COLUMN_DEFAULTS if name not in plays_df.columns
    ]
    padded_df = plays_df.withColumns(
        {name: lit(None).cast(PLAY_FIELDS[name]) for name in missing_columns}
    )
    platform_count = Vocabulary.of(padded_df, "platform").count()
    valid_df = padded_df.filter(~has_negative_duration())
    tracks_df = materialize(
        _aggregate_track_features(valid_df, [TRACK], platform_count, song_ms)
    )
    max_plays = tracks_df.agg(F.max("total_plays")).scalar()
    feature_columns = _build_feature_columns(
        max_plays, lambda name: lit(name not in missing_columns)
    )
    return tracks_df.select(TRACK, *feature_columns)


def compute_features_per_file(
    records_df: DataFrame, song_ms: int = DEFAULTS.engagement.song_ms
) -> DataFrame:
    """Compute per-track features for validated exports, treating each file as a separate batch."""
    # Each file was parsed from a single value in one task, so its records fit in one partition.
    # Partitioning by file avoids further shuffles for both aggregations and the window.
    partitioned_df = records_df.repartition("file_id")
    group_keys = [
        "file_id",
        TRACK,
        *[f"has_{name}" for name in MISSING_COLUMN_DEFAULTS],
    ]
    tracks_df = _aggregate_track_features(
        partitioned_df, group_keys, count_distinct("platform"), song_ms
    )
    max_plays = F.max("total_plays").over(Window.partitionBy("file_id"))
    feature_columns = _build_feature_columns(max_plays, lambda name: col(f"has_{name}"))
    return tracks_df.select("file_id", TRACK, *feature_columns)


def compute_feature_skew(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compute training-serving skew per feature over the tracks present in both inputs."""
    comparisons = [
        struct(
            lit(name).alias("feature"),
            col(f"training.{name}").cast("double").alias("trained"),
            col(f"scoring.{name}").cast("double").alias("served"),
        )
        for name in FEATURES
    ]
    abs_diff = F.abs(col("trained") - col("served"))
    skew = when(abs_diff >= SKEW_TOLERANCE, abs_diff).otherwise(0.0)
    skew_df = (
        training_df.alias("training")
        .join(scoring_df.alias("scoring"), TRACK)
        .select(inline(array(*comparisons)))
        .filter(isnotnull("trained"))
        .groupBy("feature")
        .agg(
            count("*").alias("compared_tracks"),
            count_if(skew > 0).alias("differing_tracks"),
            avg("trained").alias("mean_training"),
            avg("served").alias("mean_scoring"),
            avg(skew).alias("mean_gap"),
            F.max(skew).alias("max_gap"),
        )
    )
    feature_names_df = create_local_frame(
        training_df.sparkSession, zip(FEATURES), {"feature": "string"}
    )
    return feature_names_df.join(skew_df, "feature", "left").fillna(
        0, ["compared_tracks", "differing_tracks"]
    )
