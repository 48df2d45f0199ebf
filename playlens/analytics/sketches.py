"""Approximate aggregates using fixed-size sketches, for fast profiling of very large play logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from playlens.analytics.profile import (
    CATALOGUE_COLUMNS,
    aggregate_by_artist,
    get_top_artists,
)
from playlens.config import DEFAULTS
from playlens.functions.numeric import null_to_zero
from playlens.layers.silver import completion_rate
from playlens.operators.frames import create_local_frame
from playlens.schemas import TRACK
from playlens.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Keep per-track sketches smaller: every task shuffles its sketch for a hot key to the same reducer.
TRACK_MEDIAN_ACCURACY = 200
# The count error for a frequent item is less than 0.03% of the total row count.
TRACKED_ARTISTS = 10_000


def estimate_catalogue_counts(plays: DataFrame) -> DataFrame:
    """Estimate distinct track, artist and album counts per year and overall (period `all`).

    Estimates depend only on the set of values, not on row order, duplicates or partitioning.
    """
    # Hash the values first: the sketch ignores empty strings, which are valid names here.
    sketches = [
        hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, column in CATALOGUE_COLUMNS.items()
    ]
    by_year = plays.groupBy(year("ts").cast("string").alias("period_name"))
    yearly_sketches = materialize(
        by_year.agg(count("*").alias("play_count"), *sketches)
    )
    overall_sketches = yearly_sketches.agg(
        lit("all").alias("period_name"),
        null_to_zero(F.sum("play_count")).alias("play_count"),
        *[hll_union_agg(name).alias(name) for name in CATALOGUE_COLUMNS],
    )
    period_sketches = yearly_sketches.dropna(subset="period_name").unionByName(
        overall_sketches
    )
    # An unmerged sketch's estimate depends on update order. Union each sketch with itself so the
    # estimate depends only on its registers.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name)) for name in CATALOGUE_COLUMNS
    }
    return period_sketches.withColumns(estimates)


def estimate_duration_quartiles(plays: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of play duration per platform."""
    quartiles = percentile_approx("ms_played", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        plays.dropna(subset=["platform", "ms_played"])
        .groupBy("platform")
        .agg(
            count("*").alias("durations"),
            F.min("ms_played").alias("min_ms"),
            quartiles[0].alias("q1_ms"),
            quartiles[1].alias("median_ms"),
            quartiles[2].alias("q3_ms"),
            F.max("ms_played").alias("max_ms"),
        )
    )


def estimate_track_medians(
    silver: DataFrame, song_ms: int = DEFAULTS.engagement.song_ms
) -> DataFrame:
    """Estimate the median play duration and completion rate per track."""
    medians = silver.groupBy(TRACK).agg(
        count("*").alias("total_plays"),
        percentile_approx("ms_played", 0.5, TRACK_MEDIAN_ACCURACY).alias(
            "ms_played_median"
        ),
    )
    completion = completion_rate("ms_played_median", song_ms)
    return medians.withColumn("completion_rate_median", completion)


def estimate_top_artists(
    plays: DataFrame, k: int = 15, max_items_tracked: int = TRACKED_ARTISTS
) -> DataFrame:
    """Estimate the `k` most played artists with a frequent-items sketch.

    This avoids a shuffle by artist name. Falls back to exact counts if fewer than `k` artists
    exceed the sketch's error bound.
    """
    sketch = call_function(
        "approx_top_k", col("artist_name"), lit(k), lit(max_items_tracked)
    )
    frequent_items = plays.dropna(subset="artist_name").agg(sketch).first()[0] or []
    if len(frequent_items) < k:
        exact_top_k = get_top_artists(aggregate_by_artist(plays), k)
        return exact_top_k.select(
            "place", "artist_name", col("play_count").alias("estimated_plays")
        )
    ranked = sorted(frequent_items, key=lambda entry: (-entry["count"], entry["item"]))
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    schema = {"place": "int", "artist_name": "string", "estimated_plays": "bigint"}
    return create_local_frame(plays.sparkSession, rows, schema)
