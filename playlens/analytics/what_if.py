"""What-if analysis of engagement labels under additional plays or different settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)

from playlens.config import DEFAULTS, EngagementSettings
from playlens.functions.labels import label_counts
from playlens.layers.gold import (
    CatalogueScale,
    categorize_score,
    score_without_platform,
    score_tracks,
    aggregate_track_totals,
)
from playlens.layers.incremental import merge_totals, aggregate_mergeable_totals
from playlens.layers.silver import completion_rate
from playlens.schemas import CATEGORY, SCORE, TRACK
from playlens.session import map_concurrently
from playlens.sources.scratch import materialize_as_parquet

SONG_LENGTHS_MS = (180_000, 210_000, 240_000)
THRESHOLD_PERCENTS = ((70, 40), (75, 45), (80, 50))


def simulate_label_changes(
    history: DataFrame,
    new_plays: DataFrame,
    settings: EngagementSettings = DEFAULTS.engagement,
) -> DataFrame:
    """Count tracks by their labels before and after appending raw `new_plays` to `history`."""
    baseline_totals = materialize_as_parquet(
        aggregate_mergeable_totals(history, settings, names=False)
    )
    added_totals = aggregate_mergeable_totals(new_plays, settings, names=False)
    merged_totals = materialize_as_parquet(merge_totals(baseline_totals, added_totals))
    baseline_scores = score_tracks(baseline_totals, settings).select(
        TRACK, col(CATEGORY).alias("category_before"), col(SCORE).alias("score_before")
    )
    return (
        score_tracks(merged_totals, settings)
        .join(baseline_scores, TRACK, "left")
        .fillna({"category_before": "none"})
        .groupBy("category_before", col(CATEGORY).alias("category_after"))
        .agg(
            count("*").alias("tracks"),
            count_if(col("added_plays") > 0).alias("replayed_tracks"),
            avg("score_before").alias("mean_score_before"),
            avg(SCORE).alias("mean_score_after"),
        )
    )


def sweep_settings(
    plays: DataFrame,
    song_lengths: Sequence[int] = SONG_LENGTHS_MS,
    threshold_percents: Sequence[tuple[int, int]] = THRESHOLD_PERCENTS,
    settings: EngagementSettings = DEFAULTS.engagement,
) -> DataFrame:
    """Compute label counts for each song length and (high, medium) threshold pair in one scan.

    `changed_tracks` counts the tracks whose label differs from the baseline under `settings`.
    """
    scores = _compute_scores_by_song_length(
        plays, sorted({settings.song_ms, *song_lengths}), settings
    )
    baseline_category = categorize_score(
        col(f"score_{settings.song_ms}"),
        settings.high_threshold,
        settings.medium_threshold,
    )

    def build_variant_struct(song_ms: int, high_pct: int, medium_pct: int) -> Column:
        category = categorize_score(
            col(f"score_{song_ms}"), high_pct / 100, medium_pct / 100
        )
        return struct(
            lit(song_ms).alias("song_ms"),
            lit(high_pct).alias("high_pct"),
            lit(medium_pct).alias("medium_pct"),
            *label_counts(category),
            count_if(category != baseline_category).alias("changed_tracks"),
        )

    variants = [
        build_variant_struct(song_ms, *pair)
        for song_ms in song_lengths
        for pair in threshold_percents
    ]
    return scores.agg(array(*variants).alias("variants")).select(inline("variants"))


def _compute_scores_by_song_length(
    plays: DataFrame, song_lengths: Sequence[int], settings: EngagementSettings
) -> DataFrame:
    completion_aggs = [
        agg_func(completion_rate("ms_played", song_ms)).alias(f"{name}_{song_ms}")
        for song_ms in song_lengths
        for name, agg_func in (("mean", avg), ("std", stddev_samp))
    ]
    totals = materialize_as_parquet(
        aggregate_track_totals(plays, settings, completion_aggs)
    )

    def build_score_column(song_ms: int) -> Column:
        base_score = score_without_platform(f"mean_{song_ms}", f"std_{song_ms}")
        return (
            CatalogueScale.of(totals, base_score)
            .final_score(base_score)
            .alias(f"score_{song_ms}")
        )

    return totals.select(
        *map_concurrently(plays.sparkSession, build_score_column, song_lengths)
    )
