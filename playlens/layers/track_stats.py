"""Descriptive statistics of each track's plays, including exact medians."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, year

from playlens.config import DEFAULTS, EngagementSettings
from playlens.functions.numeric import true_fraction
from playlens.layers.gold import aggregate_track_totals
from playlens.layers.silver import completion_rate, enrich_plays, vocabulary
from playlens.operators.quantiles import quantile, skewed_distribution
from playlens.operators.skew import find_hot_keys
from playlens.schemas import TRACK
from playlens.sources.scratch import materialize_as_parquet


def _compute_medians(silver: DataFrame, totals: DataFrame, song_ms: int) -> DataFrame:
    hot_keys = find_hot_keys(totals.select(TRACK, col("total_plays").alias("count")))
    durations = skewed_distribution(silver, [TRACK], "ms_played", hot_keys)
    return durations.groupBy(TRACK).agg(
        quantile("ms_played", 0.5).alias("ms_played_median"),
        quantile(completion_rate("ms_played", song_ms), 0.5).alias(
            "completion_rate_median"
        ),
    )


def compute_play_statistics(
    plays: DataFrame, settings: EngagementSettings = DEFAULTS.engagement
) -> DataFrame:
    """Summarize raw plays per track: time range, duration stats, behaviour rates and diversity."""
    extra_aggs = [
        F.min("ms_played").alias("ms_played_min"),
        F.max("ms_played").alias("ms_played_max"),
        avg("individual_engagement_score").alias("avg_individual_engagement"),
        true_fraction("skipped").alias("skip_rate"),
        true_fraction("shuffle").alias("shuffle_rate"),
        vocabulary(plays, "reason_start").count().alias("start_reason_diversity"),
    ]
    totals = materialize_as_parquet(aggregate_track_totals(plays, settings, extra_aggs))
    medians = _compute_medians(enrich_plays(plays, settings), totals, settings.song_ms)
    return totals.join(medians, TRACK).select(
        TRACK,
        "total_plays",
        "ts_min",
        "ts_max",
        year("ts_min").alias("year_min"),
        year("ts_max").alias("year_max"),
        "ms_played_mean",
        "ms_played_median",
        "ms_played_std",
        "ms_played_min",
        "ms_played_max",
        col("completion_rate_score").alias("completion_rate_mean"),
        "completion_rate_median",
        "completion_rate_std",
        "avg_individual_engagement",
        "skip_rate",
        "shuffle_rate",
        "weekend_listening_rate",
        "platform_diversity",
        "start_reason_diversity",
        "hour_variability",
    )
