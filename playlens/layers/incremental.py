"""Incrementally update track totals with new plays, without rescanning historical plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from playlens.config import EngagementSettings
from playlens.functions.numeric import null_to_zero
from playlens.layers.gold import aggregate_track_totals
from playlens.layers.names import get_earliest_names
from playlens.layers.silver import vocabulary
from playlens.schemas import NAME_COLUMNS, TRACK

_MEAN_COLUMNS = (
    "completion_rate_score",
    "skip_resistance_score",
    "context_preference_score",
    "weekend_listening_rate",
    "ms_played_mean",
    "hour_mean",
)
_STDDEV_TO_MEAN_COLUMN = {
    "completion_rate_std": "completion_rate_score",
    "ms_played_std": "ms_played_mean",
    "hour_variability": "hour_mean",
}


def aggregate_mergeable_totals(
    plays: DataFrame, settings: EngagementSettings, *, names: bool = True
) -> DataFrame:
    """Aggregate track totals plus the state needed to merge them: mean hour and platform set."""
    platforms = vocabulary(plays, "platform")
    extra_aggs = [
        avg("hour").alias("hour_mean"),
        platforms.collect().alias("platforms"),
    ]
    totals = aggregate_track_totals(plays, settings, extra_aggs, platforms)
    if names:
        totals = totals.join(get_earliest_names(plays), TRACK)
    return totals.withColumns(
        {"added_plays": col("total_plays"), "change_kind": lit("inserted")}
    )


def _old_col(name: str) -> Column:
    return col(f"old.{name}")


def _new_col(name: str) -> Column:
    return col(f"new.{name}")


def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming track totals into the existing ones, which are treated as earlier.

    `added_plays` and `change_kind` record how the batch changed each track. Standard deviations are
    merged with the Chan-Golub-LeVeque pairwise formula, which avoids catastrophic cancellation.
    """
    old_count = _old_col("total_plays")
    new_count = _new_col("total_plays")
    total_count = old_count + new_count
    platforms = array_union(_old_col("platforms"), _new_col("platforms"))
    merged = {
        "total_plays": total_count,
        "ts_min": least(_old_col("ts_min"), _new_col("ts_min")),
        "ts_max": greatest(_old_col("ts_max"), _new_col("ts_max")),
        "platforms": platforms,
        "platform_diversity": array_size(platforms),
    }
    for mean in _MEAN_COLUMNS:
        merged[mean] = _old_col(mean) + (_new_col(mean) - _old_col(mean)) * (
            new_count / total_count
        )
    for stddev, mean in _STDDEV_TO_MEAN_COLUMN.items():
        sum_squared_deviations = (
            null_to_zero(_old_col(stddev)) ** 2 * (old_count - 1)
            + null_to_zero(_new_col(stddev)) ** 2 * (new_count - 1)
            + (_new_col(mean) - _old_col(mean)) ** 2
            * old_count
            * (new_count / total_count)
        )
        merged[stddev] = sqrt(sum_squared_deviations / (total_count - 1))
    name_cols = [
        f"{name}_first" for name in NAME_COLUMNS if f"{name}_first" in incoming.columns
    ]
    change_kind = when(old_count.isNull(), "inserted").when(new_count.isNull(), "kept")

    # Merged values are null for tracks on only one side of the join, so fall back to that side.
    return (
        existing.alias("old")
        .join(incoming.alias("new"), TRACK, "full")
        .select(
            TRACK,
            *[
                coalesce(_old_col(name), _new_col(name)).alias(name)
                for name in name_cols
            ],
            *[
                coalesce(merged[name], _old_col(name), _new_col(name)).alias(name)
                for name in merged
            ],
            null_to_zero(new_count).alias("added_plays"),
            change_kind.otherwise("updated").alias("change_kind"),
        )
    )
