"""Gold: one row per track with its features, engagement score, label and split.

Gold is built in two steps. `aggregate_track_totals` computes per-track aggregates and is the only
step that reads the plays. `score_tracks` adds the columns that need catalogue-wide statistics.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_samp,
    when,
    year,
)

from playlens.config import DEFAULTS, EngagementSettings
from playlens.functions.numeric import (
    null_to_zero,
    percent,
    round_for_comparison,
    true_fraction,
    total,
)
from playlens.layers.names import get_earliest_names
from playlens.layers.silver import enrich_plays, vocabulary
from playlens.operators.distinct import Vocabulary
from playlens.operators.frames import row_count
from playlens.schemas import CATEGORY, SCORE, SPLIT, STORED_GOLD, TRACK
from playlens.sources.scratch import materialize_as_parquet

# The weight of each component in the raw engagement score.
SCORE_WEIGHTS = {
    "completion_rate_score": 0.35,
    "skip_resistance_score": 0.25,
    "context_preference_score": 0.20,
    "consistency_score": 0.10,
    "platform_appeal_score": 0.10,
}
_PLATFORM_WEIGHT = SCORE_WEIGHTS["platform_appeal_score"]

# Raw score differences below this are floating-point error caused by summation order.
_SCORE_TOLERANCE = 1e-13


def aggregate_track_totals(
    plays: DataFrame,
    settings: EngagementSettings,
    extra_aggs: Sequence[Column] = (),
    platforms: Vocabulary | None = None,
) -> DataFrame:
    """Aggregate valid plays per track in one shuffle. `extra_aggs` may use silver columns.

    Every aggregate has a small buffer, so partial aggregation reduces hot keys before the shuffle.
    """
    platforms = platforms or vocabulary(plays, "platform")
    by_track = enrich_plays(plays, settings).groupBy(TRACK)
    return by_track.agg(
        count("*").alias("total_plays"),
        avg("completion_rate").alias("completion_rate_score"),
        stddev_samp("completion_rate").alias("completion_rate_std"),
        avg("skip_resistance").alias("skip_resistance_score"),
        avg("context_score").alias("context_preference_score"),
        true_fraction("is_weekend").alias("weekend_listening_rate"),
        stddev_samp("hour").alias("hour_variability"),
        avg("ms_played").alias("ms_played_mean"),
        stddev_samp("ms_played").alias("ms_played_std"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        platforms.count().alias("platform_diversity"),
        *extra_aggs,
    )


def _consistency_score(completion_std_col: str) -> Column:
    return 1 / (1 + null_to_zero(completion_std_col))


def score_without_platform(
    completion_col: str = "completion_rate_score",
    completion_std_col: str = "completion_rate_std",
) -> Column:
    """Compute the raw score from track totals, excluding the platform component."""
    components = {
        "completion_rate_score": col(completion_col),
        "skip_resistance_score": col("skip_resistance_score"),
        "context_preference_score": col("context_preference_score"),
        "consistency_score": _consistency_score(completion_std_col),
    }
    return total(SCORE_WEIGHTS[name] * value for name, value in components.items())


@dataclass(frozen=True)
class CatalogueScale:
    """The four catalogue-wide bounds used to normalize track scores."""

    most_plays: int = 1
    most_platforms: int = 1
    lowest_raw: float = 0.0
    highest_raw: float = 0.0

    @classmethod
    def of(cls, totals: DataFrame, base_score: Column) -> "CatalogueScale":
        """Compute the bounds from track totals, whose `score_without_platform` is `base_score`.

        The raw score depends on the maximum platform count. Tracks with equal counts share the same
        platform component, so grouping by count yields all four bounds in a single pass.
        """
        stats_by_platform_count = totals.groupBy("platform_diversity").agg(
            F.max("total_plays").alias("plays"),
            array(F.min(base_score), F.max(base_score)).alias("extremes"),
        )
        rows = stats_by_platform_count.collect()
        if not rows:
            return cls()
        max_platforms = max(row.platform_diversity for row in rows)
        raw_scores = [
            bound + _PLATFORM_WEIGHT * (row.platform_diversity / max_platforms)
            for row in rows
            for bound in row.extremes
        ]
        return cls(
            max(row.plays for row in rows),
            max_platforms,
            min(raw_scores),
            max(raw_scores),
        )

    def platform_appeal(self) -> Column:
        return col("platform_diversity") / self.most_platforms

    def popularity(self) -> Column:
        return log1p("total_plays") / log1p(lit(self.most_plays))

    def final_score(self, base_score: Column) -> Column:
        """Min-max normalize the raw score to [0, 1]; null if all tracks have the same score."""
        if math.isclose(
            self.lowest_raw, self.highest_raw, rel_tol=0, abs_tol=_SCORE_TOLERANCE
        ):
            return lit(None).cast("double")
        raw = base_score + _PLATFORM_WEIGHT * self.platform_appeal()
        return round_for_comparison(
            (raw - self.lowest_raw) / (self.highest_raw - self.lowest_raw)
        )


def categorize_score(
    score: Column, high_threshold: float, medium_threshold: float
) -> Column:
    """Map a final score to its label. Thresholds are inclusive, and a null score is Low."""
    label = when(score >= high_threshold, "High").when(
        score >= medium_threshold, "Medium"
    )
    return label.otherwise("Low")


def _assign_split(first_year: Column, settings: EngagementSettings) -> Column:
    return (
        when(first_year.isin(list(settings.train_years)), "train")
        .when(first_year.isin(list(settings.validation_years)), "validation")
        .when(first_year.isin(list(settings.test_years)), "test")
        .otherwise("unknown")
    )


def score_tracks(
    totals: DataFrame, settings: EngagementSettings = DEFAULTS.engagement
) -> DataFrame:
    """Add scores, label and split to `totals`, which is read twice and should be materialized."""
    base_score = score_without_platform()
    scale = CatalogueScale.of(totals, base_score)
    scored = totals.withColumns(
        {
            "consistency_score": _consistency_score("completion_rate_std"),
            "platform_appeal_score": scale.platform_appeal(),
            "popularity_score": scale.popularity(),
            SCORE: scale.final_score(base_score),
            SPLIT: _assign_split(year("ts_min"), settings),
        }
    )
    label = categorize_score(
        col(SCORE), settings.high_threshold, settings.medium_threshold
    )
    return scored.withColumn(CATEGORY, label)


def build_gold(
    plays: DataFrame,
    settings: EngagementSettings = DEFAULTS.engagement,
    *,
    names: bool = True
) -> DataFrame:
    """Build the gold table from raw plays. `names=False` skips aggregating the name columns."""
    totals = aggregate_track_totals(plays, settings)
    if names:
        totals = totals.join(get_earliest_names(plays), TRACK)
    gold = score_tracks(materialize_as_parquet(totals), settings)
    return gold.select(*[name for name in STORED_GOLD if name in gold.columns])


def compute_label_distribution(gold: DataFrame) -> DataFrame:
    """Count tracks per split and label to check class balance, with `all` rows for totals."""
    counts = gold.groupBy(SPLIT, CATEGORY).count()
    cube = (
        counts.cube(SPLIT, CATEGORY).agg(F.sum("count").alias("tracks")).fillna("all")
    )
    # The maximum count within a split is its `all` subtotal.
    return cube.withColumns(
        {
            "pct_of_all": percent("tracks", row_count(gold)),
            "pct_of_split": percent(
                "tracks", F.max("tracks").over(Window.partitionBy(SPLIT))
            ),
        }
    )
