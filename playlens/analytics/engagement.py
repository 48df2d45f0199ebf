"""Dashboard chart datasets covering the drivers and distribution of the engagement score."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from playlens.functions.numeric import correlation, null_to_zero, round_for_comparison
from playlens.operators.frames import create_local_frame, union_all
from playlens.operators.histogram import histogram
from playlens.operators.quantiles import summarize
from playlens.operators.ranking import top_k
from playlens.schemas import CATEGORY, FEATURES, LABELS, SCORE, TRACK

COMPONENT_SCORES = (
    "completion_rate_score",
    "skip_resistance_score",
    "context_preference_score",
    "consistency_score",
    "platform_appeal_score",
    "popularity_score",
)
MAIN_SCORES = (*COMPONENT_SCORES[:3], SCORE)
NUMERIC_COLUMNS = (*FEATURES, "completion_rate_std", SCORE)

# Maps gold columns to their headers in the per-track export for BI tools.
EXPORT_HEADERS = {
    "track_uri": "Track_URI",
    "track_name_first": "Track_Name",
    "artist_name_first": "Artist_Name",
    "final_engagement_score": "Engagement_Score",
    "engagement_category": "Engagement_Category",
    "completion_rate_score": "Completion_Rate",
    "skip_resistance_score": "Skip_Resistance",
    "context_preference_score": "Context_Preference",
    "total_plays": "Total_Plays",
    "popularity_score": "Popularity_Score",
    "data_split": "Data_Split",
}

WHISKER_IQR_MULTIPLIER = 1.5


def _filter_scored_tracks(gold: DataFrame) -> DataFrame:
    return gold.filter(isnotnull(SCORE))


def summarize_features_by_category(gold: DataFrame) -> DataFrame:
    """Compute the mean, exact median and standard deviation of each component score per label."""
    group_keys = ["feature", CATEGORY]
    feature_values = gold.unpivot(CATEGORY, list(COMPONENT_SCORES), "feature", "value")
    statistics = summarize(
        feature_values,
        group_keys,
        "value",
        {"median_value": 0.5},
        count("*").alias("tracks"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    all_groups = create_local_frame(
        gold.sparkSession,
        product(COMPONENT_SCORES, LABELS),
        dict.fromkeys(group_keys, "string"),
    )
    return all_groups.join(statistics, group_keys, "left").select(
        *group_keys,
        null_to_zero("tracks").alias("tracks"),
        null_to_zero("mean_value").alias("mean_value"),
        "median_value",
        "std_value",
    )


def _compute_pairwise_correlations(
    gold: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    observations = [
        struct(
            lit(column_a).alias("column_a"),
            lit(column_b).alias("column_b"),
            col(column_a).cast("double").alias("a"),
            col(column_b).cast("double").alias("b"),
        )
        for column_a, column_b in pairs
    ]
    group_keys = ["column_a", "column_b"]
    all_pairs = create_local_frame(
        gold.sparkSession, pairs, dict.fromkeys(group_keys, "string")
    )
    by_pair = union_all([gold.select(inline(array(*observations))), all_pairs]).groupBy(
        group_keys
    )
    return by_pair.agg(
        count_if(isnotnull("a") & isnotnull("b")).alias("track_count"),
        correlation("a", "b").alias("correlation"),
    )


def compute_score_correlations(gold: DataFrame) -> DataFrame:
    """Rank the numeric columns by their correlation with the engagement score."""
    correlations = _compute_pairwise_correlations(
        gold, [(name, SCORE) for name in NUMERIC_COLUMNS]
    )
    num_columns = len(NUMERIC_COLUMNS)
    return top_k(
        correlations,
        num_columns,
        round_for_comparison("correlation").desc_nulls_last(),
        "column_a",
    ).select(
        col("column_a").alias("column_name"),
        "track_count",
        "correlation",
        "place",
        (col("place") <= 10).alias("in_top_ten"),
        (col("place") > num_columns - 5).alias("in_bottom_five"),
    )


def correlation_matrix(
    gold: DataFrame, columns: Sequence[str] = MAIN_SCORES
) -> DataFrame:
    """Return the correlation of every ordered column pair, computing symmetric pairs only once."""
    upper_triangle = _compute_pairwise_correlations(
        gold, list(combinations_with_replacement(columns, 2))
    )
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    symmetric_pairs = array_distinct(
        array(struct("column_a", "column_b"), swapped_pair)
    )
    return upper_triangle.select(inline(symmetric_pairs), "correlation")


def get_top_and_bottom_tracks(
    gold: DataFrame, top_n: int = 20, bottom_n: int = 10
) -> DataFrame:
    """Return the highest- and lowest-scoring tracks, breaking ties by track key."""
    tracks = _filter_scored_tracks(gold).select(
        TRACK, "track_name_first", "artist_name_first", SCORE, "total_plays", CATEGORY
    )
    top_tracks = top_k(tracks, top_n, desc(SCORE), TRACK)
    bottom_tracks = top_k(tracks, bottom_n, SCORE, TRACK)
    return top_tracks.select(lit("top").alias("list_name"), "*").unionByName(
        bottom_tracks.select(lit("bottom").alias("list_name"), "*")
    )


def top_artists(gold: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` artists with the highest mean track score."""
    by_artist = _filter_scored_tracks(gold).groupBy("artist_name_first")
    artist_scores = by_artist.agg(
        avg(SCORE).alias("mean_score"), count("*").alias("tracks")
    )
    return top_k(
        artist_scores, k, round_for_comparison("mean_score").desc(), "artist_name_first"
    )


def score_histogram(gold: DataFrame, bins: int = 30) -> DataFrame:
    """Build a histogram of scores with equal-width bins from 0 to 1."""
    scores = gold.select(SCORE, lit(0.0).alias("lo"), lit(1.0).alias("hi"))
    return histogram(scores, [], SCORE, bins).withColumnRenamed("rows", "tracks")


def score_box_stats(gold: DataFrame) -> DataFrame:
    """Compute score box plot statistics per label: exact quartiles, whiskers and outlier count."""
    score = col(SCORE)
    q1 = col("q1_score")
    q3 = col("q3_score")
    probabilities = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}
    quartiles = summarize(gold, [CATEGORY], SCORE, probabilities)
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_low_outlier = score < q1 - max_whisker_length
    is_high_outlier = score > q3 + max_whisker_length
    # The quartiles are safe to broadcast: one row for each of the three labels.
    return (
        _filter_scored_tracks(gold)
        .join(broadcast(quartiles), CATEGORY)
        .groupBy(quartiles.columns)
        .agg(
            count("*").alias("tracks"),
            least(F.min(when(~is_low_outlier, score)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, score)), q3).alias("whisker_high"),
            count_if(is_low_outlier | is_high_outlier).alias("outliers"),
        )
        .select(
            CATEGORY,
            "tracks",
            *probabilities,
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def plays_versus_score(gold: DataFrame) -> DataFrame:
    """Aggregate plays versus score into weighted scatter plot points to avoid sampling tracks."""
    score_bin = (
        floor(round_for_comparison(100 * col(SCORE))).cast("int").alias("score_step")
    )
    by_point = _filter_scored_tracks(gold).groupBy("total_plays", score_bin, CATEGORY)
    return by_point.agg(count("*").alias("tracks"), avg(SCORE).alias("mean_score"))


def build_track_export(gold: DataFrame) -> DataFrame:
    """Build the per-track dataset for BI tools."""
    return gold.select(
        *[col(name).alias(header) for name, header in EXPORT_HEADERS.items()]
    )
