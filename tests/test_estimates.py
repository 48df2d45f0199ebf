"""Tests that approximate results are within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from playlens.analytics.sketches import estimate_catalogue_counts, estimate_top_artists
from playlens.evaluation import auc, pairs
from playlens.monitoring.drift import random_reference
from playlens.plans import evaluation, exploration, monitoring
from playlens.plans.catalog import load_reference_sql
from playlens.schemas import FEATURES, PROBABILITY_COLUMNS
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(estimates_df, data_dir, sql):
    """Pair each estimated row with its exact SQL result, using the first column as the join key."""
    join_key = estimates_df.columns[0]
    exact_by_key = {row[join_key]: row for row in run_sql(data_dir, sql)}
    rows = estimates_df.collect()
    assert sorted(row[join_key] for row in rows) == sorted(exact_by_key)
    return [(row, exact_by_key[row[join_key]]) for row in rows]


def assert_near_rank(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) / len(values) <= quantile + 0.01
    assert sum(value <= estimate for value in values) / len(values) >= quantile - 0.01


def test_approx_catalogue_counts_within_tolerance(spark, data_dir):
    sql = """
        SELECT if(grouping(year) = 1, 'all', year::TEXT) AS period_name, count(*) AS plays,
            count(DISTINCT track_uri) AS tracks, count(DISTINCT artist_name) AS artists,
            count(DISTINCT album_name) AS albums
        FROM (SELECT *, year(ts) AS year FROM plays)
        GROUP BY ROLLUP (year) HAVING period_name IS NOT NULL
    """
    for row, exact in pair_with_exact_rows(
        exploration.approx_catalog_counts(spark, data_dir), data_dir, sql
    ):
        assert row.play_count == exact["plays"]
        for name in ("tracks", "artists", "albums"):
            assert row[name] == pytest.approx(exact[name], rel=0.05)


def test_large_catalogue_counts_are_unaffected_by_duplicates_and_partitioning(spark):
    plays_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "make_timestamp_ntz(2020 + id % 2, 1, 1, 0, 0, 0) AS ts",
        "concat('track ', id) AS track_uri",
        "concat('artist ', id div 8) AS artist_name",
        "concat('album ', id div 3) AS album_name",
    )
    baseline = sorted(estimate_catalogue_counts(plays_df).collect())
    with_duplicates = sorted(
        estimate_catalogue_counts(plays_df.union(plays_df).repartition(5)).collect()
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]
    assert baseline[-1][2:] == pytest.approx((30_000, 3_750, 10_000), rel=0.05)


def test_approx_duration_quartiles_within_tolerance(spark, data_dir):
    sql = """
        SELECT platform, list(ms_played) AS durations FROM plays
        WHERE platform IS NOT NULL AND ms_played IS NOT NULL GROUP BY platform
    """
    for row, exact in pair_with_exact_rows(
        exploration.approx_duration_quantiles(spark, data_dir), data_dir, sql
    ):
        values = exact["durations"]
        assert (row.durations, row.min_ms, row.max_ms) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, quantile in (
            (row.q1_ms, 0.25),
            (row.median_ms, 0.5),
            (row.q3_ms, 0.75),
        ):
            assert_near_rank(estimate, values, quantile)


def test_approx_track_medians_within_tolerance(spark, data_dir):
    silver_sql = load_reference_sql("silver_plays")
    sql = f"SELECT track_uri, list(ms_played) AS durations FROM ({silver_sql}) GROUP BY track_uri"
    for row, exact in pair_with_exact_rows(
        exploration.approx_track_medians(spark, data_dir), data_dir, sql
    ):
        assert row.total_plays == len(exact["durations"])
        assert row.completion_rate_median == min(row.ms_played_median / 210_000, 1)
        assert_near_rank(row.ms_played_median, exact["durations"], 0.5)


def test_approx_top_artists_within_tolerance(spark, data_dir):
    artist_rows = run_sql(
        data_dir, "SELECT artist_name FROM plays WHERE artist_name IS NOT NULL"
    )
    exact_counts = Counter(row["artist_name"] for row in artist_rows)
    rows = sorted(exploration.approx_top_artists(spark, data_dir).collect())
    assert [row.place for row in rows] == list(range(1, min(15, len(exact_counts)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.estimated_plays, row.artist_name))
    for row, (_, count_at_rank) in zip(rows, exact_counts.most_common()):
        assert abs(row.estimated_plays - exact_counts[row.artist_name]) <= 0.0005 * len(
            artist_rows
        )
        assert count_at_rank - exact_counts[row.artist_name] <= 0.001 * len(artist_rows)


def test_top_artists_with_uniform_play_counts(spark):
    plays_df = spark.range(0, 96, numPartitions=1).selectExpr(
        "string(id) artist_name", "1 ms_played"
    )
    assert [
        row.estimated_plays for row in estimate_top_artists(plays_df, 15, 15).collect()
    ] == [1] * 15


def test_approx_feature_drift_within_tolerance(spark, data_dir):
    estimates_df = monitoring.approx_feature_drift(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimates_df, data_dir, load_reference_sql("feature_drift_scores")
    ):
        assert row.reference_count == exact["reference_count"]
        assert row.current_count == exact["current_count"]
        assert row.drift_score == pytest.approx(exact["drift_score"], abs=0.005)
        assert row.drifted == (row.drift_score > 0.15)


def test_approx_auc_within_tolerance(spark, data_dir):
    estimates_df = evaluation.approx_auc(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimates_df, data_dir, load_reference_sql("one_vs_rest_auc")
    ):
        assert row.asDict() == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize("crowded_at", [0.0, 0.5, 1 - 1e-9])
def test_approx_auc_with_tightly_clustered_probabilities(spark, crowded_at):
    label = (
        when(col("id") >= 600, "High")
        .when(col("id") % 2 == 0, "Low")
        .otherwise("Medium")
    )
    predictions_df = spark.range(900).withColumns(
        {
            "model": lit("m"),
            "label": label,
            **dict.fromkeys(PROBABILITY_COLUMNS, crowded_at + col("id") * 1e-12),
        }
    )
    labeled_df = pairs.add_weights_from_label(predictions_df, "label")
    [estimate] = auc.estimate_auc(labeled_df, "model").collect()
    exact = auc.compute_exact_auc(labeled_df, "model").first()
    assert exact.auc_high == 1.0
    assert estimate.asDict() == pytest.approx(exact.asDict(), abs=0.005)


def test_random_reference_is_representative_sample_of_gold(spark, sample_dir):
    gold_rows = run_sql(sample_dir, load_reference_sql("gold_tracks"))
    sample = monitoring.drift_reference_sample(spark, sample_dir).collect()
    sampled_uris = {row.track_uri for row in sample}
    matched_rows = [row for row in gold_rows if row["track_uri"] in sampled_uris]
    assert_same_rows(
        sample,
        [[row[name] for name in ("track_uri", *FEATURES)] for row in matched_rows],
    )
    for column in ("engagement_category", "data_split"):
        sample_counts = Counter(row[column] for row in matched_rows)
        for stratum, size in Counter(row[column] for row in gold_rows).items():
            assert abs(sample_counts[stratum] - 0.8 * size) <= 2 * math.sqrt(size)


def test_random_reference_depends_on_seed_not_partitioning(spark):
    tracks_df = spark.range(500).selectExpr("string(id) AS track_uri")
    sample = set(random_reference(tracks_df).collect())
    assert sample == set(random_reference(tracks_df.repartition(7)).collect())
    assert sample != set(random_reference(tracks_df, seed=1).collect())
