"""Test report thresholds and tie-breaking rules on hand-computed boundary cases."""

from datetime import datetime

import pytest

from playlens.analytics import kpis, profile
from playlens.operators.frames import create_local_frame
from playlens.schemas import CATEGORY, GOLD, SCORE
from playlens.scoring.advice import with_recommendations
from tests.made_up import frame, make_play


def compute_kpis(spark, labelled_scores):
    tracks = [{CATEGORY: label, SCORE: score} for label, score in labelled_scores]
    gold = create_local_frame(
        spark, [[track.get(name) for name in GOLD] for track in tracks], GOLD
    )
    return kpis.aggregate_catalogue_metrics(gold)


def test_top_reasons_break_ties_by_name_and_use_all_plays_for_percentages(spark):
    rows = [
        make_play(1, reason_start=reason, reason_end=None)
        for reason in [*"ccbbda", None, None]
    ]
    reasons = profile.get_top_reasons(frame(spark, "plays", rows), k=3)
    assert sorted(reasons.collect()) == [
        ("start", 1, "b", 2, 25.0),
        ("start", 2, "c", 2, 25.0),
        ("start", 3, "a", 1, 12.5),
    ]


def test_peak_year_tie_resolves_to_earliest_year(spark):
    timestamps = [datetime(year, 1, 1) for year in (2021, 2021, 2019, 2019, 2015, 2024)]
    plays = frame(spark, "plays", [make_play(1, ts=ts) for ts in [*timestamps, None]])
    catalogue = profile.compute_catalogue_size(
        plays, profile.aggregate_by_artist(plays)
    )
    summary = profile.build_summary(
        profile.aggregate_plays(plays, "year"), catalogue
    ).first()
    assert (summary.total_plays, summary.peak_year, summary.mean_plays_per_year) == (
        7,
        2019,
        1.5,
    )
    assert (summary.mean_minutes, summary.completion_pct) == (1.75, 50.0)


def test_quartiles_are_interpolated_and_last_bin_includes_max_duration(spark):
    durations = [0, 60_000, 60_000, 240_000, None]
    plays = frame(
        spark, "plays", [make_play(1, ms_played=duration) for duration in durations]
    )
    counts = profile.count_by_duration(plays)
    summary = profile.summarize_durations(
        counts, profile.aggregate_plays(plays)
    ).first()
    assert summary[:7] == (4, 0, 45_000, 60_000, 90_000, 105_000, 240_000)
    bins = sorted(profile.build_duration_histogram(counts, bins=4).collect())
    assert [row.play_count for row in bins] == [1, 2, 0, 1]


def test_recommendation_requires_confidence_above_threshold(spark):
    expected = [
        ("High", 0.81, "High", "High"),
        ("High", 0.8, "Moderate", "Medium"),
        ("High", 0.61, "Moderate", "Medium"),
        ("High", 0.6, "Additional", "Low"),
        ("Medium", 0.71, "Moderate", "Medium"),
        ("Medium", 0.7, "Additional", "Medium"),
        ("Low", 0.81, "Avoid", "High"),
        ("Low", 0.8, "Additional", "Medium"),
    ]
    schema = {"predicted_engagement": "string", "confidence": "double"}
    recommendations = with_recommendations(
        create_local_frame(spark, [case[:2] for case in expected], schema)
    ).collect()
    assert expected == [
        (
            *row[:2],
            row.investment_recommendation.split()[0],
            row.confidence_category.split()[0],
        )
        for row in recommendations
    ]


def test_high_investment_requires_score_above_threshold(spark):
    metrics = compute_kpis(
        spark, [("High", 0.81), ("High", 0.8), ("High", 0.75), ("Low", 0.1)]
    )
    row = kpis.executive_summary(metrics, frame(spark, "model_metrics", [])).first()
    assert (row.high_investment, row.additional_analysis) == (1, 2)
    assert (row.moderate_investment, row.avoid_investment) == (0, 1)


def test_scores_at_potential_and_risk_thresholds(spark):
    scores = [0.29, 0.3, 0.39, 0.4, 0.59, 0.6, 0.75, 0.76]
    row = kpis.portfolio_kpis(
        compute_kpis(spark, [("Low", score) for score in scores])
    ).first()
    assert (row.high_potential_pct, row.concentration_risk_pct) == (12.5, 12.5)
    assert (row.high_risk_songs, row.medium_risk_songs, row.low_risk_songs) == (3, 2, 3)


@pytest.mark.parametrize(
    ("mean", "verdict"),
    [(0.71, "Excellent"), (0.7, "Good"), (0.6, "Average"), (0.5, "Poor")],
)
def test_portfolio_recommendation_requires_mean_above_threshold(spark, mean, verdict):
    row = kpis.portfolio_kpis(compute_kpis(spark, [("Medium", mean)])).first()
    assert row.recommended_action.startswith(verdict)


def test_quartile_counts_exclude_tracks_on_boundary(spark):
    gold = create_local_frame(spark, zip([1, 2, 3, 4, 10]), {"total_plays": "bigint"})
    assert kpis.market_insights(gold).first() == pytest.approx((4, 2, 3, 4, 7.6, 1, 1))


def test_percentages_and_savings_for_known_label_distribution(spark):
    labels = ["High"] * 4110 + ["Medium"] * 8435 + ["Low"] * 3982
    row = kpis.portfolio_kpis(
        compute_kpis(spark, [(label, 0.5) for label in labels])
    ).first()
    assert row[:4] == pytest.approx(
        (24.868397168, 51.037695892, 24.093906940, 139_370_000)
    )
