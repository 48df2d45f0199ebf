"""Catalogue business KPIs computed from the gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from playlens.evaluation.selection import get_most_accurate_model
from playlens.functions.labels import label_counts, label_percents
from playlens.functions.numeric import null_to_zero, percent
from playlens.operators.frames import with_scalars
from playlens.operators.quantiles import (
    bounded_distribution,
    quantile,
    count_rows_where,
)
from playlens.schemas import CATEGORY, LABELS_HIGH_TO_LOW, SCORE, SPLIT

# Planning assumptions: promotion cost per song, the fraction of that cost lost on a Low track,
# the return per unit invested, and the target label mix in percent.
INVESTMENT_PER_SONG = 50_000
LOW_TRACK_LOSS_RATE = 0.7
EXPECTED_RETURN = {"High": 3.5, "Medium": 1.2, "Low": 0.3}
TARGET_MIX = {"High": 40.0, "Medium": 45.0, "Low": 15.0}

# Recommendations by mean score: the first threshold exceeded applies, otherwise the fallback.
PORTFOLIO_ADVICE = {
    0.7: "Excellent portfolio - Continue current strategy",
    0.6: "Good portfolio - Optimize medium performers",
    0.5: "Average portfolio - Focus on high-potential tracks",
}
POOR_PORTFOLIO_ADVICE = "Poor portfolio - Major strategy revision needed"

SAFE_INVESTMENT_SCORE = 0.8
HIGH_POTENTIAL_SCORE = 0.75
LOW_RISK_SCORE = 0.6
HIGH_RISK_SCORE = 0.4
CONCENTRATION_RISK_SCORE = 0.3


def _count_label(label: str) -> Column:
    return count_if(col(CATEGORY) == label)


def aggregate_catalogue_metrics(gold: DataFrame) -> DataFrame:
    """Aggregate the summary, portfolio and return metrics into one row in a single pass.

    Spark prunes the aggregates that a downstream report does not use.
    """
    return gold.agg(
        _build_summary_struct().alias("summary"),
        _build_portfolio_struct().alias("portfolio"),
        _build_returns_array().alias("returns"),
    )


def executive_summary(
    catalogue_metrics: DataFrame, model_metrics: DataFrame
) -> DataFrame:
    """Return one row: label mix, mean engagement, investment counts and the most accurate model."""
    return with_scalars(
        catalogue_metrics.select("summary.*"), get_most_accurate_model(model_metrics)
    )


def portfolio_kpis(catalogue_metrics: DataFrame) -> DataFrame:
    """Return one row: label shares, estimated savings, score dispersion, risk bands and advice."""
    return catalogue_metrics.select("portfolio.*")


def portfolio_returns(catalogue_metrics: DataFrame) -> DataFrame:
    """Return each label's current and target share, and the expected return on promotion."""
    return catalogue_metrics.select(inline("returns"))


def _build_summary_struct() -> Column:
    category = col(CATEGORY)
    safe_investment_count = count_if(
        (category == "High") & (col(SCORE) > SAFE_INVESTMENT_SCORE)
    )
    return struct(
        count("*").alias("total_songs"),
        null_to_zero(F.sum("total_plays")).alias("total_plays"),
        *label_counts(category),
        *label_percents(category),
        avg(SCORE).alias("avg_engagement_score"),
        avg("completion_rate_score").alias("avg_completion_rate"),
        avg("skip_resistance_score").alias("avg_skip_resistance"),
        safe_investment_count.alias("high_investment"),
        _count_label("Medium").alias("moderate_investment"),
        _count_label("Low").alias("avoid_investment"),
        (_count_label("High") - safe_investment_count).alias("additional_analysis"),
    )


def _build_portfolio_struct() -> Column:
    score, track_count = col(SCORE), count("*")
    mean, stddev = avg(score), stddev_samp(score)
    advice_cases = [
        when(mean > threshold, text) for threshold, text in PORTFOLIO_ADVICE.items()
    ]
    high_potential_count = count_if(score > HIGH_POTENTIAL_SCORE)
    concentration_risk_count = count_if(score < CONCENTRATION_RISK_SCORE)
    medium_risk_count = count_if((score >= HIGH_RISK_SCORE) & (score < LOW_RISK_SCORE))
    return struct(
        *label_percents(col(CATEGORY)),
        (_count_label("Low") * INVESTMENT_PER_SONG * LOW_TRACK_LOSS_RATE).alias(
            "estimated_savings"
        ),
        mean.alias("portfolio_score"),
        (1 - mean).alias("portfolio_risk_score"),
        (1 - stddev).alias("portfolio_consistency"),
        (100 * stddev).alias("diversification_score"),
        percent(high_potential_count, track_count).alias("high_potential_pct"),
        percent(concentration_risk_count, track_count).alias("concentration_risk_pct"),
        count_if(score < HIGH_RISK_SCORE).alias("high_risk_songs"),
        medium_risk_count.alias("medium_risk_songs"),
        count_if(score >= LOW_RISK_SCORE).alias("low_risk_songs"),
        coalesce(*advice_cases, lit(POOR_PORTFOLIO_ADVICE)).alias("recommended_action"),
    )


def _build_returns_array() -> Column:
    def build_label_returns(label: str) -> Column:
        track_count = _count_label(label)
        current_pct = percent(track_count, count("*"))
        investment = track_count * float(INVESTMENT_PER_SONG)
        return struct(
            lit(label).alias(CATEGORY),
            track_count.alias("tracks"),
            current_pct.alias("current_pct"),
            lit(TARGET_MIX[label]).alias("target_pct"),
            (current_pct - TARGET_MIX[label]).alias("excess_pct"),
            lit(EXPECTED_RETURN[label]).alias("expected_roi"),
            investment.alias("investment"),
            (investment * EXPECTED_RETURN[label] - investment).alias("expected_gain"),
        )

    return array(*map(build_label_returns, LABELS_HIGH_TO_LOW))


def market_insights(gold: DataFrame) -> DataFrame:
    """Return one row: play count mean and quantiles, and track counts above p75 and below p25."""
    plays = col("total_plays")
    last_position = col("rows_total") - 1
    # A value is beyond a quantile if and only if all of its positions in sorted order are.
    above_p75 = col("rows_before") > 0.75 * last_position
    below_p25 = col("rows_before") + col("rows") - 1 < 0.25 * last_position
    # Cardinality is bounded: k distinct play counts require at least k(k+1)/2 plays, so a trillion
    # plays yield at most about 1.4 million distinct values.
    return bounded_distribution(gold, [], "total_plays").agg(
        try_divide(F.sum(plays * col("rows")), F.sum("rows")).alias("avg_plays"),
        quantile(plays, 0.25).alias("p25_plays"),
        quantile(plays, 0.5).alias("median_plays"),
        quantile(plays, 0.75).alias("p75_plays"),
        quantile(plays, 0.9).alias("p90_plays"),
        count_rows_where(above_p75).alias("viral_potential_songs"),
        count_rows_where(below_p25).alias("underperformed_songs"),
    )


def yearly_trend(gold: DataFrame) -> DataFrame:
    """Aggregate track engagement and label mix by year of first play."""
    return gold.groupBy(year("ts_min").alias("first_year")).agg(
        count("*").alias("song_count"),
        avg(SCORE).alias("avg_engagement"),
        stddev_samp(SCORE).alias("engagement_std"),
        avg("total_plays").alias("avg_plays"),
        *label_counts(col(CATEGORY)),
        *label_percents(col(CATEGORY)),
    )


def filter_totals(gold: DataFrame) -> DataFrame:
    """Compute totals for each label, split and artist filter combination; null means unfiltered."""
    dimensions = [CATEGORY, SPLIT, "artist_name_first"]
    # Pre-aggregate the tracks, because the cube expands each input row into eight.
    partial_aggs = gold.groupBy(dimensions).agg(
        count("*").alias("songs"),
        F.sum("total_plays").alias("plays"),
        F.sum(SCORE).alias("score_sum"),
        count(SCORE).alias("scores"),
    )
    return partial_aggs.cube(dimensions).agg(
        F.sum("songs").alias("song_count"),
        F.sum("plays").alias("total_plays"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_engagement"),
    )
