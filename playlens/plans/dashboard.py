"""Queries that feed the business dashboard."""

from pyspark.sql import DataFrame, SparkSession

from playlens.analytics import engagement, kpis
from playlens.evaluation.selection import compare_models
from playlens.jobs.dashboard import (
    export_latest_predictions,
    publish_datasets,
    publish_predictions,
    upsert_latest_predictions,
)
from playlens.plans.inputs import build_gold_from_dir, table, create_workspace_with_gold


def _compute_catalogue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.aggregate_catalogue_metrics(build_gold_from_dir(spark, data_dir))


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five JSON datasets and the per-track CSV, and return the rows of that CSV."""
    workspace = create_workspace_with_gold(spark, data_dir, names=True)
    workspace.metrics.replace(table(spark, data_dir, "model_metrics"))
    export_df = publish_datasets(workspace)
    return export_df.toDF(*[header.lower() for header in export_df.columns])


def publish_track_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default model's latest prediction and recommendation for each catalogue track."""
    workspace = create_workspace_with_gold(spark, data_dir, names=True)
    workspace.metrics.replace(table(spark, data_dir, "model_metrics"))
    upsert_latest_predictions(workspace, table(spark, data_dir, "predictions"), "all")
    export_latest_predictions(workspace)
    return publish_predictions(workspace)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label distribution, mean engagement, investment counts and the most accurate model."""
    metrics = table(spark, data_dir, "model_metrics")
    return kpis.executive_summary(_compute_catalogue_kpis(spark, data_dir), metrics)


def features_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the six component scores across the three labels."""
    return engagement.summarize_features_by_category(
        build_gold_from_dir(spark, data_dir)
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric gold columns by correlation with the engagement score."""
    return engagement.compute_score_correlations(build_gold_from_dir(spark, data_dir))


def top_and_bottom_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 10 tracks by engagement."""
    return engagement.get_top_and_bottom_tracks(
        build_gold_from_dir(spark, data_dir, names=True)
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue label shares, estimated savings, spread, risk bands and recommendations."""
    return kpis.portfolio_kpis(_compute_catalogue_kpis(spark, data_dir))


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's actual versus target share and the expected return on promoting it."""
    return kpis.portfolio_returns(_compute_catalogue_kpis(spark, data_dir))


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of plays across tracks."""
    return kpis.market_insights(build_gold_from_dir(spark, data_dir))


def yearly_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize track engagement and label distribution by year of first play."""
    return kpis.yearly_trend(build_gold_from_dir(spark, data_dir))


def model_performance_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models and list the best model's ten most important features."""
    return compare_models(table(spark, data_dir, "model_metrics"))


def top_artists_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 artists by mean track engagement score."""
    return engagement.top_artists(build_gold_from_dir(spark, data_dir, names=True))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of engagement scores."""
    return engagement.score_histogram(build_gold_from_dir(spark, data_dir))


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the engagement score per label."""
    return engagement.score_box_stats(build_gold_from_dir(spark, data_dir))


def plays_versus_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter points of play count versus engagement score for all tracks."""
    return engagement.plays_versus_score(build_gold_from_dir(spark, data_dir))


def score_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the three main component scores and the engagement score."""
    return engagement.correlation_matrix(build_gold_from_dir(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate totals for every combination of the label, split and artist filters."""
    return kpis.filter_totals(build_gold_from_dir(spark, data_dir, names=True))
