"""Dashboard jobs: publish the datasets consumed by BI tools."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlens.analytics import engagement, kpis
from playlens.evaluation.selection import best_model, compare_models
from playlens.jobs.process import read_gold
from playlens.operators.frames import (
    rows_as_array,
    create_single_row_frame,
    create_local_frame,
    with_scalars,
)
from playlens.schemas import GOLD, PREDICTIONS
from playlens.scoring.latest import compute_catalogue_coverage, get_latest_predictions
from playlens.session import run_concurrently
from playlens.sources.files import Location
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

FOLDER = "dashboard"
TRACK_EXPORT = f"{FOLDER}/tracks.csv"
LATEST_PREDICTIONS = f"{FOLDER}/latest_predictions"
TRACK_PREDICTIONS = f"{FOLDER}/track_predictions.csv"

CHARTS = {
    "top_artists": engagement.top_artists,
    "score_histogram": engagement.score_histogram,
    "score_box_stats": engagement.score_box_stats,
    "plays_versus_score": engagement.plays_versus_score,
    "correlation_matrix": engagement.correlation_matrix,
    "filter_totals": kpis.filter_totals,
}


def _build_engagement_analysis(gold: DataFrame) -> DataFrame:
    sections = {
        "features_by_category": engagement.summarize_features_by_category(gold),
        "score_correlations": engagement.compute_score_correlations(gold),
        "top_and_bottom_tracks": engagement.get_top_and_bottom_tracks(gold),
    }
    return create_single_row_frame(
        gold.sparkSession, {name: rows_as_array(df) for name, df in sections.items()}
    )


def _build_business_kpis(catalogue_metrics: DataFrame, gold: DataFrame) -> DataFrame:
    return with_scalars(
        catalogue_metrics.select("portfolio.*", "returns"), kpis.market_insights(gold)
    )


def _build_yearly_trend(gold: DataFrame) -> DataFrame:
    if "ts_min" in gold.columns:
        return kpis.yearly_trend(gold)
    placeholder = {
        "available": lit(False),
        "reason": lit("gold has no times of first plays"),
    }
    return create_single_row_frame(gold.sparkSession, placeholder)


def publish_datasets(workspace: Workspace, gold_path: str | None = None) -> DataFrame:
    """Overwrite the five JSON datasets and the per-track CSV, then read back and return the CSV."""
    gold = read_gold(workspace, gold_path)
    metrics = workspace.stored_metrics()
    catalogue_metrics = materialize(kpis.aggregate_catalogue_metrics(gold))
    datasets = {
        "executive_summary": lambda: kpis.executive_summary(catalogue_metrics, metrics),
        "engagement_analysis": lambda: _build_engagement_analysis(gold),
        "business_kpis": lambda: _build_business_kpis(catalogue_metrics, gold),
        "model_performance": lambda: compare_models(metrics),
        "yearly_trend": lambda: _build_yearly_trend(gold),
    }
    schema = {header: GOLD[name] for name, header in engagement.EXPORT_HEADERS.items()}
    export = workspace.snapshot(TRACK_EXPORT, schema)
    run_concurrently(
        workspace.spark,
        lambda: workspace.publish_reports(FOLDER, datasets),
        lambda: export.replace(engagement.build_track_export(gold)),
    )
    return export.read()


def publish_charts(workspace: Workspace, gold_path: str | None = None) -> None:
    """Overwrite the datasets for the dashboard's charts and filters."""
    gold = read_gold(workspace, gold_path)
    charts = {name: partial(build_chart, gold) for name, build_chart in CHARTS.items()}
    workspace.publish_reports(f"{FOLDER}/charts", charts)


def upsert_latest_predictions(
    workspace: Workspace, predictions: DataFrame, batch_id: str
) -> None:
    """Upsert a batch into the table of latest predictions per model and track."""
    workspace.bucketed(LATEST_PREDICTIONS).merge(
        materialize(get_latest_predictions(predictions)),
        lambda existing, updates: get_latest_predictions(existing.unionByName(updates)),
        batch_id,
    )


def export_latest_predictions(workspace: Workspace) -> DataFrame:
    """Overwrite the CSV export of the latest predictions, then read it back and return it."""
    latest = workspace.bucketed(LATEST_PREDICTIONS).read()
    export = workspace.snapshot(f"{LATEST_PREDICTIONS}.csv", PREDICTIONS)
    export.replace(latest)
    return export.read()


def publish_predictions(
    workspace: Workspace,
    predictions_path: str | None = None,
    gold_path: str | None = None,
) -> DataFrame:
    """Overwrite and return the CSV of the best model's prediction and recommendations per track.

    Reads an export of the latest predictions, defaulting to the one in the workspace. If the file
    is missing, a warning is logged and every track is left unscored.
    """
    path = predictions_path or workspace.path(f"{LATEST_PREDICTIONS}.csv")
    if Location(workspace.spark, path).exists():
        latest = workspace.read_input(path, PREDICTIONS)
    else:
        log.warning("There are no predictions at %s, so every track is unscored", path)
        latest = create_local_frame(workspace.spark, [], PREDICTIONS)
    model_name = best_model(workspace.stored_metrics()).first().best_model
    tracks = compute_catalogue_coverage(
        read_gold(workspace, gold_path), latest, model_name
    )
    dataset = workspace.snapshot(TRACK_PREDICTIONS, dict(tracks.dtypes))
    dataset.replace(tracks)
    return dataset.read()
