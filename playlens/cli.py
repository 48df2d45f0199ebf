"""Command-line interface. Run with `python -m playlens <action>` or through `spark-submit`."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from playlens import schemas
from playlens.config import Settings, load_settings
from playlens.functions.times import time_literal, utc_now
from playlens.jobs import dashboard, deploy, score
from playlens.jobs.evaluate import evaluate_models
from playlens.jobs.ingest import ingest_exports, summarize_quarantine
from playlens.jobs.monitor import CycleInput, run_cycle
from playlens.jobs.process import GoldTable, load_history
from playlens.jobs.retrain import train_on_observed_labels, retrain_on_alerts
from playlens.jobs.stages import STAGES, run_stages
from playlens.jobs.train import train_models
from playlens.monitoring.trends import weekly_alerts
from playlens.plans.catalog import get_named_queries, get_query_descriptions
from playlens.session import session_builder
from playlens.sources.exports import read_exports
from playlens.sources.plays import read_plays
from playlens.sources.tables import SnapshotTable
from playlens.sources.workspace import Workspace
from playlens.streaming.accuracy import stream_accuracy
from playlens.streaming.monitors import stream_alerts, stream_drift, stream_windows
from playlens.streaming.plays import stream_gold, stream_scores, stream_silver
from playlens.streaming.runtime import read_stream

log = logging.getLogger(__name__)

Action = Callable[[Workspace, Settings, Namespace], DataFrame | dict | None]

_SCORING_JOBS = {
    "raw": score.score_plays,
    "processed": score.score_features,
    "exports": score.score_exports,
}
_STREAMS = {
    "silver": (stream_silver, schemas.PLAYS),
    "gold": (stream_gold, schemas.PLAYS),
    "scores": (stream_scores, schemas.TRACK_FEATURES),
    "drift": (stream_drift, schemas.TRACK_FEATURES),
    "windows": (stream_windows, schemas.PREDICTIONS),
    "alerts": (stream_alerts, schemas.MONITOR_LOG),
}


def _run(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Run the stages from raw plays to a checked deployment."""
    settings = replace(settings, plays_path=args.input or settings.plays_path)
    return run_stages(workspace, settings, args.stages, args.run_id)


def _load(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Store a CSV history as typed plays."""
    load_history(workspace, args.input, settings)


def _train(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Tune, test and save the configured models."""
    return train_models(workspace, settings.training, args.gold)


def _publish(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Write the dashboard's datasets, its chart data and the predictions beside the catalogue."""
    dashboard.publish_datasets(workspace, args.gold)
    dashboard.publish_charts(workspace, args.gold)
    dashboard.publish_predictions(workspace, args.predictions, args.gold)


def _rescore(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Bring the gold table up to date with what a running stream has added."""
    GoldTable(workspace, settings.engagement).publish()


def _trends(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Show week by week whether a model's volume jumped or its confidence fell."""
    alerts = weekly_alerts(workspace.history.read(), settings.monitoring)
    return alerts.orderBy("weeks_back", "model_name")


def _init(workspace: Workspace, settings: Settings, args: Namespace) -> dict:
    """Load the saved models and store the deployment status."""
    return deploy.initialize(workspace, settings)


def _evaluate(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Evaluate the saved models and store the results."""
    return evaluate_models(workspace, args.input, settings.evaluation_split)


def _predict(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Score raw plays, feature rows or a folder of exports with a saved model."""
    output_path = args.output or workspace.path("predictions.csv")
    return _SCORING_JOBS[args.data_type](
        workspace, args.input, output_path, args.model, settings
    )


def _read_predictions(workspace: Workspace, path: str) -> DataFrame:
    """Read predictions, defaulting `scored_at` to the current UTC time if the column is missing."""
    predictions = workspace.read_input(
        path, {**schemas.PREDICTIONS, **schemas.FEATURE_FIELDS}
    )
    if "scored_at" in predictions.columns:
        return predictions
    return predictions.withColumn("scored_at", time_literal(utc_now()))


def _latest(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Merge predictions into the dashboard's table of the latest one per model and track."""
    predictions = _read_predictions(workspace, args.input)
    dashboard.upsert_latest_predictions(workspace, predictions, args.delivery)
    return dashboard.export_latest_predictions(workspace)


def _monitor(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Run a monitoring cycle over predictions."""
    predictions = _read_predictions(workspace, args.input)
    features = predictions if set(schemas.FEATURES) & set(predictions.columns) else None
    if args.features:
        features = workspace.read_input(args.features, schemas.TRACK_FEATURES)
    ground_truth = (
        workspace.read_input(args.truth, schemas.GROUND_TRUTH) if args.truth else None
    )
    cycle_input = CycleInput(predictions, ground_truth, features)
    return run_cycle(workspace, cycle_input, settings.monitoring, args.cycle_id)


def _health(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Report the default model and whether alerts are open."""
    return deploy.check_health(workspace, settings)


def _ingest(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Add new raw CSV exports to the bronze table, and show what is in quarantine."""
    ingest_exports(workspace, read_exports(workspace.spark, args.input))
    return summarize_quarantine(workspace)


def _merge(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Merge a delivery of plays into the gold table."""
    plays = read_plays(workspace.spark, args.input, settings)
    GoldTable(workspace, settings.engagement).merge(plays, args.delivery)


def _retrain(workspace: Workspace, settings: Settings, args: Namespace) -> DataFrame:
    """Refit the default model if monitoring calls for it, and promote it if it is better."""
    plays = read_plays(workspace.spark, args.input or settings.plays_path, settings)
    ground_truth = workspace.read_input(args.truth, schemas.GROUND_TRUTH)
    history = workspace.history.read()
    metrics = workspace.stored_metrics()
    return retrain_on_alerts(workspace, plays, ground_truth, history, metrics, settings)


def _learn_labels(
    workspace: Workspace, settings: Settings, args: Namespace
) -> DataFrame:
    """Fit and save a model of the observed labels in place of the computed ones."""
    ground_truth = workspace.read_input(args.truth, schemas.GROUND_TRUTH)
    return train_on_observed_labels(
        workspace, workspace.gold.read(), ground_truth, settings.training
    )


def _stream(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    job, schema = _STREAMS[args.table]
    input_stream = read_stream(
        workspace.spark, args.input, schema, args.files_per_batch
    )
    job(workspace, input_stream, settings, args.interval).query.awaitTermination()
    if (
        job is stream_gold
        and (gold := GoldTable(workspace, settings.engagement)).totals.exists()
    ):
        gold.publish()


def _stream_accuracy(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Keep daily model quality current from arriving predictions and labels."""
    spark = workspace.spark
    files_per_batch = args.files_per_batch
    predictions = read_stream(spark, args.input, schemas.PREDICTIONS, files_per_batch)
    ground_truth = read_stream(spark, args.truth, schemas.GROUND_TRUTH, files_per_batch)
    stream_accuracy(
        workspace, predictions, ground_truth, args.interval
    ).query.awaitTermination()


def _query(
    workspace: Workspace, settings: Settings, args: Namespace
) -> DataFrame | None:
    """Run a named query over a data folder."""
    result = get_named_queries()[args.name](workspace.spark, args.input)
    if args.output is None:
        return result
    SnapshotTable(workspace.spark, args.output).replace(result)
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playlens", description="Engagement analytics for play logs."
    )
    parser.add_argument(
        "--config", help="YAML or JSON settings, laid over the defaults"
    )
    parser.add_argument("--workspace", help="folder for tables, models and reports")
    subparsers = parser.add_subparsers(dest="action", required=True, metavar="action")
    subparsers.add_parser(
        "settings", help="Check the configuration and print the settings in force."
    )
    subparsers.add_parser(
        "queries", help="List the named queries and what each of them returns."
    )

    def add_command(
        name: str, action: Action, input_help: str = "", *, needs_input: bool = True
    ):
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(perform=action)
        if input_help:
            command.add_argument("--input", required=needs_input, help=input_help)
        return command

    run = add_command(
        "run", _run, "raw plays, in place of plays_path", needs_input=False
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--run-id", help="name of the run; that of a stopped run continues it"
    )

    add_command("load", _load, "CSV plays")
    publish = add_command("publish", _publish)
    publish.add_argument(
        "--predictions", help="latest predictions, in place of the stored export"
    )
    for command in (add_command("train", _train), publish):
        command.add_argument(
            "--gold", help="Parquet or CSV gold table, in place of the stored one"
        )

    add_command("rescore", _rescore)
    add_command("trends", _trends)
    add_command("init", _init)
    add_command("health", _health)
    add_command(
        "evaluate",
        _evaluate,
        "tracks with features, in place of gold",
        needs_input=False,
    )

    predict = add_command("predict", _predict, "Parquet or CSV rows to score")
    predict.add_argument("--data-type", choices=_SCORING_JOBS, default="processed")
    predict.add_argument(
        "--output", help="by default predictions.csv; the suffix names the format"
    )
    predict.add_argument("--model", help="name of a saved model, or best")

    latest = add_command(
        "latest", _latest, "predictions, such as the output of predict"
    )
    latest.add_argument(
        "--delivery", required=True, help="name under which it is merged only once"
    )

    monitor = add_command(
        "monitor", _monitor, "predictions, such as the output of predict"
    )
    monitor.add_argument("--truth", help="observed labels")
    monitor.add_argument(
        "--features", help="rows to check for drift, if not those of the input"
    )
    monitor.add_argument("--cycle-id", help="name of the cycle, by default its time")

    add_command(
        "ingest",
        _ingest,
        "a folder of CSV files, or a Parquet table with one row per file",
    )
    merge = add_command("merge", _merge, "Parquet or CSV plays")
    merge.add_argument(
        "--delivery", required=True, help="name under which it is merged only once"
    )
    retrain = add_command(
        "retrain", _retrain, "current plays, in place of plays_path", needs_input=False
    )
    for command in (retrain, add_command("learn-labels", _learn_labels)):
        command.add_argument("--truth", required=True, help="observed labels")

    stream = add_command("stream", _stream, "folder to watch")
    stream.add_argument("table", choices=_STREAMS)
    accuracy = add_command(
        "stream-accuracy", _stream_accuracy, "folder of predictions to watch"
    )
    accuracy.add_argument(
        "--truth", required=True, help="folder of observed labels to watch"
    )
    for command in (stream, accuracy):
        command.add_argument(
            "--interval", help="such as '1 minute'; without it, stop when done"
        )
        command.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, "data folder")
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    query.add_argument(
        "--output", help="where to store the result; the suffix names the format"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested action, print its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playlens").setLevel(logging.INFO)
    try:
        settings = load_settings(args.config)
        settings = replace(settings, workspace=args.workspace or settings.workspace)
        if args.action == "settings":
            result = asdict(settings)
        elif args.action == "queries":
            result = get_query_descriptions()
        else:
            spark = session_builder(f"playlens {args.action}").getOrCreate()
            result = args.perform(Workspace.configured(spark, settings), settings, args)
        if isinstance(result, DataFrame):
            result.show(truncate=False)
        elif result is not None:
            print(json.dumps(result, indent=2))
    except Exception:
        log.exception("The action %s failed", args.action)
        return 1
    return 0
