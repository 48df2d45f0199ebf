"""Streaming jobs for raw plays and feature rows."""

from pyspark.sql import DataFrame

from playlens.config import DEFAULTS, Settings
from playlens.jobs.process import GoldTable
from playlens.jobs.score import load_model
from playlens.layers.silver import clean_plays, cleaning_counts
from playlens.ml.features import fill_with_zero
from playlens.schemas import PREDICTION_COLUMNS, TRACK
from playlens.sources.workspace import Workspace
from playlens.streaming.runtime import RETAINED_VERSIONS, RunningStream, start

CLEANING_AUDIT_PATH = "streams/silver/audit.json"


def stream_silver(
    workspace: Workspace,
    plays: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningStream:
    """Append cleaned plays to a silver table and per-batch dropped-row counts to an audit table."""
    silver_table = workspace.log("streams/silver/plays.parquet")
    audit_table = workspace.log(CLEANING_AUDIT_PATH)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        silver_table.append(clean_plays(batch_df, settings.engagement), tag)
        audit_table.append(batch_df.agg(*cleaning_counts()), tag)

    query = start(
        plays,
        workspace,
        "silver",
        process_batch,
        interval,
        adds_to=[silver_table, audit_table],
    )
    return RunningStream(query, silver_table.read)


def stream_gold(
    workspace: Workspace,
    plays: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    *,
    names: bool = True,
) -> RunningStream:
    """Incrementally update the track totals with each micro-batch.

    A batch rewrites only the buckets containing its tracks. A single play can change the
    catalogue-wide minimum or maximum, and therefore every score, so scores are computed on read or
    when `GoldTable.publish` publishes the table for downstream jobs. Metrics are independent of
    arrival order; a track's names come from the first batch that provides any.
    """
    gold_table = GoldTable(workspace, settings.engagement, names=names)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        gold_table.add(batch_df, tag)
        gold_table.totals.discard_own_versions(RETAINED_VERSIONS)

    query = start(
        plays, workspace, "gold", process_batch, interval, adds_to=[gold_table.totals]
    )
    return RunningStream(query, gold_table.scores)


def stream_scores(
    workspace: Workspace,
    features: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningStream:
    """Append the default model's prediction for each feature row, loading the model only once."""
    model = load_model(workspace, settings.default_model)
    predictions_df = model.predict(fill_with_zero(features)).select(
        TRACK, "batch_date", *PREDICTION_COLUMNS
    )
    table = workspace.log("streams/scores/predictions.parquet")
    query = start(
        predictions_df, workspace, "scores", table.append, interval, adds_to=[table]
    )
    return RunningStream(query, table.read)
