"""Streaming model quality metrics from predictions and labels that may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlens.evaluation.pairs import (
    PAIR_WEIGHTS,
    count_predictions,
    count_labels_by_track,
    sum_pair_weights,
    weigh_pairs,
)
from playlens.evaluation.quality import build_confusion_matrices, with_quality_metrics
from playlens.operators.frames import union_all
from playlens.schemas import PREDICTED, TRACK
from playlens.session import map_concurrently
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace
from playlens.streaming.runtime import (
    RETAINED_VERSIONS,
    RunningStream,
    refresh_table,
    start,
)

_MODEL_DAY_FIELDS = {"model_used": "string", "scored_date": "date"}
_WEIGHT_FIELDS = dict.fromkeys(PAIR_WEIGHTS, "bigint")
_CONFUSION_COUNTS = {**_MODEL_DAY_FIELDS, PREDICTED: "string", **_WEIGHT_FIELDS}


def _merge_prediction_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    grouped = stored.unionByName(new).groupBy(TRACK, PREDICTED, *_MODEL_DAY_FIELDS)
    return grouped.agg(F.sum("answers").alias("answers"))


def _merge_label_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return sum_pair_weights(stored.unionByName(new), TRACK)


def stream_accuracy(
    workspace: Workspace,
    predictions: DataFrame,
    labels: DataFrame,
    interval: str | None = None,
) -> RunningStream:
    """Maintain daily quality metrics per model, updating past days when late labels arrive.

    A stream-stream join would keep every row in state and emit every pair. Instead, this stores
    counts per track and adds only each micro-batch's new pairs to the daily confusion counts.
    A micro-batch reads and rewrites only the count buckets that its tracks hash to.
    """
    prediction_counts = workspace.bucketed("streams/accuracy/answer_tallies")
    label_counts = workspace.bucketed("streams/accuracy/label_tallies")
    confusion = workspace.snapshot(
        "streams/accuracy/confusion_counts.parquet", _CONFUSION_COUNTS
    )
    quality = workspace.snapshot("streams/accuracy/daily_quality.parquet")

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_counts = count_predictions(batch, _MODEL_DAY_FIELDS), count_labels_by_track(
            batch
        )
        new_predictions, new_labels = map_concurrently(
            batch.sparkSession, materialize, new_counts
        )
        matched = [new_predictions.join(new_labels, TRACK)]
        if label_counts.exists():
            matched.append(
                new_predictions.join(label_counts.read_near(new_predictions), TRACK)
            )
            matched.append(
                prediction_counts.read_near(new_labels).join(new_labels, TRACK)
            )
        counts = [
            *map(weigh_pairs, matched),
            *([confusion.read()] if confusion.exists() else []),
        ]
        # Commit the confusion counts first, so a replayed batch never joins its own stored counts.
        refresh_table(
            confusion,
            sum_pair_weights(union_all(counts), *_MODEL_DAY_FIELDS, PREDICTED),
            tag,
        )
        prediction_counts.merge(new_predictions, _merge_prediction_counts, tag)
        label_counts.merge(new_labels, _merge_label_counts, tag)
        for table in (prediction_counts, label_counts):
            table.discard_own_versions(RETAINED_VERSIONS)
        daily = with_quality_metrics(
            build_confusion_matrices(confusion.read(), _MODEL_DAY_FIELDS)
        )
        metrics = daily.select(
            *_MODEL_DAY_FIELDS, "pair_count", "correct_count", "accuracy", "f1_macro"
        )
        refresh_table(quality, metrics, tag)

    dated_predictions = predictions.withColumn(
        "scored_date", col("scored_at").cast("date")
    )
    events = union_all(
        [dated_predictions.select(TRACK, PREDICTED, *_MODEL_DAY_FIELDS), labels]
    )
    query = start(
        events,
        workspace,
        "accuracy",
        process_batch,
        interval,
        adds_to=[confusion, prediction_counts, label_counts],
    )
    return RunningStream(query, quality.read)
