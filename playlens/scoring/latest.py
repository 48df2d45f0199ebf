"""Select the latest prediction per model and track, and compute catalogue coverage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, struct, when

from playlens.functions.numeric import finite_or_null
from playlens.functions.times import time_literal
from playlens.schemas import CATEGORY, LABELS, PREDICTED, SCORE, TRACK
from playlens.scoring.advice import with_recommendations


def get_latest_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each model and track.

    Ties are broken by highest confidence, then alphabetically by label. This is a total ordering,
    so merging new rows with earlier results matches a full recompute, regardless of arrival order.
    """
    confidence = finite_or_null("confidence")
    scored_at_desc = time_literal(datetime(1970, 1, 1)) - col("scored_at")
    sort_key = struct(
        scored_at_desc,
        confidence.isNull(),
        0.0 - confidence,
        isnull(PREDICTED),
        PREDICTED,
    )
    prediction = struct("scored_at", PREDICTED, confidence.alias("confidence"))
    return (
        predictions_df.dropna(subset=TRACK)
        .groupBy("model_used", TRACK)
        .agg(min_by(prediction, sort_key).alias("latest"))
        .select("model_used", TRACK, "latest.*")
    )


def compute_catalogue_coverage(
    gold_df: DataFrame, latest_df: DataFrame, model_name: str
) -> DataFrame:
    """Full outer join the gold tracks with a model's latest predictions and recommendations.

    `coverage` is `scored` for a track in both inputs, `unscored` for one without a prediction and
    `uncatalogued` for one without a gold row.
    """
    predictions_df = with_recommendations(
        latest_df.filter((col("model_used") == model_name) & isnotnull(TRACK))
    )
    catalogue_columns = {
        "track_name": "track_name_first",
        "artist_name": "artist_name_first",
        "engagement_score": SCORE,
        CATEGORY: CATEGORY,
    }
    tracks_df = gold_df.select(
        TRACK, *catalogue_columns.values(), lit(True).alias("is_catalogued")
    )
    coverage = when(isnull("model_used"), "unscored").when(
        col("is_catalogued"), "scored"
    )
    has_valid_labels = col(PREDICTED).isin(*LABELS) & col(CATEGORY).isin(*LABELS)
    return tracks_df.join(predictions_df, TRACK, "full").select(
        TRACK,
        coverage.otherwise("uncatalogued").alias("coverage"),
        lit(model_name).alias("model_used"),
        *[col(source).alias(name) for name, source in catalogue_columns.items()],
        "scored_at",
        PREDICTED,
        "confidence",
        "investment_recommendation",
        when(has_valid_labels, col(PREDICTED) == col(CATEGORY)).alias("labels_agree"),
    )
