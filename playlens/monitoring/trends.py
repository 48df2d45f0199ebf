"""Alerts on weekly changes in prediction volume and confidence. No labels are required."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    extract,
    floor,
    lit,
    nullif,
    try_divide,
    when,
)

from playlens.config import DEFAULTS, MonitoringSettings
from playlens.functions.numeric import (
    finite_or_null,
    holds,
    null_to_zero,
    round_for_comparison,
)
from playlens.monitoring.history import filter_by_log_type


def _weekly_sums(log: DataFrame, window_days: int) -> DataFrame:
    age = log.agg(F.max("logged_at")).scalar() - col("logged_at")
    weeks_back = floor(extract(lit("DAY"), age) / window_days).cast("int")
    confidence = nullif(finite_or_null("avg_confidence"), lit(0.0))
    return (
        filter_by_log_type(log, "predictions")
        .dropna(subset="model_name")
        .withColumn("weeks_back", weeks_back)
        .groupBy("model_name", "weeks_back")
        .agg(
            F.sum("total_predictions").alias("volume"),
            F.sum(confidence).alias("confidence_sum"),
            count(confidence).alias("confidences"),
        )
    )


def weekly_alerts(
    log: DataFrame, settings: MonitoringSettings = DEFAULTS.monitoring
) -> DataFrame:
    """Flag volume changes and confidence drops per model and week.

    Weeks are `window_days` long and are counted back from the latest log record. Volume is
    compared with the previous week, so the week after a model's last call is also reported.
    Confidence is compared with all earlier calls, excluding those where it is missing or 0.
    """
    is_current_week = col("weeks_later") == 0
    sum_cols = ("volume", "confidence_sum", "confidences")
    weekly_totals = (
        _weekly_sums(log, settings.window_days)
        .withColumn("weeks_later", explode(lit([0, 1])))
        .groupBy(
            "model_name", (col("weeks_back") - col("weeks_later")).alias("weeks_back")
        )
        .agg(
            *(
                null_to_zero(F.sum(when(is_current_week, col(name)))).alias(name)
                for name in sum_cols
            ),
            null_to_zero(F.sum(when(~is_current_week, col("volume")))).alias(
                "previous_volume"
            ),
        )
        .filter(col("weeks_back") >= 0)
    )

    model_window = Window.partitionBy("model_name").orderBy(desc("weeks_back"))
    prior_weeks = model_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_confidence = try_divide(
        F.sum("confidence_sum").over(prior_weeks),
        F.sum("confidences").over(prior_weeks),
    )
    week_confidence = try_divide("confidence_sum", "confidences")
    previous_volume = col("previous_volume")
    volume_change = when(
        previous_volume > 0, (col("volume") - previous_volume) / previous_volume
    )
    return weekly_totals.select(
        "model_name",
        "weeks_back",
        "volume",
        "previous_volume",
        volume_change.alias("volume_change"),
        week_confidence.alias("week_confidence"),
        prior_confidence.alias("earlier_confidence"),
        holds(
            round_for_comparison(F.abs(volume_change)) > settings.volume_change
        ).alias("volume_alert"),
        holds(
            round_for_comparison(prior_confidence - week_confidence)
            > settings.confidence_drop
        ).alias("confidence_drop_alert"),
    )
