"""Business rules that map predictions to investment recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from playlens.evaluation.confidence import HIGH_CONFIDENCE, LOW_CONFIDENCE
from playlens.functions.numeric import finite_or_null
from playlens.schemas import PREDICTED

# (predicted label, exclusive confidence threshold, recommendation); the first matching rule applies.
INVESTMENT_RULES = (
    ("High", 0.8, "High Investment Recommended"),
    ("High", 0.6, "Moderate Investment Recommended"),
    ("Medium", 0.7, "Moderate Investment Recommended"),
    ("Low", 0.8, "Avoid Investment"),
)
DEFAULT_RECOMMENDATION = "Additional Analysis Required"


def with_recommendations(predictions_df: DataFrame) -> DataFrame:
    """Add an investment recommendation, risk score and confidence band to each prediction."""
    confidence = col("confidence")
    rule_exprs = [
        when((col(PREDICTED) == label) & (confidence > threshold), recommendation)
        for label, threshold, recommendation in INVESTMENT_RULES
    ]
    confidence_band = (
        when(confidence > HIGH_CONFIDENCE, "High Confidence")
        .when(confidence > LOW_CONFIDENCE, "Medium Confidence")
        .otherwise("Low Confidence")
    )
    return predictions_df.withColumn(
        "confidence", finite_or_null(confidence)
    ).withColumns(
        {
            "investment_recommendation": coalesce(
                *rule_exprs, lit(DEFAULT_RECOMMENDATION)
            ),
            "risk_score": 1 - confidence,
            "confidence_category": confidence_band,
        }
    )
