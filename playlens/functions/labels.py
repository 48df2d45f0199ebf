"""Aggregate expressions for engagement labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if

from playlens.functions.numeric import percent
from playlens.schemas import LABELS_HIGH_TO_LOW


def label_counts(
    label: Column, labels: Sequence[str] = LABELS_HIGH_TO_LOW
) -> list[Column]:
    """Return the `high_count`, `medium_count` and `low_count` aggregates, in `labels` order."""
    return [count_if(label == name).alias(f"{name.lower()}_count") for name in labels]


def label_percents(label: Column) -> list[Column]:
    """Return the `high_pct`, `medium_pct` and `low_pct` aggregates, as percentages of all rows."""
    return [
        percent(count_if(label == name), count("*")).alias(f"{name.lower()}_pct")
        for name in LABELS_HIGH_TO_LOW
    ]
