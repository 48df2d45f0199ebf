"""Top-k reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id


def top_k(frame: DataFrame, k: int, *order_cols: Column | str) -> DataFrame:
    """Return the first `k` rows by `order_cols`, numbered from 1 in a leading `place` column.

    Each task keeps its local top `k`. The result is a single partition, so its generated IDs are
    consecutive from 0.
    """
    top_rows = (
        frame.orderBy(*order_cols)
        .limit(k)
        .coalesce(1)
        .sortWithinPartitions(*order_cols)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )
