"""Running totals and positions within groups of any size.

A window partitioned by group sends the whole group to one task. These operators instead
range-partition the rows into slices of similar size. A window runs within each slice, and a small
offset table with one row per slice and group supplies the total of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from playlens.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def with_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition `df` and add the partition ID as the slice number. Ties share a slice.

    Partition boundaries are sampled, so they may differ between evaluations of the result.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_checkpointed_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Apply `with_slices` and checkpoint, so all consumers see the same partition boundaries."""
    return materialize(with_slices(df, *order_cols))


def running_total_over_slices(
    slices: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    summed_on: DataFrame | None = None,
) -> DataFrame:
    """Compute `running_total` on rows that are already sliced in `order_cols` order.

    `summed_on` optionally provides a cheaper source of the same rows for the slice totals.
    """
    slice_keys = [SLICE_COLUMN, *group_cols]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        (slices if summed_on is None else summed_on)
        .groupBy(*slice_keys)
        .agg(F.sum(weight_col).alias("_sum"))
        .select(
            *slice_keys,
            (
                F.sum("_sum").over(group_window.orderBy(SLICE_COLUMN)) - col("_sum")
            ).alias("_offset"),
            F.sum("_sum").over(group_window).alias(f"{weight_col}_total"),
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    cumulative_sum = col("_offset") + F.sum(weight_col).over(slice_window)
    tied_sum = F.sum(weight_col).over(
        slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        slices.join(offsets, slice_keys)
        .withColumns(
            {
                f"{weight_col}_before": cumulative_sum - tied_sum,
                f"{weight_col}_through": cumulative_sum,
            }
        )
        .drop("_offset")
    )


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add the exclusive and inclusive running totals and the group total of `weight_col`.

    `<weight_col>_before` sums the rows strictly earlier by `order_cols`, `<weight_col>_through`
    also includes the current row and its ties, and `<weight_col>_total` sums the whole group.
    Group keys and weights must not be null. Pre-aggregate large sets of ties into one weighted
    row, since ties cannot be split across partitions.
    """
    return running_total_over_slices(
        with_checkpointed_slices(df, *group_cols, *order_cols),
        group_cols,
        order_cols,
        weight_col,
    ).drop(SLICE_COLUMN)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group and the `group_size`."""
    counted = running_total(
        df.withColumn("_row", lit(1)), group_cols, order_cols, "_row"
    )
    renamed = counted.withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_size"}
    )
    return renamed.drop("_row", "_row_through")
