"""Histograms with equal-width bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from playlens.functions.numeric import null_to_zero, round_for_comparison, has_variation


def value_range(value_col: str, padding: float) -> list[Column]:
    """Return min and max aggregates `lo` and `hi`, each extended by `padding` if they are equal."""
    margin = when(has_variation(value_col), 0.0).otherwise(padding)
    return [
        (F.min(value_col) - margin).alias("lo"),
        (F.max(value_col) + margin).alias("hi"),
    ]


def histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int,
    *,
    settle: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Bin each group's non-null values over the range given by the `lo` and `hi` columns.

    Returns `num_bins` rows per non-empty group, including empty bins, with `bin_no`, `bin_from`,
    `bin_to` and `rows`. The last bin includes `hi`. `settle` rounds bin positions so that
    floating-point error cannot push a value just below a bin edge; integers do not need this.
    `weight` optionally names a column holding each row's frequency.
    """
    lo = col("lo")
    range_width = col("hi") - col("lo")
    bin_no = col("bin_no")
    position = num_bins * (col(value_col) - lo) / range_width
    bin_index = least(
        floor(round_for_comparison(position) if settle else position), lit(num_bins - 1)
    )
    bin_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, "lo", "hi", bin_index.cast("int").alias("bin_no"))
        .agg(F.sum(weight or lit(1)).alias("count"))
        .groupBy(*group_cols, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    all_bins = explode(sequence(lit(0), lit(num_bins - 1)))
    return bin_counts.withColumn("bin_no", all_bins).select(
        *group_cols,
        "bin_no",
        (lo + bin_no * range_width / num_bins).alias("bin_from"),
        (lo + (bin_no + 1) * range_width / num_bins).alias("bin_to"),
        null_to_zero(try_element_at("counts", bin_no)).alias("rows"),
    )
