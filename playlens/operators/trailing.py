"""Trailing window totals that avoid sending a whole time series or event burst to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, minute, second, when

from playlens.functions.numeric import null_to_zero
from playlens.functions.times import days, epoch_hour
from playlens.sources.scratch import materialize

_DELTA_COLUMNS = ("rows_in", "sum_in", "rows_out", "sum_out")


def compute_trailing_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value_col: str,
    window_days: int,
) -> DataFrame:
    """Compute totals over `(t - window_days, t]` for each group and distinct timestamp `t`.

    `window_rows` and `window_sum` are the row count and the sum of `value_col` in the window;
    `rows_so_far` is the group's all-time row count up to `t`.

    Each window is decomposed into whole hours, whole seconds on either side of them, and individual
    timestamps at the edges. A task therefore sorts one row per hour, the 3,600 seconds of an hour,
    or at most one million timestamps in a second. Totals are never subtracted, which avoids
    precision loss.
    """
    hour_keys = [*group_cols, "_hour"]
    second_keys = [*group_cols, "_hour", "_second"]
    deltas = materialize(
        _sum_deltas(
            _build_window_deltas(df, group_cols, time_col, value_col, window_days),
            [*second_keys, time_col],
        )
    )

    hour_window = Window.partitionBy(*group_cols).orderBy("_hour")
    trailing_window = hour_window.rangeBetween(1 - 24 * window_days, -1)
    hour_totals = _sum_deltas(deltas, hour_keys).select(
        *hour_keys,
        _sum_over_window("rows_in", trailing_window).alias("window_rows"),
        _sum_over_window("sum_in", trailing_window).alias("window_sum"),
        _sum_over_window("rows_in", _preceding_rows_window(hour_window)).alias(
            "rows_so_far"
        ),
    )
    second_totals = _add_subperiod_totals(
        _sum_deltas(deltas, second_keys).join(hour_totals, hour_keys),
        hour_keys,
        "_second",
    ).drop(*_DELTA_COLUMNS)
    window_totals = _add_subperiod_totals(
        deltas.join(second_totals, second_keys), second_keys, time_col, with_own=True
    )
    return window_totals.filter(col("rows_in") > 0).select(
        *group_cols, time_col, "window_rows", "window_sum", "rows_so_far"
    )


def _build_window_deltas(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value_col: str,
    window_days: int,
) -> DataFrame:
    """Emit two deltas per row: one when it enters the window and one when it expires."""
    is_entry = col("_enters")
    delta_time = when(is_entry, col(time_col)).otherwise(
        col(time_col) + days(window_days)
    )
    return df.withColumn("_enters", explode(lit([True, False]))).select(
        *group_cols,
        delta_time.alias(time_col),
        epoch_hour(delta_time).alias("_hour"),
        (60 * minute(delta_time) + second(delta_time)).alias("_second"),
        when(is_entry, 1).alias("rows_in"),
        when(is_entry, col(value_col)).alias("sum_in"),
        when(~is_entry, 1).alias("rows_out"),
        when(~is_entry, col(value_col)).alias("sum_out"),
    )


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _DELTA_COLUMNS]
    )


def _sum_over_window(delta_col: str, window: WindowSpec) -> Column:
    return null_to_zero(F.sum(delta_col).over(window))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_subperiod_totals(
    df: DataFrame,
    period_keys: Sequence[str],
    subperiod_col: str,
    *,
    with_own: bool = False
) -> DataFrame:
    """Add each subperiod's partial totals to the totals shared by its whole period.

    Partial totals cover rows that entered the window earlier in the period or expire later in it.
    """
    period_window = Window.partitionBy(*period_keys).orderBy(subperiod_col)
    preceding = period_window if with_own else _preceding_rows_window(period_window)
    following = _preceding_rows_window(
        Window.partitionBy(*period_keys).orderBy(desc(subperiod_col))
    )
    increments = {
        "window_rows": _sum_over_window("rows_in", preceding)
        + _sum_over_window("rows_out", following),
        "window_sum": _sum_over_window("sum_in", preceding)
        + _sum_over_window("sum_out", following),
        "rows_so_far": _sum_over_window("rows_in", preceding),
    }
    return df.withColumns(
        {name: col(name) + increment for name, increment in increments.items()}
    )
