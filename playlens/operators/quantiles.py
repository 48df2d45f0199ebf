"""Exact quantiles that, unlike `percentile`, never load all of a large group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    when,
)

from playlens.operators.frames import collect_if_small, with_scalars
from playlens.operators.ordered import running_total

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Half-width of the bracket around a quantile, as a fraction of the group size. For groups larger
# than SKETCH_ACCURACY, it covers the sketch error and both neighbours used for interpolation.
BRACKET_MARGIN = 5 / SKETCH_ACCURACY
MAX_SKETCHED_GROUPS = 10_000
MAX_WINDOW_ROWS = 1_000_000


def value_counts(frame: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count `rows` per group and distinct non-null value."""
    return (
        frame.filter(isnotnull(value))
        .groupBy(*group, value)
        .agg(count("*").alias("rows"))
    )


def distribution(frame: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute `rows`, `rows_before` and `rows_total` per group and distinct non-null value."""
    return running_total(value_counts(frame, group, value), group, [value], "rows")


def bounded_distribution(
    frame: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Compute `distribution` more cheaply for groups known to have bounded cardinality."""
    return _with_cumulative_counts(value_counts(frame, group, value), group, value)


def skewed_distribution(
    frame: DataFrame, group: Sequence[str], value: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Compute `distribution` for many groups, range-partitioning only those in `hot_keys`."""
    counts = value_counts(frame, group, value)
    if hot_keys is None:
        return _with_cumulative_counts(counts, group, value)
    joined = counts.join(hot_keys, list(group), "left")
    regular_df = _with_cumulative_counts(
        joined.filter(isnull("count")), group, value
    ).drop("count")
    skewed_df = running_total(joined.filter(isnotnull("count")), group, [value], "rows")
    return regular_df.unionByName(skewed_df.select(regular_df.columns))


def _with_cumulative_counts(
    counts: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    return counts.withColumns(
        {
            "rows_before": F.sum("rows").over(group_window.orderBy(value))
            - col("rows"),
            "rows_total": F.sum("rows").over(group_window),
        }
    )


def quantile(value: Column | str, fraction: float) -> Column:
    """Aggregate a distribution to the interpolated value at position `fraction * (n - 1)`.

    `value` may be any monotonically non-decreasing expression of the distribution's value.
    """
    numeric_value = (col(value) if isinstance(value, str) else value).cast("double")
    position = fraction * (col("rows_total") - 1)
    lower = F.max(when(col("rows_before") <= floor(position), numeric_value))
    upper = F.max(when(col("rows_before") <= ceil(position), numeric_value))
    return lower + (upper - lower) * F.max(position % 1)


def count_rows_where(condition: Column) -> Column:
    """Aggregate a distribution to the number of source rows that match `condition`."""
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))


def summarize(
    frame: DataFrame,
    group: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute named exact quantiles of `value`, plus `agg_exprs`, for a few large groups.

    Returns one row per non-null group with values, or a single row if `group` is empty.

    The first pass computes the aggregates and uses a sketch to find a narrow bracket around each
    quantile. The second pass clamps values outside the brackets to a bracket bound, which leaves
    the quantiles unchanged. As a result, only about 0.1% of the values are shuffled and sorted.
    """
    values_df = frame.filter(isnotnull(value)).select(*group, col(value).cast("double"))
    group_size = count(value)
    sketch = percentile_approx(value, _bracket_ends(fractions), SKETCH_ACCURACY)
    summary = frame.groupBy(*group).agg(
        *agg_exprs,
        group_size.alias("_size"),
        when(group_size > SKETCH_ACCURACY, sketch).alias("_ends"),
    )
    local_summary = collect_if_small(summary, MAX_SKETCHED_GROUPS)
    if local_summary is None:
        ranked = distribution(values_df, group, value)
    else:
        summary = broadcast(local_summary) if group else local_summary
        max_group_size = max(
            (row["_size"] for row in local_summary.collect()), default=0
        )
        if max_group_size > SKETCH_ACCURACY:
            clamped = _clamp_to_brackets(col(value), col("_ends"), len(fractions))
            values_df = _join_summary(values_df, summary, group).withColumn(
                value, clamped
            )
        max_bracket_rows = (
            max_group_size * len(fractions) * 2 * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY)
        )
        distribution_fn = (
            bounded_distribution
            if max_bracket_rows <= MAX_WINDOW_ROWS
            else distribution
        )
        ranked = distribution_fn(values_df, group, value)
    quantiles = ranked.groupBy(*group).agg(
        *[quantile(value, fraction).alias(name) for name, fraction in fractions.items()]
    )
    return (
        _join_summary(quantiles, summary.drop("_size", "_ends"), group)
        if agg_exprs
        else quantiles
    )


def _bracket_ends(fractions: Mapping[str, float]) -> list[float]:
    return [
        min(max(fraction + offset, 0.0), 1.0)
        for fraction in sorted(fractions.values())
        for offset in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]


def _clamp_to_brackets(value: Column, bounds: Column, num_brackets: int) -> Column:
    """Clamp a value outside all brackets to the nearest bound below it, or else the first bound."""
    capped = [
        when(value >= bounds[2 * i], least(value, bounds[2 * i + 1]))
        for i in reversed(range(num_brackets))
    ]
    return coalesce(*capped, bounds[0], value)


def _join_summary(
    rows: DataFrame, summary: DataFrame, group: Sequence[str]
) -> DataFrame:
    return rows.join(summary, list(group)) if group else with_scalars(rows, summary)
