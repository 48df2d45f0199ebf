"""Exact distinct aggregates for columns that usually have low cardinality, such as platform."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    collect_set,
    count_distinct,
    getbit,
    lit,
    when,
)

MASK_BITS = 63


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of a string column, or `None` if they do not fit in a bigint bitmask.

    With one bit per value, `bit_or` gives the distinct values of a group. This keeps a wide
    aggregation in a single codegen hash aggregate, whereas `count_distinct` adds a shuffle and
    `collect_set` falls back to sorting. Those two are used for higher-cardinality columns.
    """

    column: str
    values: tuple[str, ...] | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Vocabulary":
        """Build a vocabulary from `column`. `df` must contain every value to be aggregated."""
        rows = df.select(column).dropna().distinct().limit(MASK_BITS + 1).collect()
        fits_in_mask = 0 < len(rows) <= MASK_BITS
        return cls(
            column, tuple(sorted(row[0] for row in rows)) if fits_in_mask else None
        )

    def count(self) -> Column:
        """Return an aggregate that counts the distinct non-null values."""
        if self.values is None:
            return count_distinct(self.column)
        return bit_count(self._mask()).cast("bigint")

    def collect(self) -> Column:
        """Return an aggregate that collects the distinct non-null values into an array."""
        if self.values is None:
            return collect_set(self.column)
        mask = self._mask()
        present_values = [
            when(getbit(mask, lit(bit)) == 1, value)
            for bit, value in enumerate(self.values)
        ]
        return array_compact(array(*present_values))

    def _mask(self) -> Column:
        column = col(self.column)
        flag = when(column.isNull(), 0)
        for bit, value in enumerate(self.values):
            flag = flag.when(column == value, 1 << bit)
        return bit_or(flag.cast("bigint"))
