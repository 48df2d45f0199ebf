"""Array expressions that scale to the large arrays produced by very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

SCAN_BLOCK = 256

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` uses it."""
    return transform(F.array(value), lambda x: body(x))[0]


def exclusive_scan(values: Column, combine: Combine) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending to an array copies it, so the scan runs within blocks and over the block totals.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        prefixes = aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, size(block))

    def scan_all_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        initial_values = let(block_totals, lambda totals: scan_block(totals, lit(0)))
        return flatten(zip_with(blocks, initial_values, scan_block))

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, SCAN_BLOCK))

    return let(let(values, split_into_blocks), scan_all_blocks)


def exclusive_prefix_sums(values: Column) -> Column:
    return exclusive_scan(values, lambda acc, x: acc + x)


def exclusive_prefix_maxima(values: Column) -> Column:
    return exclusive_scan(values, lambda acc, x: greatest(acc, x))
