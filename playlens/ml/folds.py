"""Cross-validation folds.

A scheme assigns each track to one block. Fold k is validated on block k and trained on the blocks
the scheme specifies, so each track is stored once regardless of how many folds use it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from playlens.operators.ordered import with_position
from playlens.schemas import CATEGORY, SPLIT, TRACK

FOLDS = 3
FOLD_NUMBERS = tuple(range(1, FOLDS + 1))


def blocks_by_time(tracks: DataFrame) -> DataFrame:
    """Add `seq_no` and `block`: the latest tracks form three equal blocks, and older ones block 0.

    If the `ts_min` column is missing, train tracks are treated as older than validation tracks.
    """
    order_col = "ts_min" if "ts_min" in tracks.columns else SPLIT
    blocks_from_end = (
        f"(group_size - 1 - position) div nullif(group_size div {FOLDS + 1}, 0)"
    )
    block = greatest(FOLDS - expr(blocks_from_end), lit(0)).cast("int")
    return with_position(tracks, [], [order_col, TRACK]).select(
        *tracks.columns,
        (col("position") + 1).alias("seq_no"),
        block.alias("block"),
        "group_size",
    )


def expanding_window_roles(tracks: DataFrame) -> DataFrame:
    """Return one row per track in each expanding-window fold, with its role: `fit` or `check`."""
    blocks = blocks_by_time(tracks).filter(col("group_size") > FOLDS)
    folds = explode(sequence(greatest("block", lit(1)), lit(FOLDS)))
    role = when(col("fold") == col("block"), "check").otherwise("fit")
    return blocks.withColumn("fold", folds).select(
        "fold", TRACK, "seq_no", role.alias("fold_role")
    )


def blocks_by_label(tracks: DataFrame) -> DataFrame:
    """Add `block`, splitting each label's tracks into three contiguous, nearly equal blocks."""
    block = expr(f"int(1 + {FOLDS} * position div group_size)")
    ranked_df = with_position(tracks, [CATEGORY], [SPLIT, TRACK])
    return ranked_df.select(*tracks.columns, block.alias("block"), "group_size")


def stratified_roles(tracks: DataFrame) -> DataFrame:
    """Return each track's stratified fold and balanced class weight."""
    mean_class_size = try_divide(count("*"), count_distinct(CATEGORY))
    weight = tracks.agg(mean_class_size).scalar() / col("group_size")
    return blocks_by_label(tracks).select(
        TRACK, CATEGORY, col("block").alias("fold"), weight.alias("class_weight")
    )


@dataclass(frozen=True, eq=False)
class FoldScheme:
    """A block assignment function and the training blocks for each fold."""

    assign: Callable[[DataFrame], DataFrame]
    fit_blocks: Mapping[int, tuple[int, ...]]


EXPANDING_WINDOW = FoldScheme(
    blocks_by_time, {fold: tuple(range(fold)) for fold in FOLD_NUMBERS}
)
STRATIFIED = FoldScheme(
    blocks_by_label,
    {
        fold: tuple(block for block in FOLD_NUMBERS if block != fold)
        for fold in FOLD_NUMBERS
    },
)
NO_FOLDS = FoldScheme(lambda tracks: tracks.withColumn("block", lit(0)), {})
