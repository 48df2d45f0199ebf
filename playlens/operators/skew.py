"""Hot key detection and many-to-one joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from playlens.operators.frames import collect_if_small
from playlens.sources.scratch import materialize

ROWS_PER_TASK = 50_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect `df` and mark it for broadcast, or return it as is if over `max_rows`."""
    local_df = collect_if_small(df, max_rows)
    return df if local_df is None else broadcast(local_df)


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to its group summary, broadcasting `summary` if it has at most `max_rows`."""
    local_summary = collect_if_small(summary, max_rows)
    if local_summary is None:
        return skew_join(df, materialize(summary), join_keys)
    return df.join(broadcast(local_summary), list(join_keys))


def find_hot_keys(
    key_counts: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return keys with `count` above `rows_per_task`, marked for broadcast, or `None` if none.

    Only the `MAX_HOT_KEYS` largest are returned. Any remaining key has less than
    `1 / MAX_HOT_KEYS` of all rows and is processed without skew handling.
    """
    candidates = key_counts.filter(col("count") > rows_per_task).orderBy(desc("count"))
    hot_keys = candidates.limit(MAX_HOT_KEYS).toArrow()
    if hot_keys.num_rows == 0:
        return None
    return broadcast(
        key_counts.sparkSession.createDataFrame(hot_keys, key_counts.schema)
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join `facts` to a `lookup` table with one row per key.

    Lookup rows for hot keys (at most `MAX_HOT_KEYS`) are broadcast, so the matching fact rows are
    not shuffled. `facts` is read up to three times, so it should be a plain scan.
    """
    join_keys = list(join_keys)
    hot_keys = find_hot_keys(facts.groupBy(join_keys).count(), rows_per_task)
    if hot_keys is None:
        return facts.join(lookup, join_keys)
    broadcast_joined = facts.join(
        broadcast(lookup.join(hot_keys, join_keys, "semi")), join_keys
    )
    return broadcast_joined.unionByName(
        facts.join(hot_keys, join_keys, "anti").join(lookup, join_keys)
    )
