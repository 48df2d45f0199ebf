"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlens.operators import quantiles
from playlens.operators.distinct import MASK_BITS, Vocabulary
from playlens.operators.frames import create_local_frame, with_scalars
from playlens.operators.histogram import histogram, value_range
from playlens.operators.ordered import (
    SLICE_COLUMN,
    with_checkpointed_slices,
    running_total,
    with_position,
)
from playlens.operators.quantiles import (
    bounded_distribution,
    distribution,
    quantile,
    summarize,
)
from playlens.operators.skew import find_hot_keys, join_group_summary, skew_join
from playlens.operators.trailing import compute_trailing_totals
from tests.compare import assert_same_rows

WEIGHTED_VALUES_SCHEMA = {"key": "string", "value": "double", "weight": "bigint"}


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", ""], [6, 3, 1], k=200)
    return [
        (key, rng.randint(-20, 20) / 4, i) for i, key in enumerate([*keys, "single"])
    ]


def test_running_totals_are_equal_for_ties(spark, rows):
    def sum_weights(group, predicate):
        return sum(
            weight for key, value, weight in rows if key == group and predicate(value)
        )

    expected = [
        (
            weight,
            sum_weights(key, value.__gt__),
            sum_weights(key, value.__ge__),
            sum_weights(key, str),
        )
        for key, value, weight in rows
    ]
    totals_df = running_total(
        create_local_frame(spark, rows, WEIGHTED_VALUES_SCHEMA),
        ["key"],
        ["value"],
        "weight",
    )
    columns = ["weight", "weight_before", "weight_through", "weight_total"]
    assert_same_rows(totals_df.select(columns).collect(), expected)


def test_single_group_is_distributed_across_all_slices(spark):
    single_group_df = spark.range(3000).withColumn("key", lit("hot"))
    slice_sizes = (
        with_checkpointed_slices(single_group_df, "key", "id")
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert len(slice_sizes) == 3
    assert max(size for _, size in slice_sizes) < 1500


def test_positions_follow_unicode_code_point_order(spark):
    names = ["b", "", "B", "\uff5e", "\U0001f3bb", "\u00e9"]
    ranked_df = with_position(
        create_local_frame(spark, zip(names), {"name": "string"}), [], ["name"]
    )
    expected = [
        (name, position, len(names)) for position, name in enumerate(sorted(names))
    ]
    assert_same_rows(
        ranked_df.select("name", "position", "group_size").collect(), expected
    )


def with_hot_keys_sliced(frame, group, value):
    hot_keys_df = find_hot_keys(frame.groupBy(group).count(), rows_per_task=100)
    assert [row.key for row in hot_keys_df.collect()] == ["hot"]
    return quantiles.skewed_distribution(frame, group, value, hot_keys_df)


@pytest.mark.parametrize(
    "counted", [distribution, bounded_distribution, with_hot_keys_sliced]
)
def test_quantiles_match_numpy(spark, rows, counted):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    df = create_local_frame(
        spark, [*rows, ("hot", None, 0), ("only null", None, 0)], WEIGHTED_VALUES_SCHEMA
    )
    grouped = counted(df, ["key"], "value").groupBy("key")
    expected = [
        (
            group,
            *np.quantile(
                [value for key, value, _ in rows if key == group], probabilities
            ).tolist(),
        )
        for group in {key for key, _, _ in rows}
    ]
    assert_same_rows(
        grouped.agg(*[quantile("value", p) for p in probabilities]).collect(), expected
    )


@pytest.mark.parametrize("lowered", [None, "MAX_WINDOW_ROWS", "MAX_SKETCHED_GROUPS"])
def test_bracketed_quantiles_match_numpy(spark, monkeypatch, lowered):
    if lowered:
        monkeypatch.setattr(quantiles, lowered, 2)
    rng = np.random.default_rng(3)
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "top": 1}
    groups = {
        "smooth": rng.normal(size=30_000),
        "just large enough": np.sort(rng.lognormal(size=quantiles.SKETCH_ACCURACY + 1)),
        "median in a gap": np.repeat([-0.0, 0.0, 5.0, 1e300], 3_000),
        "small": np.array([1.0, 4.0]),
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_local_frame(
        spark, [*rows, ("only null", None)], {"key": "string", "value": "double"}
    )
    expected = [
        (key, *np.quantile(values, [*probabilities.values()]).tolist(), len(values))
        for key, values in groups.items()
    ]
    summary_df = summarize(
        df, ["key"], "value", probabilities, F.count("value").alias("size")
    )
    assert_same_rows(summary_df.collect(), expected)


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0.0, 0.1, 0.4, None], [1, 1, 0, 1]),
        ([0.0, 0.7 - 0.4, 0.4], [1, 0, 0, 2]),
        ([7.0, 7.0], [0, 0, 2, 0]),
        ([None], []),
    ],
)
def test_histogram_includes_empty_bins_and_max_value(spark, values, counts):
    df = create_local_frame(spark, zip(values), {"value": "double"})
    with_range_df = with_scalars(df, df.agg(*value_range("value", 0.5)))
    assert [
        row.rows for row in sorted(histogram(with_range_df, [], "value", 4).collect())
    ] == counts


@pytest.mark.parametrize("size", [0, 3, MASK_BITS, MASK_BITS + 1])
def test_vocabulary_is_exact_with_and_without_bitmask(spark, size):
    words = [f"word {i}" for i in range(size)]
    pairs = [("all", word) for word in words * 2] + [
        ("last", word) for word in words[-1:]
    ]
    df = create_local_frame(
        spark, [*pairs, ("none", None)], {"key": "string", "word": "string"}
    )
    vocabulary = Vocabulary.of(df, "word")
    actual = df.groupBy("key").agg(vocabulary.count(), vocabulary.collect()).collect()
    assert (vocabulary.values is not None) == (0 < size <= MASK_BITS)
    for key, count, values in actual:
        expected = sorted({word for group, word in pairs if group == key})
        assert (count, sorted(values)) == (len(expected), expected)


def test_skew_and_broadcast_joins_match_plain_join(spark, rows):
    facts_df = create_local_frame(
        spark, [*rows, *[(None, 1.0, i) for i in range(40)]], WEIGHTED_VALUES_SCHEMA
    )
    lookup_rows = [("hot", 1), ("", 2), ("single", 3), ("unused", 4), (None, 5)]
    lookup_df = create_local_frame(spark, lookup_rows, {"key": "string", "note": "int"})
    expected = facts_df.join(lookup_df, "key").collect()

    joined_df = skew_join(facts_df, lookup_df, ["key"], rows_per_task=25)
    assert "LeftAnti" in joined_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(joined_df.collect(), expected)
    for limit in (1, 100):
        assert_same_rows(
            join_group_summary(facts_df, lookup_df, ["key"], limit).collect(), expected
        )


def test_trailing_window_excludes_start_boundary(spark):
    rng = random.Random(2)
    start = datetime(1969, 12, 29)
    window_length = timedelta(days=2)
    seconds = [0, 2, 1800, 3600]
    series = [
        (
            rng.choice("aab"),
            start
            + timedelta(rng.randrange(7), rng.choice(seconds), rng.randint(-1, 1)),
            rng.random(),
        )
        for _ in range(200)
    ]
    expected = []
    for group, window_end in {(key, ts) for key, ts, _ in series}:
        history = [
            (ts, value)
            for key, ts, value in series
            if key == group and ts <= window_end
        ]
        window = [value for ts, value in history if ts > window_end - window_length]
        expected.append((group, window_end, len(window), sum(window), len(history)))
    df = create_local_frame(
        spark, series, {"key": "string", "at": "timestamp_ntz", "value": "double"}
    )
    assert_same_rows(
        compute_trailing_totals(df, ["key"], "at", "value", 2).collect(), expected
    )
