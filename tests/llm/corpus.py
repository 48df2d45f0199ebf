"""Helpers for building small synthetic test corpora and checking results."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlens.operators.frames import create_local_frame

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *(
        "row",
        "_row",
        "Found",
        "node",
        "component",
        "start",
        "count",
        "label",
        "answer",
        "was_cut",
    ),
    *(
        "place",
        "window",
        "line",
        "first",
        "sketch",
        "size",
        "position",
        "a.b",
        "with space",
    ),
)


def words(count: int, seed: int, alphabet: str = ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(word_count: int, seed: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(word_count, seed, alphabet))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, coalesced to two partitions."""
    return create_local_frame(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).coalesce(2)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_NAMES, *output_columns)}
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that all clashing columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
    return rows


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def brute_force_components(items: Sequence, are_linked: Callable) -> list[int]:
    """Return the smallest index in each item's connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
