"""Cluster similar texts from candidate buckets without enumerating all pairs.

The components equal those of an all-pairs comparison within each bucket. Each iteration uses the
most central members as pivots, compares them with members of other components, and then removes
them. A bucket is resolved once its remaining members all belong to one component.

The first iteration uses one pivot per bucket, which resolves a bucket of near duplicates with one
comparison per member. Later iterations use progressively more pivots to keep the iteration count
low, and select them from the smallest components. A bucket's largest component needs no pivots, so
a few outliers among many duplicates cost one comparison per outlier-duplicate pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlens.llm.arrays import iter_row_chunks
from playlens.llm.components import connected_components
from playlens.operators.frames import create_local_frame
from playlens.sources.scratch import Materializer

PIVOT_GROWTH = 64
MAX_HALVINGS = 24
NODES_PER_SLICE = 128
EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Match criteria: sketches must pass `plausible`, then parsed texts must pass `similar`."""

    plausible: Callable[[Column, Column], Column]
    parse: Callable[[str], Any]
    similar: Callable[[Any, Any], bool]


def find_shared_buckets(members: DataFrame, store: Materializer) -> DataFrame:
    """Return the (`bucket`, `node`) rows of buckets with multiple nodes, adding the bucket `size`.

    Buckets with identical members are deduplicated, keeping the lowest id. `members` is read twice.
    """
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    return store(members.join(store(shared_buckets), "bucket"))


def assign_pivot_order(memberships: DataFrame) -> DataFrame:
    """Assign a pivot order (`turn`) to each `node` returned by `find_shared_buckets`.

    Nodes with a larger total bucket size come first. All buckets use the same order, so they
    generate mostly the same candidate pairs.
    """
    return memberships.groupBy("node").agg((_tie_break() - F.sum("size")).alias("turn"))


def _tie_break() -> Column:
    return xxhash64("node") / 2.0**64


def _with_components(
    waiting: DataFrame, components: DataFrame | None, store: Materializer
) -> DataFrame:
    """Add each node's `component` and `group_size`; larger components get a later `turn`."""
    waiting = waiting.select("bucket", "node", "turn", "sketch")
    if components is None:
        return waiting.withColumns({"component": col("node"), "group_size": lit(1)})
    sizes = components.groupBy("component").agg((count("*") + 1).alias("group_size"))
    joined = waiting.join(components, "node", "left")
    return (
        joined.withColumn("component", coalesce("component", "node"))
        .join(store(sizes), "component", "left")
        .withColumn("turn", coalesce(col("group_size") + _tie_break(), "turn"))
        .fillna({"group_size": 1})
    )


def _find_unresolved_buckets(members: DataFrame, n_pivots: int) -> DataFrame:
    """Return the buckets that span multiple components, each with its `turn` cutoff for pivots."""
    size = count("*")
    quantiles = percentile_approx(
        "turn", [2.0**-power for power in range(MAX_HALVINGS + 1)]
    )
    halvings = least(ceil(log2(greatest(size / n_pivots, lit(1)))), lit(MAX_HALVINGS))
    largest_max_id = F.max(struct("group_size", "component"))["component"]
    largest_min_id = F.min(struct(-col("group_size"), "component"))["component"]
    max_cutoff = when(largest_max_id == largest_min_id, F.max("group_size") - 0.5)
    last_pivot = (
        F.min("turn") if n_pivots == 1 else least(quantiles[halvings], max_cutoff)
    )
    return (
        members.groupBy("bucket")
        .agg(
            (F.min("component") != F.max("component")).alias("is_divided"),
            last_pivot.alias("last_pivot"),
            F.min("turn").alias("first_pivot"),
            ceil(size / NODES_PER_SLICE).alias("slices"),
            ceil(least(size, lit(n_pivots)) / NODES_PER_SLICE).alias("pivot_slices"),
        )
        .filter("is_divided")
        .drop("is_divided")
    )


def _member_struct() -> Column:
    return struct("turn", "node", "component")


def _candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair pivots with later members of other components, grouping related pairs by `tile`.

    Large buckets are salted into slices, with the pivots replicated to every slice.
    """

    def assign_slice(node_col: str, n_slices_col: str) -> Column:
        return pmod(F.hash(node_col), col(n_slices_col))

    pivots = members.filter("is_pivot").select(
        "bucket",
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        _member_struct().alias("pivot"),
        col("sketch").alias("pivot_sketch"),
    )
    tile = xxhash64(
        "first_pivot", "slices", "slice", assign_slice("pivot.node", "pivot_slices")
    )
    return (
        members.withColumn("slice", assign_slice("node", "slices"))
        .join(pivots, ["bucket", "slice"])
        .filter(
            (col("pivot.component") != col("component"))
            & (col("pivot") < _member_struct())
        )
        .filter(similarity.plausible(col("pivot_sketch"), col("sketch")))
        .groupBy("pivot", _member_struct().alias("member"))
        .agg(F.min(tile).alias("tile"))
    )


def _find_tile_edges(
    rows: Iterator[dict], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield edges between a tile's components, using union-find to skip already connected pairs."""
    pivots, parents = {}, {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component], component = parents.get(parent, parent), parent
        return component

    for row in rows:
        parsed = similarity.parse(row["text"])
        for pivot_component, pivot_parsed in map(pivots.get, row["pivots"]):
            root = find_root(row["component"])
            pivot_root = find_root(pivot_component)
            if root != pivot_root and similarity.similar(pivot_parsed, parsed):
                parents[root] = pivot_root
                yield root, pivot_root
        if row["is_pivot"]:
            pivots[row["node"]] = row["component"], parsed


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges for matching pairs, shuffling each text once per tile rather than per pair."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_row_chunks(batches) for row in chunk.to_pylist())
        tiles = groupby(rows, itemgetter("tile"))
        edges = (
            edge for _, tile in tiles for edge in _find_tile_edges(tile, similarity)
        )
        while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
            yield pa.record_batch(dict(zip(("node", "component"), zip(*edge_batch))))

    endpoints = array(
        col("member").withField("pivot", col("pivot.node")),
        col("pivot").withField("pivot", lit(None)),
    )
    return (
        pairs.select("tile", inline(endpoints))
        .groupBy("tile", "turn", "node", "component")
        .agg(
            collect_list("pivot").alias("pivots"),
            F.max(isnull("pivot")).alias("is_pivot"),
        )
        .join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "turn", "node")
        .mapInArrow(verify_batches, "node bigint, component bigint")
    )


def connected_groups(
    waiting: DataFrame, texts: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Map each `node` connected to a smaller one to the smallest such node (`component`).

    `waiting` has one row per `bucket` and `node`, with the node's `turn` and `sketch`. `texts` is a
    materialised table containing the `text` of each of these nodes.
    """
    components = create_local_frame(
        texts.sparkSession, [], {"node": "bigint", "component": "bigint"}
    )
    n_pivots = 1
    while True:
        members = store(
            _with_components(waiting, components if n_pivots > 1 else None, store)
        )
        buckets = store(_find_unresolved_buckets(members, n_pivots))
        if buckets.isEmpty():
            return components
        is_pivot = col("turn") <= col("last_pivot")
        members = store(
            members.join(buckets, "bucket").withColumn("is_pivot", is_pivot)
        )
        pairs = _candidate_pairs(members, similarity)
        edges = store(
            _verify_candidate_pairs(pairs, texts.select("node", "text"), similarity)
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), store)
        waiting = members.filter(~col("is_pivot"))
        n_pivots = n_pivots * PIVOT_GROWTH
