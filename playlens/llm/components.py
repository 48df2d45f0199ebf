"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, nullif, posexplode

from playlens.sources.scratch import Materializer

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node bigint, component bigint"


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition to one edge per non-root node, to its local component's minimum node."""
    endpoints = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )


def _find_min_neighbours(edges: DataFrame, materialize: Materializer) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("component").alias("lowest")))


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges, materialize).withColumnRenamed(
        "node", "component"
    )
    new_component = coalesce("lowest", "component").alias("component")
    return materialize(
        edges.join(min_neighbours, "component", "left")
        .select("node", new_component)
        .distinct()
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, materialize), "node")
    node = coalesce(nullif("component", "lowest"), "node")
    return materialize(
        joined.select(node.alias("node"), col("lowest").alias("component")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points_down", "end")
    )
    is_unresolved = (F.max("points_down") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by the component's minimum node id.

    `edges` has two node id columns and is read twice. Size-bounded partitions are first contracted
    locally. Components that span partitions are then merged by alternating large-star and
    small-star steps (Kiveris et al., 2014), in a number of rounds that grows with the logarithm of
    component size. Minima are aggregated and joined back, so no adjacency list is ever collected.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    edges = materialize(
        edges.repartition(num_partitions).mapInArrow(_contract_partition, _EDGE_SCHEMA)
    )
    while num_partitions > 1 and not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, materialize), materialize)
    return edges
