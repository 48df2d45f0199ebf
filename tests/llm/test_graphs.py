"""Test connected components and depth-first order against Python reference implementations."""

import random

import pytest

from playlens.llm.components import connected_components
from playlens.llm.trees import NO_PARENT, depth_first_order
from playlens.operators.frames import create_local_frame
from playlens.sources.scratch import scratch_tables
from tests.llm.corpus import brute_force_components


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_connected_components_of_path_star_and_random_edges(spark, links_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(150), 150)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[50:90]),
        *(tuple(rng.choices(nodes[100:], k=2)) for _ in range(30)),
    ]
    component_ids = brute_force_components(
        range(150), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    with scratch_tables(spark) as store:
        edges_df = create_local_frame(
            spark, edges + edges[:5], {"a": "bigint", "b": "bigint"}
        )
        results = sorted(
            connected_components(edges_df, store, links_per_task).collect()
        )
    assert results == [
        (node, component_id)
        for node, component_id in enumerate(component_ids)
        if node != component_id
    ]


def test_depth_first_order_of_chain_star_and_random_tree(spark):
    rng = random.Random(0)
    trees = {
        "lone": [NO_PARENT],
        "chain": list(range(NO_PARENT, 15)),
        "fan": [NO_PARENT] + [0] * 8,
        "random": [NO_PARENT] + [rng.randrange(node) for node in range(1, 30)],
    }

    def traverse_preorder(parents, node=0, depth=0):
        yield node, depth
        for child in (child for child, parent in enumerate(parents) if parent == node):
            yield from traverse_preorder(parents, child, depth + 1)

    rows = [
        (name, *edge, len(tree))
        for name, tree in trees.items()
        for edge in enumerate(tree)
    ]
    schema = {"tree": "string", "node": "bigint", "parent": "bigint", "size": "bigint"}
    with scratch_tables(spark) as store:
        results = depth_first_order(
            create_local_frame(spark, rows, schema), store
        ).collect()
    assert sorted(results) == sorted(
        (name, node, position, depth)
        for name, tree in trees.items()
        for position, (node, depth) in enumerate(traverse_preorder(tree))
    )
