"""Test the graph algorithms and product network against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from tests.support.compare import assert_rows_equal
from tillwise.graphs.components import find_component_roots
from tillwise.runtime.scratch import materialize


def symmetrize_edges(weights: dict) -> dict:
    return {**weights, **{(b, a): weight for (a, b), weight in weights.items()}}


def create_edges_df(spark, weights: dict):
    rows = [(*edge, weight) for edge, weight in symmetrize_edges(weights).items()]
    return materialize(
        spark.createDataFrame(rows, "node long, target long, weight long")
    )


def solve_pagerank(weights: dict) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in symmetrize_edges(weights).items():
        adjacency[nodes.index(a), nodes.index(b)] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def modularity(weights: dict, communities: dict) -> float:
    edges = symmetrize_edges(weights)
    volumes = Counter()
    for (node, _), weight in edges.items():
        volumes[communities[node]] += weight
    total_weight = sum(edges.values())
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    edges = [tuple(sorted(edge)) for edge in zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(n, n + 1) for n in range(1000, 1300)] + [
        (n, 3000) for n in range(2000, 2050)
    ]
    component_by_node = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_component_roots(spark.createDataFrame(edges, "low long, high long")),
        expected,
    )
