"""Tests for connected components against breadth-first search, with partitions small enough to force many iterations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from quayside.operators.components import connected_components
from tests.building import create_df


def chain() -> list[tuple]:
    return list(pairwise(Random(1).sample(range(-(2**40), 2**40), 400)))


def hub() -> list[tuple]:
    return (
        [(0, leaf) for leaf in range(1, 300)]
        + [(leaf, leaf + 1000) for leaf in range(1, 300, 7)]
        + [(-1, -2)]
    )


def sparse() -> list[tuple]:
    rng = Random(2)
    return [(rng.randrange(500), rng.randrange(500)) for _ in range(300)] * 2 + [
        (900, 900)
    ]


def reference_components(edges: list[tuple]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    components = set()
    for start in neighbours:
        visited = frontier = {start}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - visited
        ):
            visited = visited | frontier
        components.add(frozenset(visited))
    return components


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
@pytest.mark.parametrize("graph", [chain, hub, sparse, list])
def test_components_match_breadth_first_search(spark, graph, edges_per_task):
    assignments = connected_components(
        create_df(spark, "src bigint, dst bigint", graph()), edges_per_task
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in assignments:
        nodes_by_component[component].add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == reference_components(graph())
    assert len(assignments) == sum(map(len, nodes_by_component.values()))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
