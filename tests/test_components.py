"""Test connected components against an in-memory depth-first search."""

from collections import defaultdict
from itertools import pairwise
from random import Random

from subledger.operators.components import connected_components
from tests.comparing import values


def find_roots_by_search(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_chain_star_and_random_edges_match_graph_search(spark, tiny_slices):
    random = Random(5)
    chain_edges = list(pairwise(random.sample(range(200), 200)))
    star_edges = [(1999, leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (random.randrange(3000, 3200), random.randrange(3000, 3200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (7000, 7000)]
    result = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(result, "node", "root") == sorted(find_roots_by_search(edges).items())


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(
        spark.range(0).selectExpr("id AS a", "id AS b")
    ).isEmpty()
