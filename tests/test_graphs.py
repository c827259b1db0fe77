"""Tests for graph algorithms against brute-force results on chains, stars and cycles."""

import random
from itertools import pairwise

from ledgerloom.operators import graphs
from ledgerloom.session import materialize
from tests.support.compare import tuples_of

EDGE_SCHEMA = "node long, neighbour long"


def compute_shortest_distances(
    start: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in {
            a + b - node for a, b in edges if node in (a, b)
        } - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_brute_force(spark, at_any_size):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-100, 200), 300)))
    star = [(1000, leaf) for leaf in range(900, 1100)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)
    ]
    edges = chain + star + random_edges + random_edges

    component_ids = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(
                compute_shortest_distances(node, edges), node
            )
    actual = graphs.connected_components(
        spark.createDataFrame([*edges, (5, None)], EDGE_SCHEMA)
    )
    assert tuples_of(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_nearest_sources_match_brute_force(spark, at_any_size):
    rng = random.Random(2)
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(55)]
    edges = [
        *random_edges,
        *pairwise([3, *range(100, 135)]),
        (7, 200),
        (3, 200),
        (300, 301),
    ]
    sources = [3, 7, 21, 999]

    nearest = {}
    for source in sources:
        for node, hops in compute_shortest_distances(source, edges).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    actual = graphs.find_nearest_sources(
        materialize(graphs.symmetrize_edges(spark.createDataFrame(edges, EDGE_SCHEMA))),
        spark.createDataFrame([(source,) for source in sources], "node long"),
    )
    assert tuples_of(actual) == sorted(
        (node, *hops_and_source) for node, hops_and_source in nearest.items()
    )


def test_resolves_pointer_chains_and_returns_null_for_cycles(spark, at_any_size):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(400, 400), (401, 402), (402, 403), (403, 401), (404, 401)]
    df = spark.createDataFrame([*chain, *cycles, (500, 150)], "id long, pointer long")
    assert tuples_of(
        graphs.resolve_pointer_chains(df, "id", "pointer"), "id", "end", "steps"
    ) == [
        *[(node, 0, node) for node, _ in chain],
        *[(node, None, None) for node, _ in cycles],
        (500, 0, 151),
    ]


def test_empty_graph_returns_empty_results(spark):
    edges = spark.createDataFrame([], EDGE_SCHEMA)
    assert graphs.connected_components(edges).isEmpty()
    assert graphs.find_nearest_sources(edges, edges.select("node")).isEmpty()
    assert graphs.resolve_pointer_chains(edges, "node", "neighbour").isEmpty()
