"""Tests comparing graph operators with naive Python reference implementations."""

import random

import pytest

from tallywatch.operators.graph import find_chain_roots, connected_components
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("session_name", ["spark", "harsh_spark"])
def test_connected_components_of_paths_stars_and_random_edges(request, session_name):
    session = request.getfixturevalue(session_name)
    rng = random.Random(0)
    path = rng.sample(range(10_000, 20_000), 600)
    edges = list(zip(path, path[1:]))
    edges += [(-1, leaf) for leaf in range(-400, -1)]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(260)]
    edges += [(2**63 - 1, -(2**63)), (7777, 7777), (None, 3), *edges[:20]]

    components = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)

    labels = collect_rows(
        connected_components(make_df(session, "a bigint, b bigint", edges))
    )
    assert sorted(node for node, _ in labels) == sorted(components)
    assert all(label == min(components[node]) for node, label in labels)


def test_chains_resolve_to_root_or_smallest_node_in_cycle(spark):
    rng = random.Random(0)
    parents = {node: rng.randrange(330) for node in range(300)}
    for start, length in [(1000, 1), (1100, 2), (1200, 3), (1300, 16), (1400, 37)]:
        cycle = rng.sample(range(start + 50, start + 99), length)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        parents |= {node: node + 1 for node in range(start, start + 20)} | {
            start + 20: cycle[0]
        }
    parents |= {node: node - 1 for node in range(2001, 2070)}

    def find_root(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return min(visited[visited.index(node) :]) if node in visited else node

    roots_df = find_chain_roots(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert sorted(collect_rows(roots_df)) == sorted(
        (node, find_root(node)) for node in parents
    )
