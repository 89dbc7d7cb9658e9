from __future__ import annotations

from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pytest

from tallyhouse.operators.graph import (
    connected_components,
    earliest_arrivals,
    page_rank,
    find_directed_triangles,
)
from tests.comparing import assert_rows

EDGE_SCHEMA = "src bigint, dst bigint"


def test_connected_components_of_long_chain_star_pairs_and_self_loop(frame):
    components = [
        list(range(1000, 2500)),
        list(range(-300, 0)),
        [7],
        *([5000 + i, 6000 + i] for i in range(20)),
    ]
    edges = [
        *pairwise(components[0]),
        *((leaf, -1) for leaf in components[1]),
        (7, 7),
        *map(tuple, components[3:]),
    ]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows(connected_components(frame(EDGE_SCHEMA, edges)), expected)


def test_earliest_arrivals_respect_time_order_and_minimize_day_and_hops_independently(
    frame,
):
    early_long_path = [(1, 2, 1), (2, 3, 1), (3, 4, 2)]
    late_short_path = [(1, 4, 9)]
    other_edges = [(4, 5, 2), (5, 6, 1), (5, 1, 3), (5, 5, 2), (8, 2, 0)]
    edges = frame(
        f"{EDGE_SCHEMA}, day int", early_long_path + late_short_path + other_edges
    )
    assert_rows(
        earliest_arrivals(edges, frame("node bigint", [(1,)])),
        [(2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 2, 4)],
    )


def test_earliest_arrivals_traverse_entire_chain(frame):
    edges = frame(
        f"{EDGE_SCHEMA}, day int", [(node, node + 1, node // 3) for node in range(25)]
    )
    expected = [(node, (node - 1) // 3, node) for node in range(1, 26)]
    assert_rows(earliest_arrivals(edges, frame("node bigint", [(0,)])), expected)


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_with_dangling_nodes_self_loops_and_duplicate_edges(
    frame, shuffled, iterations
):
    rng = Random(3)
    edges = [
        (rng.randrange(20), rng.choice([0, rng.randrange(40)])) for _ in range(150)
    ] + [(77, 77)]
    nodes = {node for edge in edges for node in edge}
    links = [(src, dst) for src, dst in edges if src != dst]
    out_degree = Counter(src for src, _ in links)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in links:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert dict(
        page_rank(frame(EDGE_SCHEMA, edges), iterations).collect()
    ) == pytest.approx(scores, rel=1e-12)


def test_page_rank_does_not_broadcast_scores_even_for_small_graphs(frame, capsys):
    scores = page_rank(
        frame(EDGE_SCHEMA, [(node, (node + 1) % 8) for node in range(8)]), 3
    )
    assert dict(scores.collect()) == pytest.approx(
        dict.fromkeys(range(8), 1 / 8), rel=1e-12
    )
    scores.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_finds_directed_triangles_through_a_hub_in_both_directions(frame):
    rng = Random(4)
    edges = [
        (*(rng.choice([5, rng.randrange(14)]) for _ in "ab"), rng.randrange(2))
        for _ in range(400)
    ]
    edge_counts = Counter(edges)
    expected = [
        (day, a, b, c, sum(weights))
        for day in (0, 1)
        for a, b, c in permutations(range(14), 3)
        if a < min(b, c)
        and all(
            weights := (
                edge_counts[a, b, day],
                edge_counts[b, c, day],
                edge_counts[c, a, day],
            )
        )
    ]
    assert len(expected) > 50
    assert_rows(
        find_directed_triangles(frame(f"{EDGE_SCHEMA}, day int", edges), "day"),
        expected,
    )
