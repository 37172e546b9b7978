import random
from itertools import pairwise

import numpy as np
import pytest

from freightlens.operators.components import connected_components
from freightlens.operators.pagerank import pagerank
from freightlens.session import create_literal_df


def flood_fill_components(edges):
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_components_of_chains_stars_cycles_and_random_edges(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(150), 150)))
    edges += [(399, leaf) for leaf in range(200, 399)]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(200)
    ]
    actual = connected_components(
        create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
    ).collect()
    assert sorted(actual) == sorted(flood_fill_components(edges).items())


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_literal_df(spark, [], {"a": "string", "b": "string"})
        ).collect()
        == []
    )


def test_pagerank_converges_to_stationary_distribution(spark):
    nodes = ["a", "b", "c", "dead end", "apart"]
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "c", 1),
        ("b", "dead end", 8),
        ("c", "dead end", 2),
    ]
    ranks_df = pagerank(
        create_literal_df(spark, [(node,) for node in nodes], {"node": "string"}),
        create_literal_df(
            spark, edges, {"source": "string", "target": "string", "weight": "bigint"}
        ),
        tolerance=1e-6,
    )
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.15 / 5 + 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    )
    expected_ranks = np.linalg.matrix_power(transition_matrix, 200)[0]
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(zip(nodes, expected_ranks, strict=True)), abs=1e-6
    )
