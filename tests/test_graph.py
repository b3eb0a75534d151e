"""Tests for connected components and hop distances against pure Python reference results."""

import random
from itertools import pairwise

from tests.support import assert_same_rows, frame
from vigilist.operators import graph
from vigilist.operators.graph import connected_components, nearest_sources


def reference_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components


def test_components_match_reference_for_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    ascending_chain = list(pairwise(range(2**40, 2**40 + 150)))
    shuffled_chain = list(pairwise(rng.sample(range(-300, -200), 100)))
    star = [(1050, leaf) for leaf in range(1000, 1100) if leaf != 1050]
    random_edges = [tuple(rng.sample(range(120), 2)) for _ in range(70)]
    edges = ascending_chain + shuffled_chain + star + random_edges + random_edges[:5]

    edges_df = frame(spark, "a bigint, b bigint", [*edges, (7777, 7777), (8888, None)])
    labels = connected_components(edges_df).collect()
    components = {
        label: frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert set(components.values()) == reference_components(edges)
    assert len(labels) == sum(map(len, components.values()))
    assert all(label in members for label, members in components.items())


def test_two_level_tree_contracts_in_one_iteration(spark, monkeypatch):
    original_contract, calls = graph._contract, []
    monkeypatch.setattr(
        graph, "_contract", lambda *args: calls.append(args) or original_contract(*args)
    )
    edges = [(node // 10, node) for node in range(1, 100)]
    assert_same_rows(
        connected_components(frame(spark, "a bigint, b bigint", edges)),
        [(n, 0) for n in range(100)],
    )
    assert len(calls) == 1


def test_graph_without_valid_edges_has_no_components(spark):
    assert connected_components(
        frame(spark, "a bigint, b bigint", [(1, 1), (2, None)])
    ).isEmpty()


def test_selects_nearest_source_and_breaks_ties_by_smallest_id(spark):
    edges = [
        ("x", "m"),
        ("m", "b"),
        ("m", "n"),
        ("n", "o"),
        ("o", "p"),
        ("x", "y"),
        ("q", "r"),
    ]
    edges += [("m", "m"), ("x", None)]
    sources = frame(spark, "node string", [("x",), ("b",), ("b",), ("alone",)])
    expected = [("x", 0, "x"), ("b", 0, "b"), ("alone", 0, "alone")]
    expected += [("m", 1, "b"), ("y", 1, "x"), ("n", 2, "b"), ("o", 3, "b")]
    assert_same_rows(
        nearest_sources(frame(spark, "a string, b string", edges), sources, max_hops=3),
        expected,
    )
