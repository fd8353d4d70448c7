"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from fleetlens.operators import graph


def plain_components(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_random_graphs_with_loops_repeats_and_nulls(spark):
    drawn = random.Random(3)
    edges = [(drawn.randrange(300), drawn.randrange(300)) for _ in range(220)]
    edges += [edges[0], (500, 500), (None, 7), (8, None)]
    found = graph.connected_components(spark.createDataFrame(edges, "x int, y int"))
    assert dict(found.collect()) == plain_components(edges)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    contract = graph._hang_larger
    monkeypatch.setattr(graph, "_hang_larger", lambda edges: rounds.append(1) or contract(edges))
    names = list(range(1000))
    random.Random(5).shuffle(names)
    chain = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a int, b int")
    assert {r.component for r in graph.connected_components(chain).collect()} == {0}
    assert len(rounds) <= 20


def test_no_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
