"""Connected components: the least node of each, in as few rounds as needed."""

import random

from quipu.operators import components


def _least_reachable(links):
    root = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_chains_and_random_links_reach_their_least_node(spark):
    draw = random.Random(5)
    links = [(k, k + 1) for k in range(100, 140)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)]
    links = [(a, b) for a, b in links if a != b]
    found = components.component_roots(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(_least_reachable(links).items())


def test_links_that_are_stars_need_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, write=components.materialize: written.append(1) or write(df))
    found = components.component_roots(spark.createDataFrame([(2, 1), (1, 3), (9, 7)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)]
    assert len(written) == 1


def test_no_links_give_no_nodes(spark):
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0
