"""Components of chains, stars and odd links."""

import random

from sparkbooks.llm import components


def roots(spark, links):
    found = components.connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    return {r.node: r.root for r in found.collect()}


def test_a_long_chain_in_random_order_takes_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "write_and_read", lambda s, df, path, store=components.write_and_read: stored.append(path) or store(s, df, path))
    order = list(range(4096))
    random.Random(3).shuffle(order)
    assert set(roots(spark, list(zip(order, order[1:], strict=False))).values()) == {0}
    assert len(stored) - 2 <= 20  # the links and the first labels are stored too


def test_odd_links(spark):
    links = [(1, 2), (2, 1), (2, 2), (5, None), (None, 6), (9, 8), (8, 7), *((3, i) for i in range(100, 150))]
    assert roots(spark, links) == {1: 1, 2: 1, 7: 7, 8: 7, 9: 7, 3: 3, **{i: 3 for i in range(100, 150)}}
    assert roots(spark, [(4, 4)]) == {}
