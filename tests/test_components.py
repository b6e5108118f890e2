"""Connected components on long chains, where labels have far to travel."""

from __future__ import annotations

import random

from logtiming.operators.graph import connected_components


def test_a_long_chain_in_random_order_is_one_component(spark):
    names = list(range(1000))
    random.Random(6).shuffle(names)
    links = [*zip(names[:-1], names[1:], strict=True), (2000, 2001), (2001, 2000), (3000, 3000)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {name: 0 for name in names} | {2000: 2000, 2001: 2000, 3000: 3000}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
