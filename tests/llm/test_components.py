"""Groups that links form, found at once or in steps."""

import random

from newsflow.llm.components import connected, extended


def grouped(links):
    """Each node's smallest reachable node, by following links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            if (x := todo.pop()) not in out:
                out[x] = start
                todo += near[x]
    return out


def test_later_links_give_the_groups_of_all_links(spark):
    rng = random.Random(3)
    links = [tuple(rng.sample(range(300), 2)) for _ in range(200)]
    table = lambda rows: spark.createDataFrame(rows, "a long, b long")
    groups = connected(table(links[:120]))
    found = {r["node"]: r["component"] for r in extended(groups, table(links[120:])).collect()}
    assert found == grouped(links)
    assert {r["node"]: r["component"] for r in extended(groups, table([])).collect()} == grouped(links[:120])
    assert {r["node"]: r["component"] for r in extended(connected(table([])), table(links[:9])).collect()} == grouped(links[:9])
