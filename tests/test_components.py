"""Connected components equal those of a plain search."""

import random

from paytally.operators.components import components


def searched(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return {(node, least) for node, least in found.items() if node != least}


def test_components_match_a_plain_search(spark):
    pick = random.Random(5)
    chain = [(k, k + 1) for k in range(1000, 1040)]
    hub = [(2000, k) for k in range(1960, 2060)]
    loose = [(pick.randrange(200), pick.randrange(200)) for _ in range(110)]
    odd = [(5, 5), (3000, 3000), (None, 7), (7, None), (None, None), (-4, 12), (12, -4), (12, -4)]
    links = chain + hub + loose + odd
    got = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert len(got) == len(set(got)) and set(got) == searched(links)


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
