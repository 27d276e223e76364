import random

from pathweave.operators.components import connected_components


def test_long_chains_settle_and_random_graphs_match_union_find(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    draw = random.Random(2)
    loose = [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(140)] + [(5000, 5000)]
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in chain + loose:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = connected_components(spark.createDataFrame(chain + loose, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {x: root(x) for x in parent}
    assert len(got) == len(parent)
