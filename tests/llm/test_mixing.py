import random

import pytest
from pyspark.sql import functions as F

from pathweave.llm import mixing


def loop_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares out by weight, cuts at the caps and shares the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        open_weight = sum(w for s, w in weight.items() if s not in capped)
        out = {s: capped.get(s, rest * weight[s] / open_weight if open_weight else 0) for s in order}
        above = {s: most * sizes[s] for s in order if s not in capped and out[s] > most * sizes[s]}
        if not above:
            return out
        capped |= above


def loop_seats(claims, seats):
    got = dict.fromkeys(claims, 0)
    for _ in range(seats):
        got[max(claims, key=lambda s: (claims[s] / (2 * got[s] + 1), -list(claims).index(s)))] += 1
    return got


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_seats_equal_their_stepwise_definitions(spark, seed):
    draw = random.Random(seed)
    sizes = {f"s{i:02}": draw.choice([0, 3, 40, 500, 9000]) + draw.randrange(5) for i in range(9)} | {None: 120, "é": 77}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = mixing.source_targets(sources)
    got = {r["source"]: r["target"] for r in targets.collect()}
    assert got == pytest.approx(loop_targets(sizes))
    order = sorted(got, key=lambda s: (s is None, (s or "").encode()))
    seats = {r["source"]: r["seats"] for r in mixing.apportion(targets, F.lit(101).cast("long")).collect()}
    assert seats == loop_seats({s: got[s] for s in order}, 101)


def test_documents_add_up_to_their_targets(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.choice([0, 1, 30, 400, 5000])) for i in range(3000)]
    rows += [(1, "a", 30), (1, "a", 30), (None, "b", 9), (5000, "zero", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, shard_words=50_000).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    for source in ("a", "b", "c", None, "zero"):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01, abs=32)
    again = mixing.mix_sources(docs.repartition(7), shard_words=50_000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, mixed))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
