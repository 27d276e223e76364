import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathweave.llm.word_runs import find_word_runs, periodic_runs


def brute_runs(items, times=4, least=6):
    """Tries every period at every place."""
    runs = []
    for period in range(1, len(items) // times + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(items[i] == items[i + d] for i in range(start, start + length - d)) for d in range(1, period))
            if length >= max(least, times * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(800):
        items = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(70))]
        if items and draw.random() < 0.7:
            period, start = draw.randrange(1, 12), draw.randrange(len(items))
            for i in range(start + period, min(len(items), start + period * draw.randrange(3, 9))):
                items[i] = items[i - period]
        assert list(map(tuple, periodic_runs(np.array(items, dtype=np.int64)).tolist())) == brute_runs(items)


def test_collapsed_texts_keep_one_period(documents):
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "x  go go go go go go\tend",
        5: "a b c " * 5 + "a",
        6: "a b c " * 3,
        7: "É é É é É é É é",
        8: "no no no no no",
        9: "a b c " * 5 + "a",
    }
    rows = documents(*texts.items()).select("doc_id", find_word_runs()("text").alias("f")).select("doc_id", "f.*").collect()
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows}
    assert got == {
        1: (0, [], ""),
        2: (0, [], ""),
        3: (0, [], ""),
        4: (8, [(1, 6, 1)], "x go end"),
        5: (16, [(0, 16, 3)], "a b c"),
        6: (9, [], "a b c a b c a b c"),
        7: (8, [(0, 8, 2)], "É é"),
        8: (5, [], "no no no no no"),
        9: (16, [(0, 16, 3)], "a b c"),
    }


def test_long_texts_and_empty_tables(documents):
    words = [f"w{i}" for i in range(30_000)]
    long_text = " ".join(words + words[:7000] * 9)
    docs = documents((1, long_text), (2, "b b b b b b"))
    rows = docs.select("doc_id", find_word_runs()("text")["runs"].alias("runs")).collect()
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in rows} == {1: [(30_000, 63_000, 7000)], 2: [(0, 6, 1)]}
    assert docs.limit(0).select(find_word_runs()(F.col("text"))).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9, dtype=np.int64), times=2)
