import random

import numpy as np
import pytest

from pathweave.llm import decontamination as dec


def full_alignment(a, b, mismatch=0.5, gap=0.5):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            same = 1.0 if a[i - 1] == b[j - 1] else -mismatch
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - gap, table[i, j - 1] - gap)
    return table.max()


def test_alignment_equals_the_full_table():
    draw = np.random.default_rng(1)
    for _ in range(60):
        a, b = (draw.integers(0, 6, size=draw.integers(1, 25)).astype(np.uint64) for _ in range(2))
        assert dec.align(a, b)[0] == pytest.approx(full_alignment(a, b))


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_exact_and_edited_copies_are_found_and_clean_texts_left(spark, documents, block_words):
    draw = random.Random(9)
    common = "the of and to in is it for on with as by at from".split()

    def prose(n):
        return [draw.choice(common) if draw.random() < 0.4 else f"w{draw.randrange(5000)}" for _ in range(n)]

    items = {i: prose(draw.randrange(15, 60)) for i in range(25)}
    rows, expected = [], set()
    for i, item in items.items():
        for edits in (0, len(item) // 8):
            copy = list(item)
            for _ in range(edits):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice([[], ["changed"], [copy[at], "added"]])
            expected.add((len(rows), i))
            rows.append((len(rows), " ".join(prose(draw.randrange(200)) + [w.upper() + "," for w in copy] + prose(50))))
    clean = [(1000 + i, " ".join(prose(400))) for i in range(40)] + [(2000, None), (2001, ""), (2002, "the of")]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(None, "a b c d"), (90, None), (91, "the")], "item_id long, text string")
    docs = documents(*rows, *clean)
    found = docs.select("doc_id", dec.benchmark_items(docs, benchmark, block_words=block_words).alias("items")).collect()
    assert {(r["doc_id"], x["item_id"]) for r in found for x in r["items"]} == expected
    assert all(0.5 <= x["score"] <= 1 for r in found for x in r["items"])


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = documents((1, "one two three four"))
    assert docs.select(dec.benchmark_items(docs, nothing)).first()[0] == []
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert docs.limit(0).select(dec.benchmark_items(docs.limit(0), benchmark)).count() == 0
