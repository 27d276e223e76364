import random
import re

import pytest
from pyspark.sql import functions as F

from pathweave.llm import licenses


def words_of(text):
    return [w.decode() for w in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())]


def brute_labels(text, percent=90):
    """Compares every block with every template."""
    words, found = words_of(text), set()
    for label, template in licenses.TEMPLATES:
        own, span = set(words_of(template)), len(words_of(template))
        for start in range(max(1, len(words))):
            if 100 * len(own & set(words[start : start + 2 * span])) >= percent * len(own):
                found.add(label)
    for label, phrase in licenses.PHRASES.items():
        if f" {phrase} " in f" {' '.join(words)} ":
            found.add(label)
    return ",".join(sorted(found))


def test_labels_equal_brute_force_and_phrases_are_placed(documents):
    draw = random.Random(2)
    common = "the of and under to this license version work is licensed by any source public software".split()
    texts = [None, "", "CC BY", "cc\nby cc-by", "All rights", "reserved. All rights RESERVED!", "general public licenses"]
    for _, template in licenses.TEMPLATES:
        words = template.split()
        filler = [draw.choice(common) for _ in range(draw.randrange(60))]
        for dropped in (0, 1, len(words) // 4):
            kept = [w for i, w in enumerate(words) if i >= dropped]
            texts.append(" ".join(filler[:20] + kept + filler[20:]))
    texts += [" ".join(draw.choice(common) for _ in range(300)) for _ in range(30)]
    docs = documents(*enumerate(texts))
    rows = {r["doc_id"]: r["found"] for r in docs.select("doc_id", licenses.scan_licenses(docs)(F.col("text")).alias("found")).collect()}
    assert {i: r["labels"] for i, r in rows.items()} == {i: brute_labels(t) for i, t in enumerate(texts)}
    assert {i: r["n_words"] for i, r in rows.items()} == {i: len(words_of(t)) for i, t in enumerate(texts)}
    assert (rows[3]["n_base"], rows[3]["first_word"], rows[3]["last_word"], rows[3]["score"]) == (2, 0, 2, 1.0)
    assert (rows[5]["n_base"], rows[5]["first_word"], rows[5]["base_labels"]) == (1, 1, "reserved")
    assert rows[4]["n_base"] == 0 and rows[0]["first_word"] is None


def test_phrases_do_not_run_across_documents(documents):
    docs = documents((1, "all rights"), (2, "reserved cc"), (3, "by"))
    assert [r[0] for r in docs.select(licenses.scan_licenses(docs)(F.col("text"))["n_base"]).collect()] == [0, 0, 0]
    assert docs.limit(0).select(licenses.scan_licenses(docs.limit(0))(F.col("text"))).count() == 0


@pytest.mark.parametrize("word", ["é", "4", "x"])
def test_single_words(documents, word):
    docs = documents((1, word))
    assert docs.select(licenses.scan_licenses(docs)(F.col("text"))["n_words"]).first()[0] == 1


def test_a_longer_wording_is_found_at_any_place(documents):
    docs = documents(*[(i, "word " * i + "Licensed under the terms of the Apache License, Version 2.0" + " word" * 20) for i in range(20)])
    assert {r[0] for r in docs.select(licenses.scan_licenses(docs)(F.col("text"))["labels"]).collect()} == {"apache-2.0"}
