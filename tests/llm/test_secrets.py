"""All credentials here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathweave.llm import secrets


def all_patterns(text):
    found = [(m.start(), 0, m.end()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in secrets.HEX.finditer(text) if len(m[0]) >= 24]
    return ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(8)
    rows = []
    for i in range(400):
        words = ["".join(draw.choice("aeiounrstl") for _ in range(draw.randint(1, 9))) for _ in range(60)] + [str(draw.randrange(10**6))]
        draw.shuffle(words)
        if i % 4 == 0:
            value = "".join(draw.choice("0123456789abcdefXYZ") for _ in range(28))
            words[30:30] = [draw.choice(["token", "Password", "secret"]), "=", f'"{value}"']
        rows.append((i, " ".join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_pattern_matches_stay_and_unseen_wordings_are_added(spark, corpus):
    odd = [None, "", "é password: tok", "password=token: abcdef123", "PASSWD='ab/cd=ef' é api_key = x1y2z3 apikey:123456", "AKIA" + "Z9" * 9 + " AKIA12", "0" * 23 + " " + "ab12" * 6, "ſecret=abcdefgh toKen=abcdefgh"]
    new = "we saw that the passphrase = \"Zx81kQ99aa7765bb01cd\" was in use there and so it is gone now"
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate([*odd, new])], "doc_id long, text string")
    docs = corpus.union(extra)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = docs.select("doc_id", secrets.scan_secrets(corpus)(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        assert r["base"] == all_patterns(texts[r["doc_id"]])
        assert set(filter(None, r["base"].split(","))) <= set(r["spans"].split(","))
    by_id = {r["doc_id"]: r for r in rows}
    kind, start, end = by_id[1000 + len(odd)]["spans"].split(":")
    assert kind == "crf" and "Zx81kQ99aa7765bb01cd" in new[int(start) : int(end)]
    clean = [r for r in rows if r["doc_id"] < 1000 and r["doc_id"] % 4]
    assert sum(bool(r["spans"]) for r in clean) <= 0.01 * len(clean)


def test_decoding_equals_viterbi_over_every_word():
    draw = np.random.default_rng(6)
    field = secrets.Field()
    field.steps = draw.normal(size=(3, 3))
    for _ in range(40):
        scores = draw.normal(size=(30, 3)) * 3 + np.array([0, 0, 3])
        bounds = np.array([0, 11, 11, 30])
        spans = []
        for first, last in ((0, 11), (11, 30)):
            best, back = scores[first], []
            for t in range(first + 1, last):
                options = best[:, None] + field.steps
                back.append(options.argmax(axis=0))
                best = options.max(axis=0) + scores[t]
            tags = [int(best.argmax())]
            for pointers in reversed(back):
                tags.append(int(pointers[tags[-1]]))
            for t, tag in enumerate(reversed(tags), first):
                if tag == secrets.BEGIN or (tag == secrets.INSIDE and (not spans or spans[-1][1] != t - 1 or t == first)):
                    spans.append((t, t))
                elif tag == secrets.INSIDE:
                    spans[-1] = (spans[-1][0], t)
        assert field.decode(scores, bounds) == spans


def test_a_corpus_without_secrets_or_rows(spark, documents):
    docs = documents((1, "nothing to see here"), (2, None))
    assert [r[0]["spans"] for r in docs.select(secrets.scan_secrets(docs)(F.col("text"))).collect()] == ["", ""]
    assert docs.limit(0).select(secrets.scan_secrets(docs.limit(0))(F.col("text"))).count() == 0
