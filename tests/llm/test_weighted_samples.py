import random
from collections import Counter

import numpy as np

from pathweave.llm.weighted_samples import SAMPLES, fingerprint, likeness, sample_texts


def similarity(one, other):
    one, other = Counter(one.split()), Counter(other.split())
    words = set(one) | set(other)
    return sum(min(one[w], other[w]) for w in words) / sum(max(one[w], other[w]) for w in words)


def test_equal_samples_estimate_the_similarity():
    draw = random.Random(5)
    pairs = []
    for _ in range(400):
        words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(draw.randrange(5, 200))]
        other = words[: draw.randrange(len(words))] + [f"w{int(draw.paretovariate(0.6))}" for _ in range(draw.randrange(1, 150))]
        pairs.append((" ".join(words), " ".join(other)))
    one, other = (sample_texts([p[i].encode() for p in pairs]) for i in range(2))
    errors = (one == other).mean(axis=1) - [similarity(*p) for p in pairs]
    # One sample errs by at most 0.5; the mean over all pairs and samples is close to nothing.
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 0.5 / SAMPLES**0.5 * 1.1


def test_fingerprints_of_odd_rows(spark, documents):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    docs = documents((1, None), (2, ""), (3, " \n"), (4, "one two two"), (5, "two  one\ntwo"), (6, "one two"), (7, long_text), (8, long_text), (4, "one two two"))
    docs = docs.withColumn("fingerprint", fingerprint("text"))
    rows = {r["doc_id"]: r["fingerprint"] for r in docs.collect()}
    assert rows[1] == rows[2] == rows[3] == "0" * 4 * SAMPLES
    assert rows[4] == rows[5] != rows[6]
    assert rows[7] == rows[8]
    assert docs.limit(0).count() == 0
    pairs = spark.createDataFrame([(rows[4], rows[5]), (rows[4], rows[7]), (rows[4], None)], "a string, b string")
    near = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert near[0] == 1.0 and near[1] < 0.05 and near[2] is None


def test_a_text_has_the_same_samples_in_any_batch():
    texts = [" ".join(f"w{i % 7}{i % j}" for i in range(900)).encode() for j in range(2, 300)]
    together = sample_texts(texts)
    assert all(np.array_equal(together[i], sample_texts([texts[i]])[0]) for i in range(0, len(texts), 23))
