import random

import numpy as np
from pyspark.sql import functions as F

from pathweave.llm import quality_votes as votes


def _corpus(spark, n=400):
    draw = random.Random(4)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice("aeiounrstl") for _ in range(draw.randint(1, 8))) for _ in range(draw.randint(30, 200))]
        good = i % 5 != 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_labels_are_predicted(spark):
    corpus = _corpus(spark)
    taught = corpus.where("doc_id % 4 <> 0").select("doc_id", "label")
    score = votes.vote_on_quality(corpus, taught, sample=200)
    rows = corpus.where("doc_id % 4 = 0").select("label", score("text").alias("score")).collect()
    assert all((r["score"] >= 0.3) == bool(r["label"]) for r in rows)


def test_blocked_scores_equal_a_loop_over_all_neighbors():
    draw = np.random.default_rng(2)
    known = votes.Neighbors(draw.normal(size=(6, 4)).astype(np.float32), np.zeros((0, 4), np.float32), (draw.random(90) < 0.7).astype(float), 10)
    known.vectors = known.project(draw.normal(size=(90, 6)).astype(np.float32))
    terms = draw.normal(size=(50, 6)).astype(np.float32)
    share = known.labels.mean()
    for row, got in zip(terms, known.score(terms, block=7)):
        vector = row @ known.projection
        cosine = sorted(((float(v @ vector / np.linalg.norm(vector)), y) for v, y in zip(known.vectors, known.labels)), reverse=True)[:10]
        weights = [(max(c, 0) ** 4 / (share if y else 1 - share), y) for c, y in cosine]
        assert abs(got - sum(w * y for w, y in weights) / sum(w for w, _ in weights)) < 1e-3


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents((1, None), (2, ""), (3, "ab"), (4, "a b c d e f g h a b c d e f g h"))
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    assert {r[0] for r in docs.select(votes.vote_on_quality(docs, none)(F.col("text"))).collect()} == {0.5}
    some = spark.createDataFrame([(3, 1), (4, 0)], "doc_id long, label int")
    scores = [r[0] for r in docs.select(votes.vote_on_quality(docs, some)(F.col("text"))).collect()]
    assert scores[:2] == [0.5, 0.5] and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(votes.vote_on_quality(docs.limit(0), some)(F.col("text"))).count() == 0
