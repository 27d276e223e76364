import math
import random
from collections import Counter

import numpy as np
import pytest

from pathweave.llm import language_model
from pathweave.llm.gated_network import CLASSES, VOCABULARY, Network


def _network(seed=3):
    draw = np.random.default_rng(seed)
    network = Network(draw.random(VOCABULARY) * 50, hidden=5)
    for w in network.weights():
        w += draw.normal(0, 0.3, w.shape).astype(np.float32)
    return network, draw


def _one_by_one(network, text):
    state, last, total = np.zeros((1, network.hidden), np.float32), None, 0.0
    for word in text:
        if last is not None:
            state = network._step(np.array([last]), state)[0]
        classes = (state @ network.classes + network.class_bias)[0].astype(float)
        own = (state @ network.words[word // CLASSES] + network.word_bias[word // CLASSES])[0].astype(float)
        total += classes[word // CLASSES] - np.log(np.exp(classes).sum()) + own[word % CLASSES] - np.log(np.exp(own).sum())
        last = word
    return total


def test_batched_scores_equal_one_text_at_a_time():
    network, draw = _network()
    texts = [draw.integers(0, VOCABULARY, size=n) for n in (1, 70, 32, 33, 0, 5, 200)]
    got = network.score(texts, window=32, batch=3)
    assert got == pytest.approx([_one_by_one(network, t) for t in texts], rel=1e-4)


def test_gradients_point_uphill_and_training_helps():
    draw = np.random.default_rng(5)
    # Word k is always followed by k + 1, which word frequencies alone cannot tell.
    cycle = np.array([(np.arange(33) + s) % 7 for s in draw.integers(0, 7, 64)]).T
    network = Network(np.ones(VOCABULARY), hidden=12)
    first = network.train(cycle)
    for _ in range(80):
        last = network.train(cycle)
    assert first < -8 and last > -0.3


def test_word_frequency_scores_equal_their_definition(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 40)
    draw = random.Random(1)
    texts = {i: " ".join(f"W{int(draw.paretovariate(0.6)) % 3000}" for _ in range(draw.randrange(150))) for i in range(200)} | {900: None, 901: "", 902: "unseen words here", None: "w1 w2"}
    rows = [(i, t, i is not None and i % 10 != 0 and i != 902, 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, teaches boolean, row int")
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, _, teaches, _ in rows if teaches for w in tokens[i])
    total = sum(counts.values())
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["document"]["doc_id"]]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(expected)
        assert r["score"] < 0


def test_empty_tables_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, teaches boolean")
    row = language_model.score_texts(docs).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isfinite(row["score"])
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_short_texts_teach_the_network(spark):
    draw = random.Random(4)
    # Each word is followed by the next one, which word frequencies alone cannot tell.
    starts = [draw.randrange(12) for _ in range(12000)]
    rows = [(i, " ".join(f"w{(start + k) % 12}" for k in range(20)), i >= 20) for i, start in enumerate(starts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, teaches boolean").coalesce(1)
    held_out = language_model.score_texts(docs).where("NOT document.teaches").collect()
    assert len(held_out) == 20 and all(r["score"] > 0.7 * r["base_score"] for r in held_out)


def test_columns_train_on_all_words_of_long_and_short_texts():
    class Reader:
        hidden, read = 2, []

        def train(self, words, begins, state):
            self.read += [(int(w), bool(b)) for w, b in zip(words[1:].ravel(), begins[1:].ravel()) if w >= 0]

    columns = language_model.Columns(Reader(), together=3, rows=4)
    texts = [np.arange(n) + 100 * i for i, n in enumerate((1, 30, 2, 9, 4, 4, 1, 17))]
    for t in texts:
        columns.add(t)
    columns.finish()
    assert sorted(Reader.read) == sorted((int(w), k == 0) for t in texts for k, w in enumerate(t))
