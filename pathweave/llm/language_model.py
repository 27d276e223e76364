"""Scores documents by the likelihood that language models give them.

Two models are learned from the training documents: word frequencies, and a
gated recurrent network over the most frequent words.  Words outside its
vocabulary are one word to the network, and their own frequencies tell them
apart, so every text has a proper probability.  The frequency table grows with
the corpus and stays distributed: only its most frequent words are sent to all
executors, and the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathweave.llm.gated_network import VOCABULARY, Network
from pathweave.llm.partial_sums import sum_arrays
from pathweave.llm.words import Words, as_bytes, text_groups
from pathweave.session import cut_lineage

#: The token that ends every text.
END = np.uint64(0x0E4D0F7E87A11D05)
#: Words whose frequencies every executor holds.
FREQUENT = 1 << 16


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts with an end token after each, and where the texts begin."""
    words = Words(texts)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(texts) + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(_tokens(g)[0], return_counts=True) for g in _grouped(as_bytes(batch.column(0)), 1 << 23)]
        for words, counts in parts:
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _grouped(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    for begin, end in text_groups(texts, size):
        yield texts[begin:end]


class Frequent:
    """The most frequent words with their counts, and their numbers in the network's vocabulary.

    Number 0 stands for all words outside the vocabulary.
    """

    def __init__(self, rows: list, total: int):
        ranked = np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)
        counts = np.array([r["c"] for r in rows], dtype=np.int64)
        order = np.argsort(ranked)
        self.words, self.counts = ranked[order], counts[order]
        known = min(len(ranked), VOCABULARY - 1)
        numbers = np.zeros(len(ranked), np.int64)
        numbers[:known] = np.arange(1, known + 1)
        self.numbers = numbers[order]
        self.unknown_total = total - int(counts[:known].sum())
        self.vocabulary_counts = np.zeros(VOCABULARY)
        self.vocabulary_counts[0] = self.unknown_total
        self.vocabulary_counts[1 : known + 1] = counts[:known]
        self.known = known

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network number and count of each token; the count is -1 where it is not frequent."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        hit = self.words[at] == tokens
        return np.where(hit, self.numbers[at], 0), np.where(hit, self.counts[at], -1)


class Columns:
    """Deals whole texts out to columns that a network reads side by side, and trains it on them.

    A text joins the shortest column, behind the texts before it.
    """

    def __init__(self, network: Network, together: int = 128, rows: int = 256):
        self.network, self.rows, self.seen = network, rows, 0
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(together)]
        self.lengths = np.zeros(together, np.int64)
        self.last = np.zeros(together, np.int64)
        self.state = np.zeros((together, network.hidden), np.float32)

    def add(self, numbers: np.ndarray) -> None:
        """Takes the word numbers of one text."""
        own = numbers.astype(np.int32)
        own[0] += VOCABULARY  # marks where a text begins
        column = int(self.lengths.argmin())
        self.waiting[column].append(own)
        self.lengths[column] += len(own)
        self.seen += len(own)
        if self.lengths[column] >= self.rows and self.lengths.min() >= self.rows:
            self._train()

    def _train(self) -> None:
        rows = int(min(self.rows, self.lengths.max()))
        words = np.full((rows + 1, len(self.waiting)), -1, np.int64)
        words[0] = self.last
        for i, parts in enumerate(self.waiting):
            if parts:
                whole = parts[0] if len(parts) == 1 else np.concatenate(parts)
                words[1 : 1 + min(rows, len(whole)), i] = whole[:rows]
                self.waiting[i] = [whole[rows:]] if len(whole) > rows else []
        self.lengths = np.maximum(self.lengths - rows, 0)
        begins = words >= VOCABULARY
        words[begins] -= VOCABULARY
        self.network.train(words, begins, self.state)
        self.last = words[-1]

    def finish(self) -> None:
        """Trains on what still waits; shorter columns are filled up."""
        while self.lengths.any():
            self._train()


def _trainer(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, flat = sent.value
        columns = Columns(Network(frequent.vocabulary_counts).unpack(flat))
        for batch in batches:
            for texts in _grouped(as_bytes(batch.column(0))):
                tokens, starts = _tokens(texts)
                numbers = frequent.look_up(tokens)[0]
                for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    columns.add(numbers[first:last])
        columns.finish()
        if columns.seen:
            yield pa.RecordBatch.from_arrays([pa.array([np.append(columns.network.pack() * columns.seen, columns.seen).tobytes()], pa.binary())], ["part"])

    return run


def train_network(docs: DataFrame, text: str, frequent: Frequent, rounds: int = 1) -> Network:
    """Trains on every word of every text.

    Each partition trains a copy of its own, and the copies are averaged by
    how many words they saw, ``rounds`` times.
    """
    network = Network(frequent.vocabulary_counts)
    for _ in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast((frequent, network.pack()))
        summed = sum_arrays(docs.select(text).mapInArrow(_trainer(sent), "part binary"))
        if summed is not None:
            network.unpack(summed[:-1] / summed[-1])
    return network


def _scorer(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, network = sent.value
        for batch in batches:
            texts, numbered, rows, rare = as_bytes(batch.column(1)), [], [], []
            for group in _grouped(texts):
                tokens, starts = _tokens(group)
                numbers, counts = frequent.look_up(tokens)
                logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.1), 0.0)
                for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    own, log = slice(first, last), logs[first:last]
                    outside = numbers[own] == 0
                    numbered.append(numbers[own].astype(np.uint16))
                    rare.append(tokens[own][counts[own] < 0].view(np.int64))
                    rows.append((last - first, int((counts[own] > 0).sum()), float(log.sum()), int(outside.sum()), float(log[outside].sum())))
            network_score = network.score(numbered) / np.log(10)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            names = ["row", "n_tokens", "n_known", "logs", "n_outside", "outside_logs", "network", "rare"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(network_score), listed], names)

    return run


def score_texts(docs: DataFrame, teaches: str = "teaches", text: str = "text") -> DataFrame:
    """One row per document: ``document`` (all its columns), token counts and log10 probabilities.

    Only documents whose boolean column ``teaches`` is true are learned from.
    ``n_tokens`` are the words and the end of the text, ``n_known`` those that
    occur in training, ``train_tokens`` all training tokens, ``base_score``
    the text's probability by word frequencies and ``score`` that by the
    network.  Null and empty texts consist of their end only.
    """
    training = docs.where(F.col(teaches)).select(text)
    counts = training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))
    counts = cut_lineage(counts)
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = Frequent(counts.orderBy(F.desc("c"), "word").limit(FREQUENT).collect(), total)
    network = train_network(training, text, frequent)

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("document"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast((frequent, network))
    given = packed.select(F.struct("row", "document").alias("row"), "text")
    results = T.StructType.fromDDL("n_tokens long, n_known long, logs double, n_outside long, outside_logs double, network double, rare array<long>")
    scored = cut_lineage(given.mapInArrow(_scorer(sent), T.StructType([given.schema["row"], *results.fields])))

    words = scored.select(F.col("row.row").alias("of"), F.explode("rare").alias("word"))
    found = words.join(counts, "word", "left").groupBy("of").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("more"), F.count("c").alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    base = F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (distinct + 1)))
    unknown = F.lit(frequent.unknown_total + 0.1 * (distinct - frequent.known + 1))
    score = F.col("network") + F.col("outside_logs") + more - F.col("n_outside") * F.log10(unknown)
    return scored.join(found, F.col("row.row") == F.col("of"), "left").select(
        F.col("row.document").alias("document"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )
