"""Scores document quality by the votes of its nearest labelled neighbors.

Texts become latent-semantic vectors: counts of hashed character trigrams and
of repetitions, weighted by rarity and projected on the main directions of the
whole corpus.  The vectors of a bounded sample of labelled documents are sent
to all executors, and every document is compared exactly with all of them, a
block at a time.  Its most similar neighbors vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pathweave.llm.partial_sums import sum_arrays
from pathweave.llm.words import Words, as_bytes, mix, text_groups

TERMS = 512
_REPEATS = 2


def term_vectors(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Unit vectors of damped term counts, a block of rows for each group of texts.

    The last two terms count words that repeat the word before them and
    eight-word windows that occur again.  Texts without characters are zero.
    """
    for begin, end in text_groups(texts):
        words = Words(texts[begin:end])
        n, data = len(words), words.data.astype(np.uint32)
        counts = np.zeros((n, TERMS + _REPEATS), dtype=np.float32)
        text_of = np.repeat(np.arange(n), np.diff(words.text_starts))[: len(data)]
        if len(data) > 2:
            code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(23)
            same = text_of[:-2] == text_of[2:]
            counts[:, :TERMS] = np.bincount(text_of[:-2][same] * TERMS + code[same], minlength=n * TERMS).reshape(n, TERMS)
        counts = np.log1p(counts)
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        for i in range(n):
            own = words.of(i)
            if len(own) > 1:
                windows = np.zeros(max(0, len(own) - 7), np.uint64)
                for k in range(8):
                    windows += own[k : k + len(windows)] * np.uint64(2 * k + 0x9E3779B97F4A7C15)
                again = 1 - len(np.unique(mix(windows))) / len(windows) if len(windows) else 0
                counts[i, TERMS:] = np.mean(own[1:] == own[:-1]), again
        yield counts


@dataclass
class Neighbors:
    """Labelled vectors and how to make a text into one."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray, block: int = 256) -> np.ndarray:
        """Share of label 1 among the votes; the share of all labels where nothing is similar.

        Votes count inversely to how common their label is, or the rarer
        label would be outvoted wherever the two meet.
        """
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        each = np.where(self.labels == 1, 1 / max(usual, 1e-9), 1 / max(1 - usual, 1e-9))
        out = np.full(len(terms), usual)
        voters = min(self.voters, len(self.labels))
        for i in range(0, len(terms) if voters else 0, block):
            cosine = self.project(terms[i : i + block]) @ self.vectors.T
            near = np.argpartition(-cosine, voters - 1, axis=1)[:, :voters]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 4 * each[near]
            total = weight.sum(axis=1)
            votes = (weight * self.labels[near]).sum(axis=1)
            out[i : i + block] = np.where(total > 0, votes / np.maximum(total, 1e-9), usual)
        return np.clip(out, 0, 1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = TERMS + _REPEATS
    products, seen, n = np.zeros((size, size)), np.zeros(size), 0
    for batch in batches:
        for terms in term_vectors(as_bytes(batch.column(0))):
            products += terms.T @ terms
            seen += (terms > 0).sum(axis=0)
            n += len(terms)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([products.ravel(), seen, [n]]).tobytes()], pa.binary())], ["part"])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for terms in term_vectors(as_bytes(batch.column(0))) for row in terms]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["terms", "label"])


def fit_neighbors(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "label", sample: int = 8000, dimensions: int = 48, voters: int = 25) -> Neighbors:
    """Learns the latent directions from all texts and takes at most ``sample`` labelled ones as voters.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  The sample is drawn by a
    hash of the id, so it is the same on every run.  Null labels are ignored.
    """
    size = TERMS + _REPEATS
    sums = sum_arrays(docs.select(text).mapInArrow(_moments, "part binary"))
    if sums is None:
        return Neighbors(np.zeros((size, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), voters)
    products, seen, n = sums[: size * size].reshape(size, size), sums[size * size : -1], sums[-1]
    rarity = np.log((1 + n) / (1 + seen)) + 0.1
    _, directions = np.linalg.eigh(products * rarity[:, None] * rarity)
    projection = (rarity[:, None] * directions[:, ::-1][:, :dimensions]).astype(np.float32)

    drawn = labels.select(F.col(doc_id).alias("of"), F.col(label).cast("double").alias("label")).where("of IS NOT NULL AND label IS NOT NULL")
    drawn = drawn.orderBy(F.xxhash64("of"), "of", "label").limit(sample)
    taught = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), F.col("id") == F.col("of"))
    own = taught.select("text", "label").mapInArrow(_labelled, "terms binary, label double")
    rows = own.collect()
    known = Neighbors(projection, np.zeros((0, projection.shape[1]), np.float32), np.array([r["label"] for r in rows]), voters)
    if rows:
        known.vectors = known.project(np.stack([np.frombuffer(r["terms"], np.float32) for r in rows]))
    return known


def vote_on_quality(docs: DataFrame, labels: DataFrame, text: str = "text", **settings):
    """A column function: the quality score of a text from 0 to 1.

    Higher means that label 1 is likelier.  Null and empty texts resemble
    nothing and get the share of label 1 among the voters.  Only the text
    counts; ``docs`` is read here to fit the vectors.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_neighbors(docs, labels, text, **settings))

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [sent.value.score(terms) for terms in term_vectors(as_bytes(column))]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score
