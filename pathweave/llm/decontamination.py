"""Finds benchmark items in training texts, also when they were edited.

The rarest word n-grams of every benchmark item are its seeds.  Where a text
holds a seed, the words around it are aligned with the whole item
(Smith-Waterman), so replaced, dropped and inserted words lower the score
instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathweave.llm.words import NOT_ALPHANUMERIC, Words, as_bytes, mix, text_groups

RESULT = "array<struct<item_id: long, score: double, first_word: long, last_word: long>>"
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for i in range(n):
        out += words[i : i + len(out)] * np.uint64(2 * i + 0x9E3779B97F4A7C15)
    return mix(out)


def align(item: np.ndarray, text: np.ndarray, mismatch: float = 0.5, gap: float = 0.5) -> tuple[float, int]:
    """Best local alignment score, one point per equal word, and where it ends in ``text``."""
    steps = gap * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        opened = np.maximum(row - gap, 0.0)
        opened[1:] = np.maximum(opened[1:], row[:-1] + np.where(text == word, 1.0, -mismatch))
        row = np.maximum.accumulate(opened + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


class Items:
    """A block of benchmark items with their seeds."""

    def __init__(self, rows: list, n: int):
        self.ids = [r[0] for r in rows]
        parsed = Words([(r[1] or "").encode() for r in rows], NOT_ALPHANUMERIC)
        self.words = [parsed.of(i) for i in range(len(rows))]
        self.n = n
        self.grams = [_grams(w, n) for w in self.words]
        self.all_grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.grams]))
        self.seeds, self.at = np.zeros(0, np.uint64), {}

    def choose_seeds(self, counts: np.ndarray, stretch: int = 4) -> None:
        """Of every ``stretch`` neighboring n-grams of an item, the rarer half are seeds.

        Rarity is relative to the item, so an item that leaked very often
        keeps its seeds.
        """
        for number, grams in enumerate(self.grams):
            frequency = counts[np.searchsorted(self.all_grams, grams)]
            for begin in range(0, len(grams), stretch):
                order = np.argsort(frequency[begin : begin + stretch], kind="stable")
                for place in order[: (len(order) + 1) // 2].tolist():
                    self.at.setdefault(int(grams[begin + place]), []).append((number, begin + place))
        self.seeds = np.array(sorted(self.at), dtype=np.uint64)

    def find(self, text: np.ndarray, hits: np.ndarray, least: float) -> list[tuple]:
        """Items that align with the text around its seed hits."""
        starts: dict[int, list[int]] = {}
        grams = _grams(text, self.n)
        for hit in hits.tolist():
            for number, place in self.at[int(grams[hit])]:
                starts.setdefault(number, []).append(hit - place)
        found = []
        for number, shifts in starts.items():
            item, best = self.words[number], (0.0, 0, 0)
            slack, covered = len(item) // 2, None
            for shift in sorted(shifts):
                if covered is not None and shift <= covered:
                    continue
                covered = shift + slack // 2
                begin, end = max(0, shift - slack), min(len(text), shift + len(item) + 2 * slack)
                around = text[begin:end]
                if np.isin(item, around).sum() < least * len(item):
                    continue
                score, stop = align(item, around)
                best = max(best, (score / len(item), max(begin, begin + stop - len(item)), begin + stop - 1))
            if best[0] >= least:
                found.append((self.ids[number], *best))
        return sorted(found)


def _count_grams(docs: DataFrame, text: str, items: Items) -> np.ndarray:
    wanted, n = items.all_grams, items.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for begin, end in text_groups(texts):
                grams = _grams(Words(texts[begin:end], NOT_ALPHANUMERIC).hashes, n)
                at = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
                totals += np.bincount(at[wanted[at] == grams], minlength=len(wanted))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["gram", "n"])

    counts = np.zeros(len(wanted), np.int64)
    if len(wanted):
        for r in docs.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
            counts[r["gram"]] = r["n"]
    return counts


def _finder(sent: Broadcast, least: float) -> Callable[[Column], Column]:
    @F.arrow_udf(RESULT)
    def find(column: pa.Array) -> pa.Array:
        items, texts, out = sent.value, as_bytes(column), []
        for begin, end in text_groups(texts):
            words = Words(texts[begin:end], NOT_ALPHANUMERIC)
            grams = _grams(words.hashes, items.n)
            hits = np.flatnonzero(np.isin(grams, items.seeds))
            texts_of = np.searchsorted(words.offsets, hits, side="right") - 1
            hits = hits[hits + items.n <= words.offsets[texts_of + 1]]
            bounds = np.searchsorted(hits, words.offsets)
            for i in range(len(words)):
                own = hits[bounds[i] : bounds[i + 1]] - words.offsets[i]
                out.append(items.find(words.of(i), own, least) if len(own) else [])
        return pa.array([[dict(zip(("item_id", "score", "first_word", "last_word"), x)) for x in row] for row in out], _FOUND)

    return find


def item_finders(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    n: int = 3,
    least: float = 0.5,
    block_words: int = 2_000_000,
) -> list[Callable[[Column], Column]]:
    """Column functions that give the benchmark items a text holds, with their scores.

    Each function covers one block of the benchmark, of about ``block_words``
    words, so what is sent to the executors stays bounded; a usual benchmark
    is one block.  A score is the alignment score over the item's length in
    words; ``least`` is the lowest one reported.  Null and empty texts hold
    nothing; items of fewer than ``n`` words or a null id are not searched.
    ``docs`` is read once per block to find out which n-grams are rare.
    """
    usable = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)
    finders = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        items = Items(rows, n)
        items.choose_seeds(_count_grams(docs, text, items))
        sent = docs.sparkSession.sparkContext.broadcast(items)
        finders.append(_finder(sent, least))
    return finders


def benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> Column:
    """The items of the whole benchmark that each text of ``docs`` holds, as one array column."""
    return F.concat(*[find(F.col(text)) for find in item_finders(docs, benchmark, text, **settings)])
