"""Finds stretches of words that repeat with a period, such as looping text.

The search is internal pattern matching.  Blocks of 1, 2, 4, ... words ask
where they occur next: a suffix array puts all places of a block side by side,
and a wavelet tree over it returns the smallest place after a given one.  The
places of a block inside a periodic stretch form a progression, whose
difference is the period; each such stretch is then extended to its full
length with the same suffix ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pathweave.llm.words import as_bytes, text_groups

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

#: Marks a place of the suffix array that no level has split from the one before.
_TOGETHER = 127


class Suffixes:
    """Suffix array of a sequence, with the block length at which neighbors part.

    ``splits[i]`` is the smallest level k at which the suffixes in places
    ``i - 1`` and ``i`` differ within their first ``2 ** k`` items.
    """

    def __init__(self, items: np.ndarray):
        n = len(items)
        self.order = np.argsort(items, kind="stable")
        self.splits = np.full(n + 1, _TOGETHER, dtype=np.int8)
        self.splits[[0, n]] = 0
        self.splits[1:n][np.diff(items[self.order]) != 0] = 0
        rank = np.empty(n, dtype=np.int64)
        rank[self.order] = self._starts(np.arange(n))
        places, self.levels = self._open(np.arange(n)), 1
        while len(places):
            at = self.order[places]
            after = at + (1 << (self.levels - 1))
            key = rank[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            by_key = np.argsort(key)
            self.order[places], key = at[by_key], key[by_key]
            parted = places[1:][np.diff(key) != 0]
            self.splits[parted[self.splits[parted] == _TOGETHER]] = self.levels
            rank[self.order[places]] = self._starts(places)
            places = self._open(places)
            self.levels += 1
        self.place = np.empty(n, dtype=np.int64)
        self.place[self.order] = np.arange(n)

    def _starts(self, places: np.ndarray) -> np.ndarray:
        """First place of the group that each place belongs to so far."""
        return np.maximum.accumulate(np.where(self.splits[places] < _TOGETHER, places, 0))

    def _open(self, places: np.ndarray) -> np.ndarray:
        """The places whose group still has several members."""
        return places[(self.splits[places] == _TOGETHER) | (self.splits[places + 1] == _TOGETHER)]

    def group_starts(self, level: int) -> np.ndarray:
        """For each place the first one whose suffix has the same first ``2 ** level`` items."""
        places = np.arange(len(self.order))
        return np.maximum.accumulate(np.where(self.splits[:-1] <= level, places, 0))


class WaveletTree:
    """Answers which value of a slice is the smallest above a bound."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            is_zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(is_zero, dtype=np.int32))))
            values = np.concatenate((values[is_zero], values[~is_zero]))

    def next_above(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Smallest value above ``bound`` in each slice ``[first, last)``; -1 where there is none."""
        low, high, least = first, last, bound + 1
        smaller = np.zeros(len(first), dtype=np.int64)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            below_low, below_high = zeros[low], zeros[high]
            right = (least >> bit) & 1 == 1
            smaller += np.where(right, below_high - below_low, 0)
            low = np.where(right, zeros[-1] + low - below_low, below_low)
            high = np.where(right, zeros[-1] + high - below_high, below_high)
        found = (smaller < last - first) & (least >> self.bits == 0)
        low, high, rest = first[found], last[found], smaller[found]
        value = np.zeros(len(low), dtype=np.int64)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            below_low, below_high = zeros[low], zeros[high]
            right = rest >= below_high - below_low
            value |= np.where(right, 1 << bit, 0)
            rest = np.where(right, rest - (below_high - below_low), rest)
            low = np.where(right, zeros[-1] + low - below_low, below_low)
            high = np.where(right, zeros[-1] + high - below_high, below_high)
        result = np.full(len(first), -1, dtype=np.int64)
        result[found] = value
        return result


def _candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places ``s`` and distances ``d`` where a block of ``d`` items or more recurs at ``s + d``.

    A stretch of four periods or more holds, for the power of two from its
    period upwards, an aligned block whose next occurrence is one period on.
    """
    # Items that occur once have no next occurrence and stay out of the tree.
    is_repeated = (suffixes.splits[:-1] > 0) | (suffixes.splits[1:] > 0)
    repeated, kept = np.flatnonzero(is_repeated), np.concatenate(([0], np.cumsum(is_repeated)))
    tree = WaveletTree(suffixes.order[repeated])
    places, distances = [], []
    for level in range(suffixes.levels):
        block = 1 << level
        starts = suffixes.group_starts(level)
        ends = np.flatnonzero(np.append(starts[1:] != starts[:-1], True)) + 1
        slots = repeated[suffixes.order[repeated] % max(1, block // 4) == 0]
        first = starts[slots]
        last = ends[np.searchsorted(ends, slots, side="right")]
        several = last - first > 1
        slots, first, last = slots[several], first[several], last[several]
        at = suffixes.order[slots]
        distance = tree.next_above(kept[first], kept[last], at) - at
        near = (distance > block // 2) & (distance <= block)
        at, distance = at[near], distance[near]
        by_distance = np.lexsort((at, distance))
        at, distance = at[by_distance], distance[by_distance]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(distance) != 0) | (np.diff(at) >= block)
        places.append(at[new])
        distances.append(distance[new])
    return np.concatenate(places), np.concatenate(distances)


def periodic_runs(items: np.ndarray, times: int = 4, least: int = 6) -> np.ndarray:
    """All longest stretches in which items one period apart are equal.

    Rows of start, length and smallest period, by start, then period, for
    stretches of at least ``times`` periods (4 or more) and ``least`` items.
    """
    if times < 4:
        raise ValueError("stretches of fewer than four periods are not searched for")
    if len(items) < 2:
        return np.zeros((0, 3), dtype=np.int64)
    suffixes, n = Suffixes(items), len(items)
    start, period = _candidates(suffixes)
    left, right = start.copy(), start + period
    for level in reversed(range(suffixes.levels)):
        if not len(start):
            break
        block, group = 1 << level, suffixes.group_starts(level)

        def same(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            inside = (one >= 0) & (other + block <= n)
            one, other = np.where(inside, one, 0), np.where(inside, other, 0)
            return inside & (group[suffixes.place[one]] == group[suffixes.place[other]])

        right += block * same(right - period, right)
        left -= block * same(left - block, left - block + period)
    long_enough = right - left >= np.maximum(least, times * period)
    runs = np.unique(np.stack((left, period, right - left), axis=1)[long_enough], axis=0)
    return runs[:, [0, 2, 1]]


def find_word_runs(times: int = 4, least: int = 6):
    """A column function: the periodic stretches of a text's words.

    The struct holds ``n_words``, ``runs`` (start from 0, length and period in
    words, by start, then period) and ``collapsed``: the words joined by single
    spaces, where each run keeps only its first period.  Words are separated
    by ASCII white space and compared as written.  A null or empty text has no
    words, no runs and an empty ``collapsed``.  Texts of any length are
    searched whole; memory grows with the longest text.
    """

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        sizes, counts, found, collapsed = [], [], [], []
        for begin, end in text_groups(texts):
            items, offsets, words = [], [0], []
            for text in texts[begin:end]:
                own: dict[bytes, int] = {}
                words.append(text.split())
                # Numbers start anew above those of earlier texts, so no block recurs in another text.
                base = offsets[-1]
                items += [own.setdefault(word, base + i) for i, word in enumerate(words[-1])]
                offsets.append(base + len(words[-1]))
            runs = periodic_runs(np.array(items, dtype=np.int64), times, least)
            text_of = np.searchsorted(offsets, runs[:, 0], side="right") - 1
            drops = np.zeros(len(items) + 1, dtype=np.int64)
            np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
            np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(drops) == 0
            with_runs = set(text_of.tolist())
            for i, own_words in enumerate(words):
                if i in with_runs:
                    own_words = [own_words[j] for j in np.flatnonzero(kept[offsets[i] : offsets[i + 1]]).tolist()]
                collapsed.append(b" ".join(own_words))
            sizes += np.diff(offsets).tolist()
            counts += np.bincount(text_of, minlength=end - begin).tolist()
            runs[:, 0] -= np.asarray(offsets, dtype=np.int64)[text_of]
            found.append(runs)
        runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
            pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(RUN)),
        )
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return scan
