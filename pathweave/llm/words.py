"""Vectorized word hashing over raw UTF-8 text.

The operators of this subpackage work on words of whole documents.  Here a
batch of texts becomes one numpy array of 64-bit word hashes, a few
nanoseconds per byte, so that the per-batch functions Spark runs spend no time
in per-word Python code.  ASCII letters are folded to lower case on request;
bytes outside ASCII always count as word characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words end at space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words of letters and digits only: every other ASCII byte ends a word.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())
#: Bytes hashed at once; bounds memory whatever the length of a text.
PIECE = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; null texts are empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _is_word(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=np.uint8)
    table[list(separators)] = 0
    return table


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_MULTIPLIER), powers(pow(_MULTIPLIER, -1, 1 << 64))


def _pieces(data: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``PIECE`` bytes that end between words."""
    start = 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data):
            gaps = np.flatnonzero(is_word[data[max(start, end - 4096) : end]] == 0)
            if len(gaps):
                end = max(start, end - 4096) + int(gaps[-1]) + 1
                break
            end = min(end + 4096, len(data))
        yield start, end
        start = end


def word_spans(data: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word in one piece of text."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _is_word(separators)[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class Words:
    """Word hashes of a list of texts, in order.

    ``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``.
    ``starts`` and ``ends`` are byte positions in ``data``, where text ``i``
    begins at ``text_starts[i]``.
    """

    def __init__(self, texts: list[bytes], separators: bytes = SPACES, fold: bool = True):
        self.data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        is_word, values = _is_word(separators), _byte_values(fold)
        hashes, starts, ends = [], [], []
        for begin, end in _pieces(self.data, is_word):
            piece = self.data[begin:end]
            power, inverse = _powers(max(PIECE + 4096, 1 << (len(piece) + 1).bit_length() if len(piece) > PIECE else 0))
            first, last = word_spans(piece, separators)
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
            starts.append(first + begin)
            ends.append(last + begin)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.text_starts) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i] : self.offsets[i + 1]]


def hash_word(word: str, fold: bool = True) -> int:
    """The hash that ``Words`` gives a single word."""
    total, power = 0, 1
    for b in word.encode():
        total = (total + int(_byte_values(fold)[b]) * power) & _MASK
        power = power * _MULTIPLIER & _MASK
    return int(mix(np.array([total], dtype=np.uint64))[0])


def text_groups(texts: list[bytes], size: int = 4 * PIECE) -> Iterator[tuple[int, int]]:
    """Consecutive runs of texts of about ``size`` bytes in all."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)
