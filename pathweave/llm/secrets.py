"""Finds secrets by fixed patterns and a linear-chain conditional random field.

The patterns catch assignments of passwords and tokens, access keys and long
hexadecimal strings.  The random field tags every word as the beginning,
inside or outside of a secret from its shape, its neighbors and features of
the whole file.  It learns from what the patterns find, and so also finds
secrets written in ways that no pattern covers.  Tags are decoded by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathweave.llm.words import Words, as_bytes, mix, text_groups
from pathweave.session import cut_lineage

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
KINDS = ("assign", "access", "hex", "crf")

BEGIN, INSIDE, OUTSIDE = range(3)
#: Sizes of the feature tables: shape; the word itself, the two before and the one after (hashed); shapes beside it; the file.
TABLES = (1024, 1024, 1024, 1024, 1024, 1024, 1024, 16)
WINDOW = 24

RESULT = "struct<n_assign: long, n_access: long, n_hex: long, base: string, spans: string>"
_FIELDS = [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base", pa.string()), ("spans", pa.string())]


def pattern_spans(text: bytes, longest_word: int) -> list[tuple[int, int, int]]:
    """(start, kind, end) in characters of what the patterns find, in order.

    Searches are skipped where a needed part is missing: a keyword, ``AKIA``,
    or a word long enough for a hexadecimal string.
    """
    lowered = text.lower()
    assign, access = any(k in lowered for k in KEYWORDS), b"AKIA" in text
    if not (assign or access or longest_word >= 24):
        return []
    body, found = text.decode(), []
    if assign:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(body) if len(m[2]) >= 6]
    if access:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(body) if len(m[0]) >= 20]
    if longest_word >= 24:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(body) if len(m[0]) >= 24]
    return sorted(found)


def _class_table(members: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[[ord(c) for c in members]] = 1
    return table


_DIGITS = _class_table("0123456789")
_UPPER = _class_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _class_table("".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()))


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """0: none, 1: up to a third, 2: up to two thirds, 3: more."""
    return (part > 0) + (3 * part > whole).astype(np.int64) + (3 * part > 2 * whole)


def word_features(words: Words) -> np.ndarray:
    """One row of feature numbers for every word, one column for each of ``TABLES``."""

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[words.data], dtype=np.int32)))
        return sums[words.ends] - sums[words.starts]

    length = words.ends - words.starts
    digits, upper, marks = count(_DIGITS), count(_UPPER), count(_MARKS)
    size = np.searchsorted([2, 4, 8, 12, 16, 24, 40], length)
    shape = ((size * 4 + _share(digits, length)) * 4 + _share(upper, length)) * 4 + np.minimum(marks, 3)
    shape = shape * 2 + (digits + upper + marks == length)
    name = (words.hashes % np.uint64(1023)).astype(np.int64) + 1
    text_of = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    per_text = [np.bincount(text_of, weights=x, minlength=len(words)) for x in (length, digits, marks)]
    file = np.minimum(3, 40 * per_text[1] // np.maximum(per_text[0], 1)) * 4 + np.minimum(3, 20 * per_text[2] // np.maximum(per_text[0], 1))

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        """The value of the word ``by`` places on, 0 beyond the text."""
        out = np.zeros_like(values)
        if by < 0:
            out[-by:] = values[:by]
            same = text_of[-by:] == text_of[:by]
            out[-by:] *= same
        else:
            out[:-by] = values[by:]
            out[:-by] *= text_of[:-by] == text_of[by:]
        return out

    if not len(name):
        return np.zeros((0, len(TABLES)), np.int64)
    columns = [shape, name, beside(name, -1), beside(name, -2), beside(name, 1), beside(shape, -1), beside(shape, 1), file[text_of].astype(np.int64)]
    return np.stack(columns, axis=1)


class Field:
    """Weights of the random field: one table per feature and the tag transitions."""

    def __init__(self) -> None:
        self.tables = [np.zeros((n, 3)) for n in TABLES]
        self.steps = np.zeros((3, 3))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[:, i]] for i, table in enumerate(self.tables))

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 80, seed: int = 3) -> Field:
        """Maximizes the likelihood of tagged windows (windows x words) by gradient steps.

        Word names are hidden at random, so that shapes and neighbors carry
        weight of their own.
        """
        n, length, _ = features.shape
        draw = np.random.default_rng(seed)
        gold = np.eye(3)[tags]
        gold_steps = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        weights = [*self.tables, self.steps]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for turn in range(1, rounds + 1):
            seen = features.copy()
            for i in (1, 2, 3, 4):
                seen[..., i] *= draw.random(seen.shape[:2]) < 0.6
            scores = self.emissions(seen.reshape(-1, len(TABLES))).reshape(n, length, 3)
            ahead, behind = np.zeros((length, n, 3)), np.zeros((length, n, 3))
            ahead[0] = scores[:, 0]
            for t in range(1, length):
                ahead[t] = scores[:, t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.steps, axis=1)
            for t in range(length - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(self.steps + (scores[:, t + 1] + behind[t + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            tag_share = np.exp(ahead + behind - total[None, :, None]).transpose(1, 0, 2)
            step_share = sum(
                np.exp(ahead[t][:, :, None] + self.steps + (scores[:, t + 1] + behind[t + 1])[:, None, :] - total[:, None, None]).sum(axis=0) for t in range(length - 1)
            )
            left = (gold - tag_share).reshape(-1, 3)
            gradients = [np.stack([np.bincount(seen[..., i].ravel(), left[:, k], size) for k in range(3)], axis=1) for i, size in enumerate(TABLES)]
            for w, g, (mean, square) in zip(weights, [*gradients, gold_steps - step_share], moments):
                g = g / n - 1e-3 * w
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        return self

    def decode(self, scores: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Viterbi over each text: the (first, last) words of every tagged secret.

        A word whose score for "outside" leads by more than the transitions
        can make up for is outside in any best path, so the path is only
        searched between such words; the result is that of the full search.
        """
        edge = np.vstack([self.steps, np.zeros(3)])
        leave = np.hstack([self.steps, np.zeros((3, 1))])
        gain = max(float((edge[:, x] - edge[:, OUTSIDE]).max() + (leave[x] - leave[OUTSIDE]).max()) for x in (BEGIN, INSIDE))
        open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= gain)
        if not len(open_words):
            return []
        text_of = np.searchsorted(bounds, open_words, side="right")
        breaks = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text_of) > 0)) + 1
        found = []
        for run in np.split(open_words, breaks):
            first, last = int(run[0]), int(run[-1])
            text = int(np.searchsorted(bounds, first, side="right"))
            best = scores[first] + (self.steps[OUTSIDE] if first > bounds[text - 1] else 0)
            back = []
            for t in range(first + 1, last + 1):
                options = best[:, None] + self.steps
                back.append(options.argmax(axis=0))
                best = options.max(axis=0) + scores[t]
            tags = [int((best + (self.steps[:, OUTSIDE] if last + 1 < bounds[text] else 0)).argmax())]
            for pointers in reversed(back):
                tags.append(int(pointers[tags[-1]]))
            tags.reverse()
            for t, tag in enumerate(tags):
                if tag == BEGIN or (tag == INSIDE and (t == 0 or tags[t - 1] == OUTSIDE)):
                    found.append((first + t, first + t))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], first + t)
        return found


def _longest(words: Words) -> np.ndarray:
    lengths = np.append(words.ends - words.starts, 0)
    longest = np.maximum.reduceat(lengths, np.minimum(words.offsets[:-1], len(lengths) - 1))
    return np.where(np.diff(words.offsets) > 0, longest, 0)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tagged window per text: around a secret, else around a word with digits, else anywhere."""
    for batch in batches:
        texts, rows = as_bytes(batch.column(0)), []
        for begin, end in text_groups(texts):
            words = Words(texts[begin:end])
            features, longest = word_features(words), _longest(words)
            for i, text in enumerate(texts[begin:end]):
                first, last = int(words.offsets[i]), int(words.offsets[i + 1])
                if last - first < WINDOW:
                    continue
                spans = pattern_spans(text, int(longest[i]))
                tags = np.full(last - first, OUTSIDE, dtype=np.int8)
                starts = words.starts[first:last] - words.text_starts[i]
                ends = words.ends[first:last] - words.text_starts[i]
                body = text.decode() if spans else ""
                for start, _, stop in reversed(spans):
                    start, stop = len(body[:start].encode()), len(body[:stop].encode())
                    inside = np.flatnonzero((starts < stop) & (ends > start))
                    tags[inside] = INSIDE
                    tags[inside[:1]] = BEGIN
                draw = int(mix(words.hashes[first : first + 1] + np.uint64(last - first))[0])
                marked = np.flatnonzero(tags != OUTSIDE)
                if not len(marked):
                    marked = np.flatnonzero((features[first:last, 0] >> 5) & 3)
                center = int(marked[draw % len(marked)]) if len(marked) else draw % (last - first)
                at = min(max(0, center - WINDOW // 4 - draw % (WINDOW // 2)), last - first - WINDOW)
                chosen = slice(first + at, first + at + WINDOW)
                rows.append((bool(spans), draw >> 1, features[chosen].astype(np.int16).tobytes(), tags[at : at + WINDOW].tobytes()))
        kinds = [pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["secret", "draw", "features", "tags"])


def train_field(docs: DataFrame, text: str = "text", windows: int = 3000, caution: float = 4.0) -> Field:
    """Learns from at most ``windows`` texts with secrets and as many without.

    The texts are drawn by a hash of their content, one window of 24 words
    from each, so what reaches the driver does not grow with the corpus.
    Half of these texts hold secrets, far more than in the corpus; ``caution``
    takes that back from the log-odds that a secret begins.
    """
    cut = cut_lineage(docs.select(text).mapInArrow(_windows, "secret boolean, draw long, features binary, tags binary"))
    rows = []
    for secret in (True, False):
        rows += cut.where("secret" if secret else "NOT secret").orderBy("draw", "features").limit(windows).collect()
    field = Field()
    if not any(r["secret"] for r in rows):
        field.tables[0][:, OUTSIDE] = 100.0
        return field
    features = np.stack([np.frombuffer(r["features"], np.int16).reshape(WINDOW, -1) for r in rows]).astype(np.int64)
    field.fit(features, np.stack([np.frombuffer(r["tags"], np.int8) for r in rows]))
    field.tables[0][:, BEGIN] -= caution
    return field


def _word_span(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Characters from one word to another, without quotes and closing marks around them."""
    own = text[start:end]
    start += len(own) - len(own.lstrip(b"\"'(<["))
    end -= len(own) - len(own.rstrip(b"\"')>].,;:!?"))
    return len(text[:start].decode()), len(text[: max(start, end)].decode())


def scan_secrets(docs: DataFrame, text: str = "text", windows: int = 3000):
    """A column function: the secrets of a text as a struct.

    ``n_assign``, ``n_access``, ``n_hex`` count the pattern matches; ``base``
    lists them as ``kind:start:end`` in characters, and ``spans`` lists them
    together with the secrets that only the random field finds.  Null and
    empty texts hold none.  ``docs`` is read here to train the field.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train_field(docs, text, windows))

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        field, texts, rows = sent.value, as_bytes(column), []
        for begin, end in text_groups(texts):
            words = Words(texts[begin:end])
            longest = _longest(words)
            tagged: dict[int, list[tuple[int, int]]] = {}
            for first, last in field.decode(field.emissions(word_features(words)), words.offsets):
                i = int(np.searchsorted(words.offsets, first, side="right")) - 1
                tagged.setdefault(i, []).append((int(words.starts[first] - words.text_starts[i]), int(words.ends[last] - words.text_starts[i])))
            for i, body in enumerate(texts[begin:end]):
                base = pattern_spans(body, int(longest[i]))
                more = [(s, 3, e) for s, e in (_word_span(body, *span) for span in tagged.get(i, [])) if s < e and not any(s < b[2] and b[0] < e for b in base)]
                counts = [sum(b[1] == kind for b in base) for kind in range(3)]
                listed = [",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans) for spans in (base, sorted(base + more))]
                rows.append((*counts, *listed))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(_FIELDS)], [name for name, _ in _FIELDS])

    return scan
