"""Document fingerprints by consistent weighted sampling.

Every term of a text draws, for each position of the fingerprint, a sample
whose chance to win grows with the term's weight (here its number of
occurrences).  Two texts agree at a position with a probability equal to the
generalized Jaccard similarity of their weights: the sum of the smaller
weights over the sum of the larger ones.

The draw follows gamma-distributed variables r and c and a uniform b that
depend on the term and the position only: t = floor(ln w / r + b) is the
weight's step, and the term with the smallest ln c - r (t - b + 1) wins with
its step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pathweave.llm.words import Words, as_bytes, mix, text_groups

SAMPLES = 128
#: Hexadecimal digits of one sample.
DIGITS = 4

#: Draws are looked up by 16 bits of a hash; the tables hold quantiles.
_STEPS = 1 << 16
#: Terms looked at together, to bound memory.
_TERMS = 1 << 15
#: Terms drawn for at once, so that the work stays in the processor's cache.
_BLOCK = 256


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, whose tail is (1 + x) exp(-x)."""
    tail = 1 - (np.arange(_STEPS) + 0.5) / _STEPS
    low, high = np.zeros(_STEPS), np.full(_STEPS, 60.0)
    for _ in range(60):
        middle = (low + high) / 2
        above = (1 + middle) * np.exp(-middle) > tail
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return low


_GAMMA = _gamma_quantiles()
_GAMMA_32, _LOG_GAMMA_32 = _GAMMA.astype(np.float32), np.log(_GAMMA).astype(np.float32)


def draw_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One row per weighted term with its draw for every position; the smallest wins.

    A draw is the same number wherever its term has the same step, and so
    identifies both.
    """
    multipliers = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    draws = np.empty((len(terms), samples), dtype=np.float32)
    for low in range(0, len(terms), _BLOCK):
        part = slice(low, low + _BLOCK)
        bits = terms[part, None] * multipliers
        r = _GAMMA_32.take(bits >> np.uint64(48), mode="clip")
        log_c = _LOG_GAMMA_32.take((bits >> np.uint64(32)) & np.uint64(0xFFFF), mode="clip")
        b = np.multiply((bits.view(np.uint32)[:, ::2] >> np.uint32(16)).astype(np.uint16), np.float32(1 / _STEPS), dtype=np.float32)
        step = np.floor(log_weights[part] / r + b)
        np.subtract(log_c, r * (step - b + np.float32(1)), out=draws[part])
    return draws


def _weighted_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and number of occurrences of every distinct term of every text."""
    text_of = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    by_term = np.lexsort((words.hashes, text_of))
    terms, text_of = words.hashes[by_term], text_of[by_term]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    return text_of[first], terms[first], np.diff(np.append(first, len(terms)))


def sample_texts(texts: list[bytes], samples: int = SAMPLES) -> np.ndarray:
    """A row of 16-bit samples for every text; all zeros for texts without words."""
    result = np.zeros((len(texts), samples), dtype=np.uint16)
    for begin, end in text_groups(texts):
        text_of, terms, counts = _weighted_terms(Words(texts[begin:end], fold=False))
        best = np.full((end - begin, samples), np.inf, dtype=np.float32)
        for low in range(0, len(terms), _TERMS):
            part = slice(low, low + _TERMS)
            # A term with the same weight in several texts is drawn once.
            weighted, drawn = np.unique(terms[part] * np.uint64(3) + mix(counts[part].astype(np.uint64)), return_index=True, return_inverse=True)[1:]
            draws = draw_samples(terms[part][weighted], counts[part][weighted], samples)
            starts = np.flatnonzero(np.diff(text_of[part], prepend=-1))
            owners = text_of[part][starts]
            for row, start, stop in zip(owners.tolist(), starts.tolist(), [*starts[1:].tolist(), len(drawn)]):
                np.minimum(best[row], draws[drawn[start:stop]].min(axis=0), out=best[row])
        filled = np.unique(text_of)
        result[begin + filled] = mix(best[filled].view(np.uint32).astype(np.uint64)).astype(np.uint16)
    return result


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text as hexadecimal digits, four for each of 128 samples.

    Terms are words between ASCII white space, compared as written and weighted
    by their number.  Equal texts have equal fingerprints.  A null text counts
    as empty; all texts without words share the fingerprint of zeros.  Texts of
    any length are read whole.
    """
    samples = sample_texts(as_bytes(text)).astype(">u2")
    return pa.array([row.tobytes().hex() for row in samples], pa.string())


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the similarity; null if one is null."""
    samples = [F.regexp_extract_all(fingerprint, F.lit("." * DIGITS), F.lit(0)) for fingerprint in (one, other)]
    equal = F.filter(F.zip_with(*samples, lambda a, b: a == b), lambda same: same)
    return F.array_size(equal) / F.lit(float(SAMPLES))
