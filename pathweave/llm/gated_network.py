"""A gated recurrent language model in numpy.

The next word is predicted in two steps, first its class and then the word
within the class, so the output costs the square root of the vocabulary.
Texts run through the network in batches, a window of words at a time; the
state is carried from window to window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Classes, and words in each.
CLASSES = 64
VOCABULARY = CLASSES * CLASSES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    x /= x.sum(axis=1, keepdims=True)
    return x


class Network:
    """Word numbers are ranks by frequency; ``counts`` set the starting biases."""

    NAMES = ("inputs", "recurrent", "classes", "class_bias", "words", "word_bias")

    def __init__(self, counts: np.ndarray, hidden: int = 24, seed: int = 1):
        draw = np.random.default_rng(seed)
        share = (np.asarray(counts, np.float64) + 0.1).reshape(CLASSES, CLASSES)
        self.hidden = hidden
        self.inputs = draw.normal(0, 0.1, (VOCABULARY, 3 * hidden)).astype(np.float32)
        self.recurrent = draw.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
        self.classes = np.zeros((hidden, CLASSES), np.float32)
        self.class_bias = np.log(share.sum(axis=1) / share.sum()).astype(np.float32)
        self.words = np.zeros((CLASSES, hidden, CLASSES), np.float32)
        self.word_bias = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, name) for name in self.NAMES]

    def pack(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()]).astype(np.float64)

    def unpack(self, flat: np.ndarray) -> Network:
        at = 0
        for w in self.weights():
            w[...] = flat[at : at + w.size].reshape(w.shape)
            at += w.size
        return self

    def _step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.hidden
        given, carried = self.inputs[word], state @ self.recurrent
        gates = _sigmoid(given[:, : 2 * n] + carried[:, : 2 * n])
        reset, keep = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n :] + reset * carried[:, 2 * n :])
        return fresh + keep * (state - fresh), reset, keep, fresh, carried[:, 2 * n :]

    def _by_class(self, targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(targets // CLASSES, kind="stable")
        bounds = np.searchsorted(targets[order] // CLASSES, np.arange(CLASSES + 1))
        for c in range(CLASSES):
            if bounds[c] < bounds[c + 1]:
                yield c, order[bounds[c] : bounds[c + 1]]

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target word given the state before it."""
        out = _log_softmax(states @ self.classes + self.class_bias)[np.arange(len(targets)), targets // CLASSES]
        for c, rows in self._by_class(targets):
            own = _log_softmax(states[rows] @ self.words[c] + self.word_bias[c])
            out[rows] += own[np.arange(len(rows)), targets[rows] % CLASSES]
        return out

    def score(self, texts: list[np.ndarray], window: int = 32, batch: int = 1024) -> np.ndarray:
        """Log-likelihood of whole texts (arrays of word numbers)."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order, totals = np.argsort(-lengths, kind="stable"), np.zeros(len(texts))
        for i in range(0, len(texts), batch):
            own = order[i : i + batch]
            state, last = np.zeros((len(own), self.hidden), np.float32), np.zeros(len(own), np.int64)
            for start in range(0, int(lengths[own[0]]), window):
                active = int(np.searchsorted(-lengths[own], -start))
                words = np.full((window, active), -1, dtype=np.int64)
                for k in range(active):
                    part = texts[own[k]][start : start + window]
                    words[: len(part), k] = part
                state, last = state[:active], last[:active]
                states = np.empty((window, active, self.hidden), np.float32)
                for t in range(window):
                    if start + t:
                        state = self._step(last, state)[0]
                    states[t], last = state, words[t]
                real = words >= 0
                likelihood = np.zeros(words.shape)
                likelihood[real] = self.log_likelihood(states[real], words[real])
                totals[own[:active]] += likelihood.sum(axis=0)
        return totals

    def train(self, words: np.ndarray, begins: np.ndarray | None = None, carried_on: np.ndarray | None = None, rate: float = 0.1, window: int = 32) -> float:
        """One pass over columns of words; mean log-likelihood before the updates.

        Each word but the first row's is predicted.  Where ``begins`` is true
        a new text begins, with an empty state.  Words of -1 fill up columns.
        Gradients run back to the start of each window (truncated
        backpropagation through time); the state runs on, also from call to
        call in ``carried_on``.
        """
        begins = np.zeros(words.shape, bool) if begins is None else begins
        if not hasattr(self, "_squares"):
            self._squares = [np.full_like(w, 1e-6) for w in self.weights()]
        n, count = self.hidden, words.shape[1]
        state, total = np.zeros((count, n), np.float32) if carried_on is None else carried_on.copy(), 0.0
        for start in range(0, len(words) - 1, window):
            given, wanted = words[start : start + window][: len(words) - 1 - start], words[start + 1 : start + 1 + window]
            goes_on = ~(begins | (words < 0))[start + 1 : start + 1 + window, :, None]
            given, steps = np.maximum(given, 0), []
            for word, same in zip(given, goes_on):
                before = state
                state, *gates = self._step(word, before)
                state = state * same
                steps.append((before, *gates))
            states = np.concatenate([*(s[0] for s in steps[1:]), state])
            real = np.flatnonzero(wanted.ravel() >= 0)
            states, targets, scale = states[real], wanted.ravel()[real], np.float32(1 / wanted.size)
            gradients = [np.zeros_like(w) for w in self.weights()[1:]]
            to_recurrent, to_classes, to_class_bias, to_words, to_word_bias = gradients

            share = _softmax(states @ self.classes + self.class_bias)
            at = np.arange(len(targets)), targets // CLASSES
            total += float(np.log(np.maximum(share[at], 1e-30)).sum())
            share[at] -= 1
            error = share * -scale
            to_classes += states.T @ error
            to_class_bias += error.sum(axis=0)
            to_states = error @ self.classes.T
            for c, own in self._by_class(targets):
                inputs = states[own]
                share = _softmax(inputs @ self.words[c] + self.word_bias[c])
                at = np.arange(len(own)), targets[own] % CLASSES
                total += float(np.log(np.maximum(share[at], 1e-30)).sum())
                share[at] -= 1
                error = share * -scale
                to_words[c] += inputs.T @ error
                to_word_bias[c] += error.sum(axis=0)
                to_states[own] += error @ self.words[c].T

            spread = np.zeros((wanted.size, n), np.float32)
            spread[real] = to_states
            to_states = spread.reshape(len(given), count, n)
            before, reset, keep, fresh, carried = (np.stack(x) for x in zip(*steps))
            by_fresh, by_reset, by_keep = (1 - keep) * (1 - fresh * fresh), carried * reset * (1 - reset), (before - fresh) * keep * (1 - keep)
            back, back_through = np.zeros((count, n), np.float32), np.ascontiguousarray(self.recurrent.T)
            into, through = np.empty((2, len(given), count, 3 * n), np.float32)
            for t in range(len(given) - 1, -1, -1):
                back = (back + to_states[t]) * goes_on[t]
                to_fresh = back * by_fresh[t]
                into[t, :, :n] = to_fresh * by_reset[t]
                into[t, :, n : 2 * n] = back * by_keep[t]
                into[t, :, 2 * n :] = to_fresh
                through[t] = into[t]
                through[t, :, 2 * n :] *= reset[t]
                back = back * keep[t] + through[t] @ back_through
            to_recurrent += before.reshape(-1, n).T @ through.reshape(-1, 3 * n)
            order = np.argsort(given, axis=None, kind="stable")
            seen, first = np.unique(given.ravel()[order], return_index=True)
            to_inputs = np.add.reduceat(into.reshape(-1, 3 * n)[order], first, axis=0)
            self._squares[0][seen] += to_inputs * to_inputs
            self.inputs[seen] += rate * to_inputs / np.sqrt(self._squares[0][seen])
            for w, g, square in zip(self.weights()[1:], gradients, self._squares[1:]):
                square += g * g
                w += rate * g / np.sqrt(square)
        if carried_on is not None:
            carried_on[...] = state
        return total / max(1, words[1:].size)
