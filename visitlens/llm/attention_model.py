"""A small causal self-attention model over subword symbols, trained and run in numpy.

From the symbols before it in its window, the model gives each symbol a mixture over
COMPONENTS fixed distributions. Attention and a hidden layer choose the mixture's weights;
the distributions come from expected counts. So a symbol's probability needs no sum over
the vocabulary, and expected counts from many machines can simply be added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 16
#: Symbols of a window that repeat the one before; they give context and are not scored again.
OVERLAP = 4
WIDTH = 16
HIDDEN = 32
COMPONENTS = 32
#: Windows that are read at once, and those of a step on the first texts.
BATCH, STEP = 1024, 128
#: Weight of the corpus's own symbol frequencies in every distribution.
PRIOR = 50.0


def windows(stream: np.ndarray, first: np.ndarray, size: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of ``size`` windows over texts that lie one after another, from ``first`` on, in ``stream``.

    Gives the symbols that come before, those to predict, and their places in the stream, or
    -1 where a place has no symbol or another window scores it. Each place is given once.
    """
    lengths = np.diff(first)
    counts = np.maximum(-(-(lengths - OVERLAP) // (WINDOW - OVERLAP)), (lengths > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = first[:-1][owner] + number * (WINDOW - OVERLAP)
    steps = np.arange(WINDOW)
    for lo in range(0, len(begin), size):
        at = begin[lo : lo + size, None] + steps
        end = first[1:][owner[lo : lo + size], None]
        inside = at < end
        at = np.minimum(at, len(stream) - 1)
        # The last symbol of all stands for what comes before a text.
        before = np.where(at == first[:-1][owner[lo : lo + size], None], stream[-1], stream[at - 1])
        fresh = inside & ((number[lo : lo + size, None] == 0) | (steps >= OVERLAP))
        yield before, stream[at], np.where(fresh, at, -1)


class Descent:
    """Steps against the slopes of a network's weights, at a pace of each weight's own (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.taken = weights, 0
        self.moments = {n: (np.zeros_like(w), np.zeros_like(w)) for n, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.taken += 1
        pace = rate * min(1, self.taken / 50)
        for n, slope in slopes.items():
            mean, square = self.moments[n]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.weights[n] -= (pace * (mean / (1 - 0.9**self.taken)) / (np.sqrt(square / (1 - 0.99**self.taken)) + 1e-8)).astype(np.float32)


class AttentionModel:
    """Weights of the network, and ``table``: each symbol's probability in each component."""

    def __init__(self, frequencies: np.ndarray, seed: int = 3):
        draw = np.random.default_rng(seed)
        n = len(frequencies)

        def normal(*shape: int) -> np.ndarray:
            return (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.frequencies = (frequencies / frequencies.sum()).astype(np.float64)
        self.weights = {
            "symbol": normal(n, WIDTH) * np.float32(np.sqrt(n) * 0.5), "place": normal(WINDOW, WIDTH),
            "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH),
            "hidden": normal(2 * WIDTH, HIDDEN) * np.float32(1.4), "hidden0": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, COMPONENTS), "out0": np.zeros(COMPONENTS, np.float32),
        }
        self.set_counts(draw.gamma(0.3, size=(n, COMPONENTS)) * self.frequencies[:, None] * 1e4)
        self.mask = np.tril(np.ones((WINDOW, WINDOW), np.float32))

    def set_counts(self, counts: np.ndarray) -> None:
        """Take the components' distributions from expected counts (symbols x components)."""
        table = counts + PRIOR * self.frequencies[:, None]
        self.table = (table / table.sum(0)).astype(np.float32)

    def _forward(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["symbol"][before] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        # Bounded weights need no search for the largest; later places are masked after the exponential.
        focus = q @ k.transpose(0, 2, 1)
        focus *= np.float32(WIDTH**-0.5)
        np.clip(focus, -15, 15, out=focus)
        np.exp(focus, out=focus)
        focus *= self.mask
        focus *= 1 / np.einsum("ijk->ij", focus)[:, :, None]
        both = np.concatenate([x, focus @ v], 2)
        hidden = np.maximum(both.reshape(-1, 2 * WIDTH) @ w["hidden"] + w["hidden0"], 0)
        mixture = hidden @ w["out"] + w["out0"]
        np.clip(mixture, -20, 20, out=mixture)
        np.exp(mixture, out=mixture)
        mixture *= 1 / np.einsum("ij->i", mixture)[:, None]
        return x, q, k, v, focus, both, hidden, mixture

    def log_probabilities(self, stream: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural log-probability of each symbol of the texts in ``stream``."""
        out = np.zeros(len(stream), np.float64)
        for before, after, place in windows(stream, first):
            mixture = self._forward(before)[-1]
            p = np.einsum("ij,ij->i", mixture, self.table[after.ravel()])
            place = place.ravel()
            scored = place >= 0
            out[place[scored]] = np.log(p[scored])
        return out

    def study(self, stream: np.ndarray, first: np.ndarray, descent: Descent, rate: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
        """Read the texts once, with a gradient step from all windows of a batch; the distributions stay.

        Gives how often each symbol is expected to have come from each component, and the
        natural log-probability of each symbol of the texts before its batch was learnt from.
        """
        counts, logs = np.zeros(self.table.shape), np.zeros(len(stream))
        for before, after, place in windows(stream, first):
            scored = place >= 0
            worth = scored.ravel().astype(np.float32)
            slopes, share, p = self._slopes(before, after, worth)
            logs[place[scored]] = np.log(p[scored.ravel()])
            self._add(counts, after.ravel(), share * worth[:, None])
            descent.step(slopes, rate)
        return counts, logs

    @staticmethod
    def _add(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
        width = to.shape[1]
        cells = (rows[:, None] * width + np.arange(width)).ravel()
        to += np.bincount(cells, weights=values.ravel(), minlength=to.size).reshape(to.shape)

    def fit(self, stream: np.ndarray, first: np.ndarray, steps: int = 4000, rate: float = 0.01, seed: int = 5) -> AttentionModel:
        """Train by gradient steps on batches of windows; distributions follow the expected counts as they come."""
        draw = np.random.default_rng(seed)
        batches = list(windows(stream, first, STEP))
        if not batches:
            return self
        descent = Descent(self.weights)
        counts, every = np.zeros(self.table.shape), 50
        for step in range(1, steps + 1):
            before, after, place = batches[draw.integers(len(batches))]
            worth = (place >= 0).ravel().astype(np.float32)
            slopes, share, _ = self._slopes(before, after, worth)
            self._add(counts, after.ravel(), share * worth[:, None])
            if step % every == 0:
                self.set_counts(counts)
                counts *= 0.9
            descent.step(slopes, rate * (1 - 0.9 * step / steps))
        return self

    def _slopes(self, before: np.ndarray, after: np.ndarray, worth: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        w = self.weights
        x, q, k, v, focus, both, hidden, mixture = self._forward(before)
        share = mixture * self.table[after.ravel()]
        p = share.sum(1)
        share /= p[:, None]
        back = (mixture - share) * (worth / max(worth.sum(), 1e-9))[:, None]
        slopes = {"out": hidden.T @ back, "out0": back.sum(0)}
        back = (back @ w["out"].T) * (hidden > 0)
        slopes |= {"hidden": both.reshape(-1, 2 * WIDTH).T @ back, "hidden0": back.sum(0)}
        back = (back @ w["hidden"].T).reshape(both.shape)
        dx, dseen = back[..., :WIDTH].copy(), back[..., WIDTH:]
        dv = focus.transpose(0, 2, 1) @ dseen
        dfocus = dseen @ v.transpose(0, 2, 1)
        dfocus = focus * (dfocus - (dfocus * focus).sum(2, keepdims=True)) * np.float32(WIDTH**-0.5)
        flat = x.reshape(-1, WIDTH)
        for name, d in (("query", dfocus @ k), ("key", dfocus.transpose(0, 2, 1) @ q), ("value", dv)):
            slopes[name] = flat.T @ d.reshape(-1, WIDTH)
            dx += d @ w[name].T
        slopes["place"] = dx.sum(0)
        slopes["symbol"] = np.zeros_like(w["symbol"])
        self._add(slopes["symbol"], before.ravel(), dx.reshape(-1, WIDTH))
        return slopes, share, p
