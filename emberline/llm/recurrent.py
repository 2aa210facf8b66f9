"""A small gated recurrent language model in numpy, for many documents side by side.

Documents are laid out in parallel streams, each document whole in one stream. A
stream is read in windows of a few steps; the state is carried from window to
window and cleared where a document begins, so every token is predicted from all
that precedes it. Training cuts the gradient, not the state, at the window.

The output is factored: first the word's class, then the word within it. Common
words have a second softmax of their own class. Rare words share classes by their
ending, and only the class is predicted here.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

WINDOW = 32
HIDDEN = 16
PER_CLASS = 32


@dataclass
class Streams:
    """Tokens by (step, stream): index, document row (-1 where the stream has ended) and whether a document goes on.

    Longer streams come first, so those still running are always the first ones.
    """

    tokens: np.ndarray
    rows: np.ndarray
    goes_on: np.ndarray


def lay_out(documents: list[np.ndarray], width: int) -> Streams:
    """Puts documents into at most ``width`` streams, longest first, each into the shortest stream so far."""
    width = max(1, min(width, len(documents)))
    ends, placed = [(0, s) for s in range(width)], []
    for row in sorted(range(len(documents)), key=lambda r: -len(documents[r])):
        end, stream = heapq.heappop(ends)
        placed.append((row, stream, end))
        heapq.heappush(ends, (end + len(documents[row]), stream))
    ends.sort(reverse=True)
    column = {stream: at for at, (_, stream) in enumerate(ends)}
    steps = -(-ends[0][0] // WINDOW) * WINDOW
    tokens, rows = np.zeros((width, steps), np.int32), np.full((width, steps), -1, np.int32)
    goes_on = np.ones((width, steps), np.float32)
    for row, stream, at in placed:
        stream, stop = column[stream], at + len(documents[row])
        tokens[stream, at:stop], rows[stream, at:stop], goes_on[stream, at] = documents[row], row, 0
    return Streams(*(np.ascontiguousarray(a.T) for a in (tokens, rows, goes_on)))


def new_weights(word_counts: np.ndarray, rare_counts: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that start as the unigram model of the given counts.

    ``word_counts`` are those of the common words, a multiple of the class size
    in number; ``rare_counts`` the summed counts of each class of rare words.
    """
    random, common, h = np.random.default_rng(seed), len(word_counts), HIDDEN
    draw = lambda *shape: (random.normal(size=shape) * 0.3 / np.sqrt(h)).astype(np.float32)
    by_class = word_counts.reshape(-1, PER_CLASS) + 0.5
    classes = np.concatenate([by_class.sum(1), rare_counts + 0.5])
    return {"embed": draw(common + len(rare_counts), h) * 3, "input": draw(h, 3 * h), "state": draw(h, 3 * h),
            "bias": np.zeros(3 * h, np.float32), "class": draw(h, len(classes)),
            "class_bias": np.log(classes / classes.sum()).astype(np.float32), "word": draw(common, h),
            "word_bias": np.log(by_class / by_class.sum(1, keepdims=True)).ravel().astype(np.float32)}


def _softmax(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the ``chosen`` column of each row; then, in place of the scores, their
    exponentials and the sums that turn those into probabilities."""
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(scores)), chosen]
    sums = np.exp(scores, out=scores).sum(axis=1, keepdims=True)
    return picked - np.log(sums[:, 0]), scores, sums


def _error(powers: np.ndarray, sums: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the log loss by the scores: the probabilities, less one at the chosen column."""
    powers /= sums
    powers[np.arange(len(powers)), chosen] -= 1
    return powers


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _by_class(classes: np.ndarray, common: int):
    """(class, positions) for the classes of common words that occur."""
    order = np.argsort(classes, kind="stable")
    starts = np.searchsorted(classes[order], np.arange(common + 1))
    return [(k, order[a:b]) for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])) if b > a]


class Reader:
    """Runs the model over streams, window by window, and learns if asked to."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.0):
        self.w, self.rate, self.step = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()} if rate else {}
        self.common = len(weights["word"])

    def read(self, streams: Streams, documents: int) -> np.ndarray:
        """Natural log probability of each document; of a rare word only its class counts."""
        totals = np.zeros(documents)
        state = np.zeros((streams.tokens.shape[1], HIDDEN), np.float32)
        before = np.zeros(streams.tokens.shape[1], np.int32)
        for at in range(0, len(streams.tokens), WINDOW):
            running = int((streams.rows[at] >= 0).sum())
            tokens, rows, goes_on = (a[at:at + WINDOW, :running] for a in (streams.tokens, streams.rows, streams.goes_on))
            inputs = np.where(goes_on > 0, np.vstack([before[None, :running], tokens[:-1]]), 0)
            before = tokens[-1]
            states, kept = self._states(state[:running], inputs, goes_on, bool(self.rate))
            state = states[-1]
            live = np.flatnonzero(rows.ravel() >= 0)
            logs = self._predict(states, inputs, tokens, goes_on, live, kept)
            totals += np.bincount(rows.ravel()[live], weights=logs, minlength=documents)
        return totals

    def _states(self, state, inputs, goes_on, learning):
        w, h = self.w, HIDDEN
        drive = (w["embed"] @ w["input"] + w["bias"])[inputs]
        states, kept = np.empty((*inputs.shape, h), np.float32), []
        for t in range(len(inputs)):
            held = state * goes_on[t][:, None]
            push = held @ w["state"]
            gates = _sigmoid(drive[t, :, :2 * h] + push[:, :2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(drive[t, :, 2 * h:] + reset * push[:, 2 * h:])
            state = states[t] = fresh + keep * (held - fresh)
            if learning:
                kept.append((held, push[:, 2 * h:], keep, reset, fresh))
        return states, kept

    def _predict(self, states, inputs, tokens, goes_on, live, kept):
        w = self.w
        out, target = states.reshape(-1, HIDDEN)[live], tokens.ravel()[live]
        classes = np.where(target < self.common, target // PER_CLASS, target - self.common + self.common // PER_CLASS)
        logs, *outer = _softmax(out @ w["class"] + w["class_bias"], classes)
        picked, groups, inner = logs.astype(np.float64), _by_class(classes, self.common // PER_CLASS), []
        for k, at in groups:
            words = slice(k * PER_CLASS, (k + 1) * PER_CLASS)
            logs, *within = _softmax(out[at] @ w["word"][words].T + w["word_bias"][words], target[at] % PER_CLASS)
            picked[at] += logs
            if kept:
                inner.append(within)
        if kept:
            self._learn(inputs, goes_on, live, kept, out, target, classes, outer, groups, inner)
        return picked

    def _learn(self, inputs, goes_on, live, kept, out, target, classes, outer, groups, inner):
        """One Adam step on the mean log loss of the window, the gradient cut at its start."""
        w, h, n = self.w, HIDDEN, len(live)
        error = _error(*outer, classes)
        grads = {"class": out.T @ error, "class_bias": error.sum(0), "word": np.zeros_like(w["word"]),
                 "word_bias": np.zeros_like(w["word_bias"])}
        d_out = error @ w["class"].T
        for (k, at), within in zip(groups, inner):
            words, error = slice(k * PER_CLASS, (k + 1) * PER_CLASS), _error(*within, target[at] % PER_CLASS)
            grads["word"][words], grads["word_bias"][words] = error.T @ out[at], error.sum(0)
            d_out[at] += error @ w["word"][words]
        d_states = np.zeros((inputs.size, h), np.float32)
        d_states[live] = d_out
        d_states, d_drive = d_states.reshape(*inputs.shape, h), np.empty((*inputs.shape, 3 * h), np.float32)
        later, d_state = np.zeros_like(d_states[0]), np.zeros_like(w["state"])
        for t in range(len(inputs) - 1, -1, -1):
            held, push, keep, reset, fresh = kept[t]
            d = d_states[t] + later
            d_fresh = d * (1 - keep) * (1 - fresh * fresh)
            d_drive[t, :, :h] = d * (held - fresh) * keep * (1 - keep)
            d_drive[t, :, h:2 * h] = d_fresh * push * reset * (1 - reset)
            d_drive[t, :, 2 * h:] = d_fresh
            d_push = d_drive[t].copy()
            d_push[:, 2 * h:] *= reset
            d_state += held.T @ d_push
            later = (d * keep + d_push @ w["state"].T) * goes_on[t][:, None]
        flat, used = d_drive.reshape(-1, 3 * h), inputs.ravel()
        d_embedded = flat @ w["input"].T
        grads |= {"state": d_state, "bias": flat.sum(0), "input": w["embed"][used].T @ flat,
                  "embed": np.stack([np.bincount(used, weights=d_embedded[:, i], minlength=len(w["embed"])) for i in range(h)], axis=1)}
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step)
        for name, grad in grads.items():
            grad = (grad / n).astype(np.float32)
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            w[name] -= scale * mean / (np.sqrt(square) + 1e-6)
