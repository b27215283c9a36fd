"""Toxic passages by a small bidirectional gated recurrent network with attention pooling.

Each word enters as its own vector beside the mean vector of its character triples, so respelled and
inflected words stay close to known ones. The network reads overlapping windows over the whole text,
and a text is as toxic as its worst window. Training looks at the worst window too, since a label
speaks of the text and not of the place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowmatch.llm.classifiers import Adam, row_sums, sigmoid
from flowmatch.llm.words import PUNCTUATION, row_of, split_words

WINDOW, STRIDE = 32, 16
WORD_BUCKETS, TRIPLE_BUCKETS = 1 << 15, 1 << 13
WIDTH, STATES = 6, 8
_PART = 1 << 11  # windows that run through the network together; their states fit in a processor's cache


def _inputs(texts: pa.Array):
    """Word buckets, character-triple buckets with each word's offsets, and each text's words."""
    words = split_words(texts, PUNCTUATION)
    data = words.data.astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    triples = (padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:]) * np.uint32(2654435761) >> np.uint32(19)
    inside = ~PUNCTUATION[words.data]
    length = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(length)])
    return ((words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int32), triples[inside].astype(np.int32), ends,
            words.first)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and word count of all windows, and each text's offsets into them.

    Windows start every ``STRIDE`` words; the last one is moved back to end with the text.
    """
    n = np.diff(first)
    count = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    at = np.concatenate([[0], np.cumsum(count)])
    row = row_of(at)
    start = np.minimum((np.arange(at[-1]) - at[row]) * STRIDE, np.maximum(n[row] - WINDOW, 0)) + first[row]
    return start, np.minimum(n[row], WINDOW), at


class ToxicityModel:
    """Scores 1 for text like that labelled 1.

    Without samples of both classes every text scores the share of label 1, or 0 without any label.
    """

    def __init__(self):
        self.constant: float | None = 0.0
        self.weights: dict[str, np.ndarray] = {}

    def _words(self, word, triple, ends) -> np.ndarray:
        w = self.weights
        length = np.maximum(np.diff(ends), 1).astype(np.float32)[:, None]
        return np.concatenate([w["word"][word], row_sums(w["triple"][triple], ends) / length], 1)

    def _run(self, gates, step, live, side, keep=None):
        """States of one direction, a row for each state; ``keep`` collects what the backward pass needs."""
        pull = np.ascontiguousarray(self.weights[f"state_{side}"].T)
        h = np.zeros((STATES, step.shape[1]), np.float32)
        out = np.zeros((WINDOW, *h.shape), np.float32)
        for t in range(WINDOW) if side == "right" else range(WINDOW - 1, -1, -1):
            x, own = np.ascontiguousarray(gates[step[t]].T), pull @ h
            open_, reset = np.split(1 / (1 + np.exp(-x[:2 * STATES] - own[:2 * STATES])), 2)
            new = np.tanh(x[2 * STATES:] + reset * own[2 * STATES:])
            before, move = h, open_ * live[t]
            h = before + move * (new - before)
            out[t] = h
            if keep is not None:
                keep.append((t, before, open_, reset, new, own[2 * STATES:], move))
        return out

    def _forward(self, x, start, count, keep=None):
        """Logit of each window over word vectors ``x``."""
        w = self.weights
        step = np.minimum(start + np.arange(WINDOW)[:, None], len(x) - 1 if len(x) else 0)
        live = (np.arange(WINDOW)[:, None] < count).astype(np.float32)
        if not len(x):
            x = np.zeros((1, 2 * WIDTH), np.float32)
        tape = {side: [] for side in ("right", "left")}
        states = np.concatenate([self._run(x @ w[f"in_{side}"] + w[f"base_{side}"], step, live, side,
                                           None if keep is None else tape[side]) for side in tape], 1)
        weight = np.exp(np.clip(w["focus"] @ states, -20, 20)) * live
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, None] * states).sum(0)
        if keep is not None:
            keep.update(step=step, states=states, weight=weight, pooled=pooled, tape=tape)
        return w["out"] @ pooled + w["bias"][0]

    def _logits(self, x, start, count) -> np.ndarray:
        parts = []
        for i in range(0, len(start), _PART):
            first, n = start[i:i + _PART], count[i:i + _PART]
            parts.append(self._forward(x[first[0]:first[-1] + n[-1]], first - first[0], n))
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.constant is not None or not len(texts):
            return np.full(len(texts), self.constant or 0.0)
        word, triple, ends, first = _inputs(texts)
        start, count, at = _windows(first)
        return sigmoid(np.maximum.reduceat(self._logits(self._words(word, triple, ends), start, count), at[:-1])
                       .astype(np.float64))

    def _slopes(self, word, triple, ends, start, count, labels):
        """Gradient of the mean log loss over windows, given as their own words."""
        w, keep = self.weights, {}
        x = self._words(word, triple, ends)
        score = sigmoid(self._forward(x, start, count, keep))
        pull = ((score - labels) / len(labels)).astype(np.float32)
        states, weight = keep["states"], keep["weight"]
        slopes = {"out": keep["pooled"] @ pull, "bias": np.array([pull.sum()], np.float32)}
        pooled = w["out"][:, None] * pull
        share = (states * pooled).sum(1)
        share = weight * (share - (weight * share).sum(0))
        slopes["focus"] = (share[:, None] * states).sum((0, 2))
        from_states = weight[:, None] * pooled + share[:, None] * w["focus"][:, None]
        to_words = np.zeros_like(x)
        for k, side in enumerate(("right", "left")):
            own = from_states[:, k * STATES:(k + 1) * STATES]
            state, flow = w[f"state_{side}"], np.zeros((STATES, len(start)), np.float32)
            to_gates, slopes[f"state_{side}"] = np.zeros((len(x) + 1, 3 * STATES), np.float32), np.zeros_like(state)
            for t, before, open_, reset, new, held, move in reversed(keep["tape"][side]):
                flow = flow + own[t]
                to_new = flow * move * (1 - new ** 2)
                live = move / np.maximum(open_, 1e-9)
                to_open = flow * live * (new - before) * open_ * (1 - open_)
                to_reset = to_new * held * reset * (1 - reset)
                gate = np.concatenate([to_open, to_reset, to_new])
                back = np.concatenate([to_open, to_reset, to_new * reset])
                to_gates[np.where(t < count, keep["step"][t], len(x))] = gate.T  # each word stands in one window
                slopes[f"state_{side}"] += before @ back.T
                flow = flow * (1 - move) + state @ back
            to_gates = to_gates[:-1]
            slopes[f"in_{side}"], slopes[f"base_{side}"] = x.T @ to_gates, to_gates.sum(0)
            to_words += to_gates @ w[f"in_{side}"].T
        length = np.maximum(np.diff(ends), 1).astype(np.float32)[:, None]
        for name, at, flow in (("word", word, to_words[:, :WIDTH]),
                               ("triple", triple, (to_words[:, WIDTH:] / length)[row_of(ends)])):
            slopes[name] = np.stack([np.bincount(at, flow[:, k], len(w[name])) for k in range(WIDTH)], 1)
        return slopes

    def fit(self, texts: pa.Array, labels: np.ndarray, passes: int = 16, batch: int = 100) -> ToxicityModel:
        if not len(labels) or labels.min() == labels.max():
            self.constant = float(labels.mean()) if len(labels) else 0.0
            return self
        self.constant = None
        random = np.random.default_rng(11)
        word, triple, ends, first = _inputs(texts)
        start, count, at = _windows(first)
        # how much more texts of label 1 use a word, shrunk for rare words: the first input of each word
        pairs = np.unique(row_of(first).astype(np.int64) * WORD_BUCKETS + word)
        used = [np.bincount(pairs[labels[pairs // WORD_BUCKETS] == k] % WORD_BUCKETS, minlength=WORD_BUCKETS)
                for k in (0, 1)]
        odds = np.log((used[1] + 0.5) / ((labels == 1).sum() + 1)) - np.log((used[0] + 0.5) / ((labels == 0).sum() + 1))
        odds *= (used[0] + used[1]) / (used[0] + used[1] + 8)
        shape = {"word": (WORD_BUCKETS, WIDTH), "triple": (TRIPLE_BUCKETS, WIDTH), "focus": (2 * STATES,),
                 "out": (2 * STATES,), "bias": (1,)}
        for side in ("right", "left"):
            shape |= {f"in_{side}": (2 * WIDTH, 3 * STATES), f"state_{side}": (STATES, 3 * STATES),
                      f"base_{side}": (3 * STATES,)}
        scale = {"word": 0.01, "triple": 0.05, "bias": 0}
        self.weights = {k: random.normal(0, scale.get(k, 0.3), s).astype(np.float32) for k, s in shape.items()}
        self.weights["word"][:, 0] = odds / 2
        adam = Adam(self.weights, 0.01)
        evidence = np.array([odds[word[a:a + n]].clip(0).max(initial=0) for a, n in zip(start, count)])
        for turn in range(passes):
            rank = evidence if turn < 4 else self._logits(self._words(word, triple, ends), start, count)
            worst = np.array([a + int(np.argmax(rank[a:b])) for a, b in zip(at[:-1], at[1:])])
            # clean texts also give their second worst window and any other one
            clean = np.flatnonzero(labels == 0)
            rank = rank.copy()
            rank[worst] = -np.inf
            second = np.array([at[i] + int(np.argmax(rank[at[i]:at[i + 1]])) for i in clean])
            other = np.concatenate([second, at[clean] + (random.random(len(clean)) * np.diff(at)[clean]).astype(int)])
            adam.rate = 0.01 * min(1, 0.8 ** (turn - 7))
            chosen = np.concatenate([worst, other])
            truth = np.concatenate([labels, np.zeros(len(other))])
            order = random.permutation(len(chosen))
            for some in np.array_split(order, -(-len(order) // batch)):
                pick = chosen[some]
                own = np.concatenate([np.arange(start[i], start[i] + count[i]) for i in pick])
                chars = np.concatenate([np.arange(ends[start[i]], ends[start[i] + count[i]]) for i in pick])
                begin = np.cumsum(count[pick]) - count[pick]
                slopes = self._slopes(word[own], triple[chars.astype(int)],
                                      np.concatenate([[0], np.cumsum(np.diff(ends)[own])]).astype(int),
                                      begin, count[pick], truth[some])
                adam.step({k: (v + 1e-4 * self.weights[k]).astype(np.float32) for k, v in slopes.items()})
        return self
