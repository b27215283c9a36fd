"""Text quality by a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowmatch.llm.classifiers import Adam, row_sums, sigmoid
from flowmatch.llm.words import PUNCTUATION, row_of, split_words, text_bytes

BUCKETS = 1 << 15
FACTORS = 8
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BREAK = (_BYTES == 10)
_SYMBOL = PUNCTUATION & (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [*b".,'-"])


def structure(texts: pa.Array, words) -> np.ndarray:
    """Statistics of each text's form and length, all roughly from 0 to 1, one column each."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    n_words = np.diff(words.first)
    rates = [row_sums(table.astype(np.uint8)[data], offsets) / size for table in (_UPPER, _DIGIT, _SYMBOL, _BREAK)]
    after = data[np.minimum(words.end - 1, len(data) - 1)] if len(data) else data
    symbol_ends = row_sums(_SYMBOL[after].astype(np.uint8), words.first) / np.maximum(n_words, 1)
    again = np.zeros(len(words.hashes), np.uint8)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again = row_sums(again, words.first) / np.maximum(n_words, 1)
    lines = split_words(texts, _BREAK)
    order = np.lexsort((lines.hashes, row_of(lines.first)))
    same = np.zeros(len(order), np.uint8)
    if len(order) > 1:
        rows = row_of(lines.first)
        same[order[1:]] = ((lines.hashes[order[1:]] == lines.hashes[order[:-1]])
                           & (rows[order[1:]] == rows[order[:-1]]))
    repeated = row_sums(same, lines.first) / np.maximum(np.diff(lines.first), 1)
    return np.stack([np.ones(len(size)), *[np.sqrt(r) for r in rates], symbol_ends, again, repeated,
                     np.minimum(size / np.maximum(n_words, 1) / 20, 2), np.log1p(n_words) / 10,
                     np.log1p(np.diff(offsets)) / 12], axis=1).astype(np.float32)


class QualityModel:
    """Scores 1 for text like that labelled 1.

    Every pair of features interacts through the product of their factor vectors. The sum over all
    pairs is half of (square of the sum minus sum of the squares), so scoring is linear in the words.
    Each word weighs one part of its text. Without samples of both classes every text scores the
    share of label 1, or 1 without any label.
    """

    def __init__(self):
        self.constant: float | None = 1.0
        self.weights: dict[str, np.ndarray] = {}

    def _terms(self, texts: pa.Array):
        words = split_words(texts)
        ids = (words.hashes % np.uint64(BUCKETS)).astype(np.int32)
        part = (1 / np.maximum(np.diff(words.first), 1)).astype(np.float32)[:, None]
        return ids, words.first, part, structure(texts, words)

    def _sums(self, ids, first, part, form):
        """The linear term, the summed factors and the summed squared factors of each text."""
        w = self.weights
        own = w["word"][ids]
        total = row_sums(own, first) * part
        square = row_sums(own[:, 1:] ** 2, first) * part ** 2
        total += form @ w["form"]
        square += form ** 2 @ w["form"][:, 1:] ** 2
        return total[:, 0], total[:, 1:], square

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        linear, factors, square = self._sums(*self._terms(texts))
        return sigmoid((linear + 0.5 * ((factors ** 2).sum(1) - square.sum(1))).astype(np.float64))

    def fit(self, texts: pa.Array, labels: np.ndarray, passes: int = 25, batch: int = 100) -> QualityModel:
        if not len(labels) or labels.min() == labels.max():
            self.constant = float(labels.mean()) if len(labels) else 1.0
            return self
        self.constant = None
        random = np.random.default_rng(7)
        ids, first, part, form = self._terms(texts)
        # column 0 holds a feature's own weight, the others its factors
        self.weights = {"word": random.normal(0, 0.02, (BUCKETS, 1 + FACTORS)).astype(np.float32),
                        "form": random.normal(0, 0.05, (form.shape[1], 1 + FACTORS)).astype(np.float32)}
        self.weights["word"][:, 0] = self.weights["form"][:, 0] = 0
        adam = Adam(self.weights, 0.02)
        for _ in range(passes):
            order = random.permutation(len(labels))
            for some in np.array_split(order, -(-len(order) // batch)):
                chosen = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
                at = np.concatenate([[0], np.cumsum(np.diff(first)[some])])
                word, share, shape = ids[chosen], part[some], form[some]
                linear, factors, square = self._sums(word, at, share, shape)
                score = sigmoid(linear + 0.5 * ((factors ** 2).sum(1) - square.sum(1)))
                slope = ((score - labels[some]) / len(some)).astype(np.float32)[:, None]
                # slope of a feature of value x: x, and x * (summed factors - own factors * x)
                row = row_of(at)
                x = (share * slope)[row]
                pull = np.concatenate([x, x * factors[row] - x * share[row] * self.weights["word"][word][:, 1:]], 1)
                words = np.stack([np.bincount(word, pull[:, k], BUCKETS) for k in range(1 + FACTORS)], 1)
                pulled = (form[some] * slope).T @ np.concatenate([np.ones_like(slope), factors], 1)
                pulled[:, 1:] -= ((shape ** 2 * slope).sum(0))[:, None] * self.weights["form"][:, 1:]
                adam.step({"word": words.astype(np.float32) + 1e-5 * self.weights["word"],
                           "form": pulled + 1e-4 * self.weights["form"]})
        return self
