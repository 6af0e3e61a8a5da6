"""Document quality by a generalised additive model with pair interactions.

Each feature of a text falls into one of a few bins, and the score adds up a
learned number per bin, and per pair of bins for the features that interact.
The numbers are learned by cyclic boosting: in turn, each feature gets a small
tree with at most two cuts, fitted to what the sum does not explain yet, and
its leaves are added to the feature's table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from sentiflow.llm.learning import bin_edges, gain, labelled_features, prior, score_texts, sigmoid, to_bins

ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 60, 30, 5, 0.2

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [ord(c) for c in ".,;:'\"?-()"]),
    np.isin(_BYTES, [ord(c) for c in "!@#$%^&*|<>{}[]~=_+\\/`"]),
    np.isin(_BYTES, [9, 10, 13, 32]),
]).T.astype(np.float64)


def features(texts: list[str]) -> np.ndarray:
    """Per text: log length, shares of capitals, digits, punctuation, symbols
    and white space, doubled symbols, mean word length, shares of short and of
    different words, words a line, share of different lines."""
    rows = np.zeros((len(texts), 12))
    for row, text in zip(rows, texts):
        raw = text.encode("utf-8", "replace")
        if not raw:
            continue
        array = np.frombuffer(raw, np.uint8)
        upper, lower, digits, marks, symbols, space = np.bincount(array, minlength=256) @ _CLASSES
        words, lines = raw.split(), raw.split(b"\n")
        doubled = np.count_nonzero((array[1:] == array[:-1]) & (array[1:] > 32) & (array[1:] < 48))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        count = max(1, len(words))
        row[:] = (
            np.log1p(len(raw)), upper / max(1, upper + lower), digits / len(raw), marks / len(raw), symbols / len(raw), space / len(raw),
            doubled / len(raw), sizes.sum() / count, np.count_nonzero(sizes <= 3) / count, len(set(words)) / count, len(words) / len(lines), len(set(lines)) / len(lines),
        )
    return rows


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value per bin of the best tree with at most two cuts over the bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    cuts: list[int] = []
    for _ in range(2):
        marks = [-1, *sorted(cuts), len(g) - 1]
        best = (1e-9, None)
        for start, end in zip(marks, marks[1:]):
            if end - start > 1:
                g0, w0 = (g[start], w[start]) if start >= 0 else (0.0, 0.0)
                left, heavy = g[start + 1 : end] - g0, w[start + 1 : end] - w0
                won = gain(left, heavy) + gain(g[end] - g0 - left, w[end] - w0 - heavy) - gain(g[end] - g0, w[end] - w0)
                best = max(best, (float(won.max()), start + 1 + int(won.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts.append(best[1])
    leaf = np.searchsorted(np.array(sorted(cuts)), np.arange(len(g)), "left")
    total, size = np.bincount(leaf, gradient), np.bincount(leaf, weight)
    return (total / (size + 1))[leaf]


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, value per pair of bins) of the best cut of each of two features."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for sums in (g, w):
        low, left, above = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        parts.append((low, left - low, above - low, sums[-1, -1] - left - above + low))
    if not parts[0][0].size:
        return 0.0, np.zeros_like(gradient)
    won = sum(gain(a, b) for a, b in zip(*parts))
    i, j = np.unravel_index(won.argmax(), won.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(*parts)]
    table = np.empty_like(gradient)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(won.max()), table


class AdditiveModel:
    """Lookup tables per feature and per pair of interacting features."""

    def __init__(self, matrix: np.ndarray, labels: np.ndarray):
        self.base, self.pairs = prior(labels), {}
        self.edges = bin_edges(matrix)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        if len(np.unique(labels)) < 2:
            return
        bins, total = to_bins(matrix, self.edges), np.full(len(labels), self.base)

        def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = sigmoid(total)
            return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

        for _ in range(ROUNDS):
            for own, table in zip(bins, self.tables):
                step = RATE * _tree(*sums(own, len(table)))
                table += step
                total += step[own]
        shapes = {(a, b): (len(self.tables[a]), len(self.tables[b])) for a, b in combinations(range(len(bins)), 2)}
        cells = {(a, b): bins[a] * shape[1] + bins[b] for (a, b), shape in shapes.items()}

        def quadrants(pair):
            return _quadrants(*(s.reshape(shapes[pair]) for s in sums(cells[pair], shapes[pair][0] * shapes[pair][1])))

        self.pairs = {pair: np.zeros(shapes[pair]) for pair in sorted(shapes, key=lambda p: -quadrants(p)[0])[:PAIRS]}
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                step = RATE * quadrants(pair)[1]
                table += step
                total += step.ravel()[cells[pair]]

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        if not matrix.size or not self.edges:
            return np.full(len(matrix), sigmoid(np.array(self.base)))
        bins = to_bins(matrix, self.edges)
        total = self.base + sum(table[own] for own, table in zip(bins, self.tables))
        return sigmoid(total + sum(table[bins[a], bins[b]] for (a, b), table in self.pairs.items()))


def score_quality(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `columns` of `docs` (doc_id, text) and `score` per row: the probability that
    a document is of the quality that label 1 marks in `labels` (doc_id, label).

    The model is fitted on at most `learning.SAMPLE_ROWS` labelled documents of
    `docs`.  Null and empty texts are scored alike; with labels of one class
    only, or none, every score is their smoothed share."""
    return score_texts(docs, features, AdditiveModel(*labelled_features(docs, labels, features)), columns)
