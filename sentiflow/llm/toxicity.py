"""Toxicity by gradient-boosted trees over dense text features.

The features count insults from a word list, those near a second-person word
and those written with look-alike characters, beside capitals and punctuation.
No list covers every language and inflection, so a second lexicon is learned:
word beginnings that labelled toxic documents use far more than others.
Trees of small depth are fitted one after another to the remaining error, and
their sum is turned into a probability by isotonic regression on labelled
documents that the trees have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.batches import map_batches
from sentiflow.llm.learning import bin_edges, gain, labelled_features, labelled_texts, prior, score_texts, sigmoid, to_bins
from sentiflow.llm.simhash import drop_near_duplicates
from sentiflow.operators.materialize import checkpointed

TREES, DEPTH, RATE = 60, 3, 0.2

#: Insults.
INSULTS = frozenset(b"""
arsehole asshole bastard bitch bonehead bozo brainless clown coward cretin creep degenerate dimwit dipshit
disgusting douchebag dumb dumbass dunce failure fool freak fuck fucking garbage halfwit hideous idiot idiotic
idiots imbecile jackass jerk lame liar loser losers lowlife lunatic maggot moron moronic morons nitwit parasite
pathetic pig prick psycho repulsive retard scum scumbag shit shithead simpleton skank sleazy slut stupid swine
trash twat twit ugly vermin vile weirdo whore wimp worthless wretch
""".split())
#: Words that address the reader: English, German, French, Spanish.
SECOND_PERSON = frozenset(b"you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre usted ustedes tus".split())
#: Characters that stand in for letters.
LOOKALIKES = bytes.maketrans(b"013457@$!", b"oieastasi")
#: Distance, in words, at which an insult counts as addressed to someone.
NEAR = 5

_WORD = re.compile(rb"[a-z\x80-\xff]+")
_MIXED = re.compile(rb"(?<![a-z0-9@$!*\x80-\xff])[a-z@$][a-z]*[0-9@$!*]+[a-z][a-z0-9@$!*]*|(?<![a-z\x80-\xff])(?:[a-z][.\-_]){3,}[a-z](?![a-z])")
_MASKED = frozenset(w[:i] + b"*" + w[i + 1 :] for w in INSULTS for i in range(1, len(w) - 1))
_UPPER, _MARKS = bytes(range(65, 91)), b"!?"


def _disguised(token: bytes) -> bool:
    plain = re.sub(rb"[.\-_]", b"", token).rstrip(b"!*")
    return plain.translate(LOOKALIKES) in INSULTS or plain in _MASKED


def stems(words: list[bytes]) -> set[bytes]:
    """Beginnings, of four and five bytes, of the longer words."""
    longer = {word[:5] for word in words if len(word) >= 4}
    return longer | {word[:4] for word in longer}


def learn_stems(texts: DataFrame) -> dict[bytes, float]:
    """Log odds ratio of each word beginning that is a sign of label 1 in
    `texts` (label, text), a sample that fits the driver.  Of near copies, by
    their whole texts, one counts."""

    def work(batches):
        seen: dict[bytes, list[int]] = {}
        size = [0, 0]
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                toxic = int(label > 0.5)
                size[toxic] += 1
                for stem in stems(_WORD.findall((text or "").encode("utf-8", "replace").lower())):
                    seen.setdefault(stem, [0, 0])[toxic] += 1
        seen[b""] = size
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), *(pa.array([n[i] for n in seen.values()], pa.int64()) for i in (0, 1))], ["stem", "clean", "toxic"])

    # Near copies of one document would lend all its words the weight of many.
    several = drop_near_duplicates(texts.withColumn("doc_id", F.xxhash64("text")).dropDuplicates(["doc_id"]))
    counts = map_batches(several.select("label", "text"), work, "stem binary, clean bigint, toxic bigint").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = checkpointed(counts)
    clean, toxic = (counts.where(F.col("stem") == b"").select("clean", "toxic").first() or (0, 0))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counts.where((F.col("toxic") >= 4) & (F.col("stem") != b"")).select("stem", ratio.alias("ratio")).where("ratio > 2")
    return {bytes(r["stem"]): r["ratio"] for r in telling.collect()}


class Features:
    """Per text: log count and density of insults, of different insults, of
    those near a second-person word and of disguised ones; mixed tokens;
    capitals; ! and ?; and of the learned word beginnings the strongest, the
    log count and the density."""

    def __init__(self, lexicon: dict[bytes, float]):
        self.lexicon = lexicon

    def __call__(self, texts: list[str]) -> np.ndarray:
        rows = np.zeros((len(texts), 12))
        for row, text in zip(rows, texts):
            raw = text.encode("utf-8", "replace")
            lowered = raw.lower()
            words = _WORD.findall(lowered)
            hits = [i for i, word in enumerate(words) if word in INSULTS]
            addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
            mixed = _MIXED.findall(lowered)
            disguised = sum(map(_disguised, mixed))
            signs = [self.lexicon[s] for s in stems(words) & self.lexicon.keys()]
            count, size = max(1, len(words)), max(1, len(raw))
            row[:] = (
                np.log1p(len(hits) + disguised), (len(hits) + disguised) / count, len({words[i] for i in hits}), np.log1p(addressed), addressed / count,
                np.log1p(disguised), len(mixed) / count, (len(raw) - len(raw.translate(None, _UPPER))) / size, (len(raw) - len(raw.translate(None, _MARKS))) / size,
                max(signs, default=0), np.log1p(len(signs)), len(signs) / count,
            )
        return rows


class BoostedTrees:
    """Trees of `DEPTH` levels of cuts between feature bins, summed."""

    def __init__(self, matrix: np.ndarray, labels: np.ndarray):
        self.base, self.edges, self.trees = prior(labels), bin_edges(matrix), []
        if len(np.unique(labels)) < 2:
            return
        bins, total = to_bins(matrix, self.edges), np.full(len(labels), self.base)
        for _ in range(TREES):
            p = sigmoid(total)
            tree = self._grow(bins, labels - p, p * (1 - p))
            self.trees.append(tree)
            total += self._values(bins, tree)

    def _grow(self, bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> list:
        """[(feature and cut of each node) of each level..., leaf values]."""
        node, tree = np.zeros(len(gradient), np.int64), []
        width = max(len(e) for e in self.edges) + 1
        for level in range(DEPTH):
            nodes = 1 << level
            won = np.full((len(bins), nodes, width), -np.inf)
            for i, own in enumerate(bins):
                g, w = (np.bincount(node * width + own, v, nodes * width).reshape(nodes, width).cumsum(1) for v in (gradient, weight))
                won[i] = gain(g, w) + gain(g[:, -1:] - g, w[:, -1:] - w)
            best = won.transpose(1, 0, 2).reshape(nodes, -1).argmax(1)
            tree.append((best // width, best % width))
            node = self._descend(bins, node, tree[-1])
        leaves = 1 << DEPTH
        return [*tree, RATE * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + 1)]

    @staticmethod
    def _descend(bins: np.ndarray, node: np.ndarray, level: tuple) -> np.ndarray:
        feature, cut = level[0][node], level[1][node]
        return 2 * node + (bins[feature, np.arange(len(node))] > cut)

    def _values(self, bins: np.ndarray, tree: list) -> np.ndarray:
        node = np.zeros(bins.shape[1], np.int64)
        for level in tree[:-1]:
            node = self._descend(bins, node, level)
        return tree[-1][node]

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        total = np.full(len(matrix), self.base)
        if self.trees and len(matrix):
            bins = to_bins(matrix, self.edges)
            total += sum(self._values(bins, tree) for tree in self.trees)
        return total


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, probability) of the best non-decreasing fit, by pooling
    neighbours that are out of order."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for x, y in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([x, x, y, 1])
        while len(blocks) > 1 and (blocks[-2][1] == blocks[-1][0] or blocks[-2][2] / blocks[-2][3] >= blocks[-1][2] / blocks[-1][3]):
            _, last, y1, n1 = blocks.pop()
            blocks[-1] = [blocks[-1][0], last, blocks[-1][2] + y1, blocks[-1][3] + n1]
    return np.array([x for b in blocks for x in b[:2]]), np.array([b[2] / b[3] for b in blocks for _ in range(2)])


class Calibrated:
    """Boosted trees with an isotonic map from their sum to a probability."""

    def __init__(self, matrix: np.ndarray, labels: np.ndarray):
        unseen = np.arange(len(labels)) % 4 == 3
        self.trees = BoostedTrees(matrix[~unseen], labels[~unseen])
        self.points = isotonic(self.trees(matrix[unseen]), labels[unseen]) if len(np.unique(labels[unseen])) > 1 else None

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        raw = self.trees(matrix)
        return np.interp(raw, *self.points) if self.points else sigmoid(raw)


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `columns` of `docs` (doc_id, text) and `score` per row: the probability that
    a document is toxic, as label 1 marks it in `labels` (doc_id, label).

    The lexicon is learned from one half of the labelled documents and the
    trees from the other, each from at most `learning.SAMPLE_ROWS` of `docs`.  Null and empty texts are scored alike; with labels of one class
    only, or none, every score is their smoothed share."""
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    features = Features(learn_stems(labelled_texts(docs, labels.where(half == 0))))
    return score_texts(docs, features, Calibrated(*labelled_features(docs, labels.where(half == 1), features)), columns)
