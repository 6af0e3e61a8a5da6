"""Language identification by nearest centroid.

A text is the vector of its character trigrams, weighted by TF-IDF and of
length 1.  Each language has several centroids, found by clustering its
sample, so that kinds of text that differ within a language keep their own.
The nearest centroid by cosine names the language; a text farther from it than
nearly all of the sample was is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import map_batches, slices

#: Hashed trigrams, and the documents that centroids are learned from, at most.
SIZE, SAMPLE_ROWS = 4096, 2400
CENTROIDS, STEPS = 3, 10
#: Share of the sample that is farther from its centroid than is accepted.
REJECTED_SHARE = 0.002
UNKNOWN = "und"

#: Everything but letters reads as a space.
_TABLE = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def trigrams(texts: list[str]) -> np.ndarray:
    """Log counts of the hashed trigrams of UTF-8 bytes, a row per text."""
    rows = np.zeros((len(texts), SIZE), np.float32)
    for row, text in zip(rows, texts):
        b = _TABLE[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
        codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        codes = codes[(codes & 0xFFFF) != 0x2020]
        row[:] = np.bincount((codes * np.uint32(2654435761)) >> 20, minlength=SIZE)
    return np.log1p(rows, out=rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` centroids of unit `rows`, by cosine; the first is their
    mean and each further one starts at the row farthest from the others."""
    centres = _unit(rows.mean(0, keepdims=True))
    while len(centres) < min(count, len(rows)):
        centres = np.concatenate([centres, rows[[(rows @ centres.T).max(1).argmin()]]])
    for _ in range(STEPS):
        own = (rows @ centres.T).argmax(1)
        centres = _unit(np.stack([rows[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


class Centroids:
    def __init__(self, languages: list[str], rows: np.ndarray):
        self.languages, centres = [], [np.zeros((0, SIZE), np.float32)]
        self.weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 0.1
        unit, names = _unit(rows * self.weights), np.array(languages, object)
        for name in sorted(set(languages)):
            centres.append(cluster(unit[names == name], CENTROIDS))
            self.languages += [name] * len(centres[-1])
        self.centres = np.concatenate(centres).astype(np.float32)
        self.least = float(np.quantile((unit @ self.centres.T).max(1), REJECTED_SHARE)) if len(rows) else 0.0

    def __call__(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """(language, cosine) of the nearest centroid of each row."""
        if not self.languages:
            return [UNKNOWN] * len(rows), np.zeros(len(rows))
        cosine = _unit(rows * self.weights) @ self.centres.T
        return [self.languages[i] for i in cosine.argmax(1)], np.clip(cosine.max(1), 0, 1).astype(np.float64)


def learn(known: DataFrame, rows: int = SAMPLE_ROWS) -> Centroids:
    """Centroids from `known` (doc_id, text, lang), of which at most `rows`
    documents are read, each language with an equal number if it has them."""
    counts = known.where("lang is not null and text is not null").groupBy("lang").count()
    # One row per language; the most common ones if there are more than rows.
    sizes = counts.orderBy(F.desc("count"), "lang").limit(rows).collect()
    each = rows // max(1, len(sizes))
    chosen = known.sparkSession.createDataFrame([(r["lang"], max(1, r["count"] // (2 * each))) for r in sizes], "lang string, every bigint")
    found = known.join(F.broadcast(chosen), "lang").where("text is not null and pmod(xxhash64(doc_id), every) = 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ids = found.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= each).select("doc_id").distinct()

    def work(batches):
        for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
            vectors = trigrams(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([v.tobytes() for v in vectors], pa.binary())], ["lang", "vector"])

    sample = known.where("text is not null and lang is not null").join(F.broadcast(ids), "doc_id").select("lang", "text").limit(2 * rows)
    table = map_batches(sample, work, "lang string, vector binary").toArrow().sort_by([("lang", "ascending"), ("vector", "ascending")])
    return Centroids(table.column(0).to_pylist(), np.frombuffer(b"".join(table.column(1).to_pylist()), np.float32).reshape(-1, SIZE))


def identify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) per row of `docs` (doc_id, text),
    learned from `known` (doc_id, text, lang).

    lang_pred is the language of the nearest centroid and score its cosine.
    Texts that are null or hold no letter are 'und' with score 0, and so is
    every text if nothing could be learned; those are rejected too.  Other
    columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(known))

    def work(batches):
        for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = shared.value(trigrams(texts))
            lettered = np.array([any(map(str.isalpha, t)) for t in texts])
            scores = np.where(lettered, scores, 0.0)
            names = [n if known_ else UNKNOWN for n, known_ in zip(names, lettered)]
            rejected = (scores < shared.value.least) | np.array([n == UNKNOWN for n in names])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
