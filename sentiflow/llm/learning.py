"""What the text classifiers of this package share: bounded training samples,
feature bins and split search over bin sums."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.batches import map_batches, slices

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
BINS = 32


def in_fold(folds: int, fold: int = 0):
    """Condition that a doc_id belongs to one of `folds` folds, dealt by the
    CRC-32 of its decimal form."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(label, text) of at most `rows` documents with a label in `labels`
    (doc_id, label), chosen by a hash of the id; null labels are left out."""
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label is not null")
    share = max(1, -(-known.count() // rows))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(rows)
    # The sample is at most `rows` pairs of numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def labelled_features(docs: DataFrame, labels: DataFrame, features: Callable[[list[str]], np.ndarray], rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """(features, labels) of the documents that `labelled_texts` chooses."""

    def work(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            matrix = features([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(matrix), pa.list_(pa.float64()))], ["label", "features"])

    table = map_batches(labelled_texts(docs, labels, rows), work, "label double, features array<double>").toArrow()
    truth, matrix = table.column(0).to_numpy(), table.column(1).to_pylist()
    matrix = np.array(matrix, np.float64) if matrix else np.zeros((0, 0))
    # Task order must not change the model.
    order = np.lexsort([*matrix.T, truth]) if len(truth) else np.arange(0)
    return matrix[order], truth[order]


def score_texts(docs: DataFrame, features: Callable[[list[str]], np.ndarray], model: Callable[[np.ndarray], np.ndarray], columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `columns` of `docs` and `score` per row, its null texts taken as
    empty.  A column of `docs` named score is left out."""
    columns = [c for c in columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            scores = shared.value(features([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(scores, pa.float64())], [*columns, "score"])

    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField("score", T.DoubleType())])
    return map_batches(docs.select(*dict.fromkeys([*columns, "text"])), work, schema)


def bin_edges(matrix: np.ndarray, bins: int = BINS) -> list[np.ndarray]:
    """Upper edges of up to `bins` bins per feature, at its quantiles."""
    levels = np.arange(1, bins) / bins
    return [np.unique(np.quantile(column, levels, method="lower")) if len(column) else np.empty(0) for column in matrix.T]


def to_bins(matrix: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers, a row per feature."""
    return np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, matrix.T)])


def gain(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Loss removed by the best value for rows with these sums."""
    return gradient**2 / (weight + ridge)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def prior(labels: np.ndarray) -> float:
    """Log odds of label 1, finite also for one class or no rows."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
