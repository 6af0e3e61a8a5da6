"""Exact top-k vector search by inner product, with a KD-tree per shard.

Each Arrow batch of vectors is a shard: median splits order it into a balanced
tree whose nodes keep tight bounding boxes.  A search takes the nodes best
bound first and stops where no box can beat the k-th best score so far, which
a task carries from shard to shard.  The best k of each task are merged at
the end.

Queries are sent to the tasks in blocks of bounded size.  More queries than
one block mean more passes over the vectors, each written before the next.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.batches import map_batches
from sentiflow.operators.materialize import checkpointed
from sentiflow.operators.topk import top_k_per_group

#: Vectors of one leaf, and queries searched in one pass.
LEAF_ROWS, BLOCK_ROWS = 128, 32768
SCALE = 256


def usable(embedding: str = "embedding"):
    """Condition that a vector is not null and holds finite numbers only."""
    return F.col(embedding).isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


class Tree:
    """Balanced KD-tree over the rows of `points`.

    Node i has the children 2i + 1 and 2i + 2, which halve its rows at the
    median of its widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF_ROWS):
        self.nodes = [(0, len(ids))]
        order = np.arange(len(ids))
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids) / leaf)))))
        for node in range((1 << depth) - 1):
            start, end = self.nodes[node]
            own, middle = points[order[start:end]], (end - start) // 2
            wide = int(np.argmax(own.max(0) - own.min(0)))
            order[start:end] = order[start:end][np.argpartition(own[:, wide], middle)]
            self.nodes += [(start, start + middle), (start + middle, end)]
        self.ids, self.points, self.leaves = ids[order], points[order], (1 << depth) - 1
        self.low = np.stack([self.points[s:e].min(0) for s, e in self.nodes])
        self.high = np.stack([self.points[s:e].max(0) for s, e in self.nodes])
        self.least = np.array([self.ids[s:e].min() for s, e in self.nodes])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Greatest inner product of each query with any point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, best: list, k: int) -> list:
        """`best` (score, -id), ascending, updated with this tree's points."""
        ahead = [(-bounds[0], 0)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            if len(best) == k and (-bound, -self.least[node]) < best[0]:
                if -bound < best[0][0]:
                    break
                continue
            if node < self.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(ahead, (-bounds[child], child))
                continue
            start, end = self.nodes[node]
            scores, ids = self.points[start:end] @ query, self.ids[start:end]
            take = np.flatnonzero((scores >= best[0][0]) & (ids != own)) if len(best) == k else np.flatnonzero(ids != own)
            if len(take) > k:
                take = take[np.lexsort((ids[take], -scores[take]))[:k]]
            best = sorted([*best, *zip(scores[take].tolist(), (-ids[take]).tolist())])[-k:]
        return best


def by_length(ids: list[int], vectors, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """(ids, floor(scale * x) of every component x) per length of vector."""
    groups: dict[int, tuple[list, list]] = {}
    for key, vector in zip(ids, vectors):
        own = groups.setdefault(len(vector), ([], []))
        own[0].append(key)
        own[1].append(vector)
    return {size: (np.array(i, np.int64), np.floor(scale * np.array(v, np.float64))) for size, (i, v) in groups.items()}


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of `vectors` (vec_id,
    embedding) that fulfils `is_query`, the `k` other rows with the greatest
    integer inner product, ties to the smaller vec_id.

    Components x count as floor(scale * x); scores are exact up to 2^53.
    Rows without a vec_id, and vectors that are null, empty or hold null or
    non-finite components take no part; vectors are compared with those of
    their own length.  A row repeated among the candidates counts each time; a
    repeated query is asked once, and rows with its own id never answer it."""
    good = vectors.where(usable() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    rows = good.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    asked = good.where(is_query).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").dropDuplicates(["vec_id"])
    blocks = asked.count() // block_rows + 1
    answers = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(by_length(own.column(0).to_pylist(), own.column(1).to_pylist(), scale))

        def search(batches, shared=shared):
            best: dict[int, list] = {}
            for batch in batches:
                for size, (ids, points) in by_length(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False), scale).items():
                    if size in shared.value:
                        (keys, queries), tree = shared.value[size], Tree(ids, points)
                        bounds = tree.bounds(queries)
                        for i, key in enumerate(keys.tolist()):
                            best[key] = tree.search(key, queries[i], bounds[i], best.get(key, []), k)
            found = [(key, -v, int(s)) for key, answer in best.items() for s, v in answer]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

        found = map_batches(rows, search, "query_id bigint, vec_id bigint, score bigint")
        answers.append(found if blocks == 1 else checkpointed(top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)).drop("rank"))
    merged = top_k_per_group(reduce(DataFrame.unionByName, answers), ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return merged.select("query_id", "rank", "vec_id", "score")
