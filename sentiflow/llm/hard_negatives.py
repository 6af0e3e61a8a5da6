"""Hard negatives for contrastive training, by clustered shared lists.

For an anchor vector, positives are its best matches with the same label, and
the hard negatives of a positive are the best matches with another label whose
score lies within a share of the positive's.

Anchors of one label are clustered by direction.  For each cluster, a task
sorts its part of the table once by the greatest inner product that a row can
have with any member: its length times the cosine of its angle to the
cluster's centre, less the cluster's own width.  All members walk that list
from the top, and each stops where the bound certifies that no later row can
enter its results.  Rows of the anchors' label form the lists for positives,
all others those for negatives.

Anchors are sent to the tasks in blocks of bounded size; more of them than one
block mean more passes over the table.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import map_batches
from sentiflow.llm.vector_search import usable
from sentiflow.operators.materialize import checkpointed

POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in percent of the positive's score.
SHARES = (30, 90)
SCALE = 256
#: Anchors of one cluster at most, but for equal ones, anchors sent at once, and rows that the
#: members of a cluster look at before they check the bound again.
CLUSTER_ROWS, BLOCK_ROWS, STEP_ROWS = 64, 16384, 256
_ALL = 1 << 62


def _units(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(directions, lengths); a zero vector has a direction of zeros."""
    lengths = np.linalg.norm(points, axis=1)
    return points / np.maximum(lengths, 1e-300)[:, None], lengths


def _by_length(rows, scale: int):
    """(length of vector, its rows, their components as integers)."""
    sizes = pc.list_value_length(rows.column("embedding"))
    for size in pc.unique(sizes).to_pylist():
        part = rows.filter(pc.equal(sizes, size))
        yield size, part, np.floor(scale * pc.list_flatten(part.column("embedding")).to_numpy().astype(np.float64)).reshape(-1, size)


class Cluster:
    """Searches of anchors of one label and near directions.

    `searches` has a row (number of its anchor, positive's score, least score,
    greatest score) for each search."""

    def __init__(self, label: int, ids: np.ndarray, points: np.ndarray, searches: np.ndarray):
        self.label, self.ids, self.points = label, ids, points
        self.owner, self.positive, self.low, self.high = searches.T
        units, self.lengths = _units(points)
        self.centre = _units(units.mean(0, keepdims=True))[0][0]
        self.width = float(np.arccos(np.clip(units @ self.centre, -1, 1)).max())

    def bounds(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Greatest inner product of each row with a member of length 1."""
        angle = np.arccos(np.clip(units @ self.centre, -1, 1)) - self.width
        # The margin covers rounding in the angles.
        return lengths * (np.cos(np.maximum(angle, 0)) + 1e-6)

    def walk(self, ids: np.ndarray, points: np.ndarray, bounds: np.ndarray, best: tuple, k: int) -> tuple:
        """`best` (search, score, id), sorted, updated with these rows, which
        are in descending order of their `bounds`."""
        search, score, key = best
        active, own = np.arange(len(self.owner)), self.lengths[self.owner]
        for at in range(0, len(ids), STEP_ROWS):
            last = np.flatnonzero(np.append(search[1:] != search[:-1], True))[: len(search)]
            full = last[np.diff(last, prepend=-1) == k]
            floor = self.low.astype(np.float64)
            floor[search[full]] = np.maximum(floor[search[full]], score[full])
            active = active[bounds[at] * own[active] >= floor[active]]
            if not len(active):
                break
            members, row = np.unique(self.owner[active], return_inverse=True)
            scores, near = (self.points[members] @ points[at : at + STEP_ROWS].T)[row], ids[at : at + STEP_ROWS]
            i, j = np.nonzero((scores >= floor[active, None]) & (scores <= self.high[active, None]) & (near != self.ids[self.owner[active], None]))
            if not len(i):
                continue
            search, score, key = np.append(search, active[i]), np.append(score, scores[i, j]), np.append(key, near[j])
            order = np.lexsort((key, -score, search))
            search, score, key = search[order], score[order], key[order]
            # Repeated rows count once.
            new = np.append(True, (search[1:] != search[:-1]) | (key[1:] != key[:-1]) | (score[1:] != score[:-1]))
            search, score, key = search[new], score[new], key[new]
            keep = _rank(search) < k
            search, score, key = search[keep], score[keep], key[keep]
        return search, score, key


def _rank(groups: np.ndarray) -> np.ndarray:
    """Number, from 0, of each row within its run of equal `groups`."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def cluster(points: np.ndarray, size: int = CLUSTER_ROWS) -> np.ndarray:
    """Cluster number of each row: halves along the direction in which the
    rows' directions differ most, until at most `size` rows or equal ones."""
    units, out, parts, made = _units(points)[0], np.zeros(len(points), np.int64), [np.arange(len(points))], 0
    while parts:
        rows = parts.pop()
        spread = units[rows] - units[rows].mean(0)
        if len(rows) <= size or not np.abs(spread).max() > 1e-9:
            out[rows] = made
            made += 1
            continue
        axis = spread[np.argmax(np.linalg.norm(spread, axis=1))]
        for _ in range(3):
            axis = _units((spread.T @ (spread @ axis))[None])[0][0]
        side = spread @ axis > 0
        if side.all() or not side.any():
            side = np.arange(len(rows)) % 2 == 0
        parts += [rows[side], rows[~side]]
    return out


def _clusters(asked: pa.Table, scale: int) -> dict[int, list[Cluster]]:
    """Clusters, by length of vector, of the anchors in `asked` (vec_id, label,
    embedding, searches)."""
    found: dict[int, list[Cluster]] = {}
    for size, part, points in _by_length(asked, scale):
        ids, labels, searches = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), part.column("searches").to_pylist()
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            numbers = cluster(points[own])
            for number in range(numbers.max() + 1):
                members = own[numbers == number]
                rows = np.array([(i, *s) for i, m in enumerate(members) for s in searches[m]], np.int64)
                found.setdefault(size, []).append(Cluster(label, ids[members], points[members], rows))
    return found


def _fewest_copies(label: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that can enter no result of `k`: equal vectors of one
    label score alike, so that their `k` + 1 smallest ids are enough."""
    rows = np.column_stack([label.view(np.float64), points]).view(f"V{8 * (points.shape[1] + 1)}")[:, 0]
    same = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, same))
    order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))[: len(order)]]
    return order[_rank(same[order]) <= k]


def _search(rows: DataFrame, asked: DataFrame, k: int, same: bool, scale: int, block_rows: int) -> DataFrame:
    """(anchor_id, positive_score, rank, vec_id, score): the `k` best rows of
    each search in `asked`, with the anchor's label (`same`) or another."""
    asked = checkpointed(asked)
    blocks, answers = asked.count() // block_rows + 1, []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = rows.sparkSession.sparkContext.broadcast(_clusters(own, scale))

        def work(batches, shared=shared):
            best: dict[tuple, tuple] = {}
            none = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            for batch in batches:
                for size, part, points in _by_length(batch, scale):
                    label, ids = part.column("label").to_numpy(), part.column("vec_id").to_numpy()
                    few = _fewest_copies(label, ids, points, k)
                    label, ids, points = label[few], ids[few], points[few]
                    units, lengths = _units(points)
                    for number, group in enumerate(shared.value.get(size, [])):
                        able = np.flatnonzero((label == group.label) == same)
                        bounds = group.bounds(units[able], lengths[able])
                        order = np.argsort(-bounds)
                        able = able[order]
                        best[size, number] = group.walk(ids[able], points[able], bounds[order], best.get((size, number), none), k)
            for (size, number), (search, score, key) in best.items():
                group = shared.value[size][number]
                columns = (group.ids[group.owner[search]], group.positive[search], key, score.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_score", "vec_id", "score"])

        found = map_batches(rows, work, "anchor_id bigint, positive_score bigint, vec_id bigint, score bigint")
        # Repeated rows share a rank.
        order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
        answers.append(checkpointed(found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()))
    return reduce(DataFrame.unionByName, answers)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    shares: tuple[int, int] = SHARES, scale: int = SCALE, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for every row of `vectors` (vec_id, embedding, label) that
    fulfils `is_anchor` and each of its `positives` best other rows of the same
    label, the `negatives` best rows of another label that score from
    `shares[0]` to `shares[1]` percent of the positive's score.

    Scores are inner products of the vectors with each component x taken as
    floor(`scale` * x), exact up to 2^53; ties go to the smaller vec_id.  Rows
    without a vec_id, a label or a vector, with an empty vector or with null or
    non-finite components take no part, and vectors are compared with those of
    their own length.  A row that is repeated counts once.  Of different rows
    that share an anchor's id, one asks, and none answers it.  Positives without
    any negative in range have no row."""
    good = vectors.where(usable() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0))
    # Labels of any type are compared by hash.
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows, anchors = good.select(columns), good.where(is_anchor).select(columns)
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anywhere = F.array(F.array(F.lit(0), F.lit(-_ALL), F.lit(_ALL)))
    near = _search(rows, anchors.withColumn("searches", anywhere), positives, True, scale, block_rows)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    limits = F.array("positive_score", F.expr(f"ceil({shares[0]} * positive_score / 100.0bd)").cast("bigint"), F.expr(f"floor({shares[1]} * positive_score / 100.0bd)").cast("bigint"))
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(limits).alias("searches"))
    far = _search(rows, anchors.join(wanted, "vec_id"), negatives, False, scale, block_rows)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
