"""Balanced shards by minimax contiguous partition, in DataFrame operations.

Equal texts must share a shard, so documents are ordered by a hash of their
text and cut only between hash slots: a slot is an atomic group.  The number
of slots is fixed, so their sizes fit in the driver at any scale; there the
smallest shard capacity that still needs no more than the wanted number of
shards is found by binary search, checking each capacity greedily, and the
slots are cut at that capacity.  A slot above the mean shard size would let all
other shards grow up to it; it gets a shard of its own, and the slots before and
after it are cut in the same way into the shards that are left.

Rows are then numbered within their shard without gathering a shard in one
task: a slot is split into cells by a hash of the document id, as many as its
row count asks for, the cells' counts give each cell its first number, and
rows are ranked only within their cell.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.materialize import checkpointed

SHARDS = 40
#: Hash slots, and the most that the driver receives; one slot is a 1,600th
#: part of a shard's size when documents are many.
SLOTS = 1 << 16
#: Bytes that a row costs besides its text.
ROW_BYTES = 16


def cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard but the first, for the smallest capacity at
    which `shards` runs of consecutive groups hold all `sizes`.  Beside a group
    above the mean shard size, the other shards are filled evenly."""
    ends = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int]:
        starts, at = [], 0
        while len(starts) <= shards and (at := bisect_right(ends, ends[at] + capacity) - 1) < len(sizes):
            starts.append(at)
        return starts

    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(fill(middle)) < shards else (middle + 1, high)
    def widest(starts: list[int]) -> int:
        return max((ends[b] - ends[a] for a, b in zip([0, *starts], [*starts, len(sizes)])), default=0)

    # Cuts at equal shares leave no smaller last shard, where they fit.
    equal = [bisect_left(ends, ends[-1] * i / shards) for i in range(1, shards)]
    if all(a < b for a, b in zip([0, *equal], [*equal, len(sizes)])) and widest(equal) <= low:
        return equal
    plain = fill(low)
    large = max(range(len(sizes)), key=sizes.__getitem__, default=0)
    if shards < 2 or not sizes or sizes[large] * shards <= ends[-1]:
        return plain

    before, after = ends[large], ends[-1] - ends[large + 1]

    def loads(left: int) -> tuple[float, float]:
        """Largest shard, and largest but that of the large group, which also
        takes a side without shards."""
        right = shards - 1 - left
        own = sizes[large] + (0 if left else before) + (0 if right else after)
        others = max(before / left if left else 0, after / right if right else 0)
        return max(own, others), others

    left = min(range(shards if before else 1), key=loads)
    right = shards - 1 - left
    even = [*cuts(sizes[:large], left), large] if left else []
    if right and after:
        even += [large + 1, *(large + 1 + at for at in cuts(sizes[large + 1 :], right))]
    return even if widest(even) <= low else plain


def assign_shards(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of `docs` (doc_id,
    text): shards of near equal bytes, equal texts together, and `slot` the
    row's number within its shard, from 0 without gaps.

    `size` is the text's UTF-8 bytes plus 16.  Null texts have the size 16 and
    no checksum, and form one group; repeated rows are numbered apart; other
    columns are left out.  With fewer groups than shards, some stay empty."""
    raw = F.col("text").cast("binary")
    rows = checkpointed(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(slots)).alias("hash_slot"),
    ))
    groups = sorted(rows.groupBy("hash_slot").agg(F.sum("size"), F.count("*")).collect())
    starts = [groups[i][0] for i in cuts([g[1] for g in groups], shards)] if groups else []
    shard = sum((F.col("hash_slot") >= start).cast("int") for start in starts) if starts else F.lit(0)

    most = max(1, sum(g[2] for g in groups) // slots)
    split = docs.sparkSession.createDataFrame([(g[0], -(-g[2] // most)) for g in groups if g[2] > most] or [(-1, 1)], "hash_slot bigint, cells bigint")
    placed = rows.join(F.broadcast(split), "hash_slot", "left").select(
        "doc_id", "size", "text_crc32", "hash_slot", shard.alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.coalesce("cells", F.lit(1))).alias("cell"),
    )
    # At most two cells per slot on average, so this table is bounded too.
    before = Window.partitionBy("shard").orderBy("hash_slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "hash_slot", "cell").agg(F.count("*").alias("n"))
    firsts = counts.select("hash_slot", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("hash_slot", "cell").orderBy("doc_id")
    return placed.withColumn("row", F.row_number().over(within) - 1).join(F.broadcast(firsts), ["hash_slot", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row")).cast("bigint").alias("slot"),
    )
