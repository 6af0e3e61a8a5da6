"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, the text falls
into groups; within a group every two tokens that overlap are linked.  The
number of documents that hold a link says which token of one vocabulary stands
for a token of the other.

Most links join tokens of the same bytes.  The partner of such a token is known
beforehand, so these are counted in a vector as long as the vocabulary; only the
pairs of irregular groups are shuffled.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.batches import broadcast_if_small, map_batches, slices
from sentiflow.llm.packing import encoding
from sentiflow.operators.materialize import checkpointed

#: What the second vocabulary writes for a space.
SPACE = "▁"

LINKED = "n_a bigint, n_b bigint, n_groups bigint, groups string, same array<int>, same_n array<int>, pairs array<bigint>, pairs_n array<int>"


class Aligner:
    """The two vocabularies as arrays by id: lengths in bytes, the `partner` of
    equal bytes of each first id (-1: none), and ids as text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = encoding(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        single = [self.second.is_byte(i) for i in range(self.second.get_piece_size())]
        pieces = map(self.second.id_to_piece, range(len(single)))
        self.pieces = [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in zip(pieces, single)]
        # Where a single byte is also an ordinary piece, that one is used.
        ids = {self.pieces[i]: i for i in sorted(range(len(single)), key=lambda i: not single[i]) if not self.second.is_control(i)}
        self.first_lengths, self.partner = np.zeros(max(ranks.values()) + 1, np.int64), np.full(max(ranks.values()) + 1, -1)
        for token, i in ranks.items():
            self.first_lengths[i], self.partner[i] = len(token), ids.get(token, -1)
        self.second_lengths = np.array([len(p) for p in self.pieces])
        self.names = np.array([f"{i}{end}".encode() for i in range(max(len(single), len(self.partner))) for end in ",|;"])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by both tokenizers; none where the second changes the bytes."""
        first, second = [], self.second.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if text and b"".join(map(self.pieces.__getitem__, second[i])) == (" " + text).encode("utf-8", "replace"):
                first.append(self.first.encode_ordinary(" " + text))
            else:
                first.append([])
                second[i] = []
        return first, second

    def align(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """(columns n_a, n_b, n_groups and groups; and for each pair of ids in a
        text: the text's number, the pair, how often it is linked).

        All texts lie end to end, so byte offsets where tokens end are compared
        at once."""
        first, second = self.encode(texts)
        counts = np.array([[len(ids) for ids in side] for side in (first, second)])
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second))
        end_a, end_b = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        is_a, is_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        is_a[end_a], is_b[end_b] = True, True
        until_a, until_b = np.cumsum(is_a), np.cumsum(is_b)
        joint = np.flatnonzero(is_a & is_b)

        # Between two ends of either kind lies one token of each side.
        ends = np.flatnonzero(is_a | is_b)
        left, right = a[until_a[ends] - is_a[ends]], b[until_b[ends] - is_b[ends]]
        text_ends = np.concatenate([np.zeros(1, np.int64), end_a])[np.cumsum(counts[0])]
        size = len(self.pieces)
        key, times = np.unique((np.searchsorted(text_ends, ends) * len(self.partner) + left) * size + right, return_counts=True)
        owner, pair = np.divmod(key, len(self.partner) * size)

        # Each group's first ids stand before its second ids.
        before = np.concatenate([np.zeros(1, np.int64), until_b[joint]])[np.searchsorted(joint, end_a)]
        after = until_a[joint][np.searchsorted(joint, end_b)]
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before] = 3 * a + is_b[end_a]
        names[np.arange(len(b)) + after] = 3 * b + 2 * is_a[end_b]
        written, at, groups = self.names[names], 0, []
        for n in counts.sum(0).tolist():
            groups.append(written[at : at + n].tobytes().replace(b"\0", b"")[:-1].decode())
            at += n
        n_groups = np.diff(np.searchsorted(joint, text_ends, "right"), prepend=0)
        return [*counts, n_groups, groups], owner, (pair // size << 32) + pair % size, times


def link_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """doc_id and the `LINKED` columns per row of `docs` (doc_id, text).

    `ranks` is the byte-level vocabulary, which encodes a space and the text;
    `model` is that of the second tokenizer, which adds the space itself.
    Strings that name special tokens are ordinary text.  `groups` has the ids of
    each group as in "5,6|7;8|9"; `same` are the first ids of links between
    equal bytes, `pairs` all other links (the first id times 2^32 plus the
    second), each with its number in the text.  Texts that are null or empty, or
    whose tokens do not give back their bytes, have no tokens and no groups.
    Other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def work(batches):
        aligner = Aligner(*shared.value)
        for batch in (part for whole in batches for part in slices(whole)):
            columns, owner, pairs, times = aligner.align([t or "" for t in batch.column("text").to_pylist()])
            ids, columns = pairs >> 32, [pa.array(c) for c in columns]
            same = aligner.partner[ids] == pairs & 0xFFFFFFFF
            for chosen, kept in ((same, ids.astype(np.int32)), (~same, pairs)):
                ends = pa.array(np.searchsorted(owner[chosen], np.arange(batch.num_rows + 1)).astype(np.int32))
                columns += [pa.ListArray.from_arrays(ends, pa.array(c[chosen])) for c in (kept, times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(f.split()[0] for f in LINKED.split(", "))])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(LINKED).fields])
    return map_batches(docs.select("doc_id", "text"), work, schema)


def _same_counts(linked: DataFrame) -> DataFrame:
    """(a, documents) of the links between equal bytes: each task counts in a
    vector, so it sends on at most as many rows as the vocabulary has."""

    def work(batches):
        seen = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column("same").flatten().to_numpy())
            if len(found) > len(seen):
                seen, found = found, seen
            seen[: len(found)] += found
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(seen[ids])], ["a", "documents"])

    return map_batches(linked.select("same"), work, "a bigint, documents bigint").groupBy("a").agg(F.sum("documents").alias("documents"))


def count_links(linked: DataFrame) -> DataFrame:
    """`linked` (the columns of `link_tokens`; `groups` may be left out and others
    may stand beside them) without its lists of links, and with n_links;
    count_sum, the number of documents that hold a link's pair, summed over all
    links; and n_best, the links whose number is the greatest of their first id.

    Repeated rows are documents of their own."""
    linked = checkpointed(linked.drop("groups")).withColumn("__row", F.monotonically_increasing_id())
    pairs = checkpointed(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    # Both have at most one row for each id of the first vocabulary.
    same = dict(map(tuple, _same_counts(linked).collect()))
    most = Counter(dict(map(tuple, pairs.groupBy(F.shiftright("pair", 32)).agg(F.max("documents")).collect()))) | Counter(same)
    size = max(most, default=0) + 1
    counts, greatest = (np.bincount(list(c), list(c.values()), size).astype(np.int64) if c else np.zeros(size, np.int64) for c in (same, most))
    shared = linked.sparkSession.sparkContext.broadcast((counts, counts == greatest))

    def work(batches):
        counts, best = shared.value
        for batch in batches:
            ids, times = batch.column("same").flatten().to_numpy(), batch.column("same_n").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), batch.column("same").value_lengths().to_numpy())
            sums = [np.bincount(owner, values, batch.num_rows).astype(np.int64) for values in (times, times * best[ids], times * counts[ids])]
            yield pa.RecordBatch.from_arrays([batch.column("__row"), *map(pa.array, sums)], ["__row", "n", "best", "total"])

    regular = map_batches(linked.select("__row", "same", "same_n"), work, "__row bigint, n bigint, best bigint, total bigint")
    greatest = linked.sparkSession.createDataFrame(list(most.items()) or [(-1, 0)], "a bigint, greatest bigint")
    known = checkpointed(pairs.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(greatest), "a").select("pair", "documents", (F.col("documents") == F.col("greatest")).alias("best")))
    links = linked.select("__row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("l")).select("__row", F.col("l.pairs").alias("pair"), F.col("l.pairs_n").cast("bigint").alias("n"))
    irregular = links.join(broadcast_if_small(known), "pair").select("__row", "n", F.when(F.col("best"), F.col("n")).otherwise(0).alias("best"), (F.col("n") * F.col("documents")).alias("total"))
    sums = regular.unionByName(irregular).groupBy("__row").agg(F.sum("n").alias("n_links"), F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    return linked.drop("same", "same_n", "pairs", "pairs_n").join(sums, "__row").drop("__row")
