"""SimHash near-duplicate detection by deletion-variant signatures.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Two fingerprints that differ in at most 3 of 64 bits differ in at
most one bit of one of their halves.  So each half is indexed once as it is
and once for each of its bits with that bit left out; pairs that meet under
such a signature are found by an equality join and verified on all 64 bits.

Equal fingerprints are joined once, whatever the number of their documents,
and the documents of a group are connected without listing their pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.batches import broadcast_if_small, map_batches, slices, texts
from sentiflow.llm.components import near_groups
from sentiflow.operators.materialize import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF = 32

_LANES = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprint per group of consecutive `hashes` (sizes in `counts`): the
    bits set in over half of the group; 0 for an empty group.

    Eight byte-wide counters ride in one 64-bit word, so hashes are summed in
    runs of at most 255 and the runs of a group are then added up."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    starts, runs = np.cumsum(counts) - counts, -(-counts // 255)
    first = np.cumsum(runs) - runs
    at = np.repeat(starts, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first, runs))
    # Running sums may overflow: their differences are right nevertheless.
    ends = np.append(at[1:], len(hashes)) - 1
    lanes = np.empty((len(at), 8), np.uint64)
    for k in range(8):
        ones = (hashes >> np.uint64(k)) & _LANES
        sums = np.cumsum(ones)
        lanes[:, k] = sums[ends] - sums[at] + ones[at]
    # Byte j of lane k counts bit 8j + k.
    votes = lanes.astype("<u8").view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
    if len(at) > len(full):
        votes = np.add.reduceat(votes.astype(np.int64), first)
    out[full] = np.packbits(votes > counts[:, None] // 2, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def shingle_fingerprints(documents: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint per text, over its shingles of `shingle` words."""
    grams: list[bytes] = []
    counts = []
    for text in documents:
        words = text.split()
        rows = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words] if words else []
        before = len(grams)
        grams.extend(map(b" ".join, rows))
        counts.append(len(grams) - before)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(grams))
    return majority(hashes, np.array(counts, np.int64))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) per row of `docs`."""

    def work(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            values = shingle_fingerprints(texts(batch), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return map_batches(docs.select("doc_id", "text"), work, schema)


def signatures(prints: DataFrame) -> DataFrame:
    """(signature, node, print) of each `fingerprint`: each half whole, and
    with each of its bits left out, under a number of its own."""
    low, high = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("fingerprint", HALF)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "value"))
    # Left-out bit 32 lies beyond the half, which is then whole.
    out = halves.select("*", F.explode(F.sequence(F.lit(0), F.lit(HALF))).alias("out"))
    rest = F.expr("value & ~shiftleft(1L, out)")
    number = F.shiftleft((F.col("half") * (HALF + 1) + F.col("out")).cast("bigint"), HALF)
    return out.select(number.bitwiseOR(rest).alias("signature"), F.col("fingerprint").alias("node"), F.col("fingerprint").alias("print"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of `docs` (doc_id, text).

    component_id is the least doc_id that can be reached over fingerprints at
    most `max_bits` apart, the document's own included.  Texts without words
    (null, empty, white space) have fingerprint 0 and are linked like any
    other; rows without a doc_id take part and get their group's least id;
    other columns are left out."""
    if max_bits > 3:
        raise ValueError("halves with one bit left out find at most 3 differing bits")
    prints = checkpointed(fingerprints(docs, shingle))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = near_groups(signatures(least), max_bits)
    groups = groups.select(F.col("node").alias("fingerprint"), "component")
    named = least.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    # A group is as small as its number of different fingerprints.
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each near-duplicate group: that of the least
    doc_id.  Rows without a doc_id stay, and so do rows that repeat the id of a
    document that stays."""
    found = near_duplicates(docs, shingle, max_bits)
    copies = checkpointed(found.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti")
