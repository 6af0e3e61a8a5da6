"""Sequence packing by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as it fills and,
for the rest, one piece per binary digit of its length.  Every piece is a
training sequence of its own whose length is a power of two: no sequence
crosses documents and none needs padding.  Sequences of one length are meant
to be batched together; the length is the leading part of the sequence id.

Each piece is made where its text is read, so nothing is shuffled.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentiflow.llm.batches import map_batches, slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Pre-tokens of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
])


def encoding(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """Tokenizer of a vocabulary and its `special` tokens."""
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special or {})


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Vocabulary from the lines of a rank file (base64 token, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def piece_lengths(tokens: int, sequence: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then the binary digits of the rest, longest first."""
    rest = tokens % sequence
    return [sequence] * (tokens // sequence) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int] | None = None, sequence: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Training sequences of `docs` (doc_id, text), one row each: doc_id,
    start (the document's tokens before it), length, ids (token ids, packed as
    little-endian unsigned 32-bit integers), doc_tokens (with the end token),
    sequence_id and offset (always 0: a sequence holds one piece).

    `sequence` is a power of two.  Each document ends with `end_token`; a null
    or empty text is that token alone.  Where a text has the string of a
    `special` token, that token is used.  Other columns are left out."""
    if sequence & (sequence - 1):
        raise ValueError("the sequence length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast((ranks, special))

    def work(batches):
        encoder, made = encoding(*shared.value), TaskContext.get().partitionId() << 33
        for batch in (part for whole in batches for part in slices(whole)):
            source, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), end_token], "<u4").tobytes()
                at, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, sequence):
                    source.append(i)
                    rows.append((at, length, ids[4 * at : 4 * (at + length)], tokens, ((length.bit_length() - 1) << 58) + made, 0))
                    at, made = at + length, made + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *columns], ["doc_id", *PIECES.names])

    return map_batches(docs.select("doc_id", "text"), work, T.StructType([docs.schema["doc_id"], *PIECES.fields]))
