"""Repeated passages by relative Lempel-Ziv parsing.

Every document is parsed against the corpus before it: where it repeats
`WINDOW` or more words of earlier text, it is replaced by factors, each a
length and a pointer to its source.  Factoring each document against one
reference block after the other would read the corpus once per block; here a
document meets only the parts of the reference that can hold a match.

* Each task cuts its texts into phrases.  A phrase belongs to a seed: the
  least, by hash, of the short word groups of a window, so that equal windows
  have equal seeds wherever they stand.  It spans all neighbouring windows of
  one seed.  Phrases are settled within a block of text first, so a passage
  that fills the corpus sends on a few rows per block.
* The blocks' phrases meet by seed.  A phrase that occurred before is a factor
  as a whole.  A new phrase whose seed also occurs in another phrase may hold a
  factor that ends inside it: at such factor boundaries every single window
  is looked up in the same way.
* Factors are read from left to right; one runs on for as long as its source
  does, and the next begins where it ends.

Word groups are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import map_batches, slices

#: Least length of a repeated passage, and of the seeds within it, in words.
WINDOW, SEED_WORDS = 20, 6
#: Words whose phrases are settled together in a task.
BLOCK_WORDS = 4 << 20
#: Phrases of one seed that a block compares with other blocks; if it has more,
#: the others go straight to the comparison of windows.
SEED_PHRASES = 8

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
#: Low bits that tell positions of equal seeds apart.
_PLACE = np.uint64((1 << 28) - 1)

MARKS = "key bigint, form bigint, doc_id bigint, start int, windows int, source_id bigint, source_start int, open boolean"


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(size, f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, number of words of each text)."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff((raw == 32) | ((raw >= 9) & (raw <= 13)), prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << len(raw).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * powers[: len(raw)])])
    places = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), np.diff(np.searchsorted(starts, places))


def groups(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, given by their hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = out * np.uint64(_FACTOR) + words[i : i + len(out)]
    return _mixed(out)


def phrases(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Columns seed, phrase, text number, start and windows of each phrase of
    texts that have `counts` of the `words`."""
    windows, seeds = groups(words, WINDOW), groups(words, SEED_WORDS)
    least, size, reach = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64), 1, WINDOW - SEED_WORDS + 1
    while 2 * size <= reach:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :])
    own = np.minimum(least[at], least[at + reach - size])
    begin = np.flatnonzero(np.concatenate([np.ones(min(1, len(own)), bool), own[1:] != own[:-1]]))
    end = np.append(begin[1:], len(own)) - 1
    first, last = at[begin], at[end]
    length = last - first + 1
    phrase = _mixed(windows[first] * np.uint64(_FACTOR) + windows[last] + length.astype(np.uint64))
    return [seeds[own[begin] & _PLACE], phrase, text[first], first - (np.cumsum(counts) - counts)[text[first]], length]


def settled(key, form, doc_id, start, windows) -> pa.RecordBatch:
    """The `MARKS` of one block: rows of an equal (key, form) but the earliest
    have it as their source.  Of the forms of one key, only the first few are
    left to be compared with other blocks."""
    order = np.lexsort((start, doc_id, form, key))
    key, form, doc_id, start, windows = (c[order] for c in (key, form, doc_id, start, windows))
    new_key, new_form = np.ones(len(key), bool), np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new_form[1:] = new_key[1:] | (form[1:] != form[:-1])
    row = np.arange(len(key))
    source = np.maximum.accumulate(np.where(new_form, row, 0))
    forms = np.cumsum(new_form)
    open_ = new_form & (forms - forms[np.maximum.accumulate(np.where(new_key, row, 0))] >= SEED_PHRASES)
    repeat = (doc_id != doc_id[source]) | (start != start[source])
    # Settled rows meet no others: each gets a key of its own.
    alone = _mixed(_mixed(doc_id.astype(np.uint64)) + start.astype(np.uint64))
    keep = np.flatnonzero(new_form | repeat)
    columns = [
        np.where(repeat | open_, alone, key).view(np.int64), form.view(np.int64), doc_id, start.astype(np.int32), windows.astype(np.int32),
        pa.array(doc_id[source], mask=~repeat), pa.array(start[source].astype(np.int32), mask=~repeat), open_,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c).take(pa.array(keep)) for c in columns], [f.split()[0] for f in MARKS.split(", ")])


def _in_blocks(batches, read):
    """The `settled` rows of what `read` finds in each slice, by blocks of text."""
    held, words = [], 0
    for batch in (part for whole in batches for part in slices(whole, limit=1 << 20)):
        hashes, counts = word_hashes([(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()])
        key, form, text, start, windows = read(batch, hashes, counts)
        # Rows without an id have no marks.
        held.append((key, form, batch.column("doc_id").fill_null(0).to_numpy()[text], start, windows))
        words += len(hashes)
        if words >= BLOCK_WORDS:
            yield settled(*map(np.concatenate, zip(*held)))
            held, words = [], 0
    if held:
        yield settled(*map(np.concatenate, zip(*held)))


def _phrases_of(batches):
    return _in_blocks(batches, lambda batch, words, counts: phrases(words, counts))


def _windows_of(batches):
    """Marks of the single windows of each text's open phrases."""

    def read(batch, words, counts):
        marks = batch.column("marks")
        owner = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy())
        start, length, open_ = (marks.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("start", "windows", "open"))
        owner, start, length = owner[open_], start[open_].astype(np.int64), length[open_]
        text = np.repeat(owner, length)
        start = np.repeat(start, length) + np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
        place = (np.cumsum(counts) - counts)[text] + start
        # Of rows that share an id, a shorter text may end before the phrase.
        inside = start + WINDOW <= counts[text]
        text, start, place = text[inside], start[inside], place[inside]
        return groups(words, WINDOW)[place], np.zeros(len(text), np.uint64), text, start, np.ones(len(text), np.int64)

    return _in_blocks(batches, read)


def sources(marks: DataFrame) -> DataFrame:
    """The `marks` that have an earlier source, per document; and those still
    open, because their key has several forms."""
    # A block sends a few rows for each key, so no partition of these is large.
    one = Window.partitionBy("key")
    same = Window.partitionBy("key", "form").orderBy("doc_id", "start")
    own = F.struct("doc_id", "start")
    found = marks.select("*", (F.min("form").over(one) < F.max("form").over(one)).alias("several"), F.first(own).over(same).alias("first"))
    earlier = F.when(F.col("first") != own, F.col("first"))
    found = found.select(
        "doc_id", "start", "windows", F.coalesce("source_id", earlier["doc_id"]).alias("source_id"), F.coalesce("source_start", earlier["start"]).alias("source_start"),
        F.coalesce("source_id", earlier["doc_id"]).isNull().alias("open"), (F.col("several") | F.col("open")).alias("may"),
    ).where("may or not open")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "source_id", "source_start", "open")).alias("marks"))


def parse(marks: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Factors (start, length, source_id, source_start) from (start, end,
    source_id, source_start) of repeated runs of words, in order of start."""
    factors, end = [], 0
    for start, stop, source, place in marks:
        if stop <= end:
            continue
        begin = max(start, end)
        place += begin - start
        if factors and begin == end and factors[-1][2] == source and factors[-1][3] + end - factors[-1][0] == place:
            factors[-1] = (factors[-1][0], stop - factors[-1][0], *factors[-1][2:])
        else:
            factors.append((begin, stop - begin, source, place))
        end = stop
    return factors


def _kept(batches):
    for batch in (part for whole in batches for part in slices(whole)):
        runs: list[list] = [[] for _ in range(batch.num_rows)]
        for name in ("marks", "more"):
            column = batch.column(name)
            owner = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
            fields = column.flatten()
            closed = np.flatnonzero(~fields.field("open").to_numpy(zero_copy_only=False))
            start, windows, source, place = (fields.field(f).take(pa.array(closed)).to_pylist() for f in ("start", "windows", "source_id", "source_start"))
            for i, s, w, d, p in zip(owner[closed].tolist(), start, windows, source, place):
                runs[i].append((s, s + w + WINDOW - 1, d, p))
        rows = []
        for text, own in zip(batch.column("text").to_pylist(), runs):
            words = (text or "").encode("utf-8", "replace").split()
            factors, left, at = parse(sorted(own)), [], 0
            for start, length, _, _ in factors:
                left += words[at:start]
                at = start + length
            left += words[at:]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode(), [dict(zip(("start", "length", "source_id", "source_start"), f)) for f in factors]))
        types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], ["doc_id", "n_words", "n_removed", "kept", "factors"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, factors) per row of `docs` (doc_id as
    an integer, text): `kept` has the words, joined by a space, that are in no
    run of `WINDOW` words that starts earlier too: in a smaller doc_id or
    further ahead in the same text.  `factors` (start, length, source_id,
    source_start) says which words went, by number, and where they stand first.

    Null and empty texts have no words.  Rows without a doc_id keep all words
    and are no one's source.  Rows that share a doc_id are one document: exact
    repeats have equal results, and of different texts each loses the places
    found in any.  Other columns are left out."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = sources(map_batches(texts.where("doc_id is not null"), _phrases_of, MARKS))
    # One shuffle of the texts serves both the windows and the result.
    marked = texts.join(marks, "doc_id", "left")
    more = sources(map_batches(marked, _windows_of, MARKS)).withColumnRenamed("marks", "more")
    return map_batches(
        marked.join(more, "doc_id", "left"), _kept,
        "doc_id bigint, n_words bigint, n_removed bigint, kept string, factors array<struct<start: int, length: int, source_id: bigint, source_start: int>>",
    )
