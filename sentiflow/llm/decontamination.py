"""Benchmark decontamination with an FM-index per batch of training texts.

Every batch of documents becomes one searchable index: its words are mapped
to the words of the test phrases, and only stretches long enough to hold a
phrase and made of such words enter the index (any other stretch cannot
hold an occurrence).  All phrases are then searched backwards at once through
the ranks of a wavelet matrix, occurrences are located by walking to the next
sampled suffix position, and the covered words are merged into removal spans.

The job maps over the documents without a shuffle.  The phrases are sent to
the tasks in blocks of bounded size; a benchmark larger than one block is
searched block by block, each pass written before the next one starts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.batches import map_batches, slices, texts
from sentiflow.operators.materialize import checkpointed
from sentiflow.session import ship_library

#: Letters, digits and everything beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words of one phrase.
WINDOW = 10
#: Bytes of test texts that are searched in one pass.
BLOCK_BYTES = 32 << 20
#: Every so many text positions keep their suffix position.
SAMPLE = 8

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Phrases:
    """Distinct windows of the test items over a vocabulary numbered from 2."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in WORD.findall((text or "").encode().lower())]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[start : start + window])].add(item)
        self.windows = sorted(owners, key=len)
        self.owners = [sorted(owners[w]) for w in self.windows]
        self.shortest = len(self.windows[0]) if self.windows else 0

    def by_length(self):
        """(number of the first window, matrix of the windows) per length."""
        sizes = np.array([len(w) for w in self.windows])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            yield int(at[0]), np.array([self.windows[i] for i in at], np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-step or None] = rank[step:] + 1 if step < n else 0
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over an integer text that ends in a unique least symbol."""

    def __init__(self, text: np.ndarray, sample: int = SAMPLE):
        order = suffix_array(text)
        last = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.first = np.zeros((1 << self.levels) + 1, np.int64)
        self.first[1:] = np.cumsum(np.bincount(text, minlength=1 << self.levels))
        self.zeros = []
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - bit)]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        kept = order % sample == 0
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each row of the last column."""
        start = np.zeros_like(row)
        for zeros, level in zip(self.zeros, reversed(range(self.levels))):
            one = ((symbol >> level) & 1).astype(bool)
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """Symbol of the last column at each row."""
        symbol = np.zeros_like(row)
        for zeros in self.zeros:
            one = zeros[row + 1] == zeros[row]
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            symbol = symbol * 2 + one
        return symbol

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, row after the last) for the phrases that occur."""
        alive = np.flatnonzero((phrases < len(self.first) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.first[-1])
        for step in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, step]
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each row, from the nearest sampled one before it."""
        position, todo, steps = np.empty_like(row), np.arange(len(row)), 0
        while len(todo):
            kept = self.kept_before[row + 1] > self.kept_before[row]
            position[todo[kept]] = self.positions[self.kept_before[row[kept]]] + steps
            todo, row = todo[~kept], row[~kept]
            symbol = self.symbol(row)
            row, steps = self.first[symbol] + self.rank(symbol, row), steps + 1
        return position


def find(documents: list[bytes], phrases: Phrases) -> tuple[np.ndarray, dict[int, list], dict[int, set]]:
    """Words per document, and by document the covered word spans and the
    items of the phrases found."""
    words = [WORD.findall(t) for t in documents]
    counts = np.array([len(w) for w in words], np.int64)
    if not phrases.windows or not counts.sum():
        return counts, {}, {}
    get = phrases.vocabulary.get
    # One 0 follows each document, so no stretch crosses into the next one.
    symbols = np.concatenate([np.fromiter(map(get, [*w, b""], repeat(0)), np.int64, len(w) + 1) for w in words])
    edges = np.flatnonzero(np.diff(symbols != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.shortest
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return counts, {}, {}
    # Indexed text: the stretches, a 1 after each, and the final 0.
    sizes = ends - starts + 1
    at = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) - np.repeat(at, sizes) + np.repeat(starts, sizes)
    text = np.append(np.where(symbols[source] == 0, 1, symbols[source]), 0)
    index = FMIndex(text)

    begins = np.cumsum(counts + 1) - counts - 1
    cover = np.zeros(len(text) + 1, np.int64)
    items: dict[int, set] = defaultdict(set)
    for first, matrix in phrases.by_length():
        hit, low, high = index.search(matrix)
        times = high - low
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        position = index.locate(rows)
        np.add.at(cover, position, 1)
        np.add.at(cover, position + matrix.shape[1], -1)
        owner = np.searchsorted(begins, source[position], "right") - 1
        for document, window in np.unique(np.stack([owner, np.repeat(hit, times)], 1), axis=0).tolist():
            items[document].update(phrases.owners[first + window])
    covered = np.zeros(len(symbols) + 1, bool)
    covered[source[np.flatnonzero(np.cumsum(cover)[: len(source)] > 0)]] = True
    edges = np.flatnonzero(np.diff(covered, prepend=False))
    spans: dict[int, list] = defaultdict(list)
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        document = int(np.searchsorted(begins, start, "right")) - 1
        spans[document].append((start - int(begins[document]), end - int(begins[document])))
    return counts, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def locate_phrases(docs: DataFrame, items: DataFrame, columns: Sequence[str] | None = None, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of `docs` (doc_id, text) that lie inside a phrase of `items`
    (item_id, text).

    Returns the `columns` of `docs` (default: all) per row, with n_words, spans
    (covered words, as merged [start, end) word positions) and items (ids of
    the items with a phrase in the document, ascending); columns of `docs` with
    these names are left out.  A phrase is `window` consecutive words of an
    item, or all words of a shorter one.  Null and empty texts have no words
    and no spans; items without an id or without words hold no phrase."""
    found_fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS), T.StructField("items", T.ArrayType(T.LongType()))]
    added = [f.name for f in found_fields]
    columns = [c for c in columns or docs.columns if c not in added]
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(*dict.fromkeys([*columns, "text"]), *(F.lit(None).cast(f.dataType).alias(f.name) for f in found_fields))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))
        kept = columns if block + 1 == blocks else list(dict.fromkeys([*columns, "text"]))

        def search(batches, phrases=phrases, kept=kept):
            for batch in (part for whole in batches for part in slices(whole)):
                counts, spans, owners = find(texts(batch), phrases.value)
                old_spans, old_items = ([v or [] for v in batch.column(c).to_pylist()] for c in ("spans", "items"))
                for i, new in spans.items():
                    both = merged([(s["start"], s["end"]) for s in old_spans[i]] + new)
                    old_spans[i] = [{"start": s, "end": e} for s, e in both]
                    old_items[i] = sorted({*old_items[i], *owners[i]})
                values = [pa.array(counts), *(pa.array(v, batch.schema.field(c).type) for c, v in (("spans", old_spans), ("items", old_items)))]
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *values], [*kept, *added])

        found = map_batches(found, search, T.StructType([*(docs.schema[c] for c in kept), *found_fields]))
        if block + 1 < blocks:
            found = checkpointed(found)
    return found


def cut(text, spans):
    """`text` without the words of `spans`; null if either is."""
    if text is None or spans is None:
        return None
    raw = text.encode("utf-8", "replace")
    words = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at : words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_spans(found: DataFrame) -> DataFrame:
    """`found`, as `locate_phrases` returns it, with the spans cut out of the
    texts.  Only texts with spans are sent to Python."""
    ship_library(found.sparkSession)
    marked = F.when(F.size("spans") > 0, F.col("text"))
    return found.withColumn("text", F.coalesce(F.udf(cut, T.StringType())(marked, "spans"), "text"))
