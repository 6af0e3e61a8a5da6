"""Operators with an exact answer, against brute force on small rows that are
made up for the tests: nulls, empty and long texts, copies, odd columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sentiflow.llm import decontamination, packing, sharding, simhash, url_lists, vector_search
from sentiflow.llm.batches import map_batches
from sentiflow.llm.queries import read_special_tokens, read_vocabulary
from sentiflow.operators.materialize import stored

WORDS = [f"w{i}" for i in range(60)]


def _text(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 300)
    near = base.replace(" ", "\n", 1)[:-3] + "end"
    phrase = " ".join(_text(7, 40).split()[5:20])
    rows = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, "  "), (7, _text(2, 12_000)), (8, f"{_text(3, 30)} {phrase.upper()}! {_text(4, 9)}"), (9, "one"), (10, "É, 你好  two")]
    rows += [(i, _text(i, i)) for i in range(11, 60)]
    # Columns named as the operators' own results.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, spans string, score int")


def test_phrases_equal_a_scan(spark, docs):
    items = spark.createDataFrame([(1, _text(7, 40)), (2, "W3 w4"), (3, None), (4, "!"), (None, "w1 w2"), (5, _text(7, 40))], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.locate_phrases(docs, items).collect()}
    several = {r["doc_id"]: r for r in decontamination.locate_phrases(docs, items, block_bytes=100).collect()}
    windows = {tuple(_text(7, 40).split()[i : i + 10]): {1, 5} for i in range(31)} | {("w3", "w4"): {2}}
    for row in docs.collect():
        words = [w.decode() for w in decontamination.WORD.findall((row["text"] or "").encode().lower())]
        hit, ids = set(), set()
        for window, own in windows.items():
            for i in range(len(words)):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= own
        for got in (found[row["doc_id"]], several[row["doc_id"]]):
            assert got["n_words"] == len(words) and got["items"] == sorted(ids)
            assert {i for s in got["spans"] for i in range(s["start"], s["end"])} == hit
    assert found[8]["spans"]


def test_spans_are_cut_from_the_text(spark):
    docs = spark.createDataFrame([(1, "Keep this. Secret Words here, and that."), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "secret words HERE")], "item_id bigint, text string")
    rows = decontamination.remove_spans(decontamination.locate_phrases(docs, items)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["Keep this. , and that.", None]


def test_simhash_groups_equal_all_pairs(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {r["doc_id"]: fingerprint(r["text"]) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(group.values())


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    named = [(60, "a <|endoftext|> b"), (61, "x<|endoftext|>y<|endoftext|>"), (62, "<|endoftext|"), (63, "two  spaces \n and\n lines ")]
    docs = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(named, "doc_id bigint, text string"))
    pieces = packing.pack(docs, read_vocabulary(), read_special_tokens()).orderBy("doc_id", "start").collect()
    for row in docs.collect():
        own = [p for p in pieces if p["doc_id"] == row["doc_id"]]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert all(p["length"] in {1 << i for i in range(12)} and p["doc_tokens"] == len(ids) for p in own)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)


def test_vector_search_equals_all_products(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=6).round(1).tolist()) for i in range(400)] + [(i, [0.5] * 6) for i in range(400, 700)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, []), (1050, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    for block in (5, 1000):
        got = vector_search.top_k(table, F.col("vec_id") % 50 == 0, block_rows=block).collect()
        points = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float))
        want = set()
        for i in range(0, 700, 50):
            scores = points @ points[i]
            best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
            want |= {(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(best)}
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_shards_are_balanced_and_numbered(spark, docs):
    many = docs.unionByName(spark.range(100, 2100).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"), F.lit("x").alias("spans"), F.lit(1).alias("score")))
    rows = sharding.assign_shards(many, shards=4, slots=512).collect()
    texts = {r["doc_id"]: r["text"] for r in many.collect()}
    assert len(rows) == len(texts)
    for shard in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == "same text"}) == 1
    for r in rows:
        raw = texts[r["doc_id"]]
        assert r["size"] == len((raw or "").encode()) + 16
        assert r["text_crc32"] == (None if raw is None else zlib.crc32(raw.encode()))


def test_smallest_capacity():
    assert sharding.cuts([5, 5, 5, 5], 2) == [2]
    assert sharding.cuts([9, 1, 1, 1, 9], 3) == [1, 4]
    assert sharding.cuts([3], 4) == []
    assert sharding.cuts([1, 50, 30, 30], 3) == [2, 3]


@pytest.mark.parametrize("at", [0, 700, 2000])
def test_a_large_group_leaves_the_other_shards_even(at):
    sizes = [1] * 2000
    sizes.insert(at, 1000)
    starts = [0, *sharding.cuts(sizes, 40), len(sizes)]
    shards = sorted(sum(sizes[a:b]) for a, b in zip(starts, starts[1:]))
    assert len(shards) == 40 and shards[-1] == 1000 and shards[0] >= 25 and shards[-2] <= 55


def test_batches_of_long_texts_are_small(spark):
    def work(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    long = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = [r["size"] for r in map_batches(long, work, "size bigint").collect()]
    assert sum(sizes) >= 40_000_000 and max(sizes) < 10_000_000


def test_corpus_keeps_one_of_near_lines_of_short_words(spark):
    # Made-up documents.
    rows = [(1, "to be or not to be is it"), (2, "so we go up to it as ever"), (3, "to be or not to be is he\nand so on we go at last")]
    kept = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: rows[0][1], 2: rows[1][1], 3: "and so on we go at last"}


def test_shuffle_files_go_once_a_step_is_stored(spark):
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option)
    assert stored(spark.range(100).repartition(3, "id")).count() == 100 and spark.conf.get(option) == before


def test_lists_count_as_of_the_fetch(spark):
    changes = spark.createDataFrame([
        ("ads", "Shop.example", "add", "2024-01-10"), ("ads", "shop.example", "remove", "2024-02-01"), ("bad", "x.org/a", "add", "2024-01-01"), ("bad", None, "add", "2024-01-01"),
    ], "list_name string, pattern string, action string, changed_at string").withColumn("changed_at", F.to_timestamp("changed_at"))
    pages = spark.createDataFrame([
        (1, "https://www.shop.example:8080/x?y", "2024-01-09"), (2, "https://www.SHOP.example/x", "2024-01-10"), (3, "http://shop.example", "2024-02-01"),
        (4, "http://x.org/a/b.html", "2025-01-01"), (5, "http://x.org/ab", "2025-01-01"), (6, None, "2025-01-01"), (7, "http://notshop.example/", "2024-01-15"), (8, "", None),
    ], "page_id int, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r["page_id"]: r["lists"] for r in url_lists.evaluate(pages, changes).collect()}
    assert got == {1: [], 2: ["ads"], 3: [], 4: ["bad"], 5: [], 6: [], 7: [], 8: []}
