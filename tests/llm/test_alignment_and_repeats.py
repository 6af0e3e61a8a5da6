"""Token alignment, repeated passages and hard negatives against plain readings
of what they promise, on small rows that are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sentiflow.llm import hard_negatives, substring_dedup, token_alignment
from sentiflow.llm.queries import PIECES_FILE, read_vocabulary


def _passages(rows):
    """Words that no earlier run of 20 words holds, per doc_id."""
    seen, kept = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        kept[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return kept


def _documents():
    draw = random.Random(4)

    def words(n):
        return " ".join(draw.choice("abcdefghijklmnopq") + str(draw.randrange(9)) for _ in range(n))

    common, rare = words(60), words(20)
    rows = [(i, f"{words(draw.randrange(30))}\n{common if i % 2 else rare} {words(draw.randrange(30))}") for i in range(120)]
    # Pieces of the common passage that are just long enough, or too short.
    rows += [(200 + i, " ".join(common.split()[i : i + 15 + i % 8]) + " x " + words(3)) for i in range(40)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "la " * 500), (304, common), (None, common), (305, "é ü " * 30)]
    return rows


@pytest.mark.parametrize("block", [substring_dedup.BLOCK_WORDS, 50])
def test_passages_go_but_the_first(spark, monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", block)
    rows = _documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int").repartition(7)
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_passages(docs).collect()}
    want = _passages(rows)
    assert {i: (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) for i in want} == want
    assert got[None]["n_removed"] == 0 and got[None]["n_words"] == 60
    texts = {i: (t or "").encode().split() for i, t in rows}
    for row in got.values():
        for f in row["factors"]:
            own, source = texts[row["doc_id"]], texts[f["source_id"]]
            assert own[f["start"] : f["start"] + f["length"]] == source[f["source_start"] : f["source_start"] + f["length"]]
            assert (f["source_id"], f["source_start"]) < (row["doc_id"], f["start"])
        assert sum(f["length"] for f in row["factors"]) == row["n_removed"]


def test_a_hot_seed_is_settled_within_each_block():
    keys = np.zeros(1000, np.uint64)
    block = substring_dedup.settled(keys, np.arange(1000, dtype=np.uint64), np.arange(1000), np.zeros(1000, int), np.ones(1000, int))
    assert block.num_rows == 1000 and np.count_nonzero(block.column("key").to_numpy() == 0) == substring_dedup.SEED_PHRASES


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id int, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in substring_dedup.drop_repeated_passages(docs).collect()) == [(1, 0), (1, 0), (2, 50)]


@pytest.fixture(scope="module")
def vocabularies():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return read_vocabulary(), file.read()


def _links(text, ranks, model):
    """Groups and links of one text, found from the tokens' byte ranges."""
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = {i: token for token, i in ranks.items()}
    raw, sides = f" {text}".encode(), []
    for ids, read in (
        (first.encode(f" {text}", add_special_tokens=False).ids, names.get),
        (second.encode(text), lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()),
    ):
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at := at + len(read(i))))
        if not text or b"".join(map(read, ids)) != raw:
            return [], []
        sides.append(spans)
    a, b = sides
    groups, start = [], 0
    for end in sorted({s[2] for s in a} & {s[2] for s in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in sides))
        start = end
    return groups, [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]


def test_alignment_equals_overlapping_byte_ranges(spark, vocabularies):
    texts = [
        "The quick brown foxes jumped.", "Überraschend günstige Straßenbahnfahrkarten", "the  double  spaces \n and\n lines\t", " leading", "你好 世界 🙂", "a ▁ b",
        "<|endoftext|> and <s> are text", None, "", " ", "aaaaaaaaa aaaaaaaaa", "x y z ½", "naïve café " * 40, "The quick brown foxes jumped.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, pairs string")
    rows = token_alignment.link_tokens(docs, *vocabularies)
    groups = {r["doc_id"]: r["groups"] for r in rows.collect()}
    found = {r["doc_id"]: r for r in token_alignment.count_links(rows).collect()}
    want = [_links(t or "", *vocabularies) for t in texts]
    held = Counter(pair for _, links in want for pair in set(links))
    most = {a: max(n for (b, _), n in held.items() if a == b) for a, _ in held}
    assert len(found) == len(texts) and not want[5][0]
    for i, (own, links) in enumerate(want):
        row = found[i]
        assert groups[i] == ";".join(own) and row["n_groups"] == len(own)
        assert (row["n_links"], row["count_sum"], row["n_best"]) == (len(links), sum(held[p] for p in links), sum(held[p] == most[p[0]] for p in links))


def test_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ROWS", 4)
    draw = np.random.default_rng(8)
    middles = draw.normal(size=(6, 5))
    rows = [(i, int(draw.integers(3)), (middles[i % 6] + draw.normal(size=5) / 3).round(2).tolist()) for i in range(500)]
    rows += [(i, i % 2, [0.5, 0.25, 0.0, 0.5, 0.25]) for i in range(500, 900)] + [(900, 1, [0.0] * 5), (910, 7, [1.0] * 5)]
    odd = [(1000, 1, None), (1010, None, [1.0] * 5), (1020, 1, [float("nan")] * 5), (None, 1, [1.0] * 5), (1030, 1, []), (1040, 2, [1.0, None]), rows[3], rows[10], (1050, 1, [3.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, score int").repartition(5)
    points, labels, ids = np.floor(256 * np.array([r[2] for r in rows])), np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (points @ points[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            far = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want |= {(int(ids[a]), int(ids[p]), n + 1, int(ids[i]), int(scores[p]), int(scores[i])) for n, i in enumerate(far)}
    for block in (7, 1000):
        got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_rows=block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_empty_tables(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert substring_dedup.drop_repeated_passages(none).count() == 0
    assert token_alignment.count_links(token_alignment.link_tokens(none, *vocabularies)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>"), F.lit(True)).count() == 0
