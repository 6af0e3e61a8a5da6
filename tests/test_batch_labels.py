"""Batch labeling: payloads and reply fallbacks on rows built here (reply
texts are made up for the test)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sentiflow.plans import labeling


def _features(spark, n, blank=()):
    rows = [(i, None if i in blank else f"text {i} ", i % 7) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "row_id bigint, comment_text string, like_count bigint")


def _replies(spark, rows):
    return spark.createDataFrame(rows, "reply_id bigint, model string, row_ids array<bigint>, received_at timestamp, body string")


def _res(*items):
    return "Sure: " + json.dumps({"results": list(items)}) + " done"


def test_fallbacks(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    feats = _features(spark, 300, blank={2})
    replies = _replies(spark, [
        # batch 1: rows 1, 3..5 sent; 4 missing from a good reply; duplicate index 5, last wins; score clipped
        (1, "batch", [1, 3, 4, 5], t0, _res({"row_index": 1, "sentiment_label": "Positive", "sentiment_score": 1.4},
                                              {"row_index": 3, "sentiment_label": "negative", "sentiment_score": "0.25"},
                                              {"row_index": 5, "sentiment_label": "neutral", "sentiment_score": 0.1},
                                              {"row_index": 5, "sentiment_label": "negative", "sentiment_score": 0.9},
                                              "not an object", {"row_index": 2.0, "sentiment_label": "bad"})),
        # batch 2: an invalid label fails the whole batch; a later retry of other rows is fine
        (2, "batch", [101, 102], t0, _res({"row_index": 101, "sentiment_label": "mixed", "sentiment_score": 0.5},
                                          {"row_index": 102, "sentiment_label": "neutral", "sentiment_score": 0.5})),
        # batch 3: an older reply for the same rows is superseded by the newer one
        (3, "batch", [201, 202], t0, "no json here"),
        (4, "batch", [201, 202], t0 + dt.timedelta(minutes=1), _res({"row_index": 201, "sentiment_label": "neutral", "sentiment_score": 0.7})),
    ])
    got = {r["row_id"]: r for r in labeling.label_batches(feats, replies).collect()}
    assert (got[1]["sentiment_label"], got[1]["sentiment_score"], got[1]["status"]) == ("positive", 1.0, "labeled")
    assert got[2]["status"] == "blank" and got[2]["sentiment_label"] == "neutral"
    assert (got[3]["sentiment_label"], got[3]["sentiment_score"]) == ("negative", 0.25)
    assert got[4]["status"] == "missing" and got[4]["sentiment_score"] == 0.0
    assert (got[5]["sentiment_label"], got[5]["sentiment_score"]) == ("negative", 0.9)
    assert got[101]["status"] == "failed" and got[102]["status"] == "failed"
    assert got[201]["status"] == "labeled" and got[202]["status"] == "missing"
    assert got[6]["status"] == "missing"
    assert len(got) == 300


def test_payloads(spark):
    feats = _features(spark, 250, blank={1, 150})
    out = {r["batch_no"]: r for r in labeling.batch_payloads_of(feats).collect()}
    assert sorted(out) == [0, 1, 2]
    items = json.loads(out[1]["payload"])
    assert [x["row_index"] for x in items] == list(range(101, 150)) + list(range(151, 201))
    assert items[0]["comment_text"] == "text 101" and items[0]["like_count"] == 101 % 7
    assert out[1]["row_ids"] == [x["row_index"] for x in items]


def test_even_split_sizes(spark):
    feats = _features(spark, 7)
    parts = labeling.split_parts(feats, 3).toPandas().sort_values("row_id")
    assert parts.groupby("part_no").size().tolist() == [3, 2, 2]
    assert parts.part_no.tolist() == [1, 1, 1, 2, 2, 3, 3]
    assert parts.row_in_part.tolist() == [1, 2, 3, 1, 2, 1, 2]
    few = labeling.split_parts(_features(spark, 2), 5).toPandas()
    assert sorted(few.part_no) == [1, 2]


def test_rerun_skips_written_batches(spark, tmp_path, sf_small):
    out = str(tmp_path / "labels")
    first = labeling.write_batch_labels(spark, sf_small, out)
    second = labeling.write_batch_labels(spark, sf_small, out)
    assert first > 0 and second == 0
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("row_id").distinct().count() == first


def test_cascade_prompts_blocks_and_context(spark):
    # Made-up feature rows: a blank and a null comment, a missing title and query.
    rows = [
        (1, "great song", "Live at the park", "indie pick"),
        (2, "   ", "Live at the park", "indie pick"),
        (3, None, None, None),
        (4, "meh", None, None),
        (6, "second batch", "Trailer", "film trailer"),
    ]
    features = spark.createDataFrame(rows, "row_id bigint, comment_text string, title_youtube string, source_query string")
    got = {r["batch_no"]: r for r in labeling.cascade_prompts_of(features).collect()}
    assert sorted(got) == [0, 1]
    assert got[0]["row_ids"] == [1, 4] and got[1]["row_ids"] == [6]
    prompt = got[0]["prompt"]
    assert prompt.startswith(labeling.PROMPT_HEADER + "\n\n")
    body = prompt[len(labeling.PROMPT_HEADER) + 2:].split("\n")
    assert body == [
        "--- Comment 1 ---", "Comment: great song", "Video Title: Live at the park", "Context: indie pick",
        "--- Comment 2 ---", "Comment: meh", "Video Title: N/A", "Context: N/A",
    ]


def test_cascade_prompts_cover_the_stored_fast_batches(spark, sf_small):
    prompts = labeling.cascade_batch_prompts(spark, sf_small).select("batch_no", F.col("row_ids").alias("sent"))
    fast = spark.read.parquet(f"{sf_small}/model_replies.parquet").where(F.col("model") == "fast")
    fast = fast.select(labeling.batch_number(F.col("row_ids")[0], labeling.CASCADE_BATCH_SIZE).alias("batch_no"), "row_ids")
    joined = fast.join(prompts, "batch_no", "left").collect()
    assert joined and all(r["sent"] is not None and set(r["row_ids"]) <= set(r["sent"]) for r in joined)


def _parts_by_hand(ids, n, first_n, clamp):
    ids = sorted(ids)[: first_n if first_n is not None else None]
    k = min(n, len(ids)) if clamp else n
    out, start = {}, 0
    if not ids:
        return out
    q, r = divmod(len(ids), k)
    for part in range(k):
        size = q + 1 if part < r else q
        for j, rid in enumerate(ids[start:start + size]):
            out[rid] = (part + 1, j + 1)
        start += size
    return out


def test_part_split_sample_and_clamp_by_hand(spark):
    for ids in ([], [3, 9, 10, 11, 40, 41, 77], list(range(5, 65, 5))):
        features = spark.createDataFrame([(i,) for i in ids], "row_id bigint")
        for n in (3, 5, 9):
            for first_n in (None, 4):
                for clamp in (False, True):
                    got = {r["row_id"]: (r["part_no"], r["row_in_part"]) for r in labeling.split_parts(features, n, first_n, clamp).collect()}
                    assert got == _parts_by_hand(ids, n, first_n, clamp), (ids, n, first_n, clamp)
