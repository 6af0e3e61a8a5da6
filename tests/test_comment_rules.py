"""Comment and labeling rules on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.plans import cascade, comments, labeling
from sentiflow.sources.files import read_comment_csv


def test_a_very_long_link_is_removed(spark):
    link = "https://example.com/" + "a%20B(" * 10_000
    df = spark.createDataFrame([(f"see {link} now",)], "comment_text string")
    assert df.select(text.clean_text("comment_text")).first()[0] == "see now"


def _comments(spark, folder, rows):
    columns = "comment_id string, post_id string, comment_text string, like_count string, reply_count string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/video_comments.parquet")


def test_spam_and_keep_rules_ignore_bad_counts(spark, tmp_path):
    good = "I love this film and will watch it again with my whole family"
    _comments(spark, tmp_path, [("a", "v", good, "1.2K", None), ("b", "v", "first!", "1", "0"), ("c", "v", None, "1", "0")])
    flags = {r["comment_id"]: r for r in comments.spam_comment_flags(spark, str(tmp_path)).collect()}
    assert not flags["a"]["is_spam"] and flags["a"]["word_count"] == 13
    assert "spam_phrase" in flags["b"]["spam_reasons"] and "too_short" in flags["b"]["spam_reasons"]
    assert flags["c"]["is_spam"]
    assert [r["comment_id"] for r in comments.keep_rule_filter(spark, str(tmp_path)).collect()] == ["a"]


def _reply(number, model, rows, body):
    return number, model, rows, dt.datetime(2025, 1, 1, 0, number), json.dumps(body)


def _tables(spark, folder, replies):
    features = spark.createDataFrame([(1, "good"), (2, "bad"), (3, " ")], "row_id bigint, comment_text string")
    features.write.mode("overwrite").parquet(f"{folder}/feature_rows.parquet")
    schema = "reply_id bigint, model string, row_ids array<bigint>, received_at timestamp, body string"
    spark.createDataFrame(replies, schema).write.mode("overwrite").parquet(f"{folder}/model_replies.parquet")


def _batch(row, label):
    return {"results": [{"row_index": row, "sentiment_label": label, "sentiment_score": 0.9}]}


def test_batch_labels_are_stored_once_answered(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    _tables(spark, source, [_reply(1, "batch", [1], _batch(1, "positive"))])
    assert labeling.write_batch_labels(spark, source, out) == 2
    _tables(spark, source, [_reply(1, "batch", [1], _batch(1, "positive")), _reply(2, "batch", [2], _batch(2, "negative"))])
    assert labeling.write_batch_labels(spark, source, out) == 1
    assert labeling.write_batch_labels(spark, source, out) == 0
    stored = {r["row_id"]: r["sentiment_label"] for r in spark.read.parquet(out).collect()}
    assert stored == {1: "positive", 2: "negative", 3: "neutral"}


def test_a_row_of_two_batches_takes_the_latest_reply(spark, tmp_path):
    _tables(spark, tmp_path, [_reply(1, "batch", [1, 2], _batch(1, "positive")), _reply(2, "batch", [1], _batch(1, "negative"))])
    rows = labeling.batch_sentiment_labels(spark, str(tmp_path)).where(F.col("row_id") == 1).collect()
    assert [(r["sentiment_label"], r["status"]) for r in rows] == [("negative", "labeled")]


def _answer(label, sure):
    rest = (1 - sure) / 2
    return [{"label": label, "confidence": {k: sure if k == label else rest for k in ("positive", "neutral", "negative")}}]


def test_cascade_rows_are_stored_once_decided(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    fast = _reply(1, "fast", [1], _answer("positive", 0.5))
    _tables(spark, source, [fast])
    assert cascade.write_cascade_output(spark, source, out) == 0
    _tables(spark, source, [fast, _reply(2, "second", [1], _answer("negative", 0.95))])
    assert cascade.write_cascade_output(spark, source, out) == 1
    assert cascade.write_cascade_output(spark, source, out) == 0
    assert spark.read.parquet(out).first()["final_label"] == "negative"


def test_crawler_csv_with_more_columns(spark, tmp_path):
    path = tmp_path / "part.csv"
    path.write_text('comment_id,comment_text,source_tag\na,"two\nlines",x\nb,one,y\n')
    rows = read_comment_csv(spark, str(path), required=("comment_id", "comment_text")).orderBy("file_row").collect()
    assert [(r["comment_id"], r["source_tag"], r["file_row"]) for r in rows] == [("a", "x", 1), ("b", "y", 2)]
