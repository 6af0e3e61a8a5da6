"""The cleaner's column expressions against a plain-Python statement of the
same rules, over every comment of the stored sample tables plus edge rows."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.plans import comments
from sentiflow.sources.tables import read_table

URL = re.compile(r"http[s]?://(?:[a-zA-Z]|[0-9]|[$-_@.&+]|[!*\(\),]|(?:%[0-9a-fA-F][0-9a-fA-F]))+")
VI = "[" + text.VIETNAMESE_LETTERS + "]"


def py_clean(t):
    if t is None or (isinstance(t, float) and math.isnan(t)) or t == "":
        return ""
    t = str(t).strip()
    t = URL.sub("", t)
    t = re.sub(r"@\w+", "", t)
    t = re.sub(r"#\w+", "", t)
    t = re.sub(r"\s+", " ", t)
    return t.strip()


def py_lang(t):
    if not t:
        return "unknown"
    low = t.lower()
    if len(re.findall(VI, low)) > 2 or any(w in low for w in text.VIETNAMESE_MARKER_WORDS):
        return "vi"
    return "en"


def py_stop(t, lang):
    if not t:
        return ""
    if lang not in text.STOP_WORDS:
        return t
    return " ".join(w for w in t.lower().split() if w not in text.STOP_WORDS[lang])


def py_int(v):
    if v is None:
        return None
    s = str(v).strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


EDGE_ROWS = [
    ("e1", "Video này hay quá! 👍👍👍 @username #trending https://example.com", "3", "0"),
    ("e2", "This is amazing! Love it so much ❤️❤️❤️", "1", "1"),
    ("e3", "Tôi rất thích video này, cảm ơn bạn đã chia sẻ!", "0", "0"),
    ("e4", "", "0", "0"),
    ("e5", "my school days", "2", "0"),
    ("e6", "Best ever<br>https://x.com/a<br>wow great", "5", "0"),
    ("e7", "a@b #c_d1 ２ x", "-4", "0"),
    ("e8", "   ", "0", "0"),
    ("e9", None, "0", "0"),
    ("e10", " tab\there　wide​zero ", " 7 ", "0"),
    ("e11", "bad count", "1.2K", "0"),
    ("e12", "null reply", "3", None),
    ("e13", "https://a.b/x#frag~rest", "n/a", "1"),
]


def _edge_frame(spark):
    return spark.createDataFrame(EDGE_ROWS, "comment_id string, comment_text string, like_count string, reply_count string").withColumn(
        "post_id", F.lit("v")
    )


def _check(pdf):
    for row in pdf.itertuples():
        likes, replies = py_int(row.raw_likes), py_int(row.raw_replies)
        if likes is None or replies is None:
            assert row.comment_text == row.raw_text or (row.raw_text is None and row.comment_text is None)
            assert row.language is None and row.is_valid is None and pd.isna(row.text_length)
            continue
        c = py_clean(row.raw_text)
        lang = py_lang(c)
        assert row.comment_text == c, (row.comment_id, row.comment_text, c)
        assert row.language == lang, row.comment_id
        assert row.comment_text_clean == py_stop(c, lang), row.comment_id
        assert row.text_length == len(c)
        assert row.word_count == len(c.split())
        assert row.is_valid == (len(c) > 0)
        assert row.like_count == max(0, likes) and row.reply_count == max(0, replies)


def _run(df):
    raw = df.select(
        "comment_id",
        "post_id",
        F.col("comment_text").alias("raw_text"),
        F.col("like_count").alias("raw_likes"),
        F.col("reply_count").alias("raw_replies"),
        "comment_text",
        "like_count",
        "reply_count",
    )
    return comments.clean_comments(raw).toPandas()


def test_edge_rows(spark):
    pdf = _run(_edge_frame(spark))
    _check(pdf)
    by_id = pdf.set_index("comment_id")
    assert by_id.loc["e1", "comment_text"] == "Video này hay quá! 👍👍👍"
    assert by_id.loc["e1", "language"] == "en"
    assert by_id.loc["e5", "language"] == "vi"
    assert by_id.loc["e6", "comment_text"] == "Best ever<br> great"
    assert by_id.loc["e7", "comment_text"] == "a ２ x" and by_id.loc["e7", "like_count"] == 0
    assert by_id.loc["e4", "language"] == "unknown" and not by_id.loc["e4", "is_valid"]
    assert pd.isna(by_id.loc["e11", "language"])


def test_whole_sample_table(spark, sf_small):
    _check(_run(read_table(spark, sf_small, "video_comments")))


def test_cleaning_report_counts(spark, sf_small):
    cleaned = comments.clean_comments(read_table(spark, sf_small, "video_comments"))
    rep = comments.cleaning_report(cleaned).first()
    pdf = cleaned.select("is_valid", "language").toPandas()
    assert rep["total"] == len(pdf)
    assert rep["valid"] == int(pdf.is_valid.eq(True).sum())
    assert rep["valid"] + rep["invalid"] + int(pdf.is_valid.isna().sum()) == rep["total"]
    assert rep["vi"] + rep["en"] + rep["unknown"] == int(pdf.language.notna().sum())
