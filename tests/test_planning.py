"""Crawl coverage, recheck requests and platform sentiment on small tables made
up for these tests, and against plain-Python readings of the stored tables."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

from sentiflow.plans import labeling, planning, threads, tweets


def stored(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_crawl_coverage_counts_each_stored_comment_once(spark, sf_small):
    rows = planning.crawl_coverage(spark, sf_small).collect()
    own = {}
    for row in stored(sf_small, "video_comments"):
        own.setdefault(row["post_id"], set()).add(row["comment_id"])
    assert len({r.video_id for r in rows}) == len(rows) > 0
    for row in rows:
        assert row.stored >= len(own.get(row.video_id, ()))
        assert row.coverage is None if not row.reported or row.reported < 0 else row.coverage == row.stored / row.reported


def test_recheck_requests_leave_out_rows_without_text(spark):
    columns = "part_file string, row_index int, comment_id string, like_count string, comment_text string"
    rows = [
        ("a_labeled_part_1.csv", 1, "x", "3", "good  song https://vids.example/abc"),
        ("a_labeled_part_1.csv", 2, None, "n/a", "@someone nice"),
        ("a_labeled_part_1.csv", 3, "y", "1", "#tag"),
        ("a_labeled_part_1.csv", 101, "z", None, "last"),
        ("a_recheck_part_1.csv", 1, "x", "3", "not sent"),
    ]
    parts = spark.createDataFrame(rows, columns)
    sent = {r.batch_no: r for r in labeling.recheck_payloads_of(parts).collect()}
    assert {n: r.row_indexes for n, r in sent.items()} == {0: [1, 2], 1: [101]}
    assert json.loads(sent[0].payload) == [
        {"row_index": 1, "comment_id": "x", "like_count": 3, "comment_text": "good song"},
        {"row_index": 2, "comment_id": "", "like_count": 0, "comment_text": "nice"},
    ]
    assert [(r.row_index, r.sentiment_label, r.sentiment_score) for r in labeling.unsent_recheck_labels(parts).collect()] == [(3, "neutral", 0.0)]


def test_platform_sentiment_covers_every_labeled_item(spark, sf_small):
    first = {}
    parts = [dict(r, platform="YouTube") for r in stored(sf_small, "label_parts")] + stored(sf_small, "social_label_parts")
    for row in sorted(parts, key=lambda r: (r["part_file"], r["row_index"])):
        if "_labeled_part_" in row["part_file"] and row["comment_id"]:
            first.setdefault((row["platform"], row["comment_id"]), row)

    def failed(row):
        try:
            return row["sentiment_label"] == "neutral" and float(row["sentiment_score"]) == 0
        except (TypeError, ValueError):
            return False

    want = {}
    for (platform, _), row in first.items():
        if row["sentiment_label"] and not failed(row):
            want[platform, row["sentiment_label"]] = want.get((platform, row["sentiment_label"]), 0) + 1
    got, shares, dated = {}, {}, set()
    for row in planning.platform_sentiment_by_month(spark, sf_small).collect():
        key = row.platform, row.sentiment_label
        got[key] = got.get(key, 0) + row["items"]
        shares[row.platform, row.month] = shares.get((row.platform, row.month), 0) + row.share
        dated |= {row.platform} if row.month else set()
    assert got == want
    assert all(abs(share - 1) < 1e-9 for share in shares.values())
    assert dated == {"YouTube", "Twitter", "Threads"}


def test_searches_without_videos(spark):
    pages = spark.createDataFrame(
        [(1, "t", "a", "q", '"videoId":"abcdefghijk"'), (2, "t", "a", "q", ""), (3, "t", "b", "r", None)],
        "page_id long, tag string, artist string, query string, html string",
    )
    assert [tuple(r) for r in planning.searches_without_videos(pages).collect()] == [("t", "b", "r")]


def test_release_is_split_per_label_and_names_no_author(spark, sf_small):
    release = planning.sentiment_dataset_release(spark, sf_small)
    assert not {"author_name", "author_id"} & set(release.columns)
    rows = release.collect()
    assert len({r.comment_id for r in rows}) == len(rows) > 0
    for label in ("positive", "neutral", "negative"):
        splits = [r.split for r in rows if r.sentiment_label == label]
        assert abs(splits.count("test") - 0.2 * len(splits)) <= 1
    assert {(r.comment_id, r.split) for r in rows} == {(r.comment_id, r.split) for r in planning.sentiment_dataset_release(spark, sf_small).collect()}
    assert all(10 <= r.text_length == len(r.comment_text) <= 1000 for r in rows)


def test_stored_pages_give_each_post_once(spark, sf_small):
    posts = threads.thread_page_datasets(spark, sf_small).collect()
    shown = set()
    for page in stored(sf_small, "thread_site_pages"):
        shown |= set(re.findall(r'"post":\{"pk":"[0-9]+","id":"([^"]+)"', page["html"]))
    assert len(posts) == len({p.id for p in posts}) > 0
    assert {p.id for p in posts} <= shown


def test_tweet_text_may_hold_blocks(spark):
    # Markup made up for this test.
    html = '<article><div data-testid="tweetText" lang="en"><span>one </span><div><div>two</div></div> three</div><div>not this</div></article>'
    rows = tweets.parse_tweet_markup(spark.createDataFrame([(1, html), (2, "<article><div>none</div></article>")], "markup_id long, html string")).collect()
    assert [(r.markup_id, r.text) for r in rows] == [(1, "one two three")]
