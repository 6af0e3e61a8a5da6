"""Source readers and payload parsing against plain Python over small files
built here and over the stored sample tables.  Texts, ids and names in the
built files are made up for the test."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import threads, tweets, videos
from sentiflow.sources.files import read_comment_csv, read_profile_files
from sentiflow.sources.tables import read_table


def test_comment_csv_multiline_and_required(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text(
        "﻿comment_id,post_id,comment_text,like_count,reply_count\n"
        'a1,v1,"two\nlines, with ""quotes""",3,0\n'
        "a2,v1,plain,n/a,\n",
        encoding="utf-8",
    )
    df = read_comment_csv(spark, str(path), required=("comment_id", "comment_text"))
    rows = {r["comment_id"]: r for r in df.collect()}
    assert rows["a1"]["comment_text"] == 'two\nlines, with "quotes"'
    assert rows["a2"]["like_count"] == "n/a"
    with pytest.raises(ValueError):
        read_comment_csv(spark, str(path), required=("missing_col",))


def test_profile_files_skip_broken(spark, tmp_path):
    good = {"username": "u1", "user": {"followers": 10, "is_verified": True},
            "posts_with_comments": [{"post": {"id": "p1", "like_count": 5, "images": ["x"]}, "comments": [], "comment_count": 0}],
            "stats": {"total_posts": 1, "total_comments": 0, "scraped_at": "2025-01-01T00:00:00.000001", "is_complete": True}}
    (tmp_path / "u1_full_20250101.json").write_text(json.dumps(good, indent=2))
    (tmp_path / "u2_full_20250101.json").write_text('{"username": "u2", "posts_with_')
    df = read_profile_files(spark, str(tmp_path), "*_full_*.json")
    rows = df.collect()
    assert [r["username"] for r in rows] == ["u1"]
    assert rows[0]["posts_with_comments"][0]["post"]["images"] == ["x"]


def test_comment_pages_against_python(spark, sf_small):
    pages = read_table(spark, sf_small, "comment_api_pages").toPandas()
    targets = read_table(spark, sf_small, "video_targets").toPandas()
    latest = pages.sort_values(["fetched_at", "page_id"]).groupby(["video_id", "page_no"]).tail(1)
    want = {}
    for p in latest.itertuples():
        try:
            doc = json.loads(p.payload)
        except ValueError:
            continue
        for item in doc.get("items", []):
            top = item["snippet"]["topLevelComment"]
            replies = (item.get("replies") or {}).get("comments") or []
            want[top["id"]] = (p.video_id, False, None, top["snippet"].get("likeCount"), len(replies))
            for r in replies[:5]:
                want[r["id"]] = (p.video_id, True, top["id"], r["snippet"].get("likeCount"), 0)
    got = videos.crawl_comments_from_pages(spark, sf_small).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        v = want[r.comment_id]
        assert (r.post_id, bool(r.is_reply), r.parent_comment_id, r.like_count, r.reply_count) == v
    first_tag = {}
    for i, t in enumerate(targets.itertuples()):
        url = (t.url or "").strip()
        vid = None
        if "watch?v=" in url:
            vid = url.split("watch?v=", 1)[1].split("&", 1)[0]
        elif "vids.example/" in url:
            vid = url.split("vids.example/", 1)[1].split("?", 1)[0]
        if url and vid and vid not in first_tag:
            first_tag[vid] = t.tag
    for r in got.itertuples():
        assert r.source_tag == first_tag.get(r.post_id)


def test_target_list_against_python(spark, sf_small):
    targets = read_table(spark, sf_small, "video_targets").toPandas()
    seen = {}
    for i, t in enumerate(targets.itertuples(), start=1):
        url = (t.url or "").strip()
        if url and url not in seen:
            seen[url] = (i, t.tag)
    got = videos.target_video_list(spark, sf_small).toPandas()
    assert {r.url: (r.list_position, r.source_tag) for r in got.itertuples()} == seen


def _py_roots(parent):
    out = {}
    for t in parent:
        seen, cur, depth = {t}, t, 0
        while parent.get(cur) in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        out[t] = (cur, None if cur is None else depth)
    return out


def test_reply_roots_brute_force(spark, sf_small):
    built = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("f", "e"), ("x", "y"), ("y", "x"), ("w", "x")]
    nodes = spark.createDataFrame([(t, p, 1) for t, p in built], "tweet_id string, parent string, likes bigint")
    got = {r["tweet_id"]: r for r in tweets.resolve_roots(nodes).collect()}
    want = _py_roots(dict(built))
    for t, (root, depth) in want.items():
        assert (got[t]["root_id"], got[t]["depth"]) == (root, depth), t
    assert got["f"]["missing_parent"] is True and got["d"]["missing_parent"] is False
    real = tweets.reply_nodes(read_table(spark, sf_small, "tweet_payloads")).toPandas()
    parent = dict(zip(real.tweet_id, real.parent))
    want = _py_roots(parent)
    got = {r["tweet_id"]: (r["root_id"], r["depth"]) for r in tweets.tweet_reply_roots(spark, sf_small).collect()}
    assert got == want


def test_thread_rankings_against_python(spark, sf_small):
    snaps = read_table(spark, sf_small, "profile_snapshots").toPandas()
    snaps["_t"] = snaps.stats.map(lambda s: s["scraped_at"])
    newest = snaps.sort_values(["_t", "source_file"]).groupby("username").tail(1)
    want = {}
    for s in newest.itertuples():
        for p in s.posts_with_comments:
            likes = p["post"]["like_count"] or 0
            cap = 150 if likes > 5000 else 100 if likes > 1000 else 75 if likes > 500 else 50
            ranked = sorted(p["comments"], key=lambda c: (-(c["like_count"] or 0), c["id"]))[:cap]
            for i, c in enumerate(ranked, start=1):
                want[(s.username, p["post"]["id"], i)] = c["id"]
    got = threads.tiered_comment_cap(spark, sf_small).toPandas()
    assert {(r.username, r.post_id, r.rank): r.comment_id for r in got.itertuples()} == want


def test_tweet_normalize_against_python(spark, sf_small):
    import re

    raw = read_table(spark, sf_small, "tweet_payloads").toPandas()
    from sentiflow.functions.text import FILM_HASHTAGS, FILM_KEYWORDS, MUSIC_HASHTAGS, MUSIC_KEYWORDS

    kept = []
    for r in raw.itertuples():
        text = next((t for t in (r.rawContent, r.renderedContent, r.content) if t), None)
        tid = r.id or r.tweetId
        if not tid or not text or (r.lang and r.lang != "en"):
            continue
        non_ws = re.sub(r"\s", "", text)
        if not non_ws or len(re.findall(r"[a-zA-Z]", text)) / len(non_ws) < 0.7:
            continue
        low, tags = text.lower(), [h.lower() for h in re.findall(r"#\w+", text)]
        f = sum(k in low for k in FILM_KEYWORDS) + sum(h in tags for h in FILM_HASHTAGS)
        m = sum(k in low for k in MUSIC_KEYWORDS) + sum(h in tags for h in MUSIC_HASHTAGS)
        cat = "film" if f > m and f > 0 else "music" if m > f else None
        if cat:
            kept.append((tid, r.fetched_at, r.likeCount, cat, text))
    best = {}
    for tid, fetched, likes, cat, text in kept:
        if tid not in best or (fetched, likes) > best[tid][:2]:
            best[tid] = (fetched, likes, cat, text)
    got = tweets.tweet_normalize(spark, sf_small).toPandas()
    assert got.tweet_id.is_unique
    assert {r.tweet_id: (r.entertainment_category, r.comment_text, r.like_count) for r in got.itertuples()} == {
        k: (v[2], v[3], v[1]) for k, v in best.items()
    }


def test_search_page_links_first_seen_distinct_capped(spark):
    from sentiflow.plans import videos

    # Made-up search-result markup: repeated ids, a too-short id, a null page.
    html = ('{"videoId":"AAAAAAAAAAA"} x {"videoId":"BBBBBBBBBBB"} {"videoId":"AAAAAAAAAAA"} '
            '{"videoId":"short"} {"videoId":"C_C-CCCCCCC"}')
    pages = spark.createDataFrame([(1, html), (2, None), (3, "no results")], "page_id bigint, html string")
    got = {r["page_id"]: r for r in videos.search_page_links(pages, n=2).collect()}
    assert got[1]["video_ids"] == ["AAAAAAAAAAA", "BBBBBBBBBBB"]
    assert got[1]["video_urls"] == [videos.WATCH_URL_PREFIX + "AAAAAAAAAAA", videos.WATCH_URL_PREFIX + "BBBBBBBBBBB"]
    assert got[2]["video_ids"] == [] and got[3]["video_urls"] == []
    full = videos.search_page_links(pages, n=50).where("page_id = 1").first()
    assert full["video_ids"] == ["AAAAAAAAAAA", "BBBBBBBBBBB", "C_C-CCCCCCC"]
