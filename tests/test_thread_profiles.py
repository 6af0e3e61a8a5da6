"""Profiles from stored pages against a plain reading of the same pages."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import thread_profiles
from sentiflow.sources.tables import read_table


def _values(node, key):
    if isinstance(node, dict):
        for k, v in node.items():
            if k == key:
                yield v
            yield from _values(v, key)
    elif isinstance(node, list):
        for v in node:
            yield from _values(v, key)


def _profiles(pages):
    users, posts, comments = {}, defaultdict(set), defaultdict(set)
    for page in pages:
        for number, script in enumerate(re.findall(r"(?s)<script(?=[^>]*\sdata-sjs)[^>]*>(.*?)</script>", page["html"])):
            try:
                doc = json.loads(script)
            except ValueError:
                continue
            if '"ScheduledServerJS"' not in script:
                continue
            user = next(_values(doc, "user"), None) if '"follower_count"' in script else None
            if user and user.get("username") is not None:
                users.setdefault(user["username"], []).append((page["fetched_at"], page["page_id"], number, user))
            lists = [[(i.get("post") or {}) for i in items if i] for items in _values(doc, "thread_items")]
            if not lists:
                continue
            main = lists[0][-1:] if "/post/" in page["url"] else [post for items in lists for post in items]
            for post in main:
                posts[(post.get("user") or {}).get("username")].add(post.get("id"))
            if "/post/" in page["url"]:
                comments[(main[0].get("user") or {}).get("username")] |= {post.get("id") for items in lists[1:] for post in items}
    rows = {}
    for name, seen in users.items():
        u = max(seen, key=lambda s: s[:3])[3]
        links, pictures = u.get("bio_links"), u.get("hd_profile_pic_versions")
        rows[name] = (
            u.get("full_name"), u.get("biography"), u.get("follower_count"), u.get("is_verified"), u.get("text_post_app_is_private"), pictures[-1]["url"] if pictures else None,
            None if links is None else [link["url"] for link in links], len(posts[name] - {None}), len(comments[name] - {None}),
        )
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_equal_a_plain_reading(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    want = _profiles(read_table(spark, base, "thread_site_pages").collect())
    got = {r["username"]: tuple(r)[1:] for r in thread_profiles.thread_profiles_from_pages(spark, base).select(
        "username", "full_name", "bio", "followers", "is_verified", "is_private", "profile_pic", "bio_links", "posts", "comments").collect()}
    assert got == want and len(got) > 3
    thread_profiles.write_thread_profiles(spark, base, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == len(want)
    comments = spark.read.parquet(str(tmp_path / "comments"))
    assert comments.where(F.col("main_post_id").isNotNull()).count() > 0


def test_the_first_user_counts_at_any_depth(spark):
    # Made up for the test: two users in one dataset, the deeper one first.
    dataset = {"ScheduledServerJS": [{"a": [{"user": {"username": "first", "follower_count": 3}}], "user": {"username": "second"}}]}
    page = f'<script type="application/json" data-sjs>{json.dumps(dataset)}</script><script data-sjs>{{"ScheduledServerJS", "follower_count": </script>'
    pages = spark.createDataFrame([(1, "https://x/@first", page)], "page_id bigint, url string, html string").withColumn("fetched_at", F.current_timestamp())
    (row,) = thread_profiles.profiles(pages).collect()
    assert (row["username"], row["followers"], row["bio_links"]) == ("first", 3, None)
