"""Profiles of the thread site, rebuilt from stored pages.

A profile page embeds its user in one dataset and posts in others; a post page
embeds the post and its comments.  The newest page of a profile says what it
looks like now, and all pages together which of its posts and comments were
collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.dedupe import keep_extreme
from sentiflow.plans.threads import page_items, page_scripts
from sentiflow.sources.tables import read_table

_URL = "array<struct<url: string>>"
USER = (
    "username string, full_name string, biography string, follower_count bigint, is_verified boolean, "
    f"text_post_app_is_private boolean, hd_profile_pic_versions {_URL}, bio_links {_URL}"
)


def _first_user_fn():
    """The first value under the key 'user' of each dataset, in the order of its
    text and at any depth, as JSON.  Built as a closure so that it travels to
    the Python workers by value."""

    def first_user(doc):
        ahead = [(None, doc)]
        while ahead:
            key, value = ahead.pop()
            if key == "user":
                return value
            if isinstance(value, dict):
                ahead.extend(reversed(value.items()))
            elif isinstance(value, list):
                ahead.extend((None, v) for v in reversed(value))
        return None

    def work(batches):
        import json

        import pandas as pd

        for pdf in batches:
            users = []
            for script in pdf["script"]:
                try:
                    users.append(json.dumps(first_user(json.loads(script))))
                except ValueError:
                    users.append(None)
            yield pd.DataFrame({"page_id": pdf["page_id"], "dataset": pdf["dataset"], "user": users})

    return work


def profiles(pages: DataFrame) -> DataFrame:
    """One row per username: its profile as the page fetched last shows it (then
    the greatest page_id, then the later dataset)."""
    scripts = page_scripts(pages).where(F.col("script").contains('"follower_count"'))
    users = scripts.mapInPandas(_first_user_fn(), "page_id bigint, dataset int, user string")
    users = users.select("page_id", "dataset", F.from_json("user", USER).alias("u")).join(pages.select("page_id", "fetched_at"), "page_id")
    pictures = F.col("u.hd_profile_pic_versions")
    found = users.where("u.username is not null").select(
        "fetched_at", "page_id", "dataset", "u.username", "u.full_name", F.col("u.biography").alias("bio"), F.col("u.follower_count").alias("followers"), "u.is_verified",
        F.col("u.text_post_app_is_private").alias("is_private"), F.get(pictures, F.size(pictures) - 1)["url"].alias("profile_pic"), F.col("u.bio_links.url").alias("bio_links"),
    )
    latest = keep_extreme(found, ["username"], [F.col("fetched_at"), F.col("page_id"), F.col("dataset")], tiebreak=[])
    return latest.drop("fetched_at", "page_id", "dataset")


def posts_and_comments(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(username, id) of every post, and (username, main_post_id, id) of every
    comment with its main post and that post's author, each once.

    On a post's page, the last item of a dataset's first list is the post and
    the other lists hold comments; items of any other page are posts."""
    items = page_items(pages).select("page_id", "dataset", "thread_index", "last_item", F.col("t.post.id").alias("id"), F.col("t.post.user.username").alias("username"))
    items = items.join(pages.select("page_id", F.coalesce(F.col("url").contains("/post/"), F.lit(False)).alias("of_post")), "page_id")
    main = items.where("of_post and thread_index = 0 and last_item")
    posts = items.where("not of_post").unionByName(main).where("id is not null").select("username", "id").distinct()
    comments = items.where("of_post and thread_index > 0 and id is not null").select("page_id", "dataset", "id")
    comments = comments.join(main.select("page_id", "dataset", "username", F.col("id").alias("main_post_id")), ["page_id", "dataset"])
    return posts, comments.select("username", "main_post_id", "id").distinct()


def with_collected(found: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Profiles with the numbers of their posts and comments."""
    # A comment that several posts' pages show counts once.
    sizes = [rows.select("username", "id").distinct().groupBy("username").agg(F.count("*").alias(name)) for name, rows in (("posts", posts), ("comments", comments))]
    for size in sizes:
        found = found.join(size, "username", "left")
    return found.fillna(0, ["posts", "comments"])


def thread_profiles_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table, with what was collected of each profile."""
    pages = read_table(spark, base_dir, "thread_site_pages")
    return with_collected(profiles(pages), *posts_and_comments(pages))


def write_thread_profiles(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the profile table to `out_dir/profiles` and the comments, each with
    the id of its main post, to `out_dir/comments`."""
    pages = read_table(spark, base_dir, "thread_site_pages")
    posts, comments = posts_and_comments(pages)
    comments.write.mode("overwrite").parquet(f"{out_dir}/comments")
    stored = spark.read.parquet(f"{out_dir}/comments")
    with_collected(profiles(pages), posts, stored).write.mode("overwrite").parquet(f"{out_dir}/profiles")
