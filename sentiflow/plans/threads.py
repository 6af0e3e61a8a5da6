"""Jobs over saved profile snapshots of the thread site.

A profile is saved several times while it is crawled (every few posts, then
a final save); the newest snapshot (greatest `stats.scraped_at`, ties: the
greater file name) is the profile's truth.  `newest_snapshots` picks its key
with one partial aggregate per username over three narrow fields, then keeps
the snapshot rows by a join on that key, so Parquet nested-schema pruning
keeps the post and comment fields a job does not use unread.

A snapshot row already holds all posts of its profile and every post all of
its comments, so per-profile statistics and per-post rankings are computed
with array functions on that row (no shuffle).  Statistics work on field
arrays such as `posts_with_comments.post.like_count`, which the scan reads
without the comments.  Rankings across profiles
explode the arrays and use a per-task top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions import parse, text
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.joins import lookup_join
from sentiflow.operators.materialize import checkpointed
from sentiflow.operators.topk import top_k
from sentiflow.sources.files import write_csv
from sentiflow.sources.tables import read_table

SNAPSHOT_COLUMNS = ("source_file", "username", "user", "posts_with_comments", "stats")


def snapshot_time(stats_col: str = "stats") -> Column:
    return parse.iso_timestamp(F.col(f"{stats_col}.scraped_at"))


def newest_keys(snaps: DataFrame, with_count: bool = False) -> DataFrame:
    """(username, source_file) of each profile's newest snapshot, plus
    snapshot_count when `with_count`; reads only the three key fields."""
    order = F.struct(snapshot_time().alias("t"), F.col("source_file").alias("f"))
    aggs = [F.max_by(F.col("source_file"), order).alias("source_file")]
    if with_count:
        aggs.append(F.count("*").alias("snapshot_count"))
    return snaps.groupBy("username").agg(*aggs)


def newest_snapshots(snaps: DataFrame, columns=SNAPSHOT_COLUMNS, with_count: bool = False) -> DataFrame:
    """One row per username: the newest snapshot's `columns`, plus
    snapshot_count when `with_count`.

    The newest snapshot is chosen on a narrow read (username, file name,
    save time); the snapshot rows are then kept by a join on that key
    (the key table, one row per profile, is broadcast under the checked
    size), so whole snapshot documents are never shuffled and each job's
    scan reads only the nested fields it uses."""
    keys = newest_keys(snaps, with_count)
    carried = [c for c in columns if c not in ("username", "source_file")]
    rows = snaps.select("username", "source_file", *carried)
    picked = lookup_join(rows, keys, ["username", "source_file"], "inner")
    out = ["username", *[c for c in columns if c == "source_file"], *carried]
    if with_count:
        out.append("snapshot_count")
    return picked.select(*out)


def _newest(spark: SparkSession, base_dir: str, columns=SNAPSHOT_COLUMNS, with_count: bool = False) -> DataFrame:
    return newest_snapshots(read_table(spark, base_dir, "profile_snapshots"), columns, with_count)


def latest_profile_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot of each profile with its completion state."""
    s = _newest(spark, base_dir, ("source_file", "username", "user", "stats"), with_count=True)
    return s.select(
        "username", "source_file", F.col("user.followers").alias("followers"),
        F.col("stats.total_posts").alias("total_posts"), F.col("stats.total_comments").alias("total_comments"),
        F.col("stats.is_complete").alias("is_complete"), F.col("stats.progress").alias("progress"),
        F.col("stats.interrupted_at").alias("interrupted_at"), "snapshot_count",
    )


# ---------------------------------------------------------------- flattening

def posts_of(snapshots: DataFrame, with_index: bool = True) -> DataFrame:
    """One row per post element of each snapshot: username, followers,
    verified, post_index (1-based, when `with_index`), post, comments,
    comment_count.

    Jobs that do not need the position use a plain explode: nested-schema
    pruning then keeps the post and comment fields they never touch unread,
    which Spark does not do for a position-producing explode whose position
    goes unused."""
    head = snapshots.select(
        "username",
        F.col("user.followers").alias("followers"),
        F.col("user.is_verified").alias("profile_verified"),
        *([F.posexplode("posts_with_comments").alias("_i", "_p")] if with_index else [F.explode("posts_with_comments").alias("_p")]),
    )
    index = [(F.col("_i") + 1).cast("int").alias("post_index")] if with_index else []
    return head.select(
        "username", "followers", "profile_verified", *index,
        F.col("_p.post").alias("post"), F.col("_p.comments").alias("comments"), F.col("_p.comment_count").alias("comment_count"),
    )


def post_fields(snapshots: DataFrame, **paths: str) -> DataFrame:
    """One row per post element with only the named fields (name=path under
    a posts_with_comments element, e.g. like_count="post.like_count"), plus
    username and followers.

    The fields are taken from the array before it is exploded, so the scan
    reads just those fields of each post and none of its comments: Spark
    keeps nested pruning for field extraction from an array, but not for an
    exploded struct that is filtered on or used for several fields."""
    zipped = F.arrays_zip(*[F.col(f"posts_with_comments.{path}").alias(name) for name, path in paths.items()])
    rows = snapshots.select("username", F.col("user.followers").alias("followers"), F.explode(zipped).alias("_f"))
    return rows.select("username", "followers", *[F.col(f"_f.{name}").alias(name) for name in paths])


def _likes(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def flat_posts(snapshots: DataFrame) -> DataFrame:
    p = posts_of(snapshots)
    return p.select(
        "username", "post_index",
        F.col("post.id").alias("post_id"),
        F.coalesce(F.col("post.text"), F.lit("")).alias("text"),
        parse.epoch_seconds(F.col("post.published_on")).alias("published_at"),
        _likes("post.like_count").alias("like_count"),
        _likes("post.reply_count").alias("reply_count"),
        F.col("post.url").alias("url"),
        parse.non_empty_array(F.col("post.videos")).alias("has_video"),
        parse.non_empty_array(F.col("post.images")).alias("has_image"),
        F.coalesce(F.size(F.array_distinct("post.videos")), F.lit(0)).cast("int").alias("video_count"),
        F.length(F.coalesce(F.col("post.text"), F.lit(""))).cast("int").alias("text_length"),
        "comment_count",
        "followers",
    )


def thread_posts_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per post of each profile's newest snapshot."""
    return flat_posts(_newest(spark, base_dir))


def write_posts_table(posts: DataFrame, out_dir: str) -> None:
    posts.write.mode("overwrite").partitionBy("username").parquet(out_dir)


def flat_comments(snapshots: DataFrame) -> DataFrame:
    """Comments (level 1) and their replies (level 2) of every post."""
    p = post_fields(snapshots, post_id="post.id", comments="comments").select("username", "post_id", "comments")
    c = p.select("username", "post_id", F.explode("comments").alias("c"))
    def row(src: str, parent: Column, level: int, has_reply: Column) -> list[Column]:
        return [
            F.col("username").alias("profile"), "post_id", F.col(f"{src}.id").alias("comment_id"), parent.alias("parent_id"),
            F.lit(level).cast("int").alias("level"), F.col(f"{src}.username").alias("author"),
            F.col(f"{src}.user_verified").alias("verified"), F.coalesce(F.col(f"{src}.text"), F.lit("")).alias("text"),
            _likes(f"{src}.like_count").alias("like_count"), parse.epoch_seconds(F.col(f"{src}.published_on")).alias("published_at"),
            has_reply.alias("has_reply"),
        ]
    level1 = c.select(*row("c", F.col("post_id"), 1, parse.non_empty_array(F.col("c.replies"))))
    r = c.select("username", "post_id", F.col("c.id").alias("_parent"), F.explode("c.replies").alias("r"))
    level2 = r.select(*row("r", F.col("_parent"), 2, F.lit(False)))
    return level1.unionByName(level2)


def thread_comments_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat_comments(_newest(spark, base_dir))


def write_comments_table(comments: DataFrame, out_dir: str) -> None:
    comments.write.mode("overwrite").partitionBy("profile").parquet(out_dir)


def post_summaries(snapshots: DataFrame) -> DataFrame:
    """One short row per post of the newest snapshots: username, post url
    ('' when absent), the first 100 code points of the text, likes (0 when
    absent) and the stored comment count."""
    p = post_fields(snapshots, url="post.url", text="post.text", likes="post.like_count", comment_count="comment_count")
    return p.select(
        "username",
        F.coalesce(F.col("url"), F.lit("")).alias("post_url"),
        F.substring(F.coalesce(F.col("text"), F.lit("")), 1, 100).alias("post_text"),
        _likes("likes").alias("likes"),
        F.col("comment_count").alias("comments_count"),
    )


def profile_post_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return post_summaries(_newest(spark, base_dir, ("username", "posts_with_comments", "user")))


def write_post_summaries(summaries: DataFrame, out_dir: str) -> None:
    """One CSV folder per profile (partitioned by username), header first
    name carrying a UTF-8 byte-order mark, for spreadsheet tools."""
    write_csv(summaries.repartition("username"), out_dir, bom=True, partition_by=["username"])


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """The profile part of the newest snapshots: name, bio, followers,
    verified and private flags, picture and bio links."""
    u = F.col("user")
    return snapshots.select(
        "username", u["full_name"].alias("full_name"), u["bio"].alias("bio"), u["followers"].alias("followers"),
        u["is_verified"].alias("is_verified"), u["is_private"].alias("is_private"),
        u["profile_pic"].alias("profile_pic"), F.coalesce(u["bio_links"], F.array().cast("array<string>")).alias("bio_links"),
    )


def write_profile_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The two tables of a profile export: `user` (one row per profile) and
    `threads` (one row per post), from the newest snapshots."""
    newest = _newest(spark, base_dir)
    profile_fields(newest).write.mode("overwrite").parquet(f"{out_dir}/user")
    flat_posts(newest).write.mode("overwrite").parquet(f"{out_dir}/threads")


# ---------------------------------------------------------------- per-profile statistics (array functions)

def _field(path: str) -> Column:
    """One value per post of the snapshot row ([] without posts), taken from
    the array by field extraction so the scan reads only that field."""
    return F.coalesce(F.col(f"posts_with_comments.{path}"), F.array())


def _n_posts() -> Column:
    return F.size(_field("post.like_count"))


def _post_likes() -> Column:
    return F.transform(_field("post.like_count"), lambda x: F.coalesce(x, F.lit(0)).cast("bigint"))


def _has_items(path: str) -> Column:
    return F.transform(_field(path), lambda a: parse.non_empty_array(a))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + x)


def _sum_double(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda a, x: a + x)


def _count_true(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x))


def _median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    odd = F.element_at(s, mid + 1).cast("double")
    even = (F.element_at(s, F.greatest(mid, F.lit(1))) + F.element_at(s, mid + 1)) / 2.0
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def _rate(likes: Column, followers: Column) -> Column:
    f = F.coalesce(followers, F.lit(1))
    return F.when(f <= 0, F.lit(0.0)).otherwise(likes / f * 100)


def bulk_profile_summary(spark: SparkSession, base_dir: str, newest: DataFrame | None = None) -> DataFrame:
    """Per profile: posts, comments, viral posts, likes, followers, verified, scrape date."""
    s = _newest(spark, base_dir) if newest is None else newest
    n = _n_posts()
    comments = _sum(F.transform(_field("comment_count"), lambda c: F.coalesce(c, F.lit(0)).cast("bigint")))
    viral = F.size(F.filter(_post_likes(), lambda x: x > 1000))
    avg = F.when(n == 0, F.lit(0.0)).otherwise(F.round(comments / n, 1))
    return s.select(
        "username", n.cast("bigint").alias("posts"), comments.alias("total_comments"), viral.cast("bigint").alias("viral_posts"),
        avg.alias("avg_comments_per_post"), _sum(_post_likes()).alias("total_likes"),
        F.col("user.followers").alias("followers"), F.col("user.is_verified").alias("verified"),
        F.substring("stats.scraped_at", 1, 10).alias("scraped_date"),
    )


def write_profile_summary(summary: DataFrame, out_dir: str) -> None:
    """Write the summary as Parquet and as CSV whose part files each start
    with a UTF-8 byte-order mark (carried by the first header name), for
    spreadsheet tools; the parts are written in parallel."""
    summary.write.mode("overwrite").parquet(f"{out_dir}/table")
    write_csv(summary, f"{out_dir}/csv", bom=True)


def bulk_engagement(spark: SparkSession, base_dir: str, newest: DataFrame | None = None) -> DataFrame:
    """Per profile with posts: mean likes, comments and rate; media counts."""
    s = (_newest(spark, base_dir) if newest is None else newest).where(_n_posts() > 0)
    likes = _post_likes()
    n = _n_posts()
    followers = F.col("user.followers")
    rates = F.transform(likes, lambda x: _rate(x, followers))
    cc = F.filter(_field("comment_count"), lambda x: x.isNotNull())
    return s.select(
        "username",
        (_sum(likes) / n).alias("avg_likes"),
        F.when(F.size(cc) > 0, _sum(cc) / F.size(cc)).alias("avg_comments"),
        (_sum_double(rates) / n).alias("avg_rate"),
        _count_true(_has_items("post.videos")).cast("bigint").alias("posts_with_video"),
        _count_true(_has_items("post.images")).cast("bigint").alias("posts_with_image"),
        n.cast("bigint").alias("total_posts"),
    )


def bulk_overall_totals(spark: SparkSession, base_dir: str, newest: DataFrame | None = None) -> DataFrame:
    """One row: profiles, posts, comments, per-profile means, complete profiles."""
    s = _newest(spark, base_dir) if newest is None else newest
    per = s.select(
        _n_posts().alias("p"),
        _sum(F.transform(_field("comment_count"), lambda c: F.coalesce(c, F.lit(0)).cast("bigint"))).alias("c"),
        F.col("stats.is_complete").alias("done"),
    )
    agg = per.agg(F.count("*").alias("profiles"), F.sum("p").cast("bigint").alias("posts"), F.sum("c").cast("bigint").alias("comments"), F.count_if("done").alias("complete_profiles"))
    return agg.select(
        "profiles", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.when(F.col("profiles") > 0, F.col("posts") / F.col("profiles")).alias("posts_per_profile"),
        F.when(F.col("profiles") > 0, F.col("comments") / F.col("profiles")).alias("comments_per_profile"),
        "complete_profiles",
    )


def thread_engagement_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile: like statistics (median included), rate, media counts, mean text length."""
    s = _newest(spark, base_dir)
    likes = _post_likes()
    n = _n_posts()
    has = n > 0
    avg = _sum(likes) / n
    followers = F.col("user.followers")
    lengths = F.transform(_field("post.text"), lambda t: F.length(F.coalesce(t, F.lit(""))).cast("bigint"))
    return s.select(
        "username", n.cast("bigint").alias("posts"),
        F.when(has, _sum(likes)).alias("total_likes"),
        F.when(has, avg).alias("avg_likes"),
        F.when(has, F.array_max(likes)).alias("max_likes"),
        F.when(has, F.array_min(likes)).alias("min_likes"),
        _median(likes).alias("median_likes"),
        F.when(has & (followers > 0), avg / followers * 100).alias("avg_rate"),
        F.when(has, _count_true(_has_items("post.videos"))).cast("bigint").alias("video_posts"),
        F.when(has, _count_true(_has_items("post.images"))).cast("bigint").alias("image_posts"),
        F.when(has, _sum(lengths) / n).alias("avg_text_length"),
    )


def video_post_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile: mean likes with / without video and the relative lift."""
    s = _newest(spark, base_dir)
    likes = _post_likes()
    pairs = F.transform(_has_items("post.videos"), lambda v, i: F.struct(v.alias("v"), F.element_at(likes, i + 1).alias("l")))
    with_v = F.transform(F.filter(pairs, lambda x: x["v"]), lambda x: x["l"])
    without_v = F.transform(F.filter(pairs, lambda x: ~x["v"]), lambda x: x["l"])
    wa = F.when(F.size(with_v) > 0, _sum(with_v) / F.size(with_v))
    na = F.when(F.size(without_v) > 0, _sum(without_v) / F.size(without_v))
    out = s.select("username", wa.alias("with_video_avg"), na.alias("without_video_avg"))
    lift = F.when(F.col("with_video_avg").isNotNull() & (F.col("without_video_avg") > 0), (F.col("with_video_avg") / F.col("without_video_avg") - 1) * 100)
    return out.withColumn("lift_pct", lift)


def user_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully crawled profiles: number of posts and mean likes."""
    s = _newest(spark, base_dir).where(F.col("stats.is_complete"))
    n = _n_posts()
    return s.select(
        "username", n.cast("bigint").alias("threads"), F.when(n > 0, _sum(_post_likes()) / n).alias("avg_likes"),
        F.col("user.followers").alias("followers"), F.col("user.is_verified").alias("verified"),
    )


def profile_resume_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles whose newest snapshot is incomplete, with the resume point."""
    s = _newest(spark, base_dir).where(~F.coalesce(F.col("stats.is_complete"), F.lit(False)))
    done = _n_posts().cast("bigint")
    target = F.split(F.col("stats.progress"), "/")
    after = F.when(F.size(target) >= 2, F.element_at(target, 2))
    return s.select(
        "username", done.alias("done_posts"), (done + 1).alias("next_post_index"),
        parse.integer_or_null(after).alias("target_posts"), F.col("stats.interrupted_at").isNotNull().alias("interrupted"),
    )


def snapshot_progress_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot in save order with growth between saves."""
    from pyspark.sql import Window

    s = read_table(spark, base_dir, "profile_snapshots").select(
        "username", "source_file", snapshot_time().alias("t"),
        F.col("stats.total_posts").alias("posts"), F.col("stats.total_comments").alias("comments"),
        F.col("stats.is_complete").alias("done"),
    )
    w = Window.partitionBy("username").orderBy("t", "source_file")
    out = s.withColumn("seq", F.row_number().over(w).cast("int"))
    out = out.withColumn("new_posts", F.col("posts") - F.coalesce(F.lag("posts").over(w), F.lit(0)))
    out = out.withColumn("is_latest", F.col("seq") == F.count("*").over(Window.partitionBy("username")))
    return out.select(
        "username", "seq", "source_file", "posts", "comments", "new_posts", "is_latest",
        F.when(F.col("done"), F.lit("final")).otherwise(F.lit("incremental")).alias("kind"),
    )


def write_bulk_report(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The report of a bulk profile crawl: the per-profile summary (Parquet
    and CSV), the 20 top posts and 50 top comments (CSV), per-profile
    engagement and the overall totals (JSON Lines).  The newest snapshots
    are picked once and written to the checkpoint folder; all five outputs
    read that table."""
    newest = checkpointed(_newest(spark, base_dir))
    write_profile_summary(bulk_profile_summary(spark, base_dir, newest), f"{out_dir}/summary")
    write_csv(bulk_top_posts(spark, base_dir, newest=newest), f"{out_dir}/top_posts", bom=True)
    write_csv(bulk_top_comments(spark, base_dir, newest=newest), f"{out_dir}/top_comments", bom=True)
    bulk_engagement(spark, base_dir, newest).write.mode("overwrite").json(f"{out_dir}/engagement")
    bulk_overall_totals(spark, base_dir, newest).write.mode("overwrite").json(f"{out_dir}/totals")


def crawl_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row on the whole crawl: profiles, posts and comments collected, first
    and last save, and the profiles whose newest snapshot is incomplete, with
    the post at which they stopped."""
    newest = _newest(spark, base_dir).select("username", "stats", snapshot_time().alias("saved"), F.coalesce("stats.is_complete", F.lit(False)).alias("done"))
    error = F.struct("username", F.col("stats.interrupted_at").alias("post_index"), F.col("saved").alias("stopped_at"))
    found = newest.agg(
        F.count_if("done").alias("profiles_scraped"),
        *[F.coalesce(F.sum(f"stats.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("total_posts", "total_comments")],
        F.array_sort(F.collect_list(F.when(~F.col("done"), error))).alias("errors"),
    )
    times = read_table(spark, base_dir, "profile_snapshots").agg(F.min(snapshot_time()).alias("start_time"), F.max(snapshot_time()).alias("completed_at"))
    seconds = (F.unix_micros("completed_at") - F.unix_micros("start_time")) / 1e6
    # Both sides are one row.
    return found.crossJoin(times).select("profiles_scraped", "total_posts", "total_comments", "start_time", "completed_at", seconds.alias("duration_seconds"), "errors")


def write_run_report(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    crawl_run_report(spark, base_dir).write.mode("overwrite").json(out_dir)


# ---------------------------------------------------------------- posts and comments across profiles

def _posts_flat(spark, base_dir, newest: DataFrame | None = None, with_index: bool = False) -> DataFrame:
    return posts_of(_newest(spark, base_dir) if newest is None else newest, with_index)


def post_engagement_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    p = post_fields(_newest(spark, base_dir), post_id="post.id", likes="post.like_count")
    likes = _likes("likes")
    return p.select("username", "post_id", likes.alias("like_count"), "followers", _rate(likes, F.col("followers")).alias("rate"))


def viral_posts(spark: SparkSession, base_dir: str, threshold: int = 1000) -> DataFrame:
    p = post_fields(
        _newest(spark, base_dir), post_id="post.id", like_count="post.like_count", comment_count="comment_count", published_on="post.published_on"
    ).where(F.col("like_count") > threshold)
    return p.select("username", "post_id", "like_count", "comment_count", parse.epoch_seconds(F.col("published_on")).alias("published_at"))


def bulk_top_posts(spark: SparkSession, base_dir: str, n: int = 20, newest: DataFrame | None = None) -> DataFrame:
    """The n most liked posts over all newest snapshots (ties: post id)."""
    p = post_fields(
        _newest(spark, base_dir) if newest is None else newest,
        post_id="post.id", likes="post.like_count", comment_count="comment_count", videos="post.videos", url="post.url", text="post.text",
    ).select(
        "username", "post_id", _likes("likes").alias("like_count"), "comment_count",
        parse.non_empty_array(F.col("videos")).alias("has_video"), "url", text.preview(F.col("text"), 80).alias("text_preview"),
    )
    ranked = top_k(p, [F.col("like_count").desc(), F.col("post_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "username", "post_id", "like_count", "comment_count", "has_video", "url", "text_preview")


def bulk_top_comments(spark: SparkSession, base_dir: str, n: int = 50, newest: DataFrame | None = None) -> DataFrame:
    """The n most liked top-level comments over all posts (ties: comment id)."""
    snaps = _newest(spark, base_dir) if newest is None else newest
    p = post_fields(snaps, post_id="post.id", comments="comments").select("username", "post_id", F.explode("comments").alias("c"))
    c = p.select(
        F.col("username").alias("profile"), "post_id", F.col("c.id").alias("comment_id"), F.col("c.username").alias("commenter"),
        F.col("c.user_verified").alias("verified"), _likes("c.like_count").alias("like_count"),
        parse.non_empty_array(F.col("c.replies")).alias("has_reply"), text.preview(F.col("c.text"), 50).alias("text_preview"),
    )
    ranked = top_k(c, [F.col("like_count").desc(), F.col("comment_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "profile", "post_id", "comment_id", "commenter", "verified", "like_count", "has_reply", "text_preview")


def _ranked_comments(comments: Column, key) -> Column:
    """Comments of one post sorted by `key(c)` (a sort struct), as an array
    of (k, c) structs in rank order."""
    keyed = F.transform(F.coalesce(comments, F.array()), lambda c: F.struct(key(c).alias("k"), c.alias("c")))
    return F.transform(F.sort_array(keyed), lambda x: x["c"])


def _by_likes(c: Column) -> Column:
    return F.struct((-F.coalesce(c["like_count"], F.lit(0))).alias("l"), c["id"].alias("i"))


def _by_time(c: Column) -> Column:
    return F.struct(F.coalesce(-c["published_on"], F.lit(1 << 62)).alias("t"), c["id"].alias("i"))


def tier_cap(likes: Column) -> Column:
    """Comment cap that grows with the post's likes: 150 / 100 / 75 / 50."""
    l = F.coalesce(likes, F.lit(0))
    return F.when(l > 5000, 150).when(l > 1000, 100).when(l > 500, 75).otherwise(50).cast("int")


def tiered_comment_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    p = post_fields(_newest(spark, base_dir), post_id="post.id", likes="post.like_count", comments="comments").select(
        "username", "post_id", tier_cap(F.col("likes")).alias("cap"), "comments"
    )
    ranked = p.select("username", "post_id", "cap", F.posexplode(_ranked_comments(F.col("comments"), _by_likes)).alias("_i", "c"))
    kept = ranked.where(F.col("_i") < F.col("cap"))
    return kept.select("username", "post_id", "cap", (F.col("_i") + 1).cast("int").alias("rank"), F.col("c.id").alias("comment_id"), _likes("c.like_count").alias("like_count"))


def top_comments_of_post(spark: SparkSession, base_dir: str, n: int = 50, sort_by: str = "likes") -> DataFrame:
    key = _by_time if sort_by == "time" else _by_likes
    p = post_fields(_newest(spark, base_dir), post_id="post.id", comments="comments").select("username", "post_id", "comments")
    ranked = p.select("username", "post_id", F.posexplode(F.slice(_ranked_comments(F.col("comments"), key), 1, n)).alias("_i", "c"))
    return ranked.select(
        "username", "post_id", (F.col("_i") + 1).cast("int").alias("rank"), F.col("c.id").alias("comment_id"),
        _likes("c.like_count").alias("like_count"), parse.epoch_seconds(F.col("c.published_on")).alias("published_at"),
    )


def first_posts_top_comments(spark: SparkSession, base_dir: str, k: int = 3, m: int = 5) -> DataFrame:
    p = _posts_flat(spark, base_dir, with_index=True).where(F.col("post_index") <= k)
    p = p.select("username", "post_index", text.preview(F.col("post.text"), 100, always_dots=False).alias("post_preview"), "comments")
    ranked = p.select("username", "post_index", "post_preview", F.posexplode(F.slice(_ranked_comments(F.col("comments"), _by_likes), 1, m)).alias("_i", "c"))
    return ranked.select(
        "username", "post_index", "post_preview", (F.col("_i") + 1).cast("int").alias("rank"), F.col("c.id").alias("comment_id"),
        F.col("c.username").alias("commenter"), _likes("c.like_count").alias("like_count"),
    )


def reply_cap_per_post(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Each comment with its rank; the earliest reply attached for ranks 1..top."""
    p = post_fields(_newest(spark, base_dir), post_id="post.id", comments="comments").select("username", "post_id", "comments")
    ranked = p.select("username", "post_id", F.posexplode(_ranked_comments(F.col("comments"), _by_likes)).alias("_i", "c"))
    earliest = F.array_min(F.transform(F.coalesce(F.col("c.replies"), F.array()), lambda r: F.struct(r["published_on"].alias("t"), r["id"].alias("i"), r["text"].alias("x"))))
    keep = F.col("_i") < top
    return ranked.select(
        "username", "post_id", F.col("c.id").alias("comment_id"), (F.col("_i") + 1).cast("int").alias("comment_rank"),
        F.when(keep, earliest["i"]).alias("reply_id"), F.when(keep, earliest["x"]).alias("reply_text"),
    )


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

_NEWEST_SQL = """
newest AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY username) AS snapshot_count,
      row_number() OVER (PARTITION BY username
        ORDER BY try_strptime(stats.scraped_at, '%Y-%m-%dT%H:%M:%S.%f') DESC, source_file DESC) AS rn
    FROM profile_snapshots) WHERE rn = 1),
posts AS (
  SELECT username, user.followers AS followers, unnest(posts_with_comments) AS p,
    generate_subscripts(posts_with_comments, 1) AS post_index
  FROM newest)
"""

LATEST_PROFILE_SNAPSHOTS_SQL = f"""
WITH {_NEWEST_SQL}
SELECT username, source_file, user.followers AS followers, stats.total_posts AS total_posts,
  stats.total_comments AS total_comments, stats.is_complete AS is_complete, stats.progress AS progress,
  stats.interrupted_at AS interrupted_at, snapshot_count
FROM newest
"""

BULK_PROFILE_SUMMARY_SQL = f"""
WITH {_NEWEST_SQL},
per AS (
  SELECT username, count(p) AS posts, coalesce(sum(coalesce(p.comment_count, 0)), 0) AS total_comments,
    count(*) FILTER (WHERE coalesce(p.post.like_count, 0) > 1000) AS viral_posts,
    coalesce(sum(coalesce(p.post.like_count, 0)), 0) AS total_likes
  FROM posts GROUP BY username)
SELECT n.username, coalesce(per.posts, 0) AS posts, coalesce(per.total_comments, 0) AS total_comments,
  coalesce(per.viral_posts, 0) AS viral_posts,
  CASE WHEN coalesce(per.posts, 0) = 0 THEN 0.0 ELSE round(per.total_comments / per.posts, 1) END AS avg_comments_per_post,
  coalesce(per.total_likes, 0) AS total_likes, n.user.followers AS followers, n.user.is_verified AS verified,
  substr(n.stats.scraped_at, 1, 10) AS scraped_date
FROM newest n LEFT JOIN per ON n.username = per.username
"""

VIRAL_POSTS_SQL = f"""
WITH {_NEWEST_SQL}
SELECT username, p.post.id AS post_id, p.post.like_count AS like_count, p.comment_count AS comment_count,
  make_timestamp(p.post.published_on * 1000000) AS published_at
FROM posts WHERE p.post.like_count > 1000
"""

POST_ENGAGEMENT_RATE_SQL = f"""
WITH {_NEWEST_SQL}
SELECT username, p.post.id AS post_id, coalesce(p.post.like_count, 0) AS like_count, followers,
  CASE WHEN coalesce(followers, 1) <= 0 THEN 0.0 ELSE coalesce(p.post.like_count, 0) / coalesce(followers, 1) * 100 END AS rate
FROM posts
"""

BULK_TOP_POSTS_SQL = f"""
WITH {_NEWEST_SQL}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(p.post.like_count, 0) DESC, p.post.id) AS INTEGER) AS rank,
    username, p.post.id AS post_id, coalesce(p.post.like_count, 0) AS like_count, p.comment_count AS comment_count,
    coalesce(len(p.post.videos) > 0, false) AS has_video, p.post.url AS url,
    substr(coalesce(p.post.text, ''), 1, 80) || '...' AS text_preview
  FROM posts) WHERE rank <= 20
"""

USER_COMPARISON_SQL = f"""
WITH {_NEWEST_SQL}
SELECT n.username, len(n.posts_with_comments) AS threads,
  list_avg(list_transform(n.posts_with_comments, lambda x: coalesce(x.post.like_count, 0))) AS avg_likes,
  n.user.followers AS followers, n.user.is_verified AS verified
FROM newest n WHERE n.stats.is_complete
"""

SNAPSHOT_PROGRESS_HISTORY_SQL = """
SELECT username, CAST(seq AS INTEGER) AS seq, source_file, posts, comments,
  posts - coalesce(prev, 0) AS new_posts, seq = cnt AS is_latest,
  CASE WHEN done THEN 'final' ELSE 'incremental' END AS kind
FROM (
  SELECT username, source_file, stats.total_posts AS posts, stats.total_comments AS comments, stats.is_complete AS done,
    row_number() OVER w AS seq, lag(stats.total_posts) OVER w AS prev, count(*) OVER (PARTITION BY username) AS cnt
  FROM profile_snapshots
  WINDOW w AS (PARTITION BY username ORDER BY try_strptime(stats.scraped_at, '%Y-%m-%dT%H:%M:%S.%f'), source_file))
"""


# ---------------------------------------------------------------- stored pages of the thread site

_SCRIPT = r'(?s)<script(?=[^>]*\sdata-sjs)[^>]*>(.*?)</script>'
_URL_TEMPLATE = "https://www.threadsite.example/@{username}/post/{code}"

_RAW_USER = T.StructType([T.StructField(n, t) for n, t in (
    ("username", T.StringType()), ("profile_pic_url", T.StringType()), ("is_verified", T.BooleanType()),
    ("pk", T.StringType()), ("id", T.StringType()))])
_RAW_POST = T.StructType([
    T.StructField("caption", T.StructType([T.StructField("text", T.StringType())])),
    T.StructField("taken_at", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("pk", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("user", _RAW_USER),
    T.StructField("has_audio", T.BooleanType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("carousel_media", T.ArrayType(T.StructType([T.StructField("image_versions2", T.StructType([
        T.StructField("candidates", T.ArrayType(T.StructType([T.StructField("url", T.StringType())])))]))]))),
    T.StructField("carousel_media_count", T.LongType()),
    T.StructField("video_versions", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    T.StructField("text_post_app_info", T.StructType([T.StructField("reply_to_author", T.StructType([T.StructField("id", T.StringType())]))])),
])
THREAD_ITEM_SCHEMA = T.StructType([T.StructField("post", _RAW_POST), T.StructField("view_replies_cta_string", T.StringType())])


def _thread_items_fn():
    """The per-partition helper of `page_datasets`: for each embedded
    dataset, every item of every thread list stored under 'thread_items' at
    any depth, as JSON text.  Built as a closure so that it travels to the
    Python workers by value."""

    def find_key(node, key):
        # Depth-first in document order, without recursion limits.
        stack = [node]
        while stack:
            cur = stack.pop()
            if isinstance(cur, dict):
                for k, v in cur.items():
                    if k == key:
                        yield v
                stack.extend(reversed([v for k, v in cur.items() if k != key]))
            elif isinstance(cur, list):
                stack.extend(reversed(cur))

    def thread_items(batches):
        import json

        import pandas as pd

        for pdf in batches:
            out = []
            for page_id, dataset, script in zip(pdf["page_id"], pdf["dataset"], pdf["script"]):
                try:
                    doc = json.loads(script)
                except ValueError:
                    continue
                for t_idx, items in enumerate(find_key(doc, "thread_items")):
                    items = items if isinstance(items, list) else [items]
                    for i_idx, item in enumerate(items):
                        out.append((page_id, dataset, t_idx, i_idx, i_idx == len(items) - 1, json.dumps(item)))
            yield pd.DataFrame(out, columns=["page_id", "dataset", "thread_index", "item_index", "last_item", "item"])

    return thread_items


def page_scripts(pages: DataFrame) -> DataFrame:
    """(page_id, dataset, script) of the scheduled datasets of stored pages."""
    scripts = pages.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(_SCRIPT), 1)).alias("dataset", "script"))
    return scripts.where(F.col("script").contains('"ScheduledServerJS"'))


def page_items(pages: DataFrame) -> DataFrame:
    """Every thread item of stored pages as `t`, with its dataset's number in
    the page, its list's number in the dataset, its own number in the list and
    whether it is the last there."""
    scripts = page_scripts(pages).where(F.col("script").contains("thread_items"))
    items = scripts.mapInPandas(_thread_items_fn(), "page_id bigint, dataset int, thread_index int, item_index int, last_item boolean, item string")
    return items.withColumn("t", F.from_json("item", THREAD_ITEM_SCHEMA)).drop("item")


def page_datasets(pages: DataFrame, url_template: str = _URL_TEMPLATE) -> DataFrame:
    """Posts embedded in stored thread-site pages.

    Takes (page_id, html); keeps the `data-sjs` JSON scripts that carry a
    scheduled dataset with thread items, finds 'thread_items' at any depth
    and projects each item into the post fields: text ('' when absent),
    time, ids, author, audio flag, reply count (from the "N replies" text,
    0 when absent or unparsable), likes (0 when absent), image urls (second
    candidate of each carousel entry), distinct video urls, parent post id
    and the post url."""
    parsed = page_items(pages)
    p = F.col("t.post")
    cta = F.col("t.view_replies_cta_string")
    strip_cta = F.trim(cta)
    reply_count = F.coalesce(F.split(strip_cta, " ")[0].try_cast("bigint"), F.lit(0).cast("bigint"))
    username = p["user"]["username"]
    url = F.lit(url_template)
    url = F.replace(F.replace(url, F.lit("{username}"), F.coalesce(username, F.lit("None"))), F.lit("{code}"), F.coalesce(p["code"], F.lit("None")))
    return parsed.select(
        "page_id", "thread_index", "item_index",
        F.coalesce(p["caption"]["text"], F.lit("")).alias("text"),
        p["taken_at"].alias("published_on"),
        p["id"].alias("id"), p["pk"].alias("pk"), p["code"].alias("code"),
        username.alias("username"), p["user"]["profile_pic_url"].alias("user_pic"),
        p["user"]["is_verified"].alias("user_verified"), p["user"]["pk"].alias("user_pk"), p["user"]["id"].alias("user_id"),
        p["has_audio"].alias("has_audio"),
        F.when(strip_cta.isNull() | (strip_cta == ""), F.lit(0).cast("bigint")).otherwise(reply_count).alias("reply_count"),
        F.coalesce(p["like_count"], F.lit(0)).cast("bigint").alias("like_count"),
        F.transform(F.coalesce(p["carousel_media"], F.array()), lambda m: F.element_at(m["image_versions2"]["candidates"], 2)["url"]).alias("images"),
        p["carousel_media_count"].alias("image_count"),
        F.array_sort(F.array_distinct(F.transform(F.coalesce(p["video_versions"], F.array()), lambda v: v["url"]))).alias("videos"),
        p["text_post_app_info"]["reply_to_author"]["id"].alias("parent_post_id"),
        url.alias("url"),
    )


def thread_page_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post of the stored pages once, as its latest fetched page shows it."""
    pages = read_table(spark, base_dir, "thread_site_pages")
    found = page_datasets(pages).where(F.col("id").isNotNull()).join(pages.select("page_id", "fetched_at"), "page_id")
    order = [F.col("fetched_at"), F.col("page_id"), -F.col("thread_index"), -F.col("item_index")]
    return keep_extreme(found, ["id"], order, tiebreak=[])


THREAD_POSTS_FLAT_SQL = f"""
WITH {_NEWEST_SQL}
SELECT username, CAST(post_index AS INTEGER) AS post_index, p.post.id AS post_id, coalesce(p.post.text, '') AS text,
  make_timestamp(p.post.published_on * 1000000) AS published_at, coalesce(p.post.like_count, 0) AS like_count,
  coalesce(p.post.reply_count, 0) AS reply_count, p.post.url AS url,
  coalesce(len(p.post.videos) > 0, false) AS has_video, coalesce(len(p.post.images) > 0, false) AS has_image,
  CAST(coalesce(len(list_distinct(p.post.videos)), 0) AS INTEGER) AS video_count,
  CAST(length(coalesce(p.post.text, '')) AS INTEGER) AS text_length, p.comment_count AS comment_count, followers
FROM posts
"""

BULK_ENGAGEMENT_SQL = f"""
WITH {_NEWEST_SQL},
per AS (
  SELECT username, coalesce(p.post.like_count, 0) AS likes, p.comment_count AS cc,
    CASE WHEN coalesce(followers, 1) <= 0 THEN 0.0 ELSE coalesce(p.post.like_count, 0) / coalesce(followers, 1) * 100 END AS rate,
    coalesce(len(p.post.videos) > 0, false) AS hv, coalesce(len(p.post.images) > 0, false) AS hi
  FROM posts)
SELECT username, avg(likes) AS avg_likes, avg(cc) AS avg_comments, avg(rate) AS avg_rate,
  count(*) FILTER (WHERE hv) AS posts_with_video, count(*) FILTER (WHERE hi) AS posts_with_image, count(*) AS total_posts
FROM per GROUP BY username
"""

BULK_OVERALL_TOTALS_SQL = f"""
WITH {_NEWEST_SQL},
per AS (SELECT username, count(*) AS p, sum(coalesce(p.comment_count, 0)) AS c FROM posts GROUP BY username)
SELECT count(*) AS profiles, CAST(coalesce(sum(coalesce(per.p, 0)), 0) AS BIGINT) AS posts,
  CAST(coalesce(sum(coalesce(per.c, 0)), 0) AS BIGINT) AS comments,
  CASE WHEN count(*) > 0 THEN coalesce(sum(coalesce(per.p, 0)), 0) / count(*) END AS posts_per_profile,
  CASE WHEN count(*) > 0 THEN coalesce(sum(coalesce(per.c, 0)), 0) / count(*) END AS comments_per_profile,
  count(*) FILTER (WHERE n.stats.is_complete) AS complete_profiles
FROM newest n LEFT JOIN per USING (username)
"""

THREAD_ENGAGEMENT_PER_PROFILE_SQL = f"""
WITH {_NEWEST_SQL},
per AS (
  SELECT username, count(*) AS posts, sum(coalesce(p.post.like_count, 0)) AS total_likes,
    avg(coalesce(p.post.like_count, 0)) AS avg_likes, max(coalesce(p.post.like_count, 0)) AS max_likes,
    min(coalesce(p.post.like_count, 0)) AS min_likes, quantile_cont(coalesce(p.post.like_count, 0), 0.5) AS median_likes,
    count(*) FILTER (WHERE coalesce(len(p.post.videos) > 0, false)) AS video_posts,
    count(*) FILTER (WHERE coalesce(len(p.post.images) > 0, false)) AS image_posts,
    avg(length(coalesce(p.post.text, ''))) AS avg_text_length
  FROM posts GROUP BY username)
SELECT n.username, coalesce(per.posts, 0) AS posts, CAST(per.total_likes AS BIGINT) AS total_likes, per.avg_likes,
  per.max_likes, per.min_likes, CAST(per.median_likes AS DOUBLE) AS median_likes,
  CASE WHEN n.user.followers > 0 THEN per.avg_likes / n.user.followers * 100 END AS avg_rate,
  per.video_posts, per.image_posts, per.avg_text_length
FROM newest n LEFT JOIN per USING (username)
"""

VIDEO_POST_LIFT_SQL = f"""
WITH {_NEWEST_SQL},
per AS (
  SELECT username,
    avg(coalesce(p.post.like_count, 0)) FILTER (WHERE coalesce(len(p.post.videos) > 0, false)) AS w,
    avg(coalesce(p.post.like_count, 0)) FILTER (WHERE NOT coalesce(len(p.post.videos) > 0, false)) AS wo
  FROM posts GROUP BY username)
SELECT n.username, per.w AS with_video_avg, per.wo AS without_video_avg,
  CASE WHEN per.w IS NOT NULL AND per.wo > 0 THEN (per.w / per.wo - 1) * 100 END AS lift_pct
FROM newest n LEFT JOIN per USING (username)
"""

PROFILE_RESUME_PENDING_SQL = f"""
WITH {_NEWEST_SQL}
SELECT username, CAST(coalesce(len(posts_with_comments), 0) AS BIGINT) AS done_posts,
  CAST(coalesce(len(posts_with_comments), 0) + 1 AS BIGINT) AS next_post_index,
  CASE WHEN regexp_matches(trim(split_part(stats.progress, '/', 2)), '^[+-]?[0-9]+$')
    THEN CAST(trim(split_part(stats.progress, '/', 2)) AS BIGINT) END AS target_posts,
  stats.interrupted_at IS NOT NULL AS interrupted
FROM newest WHERE NOT coalesce(stats.is_complete, false)
"""

_POST_COMMENTS_SQL = """
cm AS (
  SELECT username, post_index, p.post.id AS post_id, coalesce(p.post.like_count, 0) AS post_likes,
    coalesce(p.post.text, '') AS post_text, unnest(p.comments) AS c
  FROM posts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY username, post_index
    ORDER BY coalesce(c.like_count, 0) DESC, c.id ASC NULLS FIRST) AS rnk
  FROM cm)
"""

TIERED_COMMENT_CAP_SQL = f"""
WITH {_NEWEST_SQL}, {_POST_COMMENTS_SQL},
capped AS (
  SELECT *, CASE WHEN post_likes > 5000 THEN 150 WHEN post_likes > 1000 THEN 100 WHEN post_likes > 500 THEN 75 ELSE 50 END AS cap
  FROM ranked)
SELECT username, post_id, CAST(cap AS INTEGER) AS cap, CAST(rnk AS INTEGER) AS rank, c.id AS comment_id,
  coalesce(c.like_count, 0) AS like_count
FROM capped WHERE rnk <= cap
"""

TOP_COMMENTS_OF_POST_SQL = f"""
WITH {_NEWEST_SQL}, {_POST_COMMENTS_SQL}
SELECT username, post_id, CAST(rnk AS INTEGER) AS rank, c.id AS comment_id, coalesce(c.like_count, 0) AS like_count,
  make_timestamp(c.published_on * 1000000) AS published_at
FROM ranked WHERE rnk <= 50
"""

FIRST_POSTS_TOP_COMMENTS_SQL = f"""
WITH {_NEWEST_SQL}, {_POST_COMMENTS_SQL}
SELECT username, CAST(post_index AS INTEGER) AS post_index,
  CASE WHEN length(post_text) > 100 THEN substr(post_text, 1, 100) || '...' ELSE post_text END AS post_preview,
  CAST(rnk AS INTEGER) AS rank, c.id AS comment_id, c.username AS commenter, coalesce(c.like_count, 0) AS like_count
FROM ranked WHERE post_index <= 3 AND rnk <= 5
"""

BULK_TOP_COMMENTS_SQL = f"""
WITH {_NEWEST_SQL},
cm AS (SELECT username, p.post.id AS post_id, unnest(p.comments) AS c FROM posts)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(c.like_count, 0) DESC, c.id ASC NULLS FIRST) AS INTEGER) AS rank,
    username AS profile, post_id, c.id AS comment_id, c.username AS commenter, c.user_verified AS verified,
    coalesce(c.like_count, 0) AS like_count, coalesce(len(c.replies) > 0, false) AS has_reply,
    substr(coalesce(c.text, ''), 1, 50) || '...' AS text_preview
  FROM cm) WHERE rank <= 50
"""

THREAD_COMMENTS_FLAT_SQL = f"""
WITH {_NEWEST_SQL},
cm AS (SELECT username, p.post.id AS post_id, unnest(p.comments) AS c FROM posts),
rp AS (SELECT username, post_id, c.id AS parent, unnest(c.replies) AS r FROM cm)
SELECT username AS profile, post_id, c.id AS comment_id, post_id AS parent_id, CAST(1 AS INTEGER) AS level,
  c.username AS author, c.user_verified AS verified, coalesce(c.text, '') AS text, coalesce(c.like_count, 0) AS like_count,
  make_timestamp(c.published_on * 1000000) AS published_at, coalesce(len(c.replies) > 0, false) AS has_reply
FROM cm
UNION ALL
SELECT username, post_id, r.id, parent, CAST(2 AS INTEGER), r.username, r.user_verified, coalesce(r.text, ''),
  coalesce(r.like_count, 0), make_timestamp(r.published_on * 1000000), false
FROM rp
"""
