"""What to crawl and label next, how sentiment spreads over videos and
platforms, and the labeled dataset that is released.

All jobs start from one current row per comment (its latest crawl), so a
comment that was delivered again never counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.indexing import with_global_index
from sentiflow.operators.joins import lookup_join
from sentiflow.operators.topk import top_k_per_group
from sentiflow.plans.comments import clean_comments, filter_word_count
from sentiflow.plans.labeling import VALID_LABELS
from sentiflow.plans.labels import _MERGED_SQL, LABEL_RUN, is_sentinel, merge_first_labels
from sentiflow.plans.sampling import with_split
from sentiflow.plans.threads import flat_comments, post_fields
from sentiflow.plans.videos import SEARCH_VIDEO_ID, WATCH_URL_PREFIX, clean_targets, comments_from_pages, write_video_list
from sentiflow.sources.files import write_csv
from sentiflow.sources.tables import read_table


def current_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """One row per comment_id with `columns`: the latest crawl, then the higher
    integer like count (non-integers lowest)."""
    rows = comments.select("comment_id", "crawled_at", "like_count", *[c for c in columns if c != "like_count"])
    likes = F.coalesce(parse.integer_or_null("like_count"), F.lit(-(1 << 62)))
    return keep_extreme(rows, ["comment_id"], [F.col("crawled_at"), likes])


# ---------------------------------------------------------------- crawling

def crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed video: stored comments, the number that the site reports,
    their ratio, and the time of the last crawl."""
    comments, pages = read_table(spark, base_dir, "video_comments"), read_table(spark, base_dir, "comment_api_pages")
    targets = read_table(spark, base_dir, "video_targets")
    none = F.lit(None)
    seen = comments.select(F.col("post_id").alias("video_id"), "comment_id", F.col("crawled_at").cast("timestamp").alias("at"))
    seen = seen.unionByName(comments_from_pages(pages, targets).select(F.col("post_id").alias("video_id"), "comment_id", none.cast("timestamp").alias("at")))
    seen = seen.unionByName(pages.select("video_id", none.cast("string").alias("comment_id"), F.col("fetched_at").cast("timestamp").alias("at")))
    stored = seen.groupBy("video_id").agg(F.count_distinct("comment_id").alias("stored"), F.max("at").alias("last_crawled"))
    reported = read_table(spark, base_dir, "video_catalog").select("video_id", parse.integer_or_null("comment_count").alias("reported"))
    listed = clean_targets(targets).where(F.col("video_id").isNotNull()).select("video_id").distinct()
    out = listed.join(stored, "video_id", "left").join(reported, "video_id", "left")
    return out.select(
        "video_id", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"), "reported",
        F.when(F.col("reported") > 0, F.coalesce("stored", F.lit(0)) / F.col("reported")).alias("coverage"), "last_crawled",
    )


def _page_videos(pages: DataFrame) -> DataFrame:
    ids = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(SEARCH_VIDEO_ID), 1))
    return pages.select("page_id", "tag", "artist", "query", ids.alias("ids"))


def video_list_from_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every video of the stored search pages once, in the order of its first
    appearance, with the search that found it."""
    found = _page_videos(read_table(spark, base_dir, "video_search_pages")).select("page_id", "tag", "artist", "query", F.posexplode("ids").alias("place", "video_id"))
    first = keep_extreme(found, ["video_id"], [F.col("page_id"), F.col("place")], keep="min", tiebreak=[])
    listed = with_global_index(first, [F.col("page_id"), F.col("place")], "list_position")
    return listed.select("list_position", "tag", "artist", "query", F.concat(F.lit(WATCH_URL_PREFIX), "video_id").alias("url"))


def searches_without_videos(pages: DataFrame) -> DataFrame:
    """(tag, artist, query) of the searches none of whose pages shows a video."""
    return _page_videos(pages).groupBy("tag", "artist", "query").agg(F.max(F.size("ids")).alias("most")).where("most = 0").drop("most")


def write_found_videos(videos: DataFrame, out_dir: str) -> None:
    """The list as CSV with the columns tag, artist, query, url."""
    write_video_list(videos.withColumnsRenamed({"tag": "source_tag", "artist": "source_artist", "query": "source_query"}), out_dir)


# ---------------------------------------------------------------- labeling

def labeling_queue(spark: SparkSession, base_dir: str, min_words: int = 10, max_words: int = 200, min_likes: int = 5, n: int = 200) -> DataFrame:
    """Per video, the `n` most liked top-level comments that have no usable
    label yet, within the bounds on words and likes."""
    columns = ("post_id", "comment_text", "is_reply", "sentiment_label", "sentiment_score")
    latest = current_comments(read_table(spark, base_dir, "video_comments"), *columns).withColumn("likes", parse.integer_or_null("like_count"))
    fitting = filter_word_count(latest.where(~F.col("is_reply") & (F.col("likes") >= min_likes)), min_words, max_words).drop("comment_text")
    merged = merge_first_labels(fitting, read_table(spark, base_dir, "label_parts"), drop_sentinel=False)
    unlabeled = merged.where(F.col("sentiment_label").isNull() | (F.col("sentiment_label") == "") | is_sentinel())
    ranked = top_k_per_group(unlabeled, ["post_id"], [F.col("likes").desc(), F.col("comment_id").asc()], n)
    return ranked.select("post_id", F.col("rank").cast("int"), "comment_id", "likes", "word_count")


def write_labeling_queue(queue: DataFrame, out_dir: str) -> None:
    """The queue as CSV files for the labeler."""
    write_csv(queue, out_dir)


# ---------------------------------------------------------------- sentiment

def video_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, how many of its comments are positive, neutral and negative,
    with its title and views."""
    latest = current_comments(read_table(spark, base_dir, "video_comments"), "post_id", "sentiment_label", "sentiment_score")
    merged = merge_first_labels(latest, read_table(spark, base_dir, "label_parts")).withColumn("label", F.lower("sentiment_label"))
    counts = merged.where(F.col("label").isin(*VALID_LABELS)).groupBy(F.col("post_id").alias("video_id")).agg(
        F.count("*").alias("labeled"), *[F.count_if(F.col("label") == label).alias(label) for label in VALID_LABELS], F.avg("sentiment_score").alias("mean_score"),
    )
    catalog = read_table(spark, base_dir, "video_catalog").select("video_id", "title", parse.integer_or_null("view_count").alias("view_count"))
    return lookup_join(counts, catalog, "video_id").select(
        "video_id", "title", "view_count", "labeled", *VALID_LABELS, (F.col("negative") / F.col("labeled")).alias("negative_share"), "mean_score"
    )


def item_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """(platform, comment_id, at): earliest readable time of every comment,
    tweet, and post or comment of the thread site."""
    tweets, snapshots = read_table(spark, base_dir, "tweet_payloads"), read_table(spark, base_dir, "profile_snapshots")
    posts = post_fields(snapshots, id="post.id", at="post.published_on")
    rows = [
        ("YouTube", read_table(spark, base_dir, "video_comments").select("comment_id", parse.iso_timestamp("published_at").alias("at"))),
        ("Twitter", tweets.select(F.coalesce("id", "tweetId").alias("comment_id"), parse.iso_timestamp("date").alias("at"))),
        ("Threads", posts.select(F.col("id").alias("comment_id"), parse.epoch_seconds("at").alias("at"))),
        ("Threads", flat_comments(snapshots).select("comment_id", F.col("published_at").alias("at"))),
    ]
    named = [times.select(F.lit(platform).alias("platform"), "comment_id", "at") for platform, times in rows]
    every = named[0].unionByName(named[1]).unionByName(named[2]).unionByName(named[3])
    return every.where(F.col("at").isNotNull()).groupBy("platform", "comment_id").agg(F.min("at").alias("at"))


def platform_sentiment_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share and mean score of each label per platform and month; items without
    a readable time form a month of their own (null)."""
    columns = ["platform", "comment_id", "part_file", "row_index", "sentiment_label", "sentiment_score"]
    parts = read_table(spark, base_dir, "label_parts").withColumn("platform", F.lit("YouTube")).select(*columns)
    parts = parts.unionByName(read_table(spark, base_dir, "social_label_parts").select(*columns))
    parts = parts.where(F.col("part_file").contains(LABEL_RUN) & (F.col("comment_id") != ""))
    first = keep_extreme(parts, ["platform", "comment_id"], [F.col("part_file"), F.col("row_index")], keep="min", tiebreak=[])
    labeled = first.withColumn("sentiment_score", parse.number_or_null("sentiment_score")).where((F.col("sentiment_label") != "") & ~is_sentinel())
    dated = labeled.join(item_times(spark, base_dir), ["platform", "comment_id"], "left").withColumn("month", F.trunc(F.to_date("at"), "month"))
    groups = dated.groupBy("platform", "month", "sentiment_label").agg(F.count("*").alias("items"), F.avg("sentiment_score").alias("mean_score"))
    whole = F.sum("items").over(Window.partitionBy("platform", "month"))
    return groups.select("platform", "month", "sentiment_label", "items", (F.col("items") / whole).alias("share"), "mean_score")


# ---------------------------------------------------------------- release

#: Emoji and other pictographs.
EMOJI = r"[\x{1F1E6}-\x{1FAFF}\x{2600}-\x{27BF}]"
RELEASE_COLUMNS = (
    "comment_id", "video_id", "video_title", "video_category", "comment_text", "language", "text_length", "has_emoji",
    "like_count", "reply_count", "sentiment_label", "crawled_at", "split",
)


def sentiment_dataset_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned comments of 10 to 1000 characters with a sentiment label, their
    video's title and category, and a train / test split per label.  It has no
    column that names an author."""
    columns = ("post_id", "comment_text", "reply_count", "published_at", "source_tag", "sentiment_label", "sentiment_score")
    latest = current_comments(read_table(spark, base_dir, "video_comments"), *columns)
    merged = merge_first_labels(latest, read_table(spark, base_dir, "label_parts")).withColumn("sentiment_label", F.lower("sentiment_label"))
    clean = clean_comments(merged.where(F.col("sentiment_label").isin(*VALID_LABELS))).where(F.col("is_valid") & F.col("text_length").between(10, 1000))
    titles = read_table(spark, base_dir, "video_catalog").select(F.col("video_id").alias("post_id"), F.col("title").alias("video_title"))
    film = F.col("source_tag").startswith("film") | F.col("source_tag").startswith("movie")
    rows = lookup_join(clean, titles, "post_id").select(
        F.col("comment_id").alias("row_id"), F.col("post_id").alias("video_id"), "video_title", F.when(film, "Film").otherwise("Music").alias("video_category"),
        "comment_text", "language", "text_length", F.col("comment_text").rlike(EMOJI).alias("has_emoji"), "like_count", "reply_count", "sentiment_label",
        F.col("crawled_at").cast("timestamp").alias("crawled_at"),
    )
    return with_split(rows, "sentiment_label").withColumnRenamed("row_id", "comment_id").select(*RELEASE_COLUMNS)


def write_release(release: DataFrame, out_dir: str) -> DataFrame:
    """Write the train and the test table; returns the rows per label, category
    and language."""
    release.write.partitionBy("split").parquet(out_dir)
    return release.sparkSession.read.parquet(out_dir).groupBy("sentiment_label", "video_category", "language").count()


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

_INTEGER = "CASE WHEN regexp_matches(trim({0}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({0}) AS BIGINT) END"

# A comment delivered twice has the same label and video in both rows of a tie.
_CURRENT_SQL = f"""{_MERGED_SQL},
latest AS (
  SELECT * FROM (
    SELECT *, {_INTEGER.format('like_count')} AS likes,
      row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC, coalesce({_INTEGER.format('like_count')}, -4611686018427387904) DESC) AS rn
    FROM video_comments) WHERE rn = 1),
current_rows AS (
  SELECT c.* EXCLUDE (sentiment_label, sentiment_score),
    CASE WHEN l.new_label <> '' THEN l.new_label ELSE c.sentiment_label END AS sentiment_label,
    coalesce(l.new_score, c.sentiment_score) AS sentiment_score
  FROM latest c LEFT JOIN first_labels l USING (comment_id))
"""

LABELING_QUEUE_SQL = f"""WITH {_CURRENT_SQL},
fitting AS (
  SELECT *, CAST(len(regexp_extract_all(coalesce(comment_text, ''), '[^\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x0b]+')) AS INTEGER) AS word_count
  FROM current_rows WHERE NOT is_reply AND likes >= 5
    AND (coalesce(sentiment_label, '') = '' OR coalesce(sentiment_label = 'neutral' AND sentiment_score = 0, false)))
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY likes DESC, comment_id) AS INTEGER) AS rank, comment_id, likes, word_count
FROM fitting WHERE word_count BETWEEN 10 AND 200
QUALIFY rank <= 200
"""

VIDEO_SENTIMENT_SQL = f"""WITH {_CURRENT_SQL},
counts AS (
  SELECT post_id AS video_id, count(*) AS labeled, count(*) FILTER (lower(sentiment_label) = 'positive') AS positive,
    count(*) FILTER (lower(sentiment_label) = 'neutral') AS neutral, count(*) FILTER (lower(sentiment_label) = 'negative') AS negative,
    avg(sentiment_score) AS mean_score
  FROM current_rows
  WHERE lower(sentiment_label) IN ('positive', 'neutral', 'negative') AND NOT coalesce(sentiment_label = 'neutral' AND sentiment_score = 0, false)
  GROUP BY post_id)
SELECT video_id, title, {_INTEGER.format('view_count')} AS view_count, labeled, positive, neutral, negative, negative / labeled AS negative_share, mean_score
FROM counts LEFT JOIN video_catalog USING (video_id)
"""

VIDEO_LIST_FROM_SEARCH_PAGES_SQL = """
WITH ids AS (SELECT page_id, tag, artist, query, regexp_extract_all(html, '"videoId":"([a-zA-Z0-9_-]{11})"', 1) AS ids FROM video_search_pages),
found AS (SELECT page_id, tag, artist, query, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM ids),
firsts AS (SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, place) = 1)
SELECT row_number() OVER (ORDER BY page_id, place) AS list_position, tag, artist, query, 'https://www.vidstream.example/watch?v=' || id AS url FROM firsts
"""
