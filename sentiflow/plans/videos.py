"""Video-side jobs: the crawl list, video statistics, stored comment-API
pages turned into comment rows, per-video comment rankings and summaries.

Comment tables are skewed (one video can hold a tenth of all comments), so
per-video rankings use a window group limit (k rows per video leave each map
task) and per-video lookups join through `lookup_join`, which broadcasts the
video side only under a checked size and otherwise lets adaptive execution
split hot partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.functions.text import strip_ws
from sentiflow.operators.dedupe import keep_extreme, latest_per_key
from sentiflow.operators.indexing import with_file_position
from sentiflow.operators.joins import lookup_join
from sentiflow.operators.quantiles import exact_median, with_one_row
from sentiflow.operators.topk import top_k_per_group
from sentiflow.sources.schemas import COMMENT_API_PAGE_SCHEMA
from sentiflow.sources.files import write_csv
from sentiflow.sources.tables import read_table

MUSIC_VIDEO_TAG = "music_mv_hype"


# ---------------------------------------------------------------- catalog

def type_catalog(catalog: DataFrame) -> DataFrame:
    """Counts from strings to integers (absent or non-integer -> 0) and the
    publish time as a UTC timestamp."""
    return catalog.select(
        "video_id",
        "title",
        "channel_title",
        parse.iso_timestamp("published_at").alias("published_at"),
        parse.integer_or_zero("view_count").alias("view_count"),
        parse.integer_or_zero("like_count").alias("like_count"),
        parse.integer_or_zero("comment_count").alias("comment_count"),
    )


def video_catalog_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_catalog(read_table(spark, base_dir, "video_catalog"))


def video_eligibility(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Crawl-worthiness of each video: views > 100k, comments > 500,
    (likes + comments) / views > 1%, published at most 730 days before as_of."""
    v = video_catalog_typed(spark, base_dir)
    engagement = F.when(F.col("view_count") != 0, (F.col("like_count") + F.col("comment_count")) / F.col("view_count"))
    age_ok = F.col("published_at").isNotNull() & (
        F.lit(as_of).cast("timestamp") - F.col("published_at") <= F.expr("INTERVAL 730 DAYS")
    )
    eligible = (
        (F.col("view_count") > 100000)
        & (F.col("comment_count") > 500)
        & F.coalesce(engagement > 0.01, F.lit(False))
        & age_ok
    )
    return v.select("video_id", engagement.alias("engagement"), F.coalesce(eligible, F.lit(False)).alias("eligible"))


# ---------------------------------------------------------------- crawl list

def clean_targets(targets: DataFrame) -> DataFrame:
    """The crawl list with list positions, trimmed links and video ids; rows
    with blank links dropped (all rows, before any de-duplication)."""
    positioned = with_file_position(targets, "list_position")
    url = strip_ws(F.col("url"))
    return positioned.select(
        url.alias("url"),
        parse.video_id_from_url(url).alias("video_id"),
        "list_position",
        F.col("tag").alias("source_tag"),
        F.col("artist").alias("source_artist"),
        F.col("query").alias("source_query"),
    ).where(F.col("url").isNotNull() & (F.col("url") != ""))


def target_video_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per link: its first row in list order."""
    listed = clean_targets(read_table(spark, base_dir, "video_targets"))
    first = keep_extreme(listed, ["url"], [F.col("list_position")], keep="min", tiebreak=[])
    return first.select("url", "video_id", "list_position", "source_tag", "source_artist", "source_query")


def write_video_list(videos: DataFrame, out_dir: str) -> None:
    """Write the cleaned list as CSV with the fixed column order tag, artist, query, url."""
    ordered = videos.orderBy("list_position").select(
        F.col("source_tag").alias("tag"), F.col("source_artist").alias("artist"), F.col("source_query").alias("query"), "url"
    )
    write_csv(ordered, out_dir)


def target_list_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, rows with a link, unique links and unique videos per tag, plus
    one all-tags row (tag null)."""
    t = read_table(spark, base_dir, "video_targets")
    url = strip_ws(F.col("url"))
    t = t.select("tag", url.alias("u")).withColumn("u", F.when(F.col("u") != "", F.col("u")))
    t = t.withColumn("vid", parse.video_id_from_url("u"))
    aggs = [
        F.count("*").alias("rows"),
        F.count("u").alias("with_url"),
        F.count_distinct("u").alias("unique_urls"),
        F.count_distinct("vid").alias("unique_videos"),
    ]
    g = t.rollup("tag").agg(*aggs, F.grouping("tag").alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col("tag")).alias("tag"), "rows", "with_url", "unique_urls", "unique_videos")


def search_query_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """One query per tag, and one per listed artist for the music-video tag."""
    s = read_table(spark, base_dir, "search_terms")
    expanding = s.where(F.col("tag") == MUSIC_VIDEO_TAG).select("tag", F.explode("artists").alias("artist"), "base_query")
    expanding = expanding.select("tag", "artist", F.concat_ws(" ", "base_query", "artist").alias("query"))
    plain = s.where(F.col("tag") != MUSIC_VIDEO_TAG).select("tag", F.lit("").alias("artist"), F.col("base_query").alias("query"))
    return expanding.unionByName(plain)


# Video ids embedded in a stored search-results page, and the watch-link
# prefix that turns an id into a crawl-list link.
SEARCH_VIDEO_ID = r'"videoId":"([a-zA-Z0-9_-]{11})"'
WATCH_URL_PREFIX = "https://www.vidstream.example/watch?v="


def search_page_links(pages: DataFrame, n: int = 50, html_col: str = "html", prefix: str = WATCH_URL_PREFIX) -> DataFrame:
    """Per stored search-results page, the first `n` distinct video ids in
    order of first appearance (`video_ids`) and their watch links
    (`video_urls`); a page without ids gives empty arrays.  The cap is the
    number of search results wanted per query."""
    ids = F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(SEARCH_VIDEO_ID), 1))
    out = pages.withColumn("video_ids", F.slice(ids, 1, n))
    return out.withColumn("video_urls", F.transform("video_ids", lambda v: F.concat(F.lit(prefix), v)))


# ---------------------------------------------------------------- API pages

def latest_pages(pages: DataFrame) -> DataFrame:
    """Per (video_id, page_no) the latest fetch, with a JSON validity flag."""
    latest = latest_per_key(pages.select("video_id", "page_no", "fetched_at", "page_id", "payload"), ["video_id", "page_no"], "fetched_at", "page_id")
    return latest.withColumn("valid", F.try_parse_json("payload").isNotNull())


def parse_comment_pages(pages: DataFrame) -> DataFrame:
    """Comment rows of valid pages: every top-level comment, then its first
    five listed replies (is_reply, parent id, reply_count 0)."""
    parsed = pages.where(F.col("valid")).select("video_id", "page_no", F.from_json("payload", COMMENT_API_PAGE_SCHEMA).alias("p"))
    items = parsed.select("video_id", "page_no", F.posexplode("p.items").alias("item_pos", "item"))
    top = items.select(
        "video_id", "page_no", "item_pos", F.lit(-1).alias("reply_pos"),
        F.col("item.snippet.topLevelComment").alias("c"),
        F.coalesce(F.size("item.replies.comments"), F.lit(0)).cast("bigint").alias("reply_count"),
        F.lit(False).alias("is_reply"),
        F.lit(None).cast("string").alias("parent_comment_id"),
    ).where(F.col("c").isNotNull())
    replies = items.select(
        "video_id", "page_no", "item_pos",
        F.posexplode(F.slice(F.coalesce(F.col("item.replies.comments"), F.array()), 1, 5)).alias("reply_pos", "c"),
        F.col("item.snippet.topLevelComment.id").alias("parent_comment_id"),
    ).select(
        "video_id", "page_no", "item_pos", "reply_pos", "c", F.lit(0).cast("bigint").alias("reply_count"),
        F.lit(True).alias("is_reply"), "parent_comment_id",
    )
    rows = top.unionByName(replies)
    return rows.select(
        F.col("c.id").alias("comment_id"),
        F.col("video_id").alias("post_id"),
        F.lit("YouTube").alias("platform"),
        F.col("c.snippet.authorDisplayName").alias("author_name"),
        F.col("c.snippet.authorChannelId.value").alias("author_id"),
        F.col("c.snippet.textDisplay").alias("comment_text"),
        F.col("c.snippet.publishedAt").alias("published_at"),
        F.col("c.snippet.likeCount").alias("like_count"),
        "reply_count",
        "is_reply",
        "parent_comment_id",
        "page_no",
        "item_pos",
        "reply_pos",
    )


def first_target_per_video(targets: DataFrame) -> DataFrame:
    """Metadata of the first crawl-list row (list order) naming each video."""
    listed = clean_targets(targets).where(F.col("video_id").isNotNull())
    first = keep_extreme(listed.select("video_id", "list_position", "source_tag", "source_artist", "source_query"), ["video_id"], [F.col("list_position")], keep="min", tiebreak=[])
    return first.drop("list_position")


COMMENT_ROW_COLUMNS = (
    "comment_id", "post_id", "platform", "author_name", "author_id", "comment_text", "published_at",
    "like_count", "reply_count", "is_reply", "parent_comment_id", "source_tag", "source_artist", "source_query",
)


def comments_from_pages(pages: DataFrame, targets: DataFrame) -> DataFrame:
    rows = parse_comment_pages(latest_pages(pages))
    meta = first_target_per_video(targets).withColumnRenamed("video_id", "post_id")
    return lookup_join(rows, meta, "post_id", "left")


def crawl_comments_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment rows parsed from the stored comment-API pages of listed videos."""
    out = comments_from_pages(read_table(spark, base_dir, "comment_api_pages"), read_table(spark, base_dir, "video_targets"))
    return out.select(*COMMENT_ROW_COLUMNS)


def failed_sources(pages: DataFrame) -> DataFrame:
    """Videos none of whose latest page fetches hold valid JSON."""
    lp = latest_pages(pages)
    return lp.groupBy("video_id").agg(F.max(F.col("valid").cast("int")).alias("_ok")).where(F.col("_ok") == 0).select("video_id")


def write_page_comments(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the parsed comment table and the failed-source list."""
    pages = read_table(spark, base_dir, "comment_api_pages")
    comments_from_pages(pages, read_table(spark, base_dir, "video_targets")).select(*COMMENT_ROW_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/comments")
    failed_sources(pages).write.mode("overwrite").parquet(f"{out_dir}/failed_sources")
    stored = spark.read.parquet(f"{out_dir}/comments")
    return {"comments": stored.count(), "failed_sources": spark.read.parquet(f"{out_dir}/failed_sources").count()}


def crawl_summary_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: pages, valid pages, success flag and comment/like statistics."""
    pages = read_table(spark, base_dir, "comment_api_pages")
    fetches = pages.select("video_id", "page_no", F.try_parse_json("payload").isNotNull().alias("ok"))
    per_video = fetches.groupBy("video_id").agg(
        F.count_distinct("page_no").alias("pages"),
        F.count_distinct(F.when(F.col("ok"), F.col("page_no"))).alias("valid_pages"),
    )
    rows = comments_from_pages(pages, read_table(spark, base_dir, "video_targets"))
    stats = rows.groupBy(F.col("post_id").alias("video_id")).agg(
        F.count("*").alias("comments"), F.max("like_count").alias("max_likes"), F.avg("like_count").alias("avg_likes")
    )
    out = per_video.join(stats, "video_id", "left")
    return out.select(
        "video_id", "pages", "valid_pages", (F.col("valid_pages") > 0).alias("success"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"), "max_likes", "avg_likes",
    )


def comment_video_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each comment row with its video's statistics (nulls when unknown)."""
    c = read_table(spark, base_dir, "video_comments").select("comment_id", "post_id")
    v = video_catalog_typed(spark, base_dir).select(
        F.col("video_id").alias("post_id"), "title", "channel_title", "view_count", F.col("like_count").alias("video_likes"), "comment_count"
    )
    return lookup_join(c, v, "post_id", "left").select("comment_id", "post_id", "title", "channel_title", "view_count", "video_likes", "comment_count")


# ---------------------------------------------------------------- comment rankings

def latest_top_level(comments: DataFrame) -> DataFrame:
    """Top-level comment rows, one per comment_id: latest crawl, then the
    higher integer like count (non-integers lowest)."""
    top = comments.where(~F.col("is_reply")).select(
        "comment_id", "post_id", "crawled_at", "published_at", "like_count",
        parse.integer_or_null("like_count").alias("likes"),
    )
    order = [F.col("crawled_at"), F.coalesce(F.col("likes"), F.lit(-(1 << 62)))]
    return keep_extreme(top, ["comment_id"], order, keep="max")


def top_liked_per_video(spark: SparkSession, base_dir: str, min_likes: int = 1, n: int = 50) -> DataFrame:
    """Per video, the n most liked top-level comments with >= min_likes."""
    latest = latest_top_level(read_table(spark, base_dir, "video_comments"))
    kept = latest.where(F.col("likes").isNotNull() & (F.col("likes") >= min_likes))
    ranked = top_k_per_group(kept, ["post_id"], [F.col("likes").desc(), F.col("comment_id").asc()], n)
    return ranked.select("post_id", F.col("rank").cast("int"), "comment_id", "likes")


def top_and_recent_per_video(spark: SparkSession, base_dir: str, n_top: int = 100, n_recent: int = 100) -> DataFrame:
    """Per video, the n_top most liked plus the n_recent latest published
    top-level comments, each comment once with both flags."""
    latest = latest_top_level(read_table(spark, base_dir, "video_comments")).select(
        "post_id", "comment_id", F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
        parse.iso_timestamp("published_at").alias("published"),
    )
    top = top_k_per_group(latest, ["post_id"], [F.col("likes").desc(), F.col("comment_id").asc()], n_top)
    recent = top_k_per_group(latest.where(F.col("published").isNotNull()), ["post_id"], [F.col("published").desc(), F.col("comment_id").asc()], n_recent)
    both = top.select("post_id", "comment_id", "likes", F.lit(True).alias("in_top"), F.lit(False).alias("in_recent")).unionByName(
        recent.select("post_id", "comment_id", "likes", F.lit(False).alias("in_top"), F.lit(True).alias("in_recent"))
    )
    return both.groupBy("post_id", "comment_id").agg(
        F.first("likes").alias("likes"), F.bool_or("in_top").alias("in_top"), F.bool_or("in_recent").alias("in_recent")
    )


def like_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, median and max of numeric like counts over all comment rows."""
    c = read_table(spark, base_dir, "video_comments").select(parse.number_or_null("like_count").alias("x"))
    basic = c.agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.max("x").alias("max"))
    return with_one_row(basic, exact_median(c, "x")).select("n", "mean", "median", "max")


def approx_distinct_authors_per_video(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct commenting channels per video (HyperLogLog++)."""
    c = read_table(spark, base_dir, "video_comments").select("post_id", "author_id")
    return c.groupBy("post_id").agg(F.approx_count_distinct("author_id", rsd).cast("bigint").alias("authors"))


# ---------------------------------------------------------------- union of sources

UNION_COLUMNS = ("source", "comment_id", "post_id", "comment_text", "like_count", "reply_count", "is_reply", "parent_comment_id", "crawled_at")


def union_comment_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV-crawled rows followed by page-parsed rows, matched by column name."""
    csv_rows = read_table(spark, base_dir, "video_comments").withColumn("source", F.lit("csv"))
    api_rows = crawl_comments_from_pages(spark, base_dir).withColumn("source", F.lit("api"))
    api_rows = api_rows.withColumn("like_count", F.col("like_count").cast("string")).withColumn("reply_count", F.col("reply_count").cast("string"))
    both = csv_rows.select(*[c for c in UNION_COLUMNS if c in csv_rows.columns]).unionByName(
        api_rows.select(*[c for c in UNION_COLUMNS if c in api_rows.columns]), allowMissingColumns=True
    )
    return both.withColumn("crawled_at", F.col("crawled_at").cast("timestamp")).select(*UNION_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def _int_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN CAST({t} AS BIGINT) END)"


_TYPED_CATALOG_SQL = f"""
typed AS (
  SELECT video_id, title, channel_title,
    try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS published_at,
    coalesce({_int_sql('view_count')}, 0) AS view_count,
    coalesce({_int_sql('like_count')}, 0) AS like_count,
    coalesce({_int_sql('comment_count')}, 0) AS comment_count
  FROM video_catalog)
"""

VIDEO_CATALOG_TYPED_SQL = f"WITH {_TYPED_CATALOG_SQL} SELECT * FROM typed"

VIDEO_ELIGIBILITY_SQL = f"""
WITH {_TYPED_CATALOG_SQL}
SELECT video_id,
  CASE WHEN view_count <> 0 THEN (like_count + comment_count) / view_count END AS engagement,
  coalesce(view_count > 100000 AND comment_count > 500 AND view_count <> 0
    AND (like_count + comment_count) / view_count > 0.01
    AND published_at IS NOT NULL AND TIMESTAMP '2026-01-01 00:00:00' - published_at <= INTERVAL 730 DAY, false) AS eligible
FROM typed
"""

COMMENT_VIDEO_JOIN_SQL = f"""
WITH {_TYPED_CATALOG_SQL}
SELECT c.comment_id, c.post_id, t.title, t.channel_title, t.view_count, t.like_count AS video_likes, t.comment_count
FROM video_comments c LEFT JOIN typed t ON c.post_id = t.video_id
"""

SEARCH_QUERY_EXPANSION_SQL = """
SELECT tag, artist, base_query || ' ' || artist AS query
FROM (SELECT tag, base_query, unnest(artists) AS artist FROM search_terms WHERE tag = 'music_mv_hype')
UNION ALL
SELECT tag, '' AS artist, base_query AS query FROM search_terms WHERE tag <> 'music_mv_hype'
"""

_LATEST_TOP_LEVEL_SQL = f"""
latest AS (
  SELECT * FROM (
    SELECT comment_id, post_id, published_at, {_int_sql('like_count')} AS likes,
      row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC,
        coalesce({_int_sql('like_count')}, -4611686018427387904) DESC) AS rn
    FROM video_comments WHERE NOT is_reply) WHERE rn = 1)
"""

TOP_LIKED_PER_VIDEO_SQL = f"""
WITH {_LATEST_TOP_LEVEL_SQL}
SELECT post_id, rank, comment_id, likes FROM (
  SELECT post_id, comment_id, likes, CAST(row_number() OVER (PARTITION BY post_id ORDER BY likes DESC, comment_id) AS INTEGER) AS rank
  FROM latest WHERE likes IS NOT NULL AND likes >= 1)
WHERE rank <= 50
"""

LIKE_COUNT_STATS_SQL = f"""
WITH v AS (
  SELECT CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t AS DOUBLE) END AS x
  FROM (SELECT regexp_replace(like_count, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM video_comments))
SELECT count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, max(x) AS max FROM v
"""

TARGET_LIST_STATS_SQL = f"""
WITH t AS (
  SELECT tag, nullif(regexp_replace(url, '^{_WS}+|{_WS}+$', '', 'g'), '') AS u FROM video_targets),
v AS (
  SELECT tag, u,
    CASE WHEN strpos(u, 'watch?v=') > 0 THEN split_part(substr(u, strpos(u, 'watch?v=') + 8), '&', 1)
         WHEN strpos(u, 'vids.example/') > 0 THEN split_part(substr(u, strpos(u, 'vids.example/') + 13), '?', 1) END AS vid
  FROM t)
SELECT CASE WHEN grouping(tag) = 0 THEN tag END AS tag, count(*) AS rows, count(u) AS with_url,
  count(DISTINCT u) AS unique_urls, count(DISTINCT vid) AS unique_videos
FROM v GROUP BY ROLLUP (tag)
"""

_ISO_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

TOP_AND_RECENT_PER_VIDEO_SQL = f"""
WITH {_LATEST_TOP_LEVEL_SQL},
typed AS (
  SELECT post_id, comment_id, coalesce(likes, 0) AS likes,
    CASE WHEN regexp_matches(regexp_replace(published_at, '^{_WS}+|{_WS}+$', '', 'g'), '{_ISO_SQL}')
      THEN TRY_CAST(regexp_replace(published_at, '^{_WS}+|{_WS}+$', '', 'g') AS TIMESTAMPTZ) END AS published
  FROM latest),
a AS (
  SELECT post_id, comment_id FROM (
    SELECT post_id, comment_id, row_number() OVER (PARTITION BY post_id ORDER BY likes DESC, comment_id) AS r FROM typed)
  WHERE r <= 100),
b AS (
  SELECT post_id, comment_id FROM (
    SELECT post_id, comment_id, row_number() OVER (PARTITION BY post_id ORDER BY published DESC, comment_id) AS r
    FROM typed WHERE published IS NOT NULL)
  WHERE r <= 100)
SELECT t.post_id, t.comment_id, t.likes,
  EXISTS (SELECT 1 FROM a WHERE a.post_id = t.post_id AND a.comment_id = t.comment_id) AS in_top,
  EXISTS (SELECT 1 FROM b WHERE b.post_id = t.post_id AND b.comment_id = t.comment_id) AS in_recent
FROM typed t
WHERE EXISTS (SELECT 1 FROM a WHERE a.post_id = t.post_id AND a.comment_id = t.comment_id)
   OR EXISTS (SELECT 1 FROM b WHERE b.post_id = t.post_id AND b.comment_id = t.comment_id)
"""

CRAWL_SUMMARY_PER_VIDEO_SQL = """
WITH per_video AS (
  SELECT video_id, count(DISTINCT page_no) AS pages, count(DISTINCT page_no) FILTER (WHERE json_valid(payload)) AS valid_pages
  FROM comment_api_pages GROUP BY video_id),
latest AS (
  SELECT * FROM (
    SELECT video_id, payload, row_number() OVER (PARTITION BY video_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM comment_api_pages) WHERE rn = 1 AND json_valid(payload)),
items AS (SELECT video_id, unnest(json_extract(payload, '$.items[*]')) AS item FROM latest),
tops AS (
  SELECT video_id, CAST(json_extract_string(item, '$.snippet.topLevelComment.snippet.likeCount') AS BIGINT) AS likes
  FROM items WHERE json_extract(item, '$.snippet.topLevelComment') IS NOT NULL
    AND json_type(json_extract(item, '$.snippet.topLevelComment')) <> 'NULL'),
replies AS (
  SELECT video_id, unnest((json_extract(item, '$.replies.comments[*]'))[1:5]) AS r FROM items),
rows AS (
  SELECT video_id, likes FROM tops
  UNION ALL
  SELECT video_id, CAST(json_extract_string(r, '$.snippet.likeCount') AS BIGINT) FROM replies),
stats AS (SELECT video_id, count(*) AS comments, max(likes) AS max_likes, avg(likes) AS avg_likes FROM rows GROUP BY video_id)
SELECT v.video_id, v.pages, v.valid_pages, v.valid_pages > 0 AS success, coalesce(s.comments, 0) AS comments, s.max_likes, s.avg_likes
FROM per_video v LEFT JOIN stats s USING (video_id)
"""

_LISTED_SQL = f"""
positioned AS (SELECT *, row_number() OVER () AS list_position FROM video_targets),
listed AS (
  SELECT nullif(regexp_replace(url, '^{_WS}+|{_WS}+$', '', 'g'), '') AS url, list_position,
    tag AS source_tag, artist AS source_artist, query AS source_query
  FROM positioned),
listed_ids AS (
  SELECT *, CASE WHEN strpos(url, 'watch?v=') > 0 THEN split_part(substr(url, strpos(url, 'watch?v=') + 8), '&', 1)
                 WHEN strpos(url, 'vids.example/') > 0 THEN split_part(substr(url, strpos(url, 'vids.example/') + 13), '?', 1) END AS video_id
  FROM listed WHERE url IS NOT NULL)
"""

TARGET_VIDEO_LIST_SQL = f"""
WITH {_LISTED_SQL}
SELECT url, video_id, list_position, source_tag, source_artist, source_query FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY list_position) AS rn FROM listed_ids)
WHERE rn = 1
"""

_PAGE_COMMENTS_SQL = f"""
meta AS (
  SELECT video_id, source_tag, source_artist, source_query FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY list_position) AS rn FROM listed_ids WHERE video_id IS NOT NULL)
  WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT video_id, payload, row_number() OVER (PARTITION BY video_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM comment_api_pages) WHERE rn = 1 AND json_valid(payload)),
items AS (SELECT video_id, unnest(json_extract(payload, '$.items[*]')) AS item FROM latest),
tops AS (
  SELECT video_id, json_extract(item, '$.snippet.topLevelComment') AS c,
    CAST(coalesce(len(json_extract(item, '$.replies.comments[*]')), 0) AS BIGINT) AS reply_count,
    false AS is_reply, CAST(NULL AS VARCHAR) AS parent_comment_id
  FROM items WHERE json_type(json_extract(item, '$.snippet.topLevelComment')) NOT IN ('NULL')),
reps AS (
  SELECT video_id, unnest((json_extract(item, '$.replies.comments[*]'))[1:5]) AS c, CAST(0 AS BIGINT) AS reply_count,
    true AS is_reply, json_extract_string(item, '$.snippet.topLevelComment.id') AS parent_comment_id
  FROM items),
rows AS (SELECT * FROM tops UNION ALL SELECT * FROM reps),
page_comments AS (
SELECT json_extract_string(c, '$.id') AS comment_id, r.video_id AS post_id, 'YouTube' AS platform,
  json_extract_string(c, '$.snippet.authorDisplayName') AS author_name,
  json_extract_string(c, '$.snippet.authorChannelId.value') AS author_id,
  json_extract_string(c, '$.snippet.textDisplay') AS comment_text,
  json_extract_string(c, '$.snippet.publishedAt') AS published_at,
  CAST(json_extract_string(c, '$.snippet.likeCount') AS BIGINT) AS like_count,
  reply_count, is_reply, parent_comment_id, m.source_tag, m.source_artist, m.source_query
FROM rows r LEFT JOIN meta m ON r.video_id = m.video_id)
"""

CRAWL_COMMENTS_FROM_PAGES_SQL = f"WITH {_LISTED_SQL}, {_PAGE_COMMENTS_SQL} SELECT * FROM page_comments"

UNION_COMMENT_SOURCES_SQL = f"""
WITH {_LISTED_SQL}, {_PAGE_COMMENTS_SQL}
SELECT 'csv' AS source, comment_id, post_id, comment_text, like_count, reply_count, is_reply, parent_comment_id,
  CAST(crawled_at AS TIMESTAMP) AS crawled_at
FROM video_comments
UNION ALL
SELECT 'api', comment_id, post_id, comment_text, CAST(like_count AS VARCHAR), CAST(reply_count AS VARCHAR), is_reply,
  parent_comment_id, CAST(NULL AS TIMESTAMP)
FROM page_comments
"""
