"""Microblog jobs: normalising raw search results into the comment schema,
summaries, per-author and topic views, and reply-chain resolution.

Normalisation is a projection plus filters plus one keep-latest aggregate per
tweet id.  Reply roots are resolved by pointer jumping: every round replaces
each tweet's ancestor pointer by its ancestor's pointer, so a chain of depth d
resolves in about log2(d) rounds of one join each; rounds are checkpointed to
the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import parse, text
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.topk import top_k
from sentiflow.session import checkpoint_dir
from sentiflow.sources.files import write_csv
from sentiflow.sources.tables import read_table

ENGLISH_RATIO_MIN = 0.7


def with_text_and_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn("text", text.first_non_empty("rawContent", "renderedContent", "content")).withColumn(
        "tweet_id", text.first_non_empty("id", "tweetId")
    )


def language_ok(lang_col: str = "lang"):
    """A declared language other than 'en' rejects the tweet."""
    lang = F.col(lang_col)
    return lang.isNull() | (lang == "") | (lang == "en")


def _skip_reason():
    ratio = text.ascii_letter_ratio("text")
    return (
        F.when(F.col("tweet_id").isNull(), F.lit("no_id"))
        .when(F.col("text").isNull(), F.lit("empty_text"))
        .when(~language_ok(), F.lit("not_english_declared"))
        .when(ratio.isNull() | (ratio < ENGLISH_RATIO_MIN), F.lit("not_english_text"))
    )


def english_tweets(raw: DataFrame) -> DataFrame:
    """Tweets with an id and text that pass the declared-language and
    English-letter checks, with their text, id, hashtags and skip reason."""
    t = with_text_and_id(raw).withColumn("_skip", _skip_reason())
    return t.withColumn("hashtags", text.hashtags("text")).withColumn("mentions", text.mentions("text"))


def latest_tweet(df: DataFrame) -> DataFrame:
    """One row per tweet_id: latest fetched_at, then larger likeCount."""
    return keep_extreme(df, ["tweet_id"], [F.col("fetched_at"), F.col("likeCount")], keep="max")


def _normal_columns(t: DataFrame, category_col: str) -> DataFrame:
    media = F.coalesce(F.col("media"), F.array())
    media_type = F.when(F.exists(media, lambda m: m["type"] == "photo"), F.lit("photo")).when(
        F.exists(media, lambda m: m["type"] == "video"), F.lit("video")
    )
    return t.select(
        "tweet_id",
        F.col("text").alias("comment_text"),
        parse.iso_timestamp("date").alias("published_at"),
        F.col("user.username").alias("author_name"),
        F.col("user.id").alias("author_id"),
        F.col("user.verified").alias("user_verified"),
        F.col("user.followersCount").alias("user_followers"),
        F.col("likeCount").alias("like_count"),
        F.col("retweetCount").alias("retweet_count"),
        F.col("replyCount").alias("reply_count"),
        F.col("quoteCount").alias("quote_count"),
        F.col(category_col).alias("entertainment_category"),
        "hashtags",
        "mentions",
        media_type.alias("media_type"),
        F.col("inReplyToTweetId").isNotNull().alias("is_reply"),
        F.col("inReplyToTweetId").alias("parent_comment_id"),
    )


def classified(raw: DataFrame) -> DataFrame:
    """All rows with their category and skip reason (null when kept)."""
    t = english_tweets(raw)
    t = t.withColumn("_cat", text.category(text.film_score("text", "hashtags"), text.music_score("text", "hashtags")))
    return t.withColumn("_skip", F.coalesce(F.col("_skip"), F.when(F.col("_cat").isNull(), F.lit("no_category"))))


NORMAL_SOURCE_COLUMNS = (
    "tweet_id", "text", "date", "user", "likeCount", "retweetCount", "replyCount", "quoteCount", "_cat",
    "hashtags", "mentions", "media", "inReplyToTweetId", "fetched_at",
)


def normalize_tweets(raw: DataFrame) -> DataFrame:
    """English film or music tweets in the common comment schema, one per id.
    Only the columns the output needs are carried into the keep-latest step
    (and read from the table)."""
    kept = classified(raw).where(F.col("_skip").isNull()).select(*NORMAL_SOURCE_COLUMNS)
    return _normal_columns(latest_tweet(kept), "_cat")


def in_period(df: DataFrame, since: str | None = None, until: str | None = None, col: str = "published_at") -> DataFrame:
    """Rows published on or after the day `since` and before the day `until`
    (both 'YYYY-MM-DD', UTC, either optional), the bounds of a dated
    search; rows without a time are kept only when no bound is given."""
    t = F.col(col)
    if since is not None:
        df = df.where(t >= F.to_timestamp(F.lit(since)))
    if until is not None:
        df = df.where(t < F.to_timestamp(F.lit(until)))
    return df


def tweet_normalize(spark: SparkSession, base_dir: str, since: str | None = None, until: str | None = None) -> DataFrame:
    return in_period(normalize_tweets(read_table(spark, base_dir, "tweet_payloads")), since, until)


def skipped_counts(raw: DataFrame) -> DataFrame:
    """Number of rows skipped per reason."""
    return classified(raw).where(F.col("_skip").isNotNull()).groupBy(F.col("_skip").alias("reason")).count()


def write_tweets(spark: SparkSession, base_dir: str, out_dir: str, formats=("parquet",)) -> dict:
    """Write the normalised tweets in each of `formats` ('parquet', 'json'
    as JSON Lines, 'csv' with a header and the arrays as JSON text) under
    `out_dir/<format>`, normalising once for all formats; return rows
    written and skips per reason (one small aggregate: a row per reason)."""
    raw = read_table(spark, base_dir, "tweet_payloads")
    tweets = normalize_tweets(raw).persist(StorageLevel.MEMORY_AND_DISK)
    for fmt in formats:
        target = f"{out_dir}/{fmt}"
        if fmt == "parquet":
            tweets.write.mode("overwrite").parquet(target)
        elif fmt == "json":
            tweets.write.mode("overwrite").json(target)
        elif fmt == "csv":
            flat = tweets.withColumn("hashtags", F.to_json("hashtags")).withColumn("mentions", F.to_json("mentions"))
            write_csv(flat, target)
        else:
            raise ValueError(f"unknown output format {fmt!r}")
    tweets.unpersist()
    skips = {r["reason"]: r["count"] for r in skipped_counts(raw).collect()}
    written = spark.read.parquet(f"{out_dir}/parquet").count() if "parquet" in formats else None
    return {"written": written, "skipped": skips}


def tweet_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tweet_normalize(spark, base_dir)
    return t.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("entertainment_category") == "film").alias("film"),
        F.count_if(F.col("entertainment_category") == "music").alias("music"),
        F.sum("like_count").alias("sum_likes"),
        F.sum("retweet_count").alias("sum_retweets"),
        F.sum("reply_count").alias("sum_replies"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("retweet_count").alias("avg_retweets"),
        F.count("media_type").alias("with_media"),
        F.count_if(F.col("user_verified")).alias("verified"),
        F.min("published_at").alias("earliest"),
        F.max("published_at").alias("latest"),
    )


def tweets_by_author(spark: SparkSession, base_dir: str, username: str | None = None, n: int = 100) -> DataFrame:
    """Normalised tweets of one author (leading '@' stripped, any case),
    newest first, up to n.  Without a username the most prolific author
    (ties: smallest name) is used."""
    t = tweet_normalize(spark, base_dir).withColumn("_author", F.lower(F.col("author_name")))
    if username is None:
        top = t.where(F.col("_author").isNotNull()).groupBy("_author").count().orderBy(F.col("count").desc(), F.col("_author")).limit(1)
        mine = t.join(F.broadcast(top.select("_author")), "_author", "left_semi")
    else:
        mine = t.where(F.col("_author") == F.lower(F.lit(username.lstrip("@"))))
    ranked = top_k(mine, [F.col("published_at").desc_nulls_last(), F.col("tweet_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "tweet_id", "published_at", "entertainment_category")


def preset_tweets(raw: DataFrame, preset: str) -> DataFrame:
    """English tweets matching a film or music keyword preset, one per id,
    category forced to the preset."""
    t = english_tweets(raw)
    kept = t.where(F.col("_skip").isNull() & text.preset_match("text", preset)).select("tweet_id", "text", "fetched_at", "likeCount")
    latest = latest_tweet(kept)
    return latest.select("tweet_id", F.col("text").alias("comment_text"), F.lit(preset).alias("entertainment_category"))


def topic_preset_filter(spark: SparkSession, base_dir: str, preset: str = "film") -> DataFrame:
    """English tweets matching a film or music keyword preset, category forced."""
    return preset_tweets(read_table(spark, base_dir, "tweet_payloads"), preset)


def film_and_music_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film preset's tweets followed by the music preset's, as two
    separate collections would give them: a tweet matching both presets is
    listed under each."""
    raw = read_table(spark, base_dir, "tweet_payloads")
    return preset_tweets(raw, "film").unionByName(preset_tweets(raw, "music"))


def preset_totals(presets: DataFrame) -> DataFrame:
    """Rows per preset category plus one total row (category null)."""
    g = presets.rollup("entertainment_category").agg(F.count("*").alias("tweets"), F.grouping("entertainment_category").alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col("entertainment_category")).alias("entertainment_category"), "tweets")


def english_letter_ratio_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose ASCII-letter share of non-space characters is >= 70%."""
    t = with_text_and_id(read_table(spark, base_dir, "tweet_payloads")).where(language_ok())
    t = t.withColumn("ratio", text.ascii_letter_ratio("text"))
    return t.where(F.col("ratio") >= ENGLISH_RATIO_MIN).select("tweet_id", "ratio")


# ---------------------------------------------------------------- reply chains

def reply_nodes(raw: DataFrame) -> DataFrame:
    """One node per tweet id; parent from its latest-fetched row; likes of
    that row."""
    t = with_text_and_id(raw).where(F.col("tweet_id").isNotNull())
    latest = keep_extreme(t.select("tweet_id", "fetched_at", "likeCount", "inReplyToTweetId"), ["tweet_id"], [F.col("fetched_at"), F.col("likeCount")])
    return latest.select("tweet_id", F.col("inReplyToTweetId").alias("parent"), F.col("likeCount").alias("likes"))


def resolve_roots(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """root_id, depth and missing_parent for every node by pointer jumping.

    State per node: `anc` (node reached after `dist` links) and `done`
    (anc has no parent in the data).  Each round follows the ancestor's own
    pointer.  Nodes on or leading into a cycle never finish: they are
    reported with null root and depth once their distance exceeds the node
    count."""
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    ids = nodes.select(F.col("tweet_id").alias("_pid"))
    edges = nodes.join(ids, nodes["parent"] == ids["_pid"], "left").select(
        "tweet_id", "parent", F.col("_pid").isNotNull().alias("_in")
    )
    state = edges.select(
        "tweet_id",
        F.when(F.col("_in"), F.col("parent")).otherwise(F.col("tweet_id")).alias("anc"),
        F.when(F.col("_in"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        (~F.col("_in")).alias("done"),
    ).checkpoint()
    total = state.count()
    for _ in range(max_rounds):
        pending = state.where(~F.col("done") & (F.col("dist") <= total)).count()
        if pending == 0:
            break
        nxt = state.select(F.col("tweet_id").alias("_a"), F.col("anc").alias("_aa"), F.col("dist").alias("_ad"), F.col("done").alias("_adone"))
        jumped = state.join(nxt, state["anc"] == nxt["_a"], "left")
        move = ~F.col("done")
        state = jumped.select(
            "tweet_id",
            F.when(move, F.col("_aa")).otherwise(F.col("anc")).alias("anc"),
            F.when(move, F.col("dist") + F.col("_ad")).otherwise(F.col("dist")).alias("dist"),
            F.when(move, F.col("_adone")).otherwise(F.col("done")).alias("done"),
        ).checkpoint()
    roots = state.join(edges.select(F.col("tweet_id").alias("_r"), F.col("parent").alias("_rparent")), state["anc"] == F.col("_r"), "left")
    return roots.select(
        "tweet_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("_rparent").isNotNull()).otherwise(F.lit(None).cast("boolean")).alias("missing_parent"),
    )


def tweet_reply_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_roots(reply_nodes(read_table(spark, base_dir, "tweet_payloads")))


def thread_size_by_root(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = reply_nodes(read_table(spark, base_dir, "tweet_payloads"))
    roots = resolve_roots(nodes).where(F.col("root_id").isNotNull())
    joined = roots.join(nodes.select("tweet_id", "likes"), "tweet_id")
    return joined.groupBy("root_id").agg(
        F.count("*").alias("tweets"), F.max("depth").cast("int").alias("max_depth"), F.sum("likes").cast("bigint").alias("total_likes")
    )


# ---------------------------------------------------------------- stored tweet markup

_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _unescape(col):
    out = col
    for entity, char in _ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def _button_count(testids, texts, words) -> "F.Column":
    """Count of the last button whose data-testid contains one of `words`
    (first number in its text, commas dropped; 0 without a number)."""
    pairs = F.arrays_zip(testids.alias("id"), texts.alias("t"))
    hits = F.filter(pairs, lambda p: F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(F.lower(p["id"]), w) > 0))
    last = F.element_at(hits, -1)
    number = F.regexp_extract(F.replace(last["t"], F.lit(","), F.lit("")), r"([0-9]+)", 1)
    return F.when(F.size(hits) > 0, F.coalesce(F.when(number != "", number.cast("bigint")), F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint"))


def _block(html, opening: str) -> "F.Column":
    """What stands between the first <div> that matches `opening` and its own
    </div>, blocks within it included; '' without such a <div>."""
    rest = F.try_element_at(F.split(html, opening, 2), F.lit(2))
    start = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))

    def add(done, piece):
        depth = done["depth"] + F.size(F.split(piece, r"<div\b")) - 2
        return F.when(done["depth"] == 0, done).otherwise(F.struct(depth.alias("depth"), F.concat(done["text"], piece).alias("text")))

    return F.coalesce(F.aggregate(F.split(rest, "</div>"), start, add, lambda done: done["text"]), F.lit(""))


def parse_tweet_markup(markup: DataFrame) -> DataFrame:
    """Fields of stored tweet markup (one `html` article per row).

    text = the tweetText block with tags removed and entities decoded;
    tweet_id = first '/status/<digits>' link, else the data-tweet-id
    attribute; author = first link of the form '/<name>'; like / retweet /
    reply / quote counts from the buttons whose data-testid names them;
    published_at from the first <time datetime>; media 'photo' for an image
    whose alt names an image or photo, else 'video' for a video element;
    is_reply when a reply context block is present, with the status id linked
    inside it as parent; verified when the verified-account badge is shown.
    Rows without text are dropped."""
    h = F.col("html")
    raw_text = _block(h, r'<div[^>]*data-testid="tweetText"[^>]*>')
    text_col = text.strip_ws(_unescape(F.regexp_replace(raw_text, r"<[^>]+>", "")))
    status = F.regexp_extract(h, r'<a[^>]*href="[^"]*/status/([0-9]+)', 1)
    data_id = F.regexp_extract(h, r'data-tweet-id="([^"]+)"', 1)
    author = F.regexp_extract(h, r'<a[^>]*href="/([^/"]+)"', 1)
    testids = F.regexp_extract_all(h, F.lit(r'(?s)<button[^>]*data-testid="([^"]*)"[^>]*>.*?</button>'), 1)
    texts = F.regexp_extract_all(h, F.lit(r'(?s)<button[^>]*data-testid="[^"]*"[^>]*>(.*?)</button>'), 1)
    texts = F.transform(texts, lambda t: F.regexp_replace(t, r"<[^>]+>", ""))
    when = F.regexp_extract(h, r'<time[^>]*datetime="([^"]+)"', 1)
    reply_block = F.regexp_extract(h, r'(?s)<div[^>]*data-testid="reply"[^>]*>(.*?)</div>', 1)
    is_reply = h.rlike(r'<div[^>]*data-testid="reply"')
    photo = h.rlike(r'(?i)<img[^>]*alt="[^"]*(image|photo)')
    video = h.rlike(r"<video") | h.rlike(r'(?i)<div[^>]*class="[^"]*video')
    out = markup.select(
        *[c for c in markup.columns if c != "html"],
        text_col.alias("text"),
        F.coalesce(F.when(status != "", status), F.when(data_id != "", data_id)).alias("tweet_id"),
        F.when(author != "", author).alias("author"),
        _button_count(testids, texts, ("like", "favorite")).alias("like_count"),
        _button_count(testids, texts, ("retweet",)).alias("retweet_count"),
        _button_count(testids, texts, ("reply",)).alias("reply_count"),
        _button_count(testids, texts, ("quote",)).alias("quote_count"),
        parse.iso_timestamp(when).alias("published_at"),
        F.when(photo, F.lit("photo")).when(video, F.lit("video")).alias("media_type"),
        is_reply.alias("is_reply"),
        F.when(is_reply, F.nullif(F.regexp_extract(reply_block, r"/status/([0-9]+)", 1), F.lit(""))).alias("parent_tweet_id"),
        h.contains('aria-label="Verified account"').alias("verified"),
    )
    return out.where(F.col("text") != "")


def tweet_html_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields of every stored tweet article that has text."""
    return parse_tweet_markup(read_table(spark, base_dir, "tweet_markup"))


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

_WS_SQL = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"

ENGLISH_LETTER_RATIO_FILTER_SQL = f"""
WITH t AS (
  SELECT coalesce(nullif(rawContent, ''), nullif(renderedContent, ''), nullif(content, '')) AS text,
    coalesce(nullif(id, ''), nullif(tweetId, '')) AS tweet_id, lang
  FROM tweet_payloads),
r AS (
  SELECT tweet_id, lang, length(regexp_replace(coalesce(text, ''), '[^a-zA-Z]', '', 'g')) AS letters,
    length(regexp_replace(coalesce(text, ''), '{_WS_SQL}', '', 'g')) AS non_ws
  FROM t)
SELECT tweet_id, letters / non_ws AS ratio FROM r
WHERE (lang IS NULL OR lang = '' OR lang = 'en') AND non_ws > 0 AND letters / non_ws >= 0.7
"""

_ISO_TWEET_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _tweet_score_sql(keywords, tags) -> str:
    kw = " + ".join(f"CAST(contains(lt, '{k}') AS INTEGER)" for k in keywords)
    tg = " + ".join(f"CAST(list_contains(hashtags, '{x}') AS INTEGER)" for x in tags)
    return f"({kw} + {tg})"


_ENGLISH_TWEETS_SQL = f"""
t AS (
  SELECT *, coalesce(nullif(rawContent, ''), nullif(renderedContent, ''), nullif(content, '')) AS text,
    coalesce(nullif(id, ''), nullif(tweetId, '')) AS tweet_id
  FROM tweet_payloads),
r AS (
  SELECT *, lower(coalesce(text, '')) AS lt,
    length(regexp_replace(coalesce(text, ''), '[^a-zA-Z]', '', 'g')) AS letters,
    length(regexp_replace(coalesce(text, ''), '{_WS_SQL}', '', 'g')) AS non_ws,
    list_transform(regexp_extract_all(coalesce(text, ''), '#[\\p{{L}}\\p{{N}}_]+'), lambda x: lower(x)) AS hashtags,
    list_transform(regexp_extract_all(coalesce(text, ''), '@[\\p{{L}}\\p{{N}}_]+'), lambda x: lower(x)) AS mentions
  FROM t),
s AS (
  SELECT *, {_tweet_score_sql(text.FILM_KEYWORDS, text.FILM_HASHTAGS)} AS film,
    {_tweet_score_sql(text.MUSIC_KEYWORDS, text.MUSIC_HASHTAGS)} AS music
  FROM r
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL AND (lang IS NULL OR lang = '' OR lang = 'en')
    AND non_ws > 0 AND letters / non_ws >= 0.7)
"""

TWEET_NORMALIZE_SQL = f"""
WITH {_ENGLISH_TWEETS_SQL},
c AS (
  SELECT *, CASE WHEN film > music AND film > 0 THEN 'film' WHEN music > film THEN 'music' END AS category FROM s),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC, likeCount DESC) AS rn
    FROM c WHERE category IS NOT NULL) WHERE rn = 1)
SELECT tweet_id, text AS comment_text,
  CASE WHEN regexp_matches(regexp_replace(date, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '{_ISO_TWEET_SQL}')
    THEN CAST(TRY_CAST(regexp_replace(date, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS TIMESTAMPTZ) AS TIMESTAMP) END AS published_at,
  "user".username AS author_name, "user".id AS author_id, "user".verified AS user_verified,
  "user".followersCount AS user_followers, likeCount AS like_count, retweetCount AS retweet_count,
  replyCount AS reply_count, quoteCount AS quote_count, category AS entertainment_category, hashtags, mentions,
  CASE WHEN list_contains(list_transform(coalesce(media, []), lambda m: m.type), 'photo') THEN 'photo'
       WHEN list_contains(list_transform(coalesce(media, []), lambda m: m.type), 'video') THEN 'video' END AS media_type,
  inReplyToTweetId IS NOT NULL AS is_reply, inReplyToTweetId AS parent_comment_id
FROM latest
"""

TWEET_STATS_SQL = f"""
WITH n AS ({TWEET_NORMALIZE_SQL})
SELECT count(*) AS total, count(*) FILTER (WHERE entertainment_category = 'film') AS film,
  count(*) FILTER (WHERE entertainment_category = 'music') AS music,
  CAST(sum(like_count) AS BIGINT) AS sum_likes, CAST(sum(retweet_count) AS BIGINT) AS sum_retweets,
  CAST(sum(reply_count) AS BIGINT) AS sum_replies, avg(like_count) AS avg_likes, avg(retweet_count) AS avg_retweets,
  count(media_type) AS with_media, count(*) FILTER (WHERE user_verified) AS verified,
  min(published_at) AS earliest, max(published_at) AS latest
FROM n
"""

TWEETS_BY_AUTHOR_SQL = f"""
WITH n AS ({TWEET_NORMALIZE_SQL}),
prolific AS (
  SELECT lower(author_name) AS a FROM n WHERE author_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, a LIMIT 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY published_at DESC NULLS LAST, tweet_id) AS INTEGER) AS rank,
    tweet_id, published_at, entertainment_category
  FROM n WHERE lower(author_name) = (SELECT a FROM prolific))
WHERE rank <= 100
"""


def _preset_sql(preset: str) -> str:
    words = {"film": text.FILM_KEYWORDS, "music": text.MUSIC_KEYWORDS}[preset]
    match = " OR ".join(f"contains(lt, '{w}')" for w in words)
    return f"""
SELECT tweet_id, text AS comment_text, '{preset}' AS entertainment_category FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC, likeCount DESC) AS rn
  FROM s WHERE {match}) WHERE rn = 1
"""


TOPIC_PRESET_FILTER_SQL = f"WITH {_ENGLISH_TWEETS_SQL} {_preset_sql('film')}"

FILM_AND_MUSIC_PRESETS_SQL = f"WITH {_ENGLISH_TWEETS_SQL} {_preset_sql('film')} UNION ALL {_preset_sql('music')}"
