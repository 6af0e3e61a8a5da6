"""Comment cleaning, extraction, filters and cleaning reports.

The cleaner turns raw comment rows (as the video crawler wrote them) into
the cleaned comment table: cleaned text, detected language, text without stop
words, length and word counts, a validity flag and typed counts.  A row whose
like or reply count is not an integer keeps its original text with null
derived columns, exactly like a row the cleaner could not process.

Everything is one projection over the scan, so the cleaning of the whole
table is a single map-only stage; reports are single hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import parse, text
from sentiflow.operators.dedupe import latest_per_key
from sentiflow.operators.topk import top_k_per_group
from sentiflow.sources.tables import read_table, require_columns

REQUIRED_COMMENT_COLUMNS = ("comment_id", "post_id", "comment_text", "like_count", "reply_count")

CLEANED_COLUMNS = (
    "comment_id",
    "post_id",
    "comment_text",
    "comment_text_clean",
    "language",
    "text_length",
    "word_count",
    "is_valid",
    "like_count",
    "reply_count",
    "published_at",
    "cleaned_at",
)


def clean_comments(df: DataFrame, cleaned_at=None) -> DataFrame:
    """Clean every row of a raw comment DataFrame (repeats kept).

    Adds comment_text_clean, language, text_length, word_count, is_valid and
    cleaned_at, replaces comment_text by its cleaned form and types
    like_count / reply_count as max(0, integer).  Other columns pass through.
    """
    require_columns(df, REQUIRED_COMMENT_COLUMNS, "comment table")
    stamp = F.current_timestamp() if cleaned_at is None else F.lit(cleaned_at).cast("timestamp")
    others = [c for c in df.columns if c not in ("comment_text", "like_count", "reply_count")]
    step = df.select(
        *others,
        F.col("comment_text").alias("_orig"),
        parse.integer_or_null("like_count").alias("_likes"),
        parse.integer_or_null("reply_count").alias("_replies"),
        text.clean_text("comment_text").alias("_clean"),
    )
    step = step.withColumn("_ok", F.col("_likes").isNotNull() & F.col("_replies").isNotNull())
    step = step.withColumn("_low", F.lower("_clean"))
    step = step.withColumn("_lang", text.detect_language("_clean", "_low")).drop("_low")
    ok = F.col("_ok")
    clean = F.col("_clean")
    out = step.select(
        *others,
        F.when(ok, clean).otherwise(F.col("_orig")).alias("comment_text"),
        F.when(ok, text.remove_stop_words(clean, F.col("_lang"))).alias("comment_text_clean"),
        F.when(ok, F.col("_lang")).alias("language"),
        F.when(ok, F.length(clean)).cast("int").alias("text_length"),
        F.when(ok, text.word_count(clean)).alias("word_count"),
        F.when(ok, F.length(clean) > 0).alias("is_valid"),
        F.when(ok, F.greatest(F.lit(0).cast("bigint"), F.col("_likes"))).otherwise(F.col("_likes")).alias("like_count"),
        F.when(ok, F.greatest(F.lit(0).cast("bigint"), F.col("_replies"))).otherwise(F.col("_replies")).alias("reply_count"),
        F.when(ok, stamp).alias("cleaned_at"),
    )
    return out


def clean_comment_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned comment table of `video_comments` (one row per input row)."""
    return clean_comments(read_table(spark, base_dir, "video_comments")).select(*CLEANED_COLUMNS)


def write_cleaned_comments(cleaned: DataFrame, out_dir: str) -> dict:
    """Write the cleaned table as Parquet and return the valid and
    per-language counts of what was written (read back from the output, so
    the report describes the stored table)."""
    cleaned.write.mode("overwrite").parquet(out_dir)
    stored = cleaned.sparkSession.read.parquet(out_dir)
    row = stored.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(F.col("language") == "vi").alias("vi"),
        F.count_if(F.col("language") == "en").alias("en"),
        F.count_if(F.col("language") == "unknown").alias("unknown"),
    ).first()
    return row.asDict()


def cleaning_report(cleaned: DataFrame) -> DataFrame:
    """One-row report over a cleaned comment table."""
    lang = F.col("language")
    return cleaned.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(lang == "vi").alias("vi"),
        F.count_if(lang == "en").alias("en"),
        F.count_if(lang == "unknown").alias("unknown"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("word_count").alias("avg_word_count"),
        F.count_distinct("platform").alias("platforms"),
        F.min("published_at").alias("earliest"),
        F.max("published_at").alias("latest"),
    )


def cleaning_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, validity, languages, mean length/words, platforms, date range."""
    return cleaning_report(clean_comments(read_table(spark, base_dir, "video_comments")))


def cleaning_stats_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaning outcome per (crawl tag, detected language)."""
    cleaned = clean_comments(read_table(spark, base_dir, "video_comments")).where(F.col("language").isNotNull())
    agg = cleaned.groupBy("source_tag", "language").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.avg("text_length").alias("avg_text_length"),
        F.avg("word_count").alias("avg_word_count"),
    )
    return agg.select(
        "source_tag", "language", "rows", "valid",
        (F.col("valid") / F.col("rows") * 100).alias("valid_pct"),
        "avg_text_length", "avg_word_count",
    )


def quality_comment_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned comments fit for labeling: valid, 10..1000 characters."""
    cleaned = clean_comments(read_table(spark, base_dir, "video_comments"))
    return cleaned.where(F.col("is_valid") & F.col("text_length").between(10, 1000)).select("comment_id", "comment_text", "text_length")


def filter_word_count(df: DataFrame, min_words: int | None = 3, max_words: int | None = 200, text_col: str = "comment_text") -> DataFrame:
    """Rows whose white-space word count lies in [min_words, max_words];
    a bound of None does not restrict."""
    out = df.withColumn("word_count", text.word_count(text_col))
    if min_words is not None:
        out = out.where(F.col("word_count") >= min_words)
    if max_words is not None:
        out = out.where(F.col("word_count") <= max_words)
    return out


def word_count_range_filter(spark: SparkSession, base_dir: str, min_words: int | None = 3, max_words: int | None = 200) -> DataFrame:
    comments = read_table(spark, base_dir, "video_comments").select("comment_id", "comment_text")
    return filter_word_count(comments, min_words, max_words).select("comment_id", "word_count")


def comment_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    c = read_table(spark, base_dir, "video_comments")
    return c.select("comment_id", text.hashtags("comment_text").alias("hashtags"))


def comment_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    c = read_table(spark, base_dir, "video_comments")
    return c.select("comment_id", text.mentions("comment_text").alias("mentions"))


def comment_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    c = read_table(spark, base_dir, "video_comments")
    return c.select("comment_id", text.urls("comment_text").alias("urls"))


def classify_category(df: DataFrame, text_col: str = "comment_text") -> DataFrame:
    tags = text.hashtags(text_col)
    out = df.withColumn("_tags", tags)
    out = out.withColumn("film_score", text.film_score(text_col, "_tags")).withColumn("music_score", text.music_score(text_col, "_tags"))
    return out.withColumn("category", text.category("film_score", "music_score")).drop("_tags")


def comment_category(spark: SparkSession, base_dir: str) -> DataFrame:
    c = read_table(spark, base_dir, "video_comments").select("comment_id", "comment_text")
    return classify_category(c).select("comment_id", "film_score", "music_score", "category")


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment_id: the latest crawl (greatest crawled_at)."""
    return latest_per_key(comments, ["comment_id"], "crawled_at")


def top_hashtags_by_tag(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags among distinct comments of each crawl tag."""
    c = read_table(spark, base_dir, "video_comments").select("comment_id", "crawled_at", "source_tag", "comment_text")
    latest = distinct_comments(c)
    tags = latest.select("source_tag", F.explode(text.hashtags("comment_text")).alias("hashtag"))
    counts = tags.groupBy("source_tag", "hashtag").agg(F.count("*").alias("uses"))
    ranked = top_k_per_group(counts, ["source_tag"], [F.col("uses").desc(), F.col("hashtag").asc()], k)
    return ranked.select("source_tag", F.col("rank").cast("int").alias("rank"), "hashtag", "uses")


def pseudonymise(col, salt: str, prefix: str):
    """Stable pseudonym: prefix + SHA-256 of salt and value; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.sha2(F.concat(F.lit(salt), c), 256)))


def anonymise(df: DataFrame, salt: str) -> DataFrame:
    """Replace author_name and author_id by salted-hash pseudonyms.  Keep the
    salt secret: who knows it can hash known handles and undo the pseudonyms.
     Names and
    ids get separate prefixes; comment text is left as it is."""
    return df.withColumn("author_name", pseudonymise("author_name", salt + "|name", "user-")).withColumn(
        "author_id", pseudonymise("author_id", salt + "|id", "chan-")
    )


def anonymise_authors(spark: SparkSession, base_dir: str, salt: str = "sample data") -> DataFrame:
    """Pseudonyms of every comment's author; pass a secret salt for data that
    is to be published."""
    c = read_table(spark, base_dir, "video_comments")
    return anonymise(c, salt).select("comment_id", "author_name", "author_id")


# Phrases that mark low-value "spam" comments (lower-cased substrings).
SPAM_PHRASES = ("first!", "who's watching in", "who is watching in", "👇👇👇", "subscribe to my channel", "check out my channel", "sub4sub")
# Link hosts and words that mark advertising links.
AD_LINK_PATTERN = r"(?i)https?://\S*(bit\.ly|tinyurl|goo\.gl|promo|discount|coupon|giveaway|shop|store|affiliate|ref=)"
SENTIMENT_KEYWORDS = ("love", "hate", "amazing", "terrible", "awesome", "awful", "great", "bad", "best", "worst", "beautiful", "boring")


def cleaned_text_columns(df: DataFrame) -> DataFrame:
    """Comments with their text cleaned (the original in `_raw_text`), its
    word_count and its language, whatever their like and reply counts are."""
    cleaned = df.withColumn("_raw_text", F.col("comment_text")).withColumn("comment_text", text.clean_text("comment_text"))
    return cleaned.withColumn("word_count", text.word_count("comment_text")).withColumn("language", text.detect_language("comment_text"))


def flag_spam(df: DataFrame) -> DataFrame:
    """Add spam flags and a reason list to comments with cleaned text, as
    `cleaned_text_columns` returns them.

    Reasons: 'spam_phrase' (a known spam phrase), 'too_short' (fewer than
    three words), 'emoji_or_number_only' (no letter at all), 'ad_link'
    (an advertising link in the original text), 'unknown_language'."""
    raw = F.lower(F.coalesce(F.col("_raw_text"), F.lit("")))
    clean = F.coalesce(F.col("comment_text"), F.lit(""))
    reasons = F.array(
        F.when(text._any_substring(raw, SPAM_PHRASES), F.lit("spam_phrase")),
        F.when(F.coalesce(F.col("word_count"), F.lit(0)) < 3, F.lit("too_short")),
        F.when(~clean.rlike(r"\p{L}"), F.lit("emoji_or_number_only")),
        F.when(F.coalesce(F.col("_raw_text"), F.lit("")).rlike(AD_LINK_PATTERN), F.lit("ad_link")),
        F.when(F.coalesce(F.col("language"), F.lit("unknown")) == "unknown", F.lit("unknown_language")),
    )
    out = df.withColumn("spam_reasons", F.filter(reasons, lambda r: r.isNotNull()))
    return out.withColumn("is_spam", F.size("spam_reasons") > 0)


def spam_comment_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spam flags of every comment row with the reasons that fired."""
    flagged = flag_spam(cleaned_text_columns(read_table(spark, base_dir, "video_comments")))
    return flagged.select("comment_id", "comment_text", "word_count", "language", "is_spam", "spam_reasons")


def keep_rule_filter(spark: SparkSession, base_dir: str, min_words: int = 10, max_words: int = 200) -> DataFrame:
    """Comments worth labeling: a sentiment keyword (whole word, any case)
    and min_words..max_words words in the cleaned text."""
    cleaned = cleaned_text_columns(read_table(spark, base_dir, "video_comments"))
    words = "|".join(SENTIMENT_KEYWORDS)
    keyword = F.lower(F.coalesce(F.col("comment_text"), F.lit(""))).rlike(rf"(^|[^\p{{L}}\p{{N}}_])({words})([^\p{{L}}\p{{N}}_]|$)")
    kept = cleaned.where(F.col("word_count").between(min_words, max_words) & keyword)
    return kept.select("comment_id", "post_id", "comment_text", "word_count", "language")


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables
# (each table registered as a view under its own name).

VIETNAMESE_LETTERS_SQL = text.VIETNAMESE_LETTERS
VIETNAMESE_WORDS_SQL = "(" + " OR ".join(f"contains(lower(clean), '{w}')" for w in text.VIETNAMESE_MARKER_WORDS) + ")"
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
_CLEAN_STEPS_SQL = f"""
WITH base AS (
  SELECT *,
    regexp_replace(coalesce(like_count, ''), '^{_WS}+|{_WS}+$', '', 'g') AS _lk,
    regexp_replace(coalesce(reply_count, ''), '^{_WS}+|{_WS}+$', '', 'g') AS _rp,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(comment_text, ''), '^{_WS}+|{_WS}+$', '', 'g'),
      'http[s]?://(?:[a-zA-Z]|[0-9]|[$-_@.&+]|[!*\\(\\),]|(?:%[0-9a-fA-F][0-9a-fA-F]))+', '', 'g'),
      '@[\\p{{L}}\\p{{N}}_]+', '', 'g'), '#[\\p{{L}}\\p{{N}}_]+', '', 'g'),
      '{_WS}+', ' ', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS clean
  FROM video_comments
), typed AS (
  SELECT *,
    regexp_matches(_lk, '^[+-]?[0-9]+$') AND regexp_matches(_rp, '^[+-]?[0-9]+$') AND like_count IS NOT NULL AND reply_count IS NOT NULL AS ok,
    CASE WHEN clean = '' THEN 'unknown'
         WHEN len(regexp_extract_all(lower(clean), '[{VIETNAMESE_LETTERS_SQL}]')) > 2
           OR {VIETNAMESE_WORDS_SQL} THEN 'vi' ELSE 'en' END AS lang,
    CASE WHEN clean = '' THEN 0 ELSE len(string_split(clean, ' ')) END AS wc
  FROM base
), cleaned AS (
  SELECT *,
    CASE WHEN ok THEN lang END AS language,
    CASE WHEN ok THEN length(clean) END AS text_length,
    CASE WHEN ok THEN wc END AS word_count,
    CASE WHEN ok THEN length(clean) > 0 END AS is_valid
  FROM typed
)
"""

CLEANING_STATS_SQL = _CLEAN_STEPS_SQL + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE is_valid) AS valid,
  count(*) FILTER (WHERE NOT is_valid) AS invalid,
  count(*) FILTER (WHERE language = 'vi') AS vi,
  count(*) FILTER (WHERE language = 'en') AS en,
  count(*) FILTER (WHERE language = 'unknown') AS unknown,
  avg(text_length) AS avg_text_length,
  avg(word_count) AS avg_word_count,
  count(DISTINCT platform) AS platforms,
  min(published_at) AS earliest,
  max(published_at) AS latest
FROM cleaned
"""

CLEANING_STATS_BY_SOURCE_SQL = _CLEAN_STEPS_SQL + """
SELECT source_tag, language, count(*) AS rows,
  count(*) FILTER (WHERE is_valid) AS valid,
  count(*) FILTER (WHERE is_valid) * 100.0 / count(*) AS valid_pct,
  avg(text_length) AS avg_text_length, avg(word_count) AS avg_word_count
FROM cleaned WHERE language IS NOT NULL
GROUP BY source_tag, language
"""

QUALITY_COMMENT_FILTER_SQL = _CLEAN_STEPS_SQL + """
SELECT comment_id, clean AS comment_text, text_length
FROM cleaned WHERE is_valid AND text_length BETWEEN 10 AND 1000
"""

WORD_COUNT_RANGE_FILTER_SQL = f"""
SELECT comment_id, wc AS word_count FROM (
  SELECT comment_id,
    len(list_filter(regexp_split_to_array(coalesce(comment_text, ''), '{_WS}+'), lambda x: x <> '')) AS wc
  FROM video_comments)
WHERE wc BETWEEN 3 AND 200
"""

COMMENT_HASHTAGS_SQL = """
SELECT comment_id, list_transform(regexp_extract_all(coalesce(comment_text, ''), '#[\\p{L}\\p{N}_]+'), lambda x: lower(x)) AS hashtags
FROM video_comments
"""

COMMENT_MENTIONS_SQL = """
SELECT comment_id, list_transform(regexp_extract_all(coalesce(comment_text, ''), '@[\\p{L}\\p{N}_]+'), lambda x: lower(x)) AS mentions
FROM video_comments
"""

COMMENT_URLS_SQL = """
SELECT comment_id,
  regexp_extract_all(coalesce(comment_text, ''), 'http[s]?://(?:[a-zA-Z]|[0-9]|[$-_@.&+]|[!*\\(\\),]|(?:%[0-9a-fA-F][0-9a-fA-F]))+') AS urls
FROM video_comments
"""


def _score_sql(keywords, tags) -> str:
    kw = " + ".join(f"CAST(contains(t, '{k}') AS INTEGER)" for k in keywords)
    tg = " + ".join(f"CAST(list_contains(h, '{x}') AS INTEGER)" for x in tags)
    return f"({kw} + {tg})"


COMMENT_CATEGORY_SQL = f"""
SELECT comment_id, film_score, music_score,
  CASE WHEN film_score > music_score AND film_score > 0 THEN 'film'
       WHEN music_score > film_score THEN 'music' END AS category
FROM (
  SELECT comment_id,
    {_score_sql(text.FILM_KEYWORDS, text.FILM_HASHTAGS)} AS film_score,
    {_score_sql(text.MUSIC_KEYWORDS, text.MUSIC_HASHTAGS)} AS music_score
  FROM (SELECT comment_id, lower(coalesce(comment_text, '')) AS t,
          list_transform(regexp_extract_all(coalesce(comment_text, ''), '#[\\p{{L}}\\p{{N}}_]+'), lambda x: lower(x)) AS h
        FROM video_comments))
"""

TOP_HASHTAGS_BY_TAG_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT comment_id, source_tag, comment_text,
      row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC) AS rn
    FROM video_comments) WHERE rn = 1),
tags AS (
  SELECT source_tag, unnest(list_transform(regexp_extract_all(coalesce(comment_text, ''), '#[\\p{L}\\p{N}_]+'), lambda x: lower(x))) AS hashtag
  FROM latest),
counted AS (SELECT source_tag, hashtag, count(*) AS uses FROM tags GROUP BY source_tag, hashtag)
SELECT source_tag, CAST(rank AS INTEGER) AS rank, hashtag, uses FROM (
  SELECT *, row_number() OVER (PARTITION BY source_tag ORDER BY uses DESC, hashtag ASC) AS rank FROM counted)
WHERE rank <= 10
"""
