"""Declared schemas of the project's data sets."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the crawler's comment CSV export.
COMMENT_CSV_COLUMNS = (
    "comment_id",
    "post_id",
    "platform",
    "author_name",
    "author_id",
    "comment_text",
    "published_at",
    "like_count",
    "reply_count",
    "sentiment_label",
    "sentiment_score",
    "crawled_at",
    "is_reply",
    "parent_comment_id",
)

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()


def _post_fields():
    return [
        T.StructField("text", _S),
        T.StructField("published_on", _L),
        T.StructField("id", _S),
        T.StructField("pk", _S),
        T.StructField("code", _S),
        T.StructField("username", _S),
        T.StructField("user_pic", _S),
        T.StructField("user_verified", _B),
        T.StructField("user_pk", _S),
        T.StructField("user_id", _S),
        T.StructField("has_audio", _B),
        T.StructField("reply_count", _L),
        T.StructField("like_count", _L),
        T.StructField("images", T.ArrayType(_S)),
        T.StructField("image_count", _L),
        T.StructField("videos", T.ArrayType(_S)),
        T.StructField("parent_post_id", _S),
        T.StructField("url", _S),
    ]


POST_SCHEMA = T.StructType(_post_fields())
COMMENT_POST_SCHEMA = T.StructType(_post_fields() + [T.StructField("replies", T.ArrayType(POST_SCHEMA))])

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("is_private", _B),
        T.StructField("is_verified", _B),
        T.StructField("profile_pic", _S),
        T.StructField("username", _S),
        T.StructField("full_name", _S),
        T.StructField("bio", _S),
        T.StructField("bio_links", T.ArrayType(_S)),
        T.StructField("followers", _L),
        T.StructField("url", _S),
    ]
)

SNAPSHOT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("total_posts", _L),
        T.StructField("total_comments", _L),
        T.StructField("scraped_at", _S),
        T.StructField("is_complete", _B),
        T.StructField("progress", _S),
        T.StructField("interrupted_at", _L),
    ]
)

PROFILE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("username", _S),
        T.StructField("user", PROFILE_SCHEMA),
        T.StructField(
            "posts_with_comments",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("post", POST_SCHEMA),
                        T.StructField("comments", T.ArrayType(COMMENT_POST_SCHEMA)),
                        T.StructField("comment_count", _L),
                    ]
                )
            ),
        ),
        T.StructField("stats", SNAPSHOT_STATS_SCHEMA),
    ]
)

# Comment-thread API page: items[].snippet.topLevelComment and items[].replies.comments[].
_API_COMMENT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("authorDisplayName", _S),
                    T.StructField("authorChannelId", T.StructType([T.StructField("value", _S)])),
                    T.StructField("textDisplay", _S),
                    T.StructField("publishedAt", _S),
                    T.StructField("likeCount", _L),
                ]
            ),
        ),
    ]
)

COMMENT_API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("snippet", T.StructType([T.StructField("topLevelComment", _API_COMMENT)])),
                        T.StructField("replies", T.StructType([T.StructField("comments", T.ArrayType(_API_COMMENT))])),
                    ]
                )
            ),
        ),
        T.StructField("nextPageToken", _S),
    ]
)
