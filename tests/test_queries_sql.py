"""Every query that has a DuckDB statement of its result is compared with
it over the stored sample tables."""

from __future__ import annotations

import pytest

from sentiflow.plans import comments, labeling, labels, planning, threads, tweets, videos
from tests.sqlcheck import compare

CASES = {
    "cleaning_stats": (comments.cleaning_stats, comments.CLEANING_STATS_SQL),
    "cleaning_stats_by_source": (comments.cleaning_stats_by_source, comments.CLEANING_STATS_BY_SOURCE_SQL),
    "quality_comment_filter": (comments.quality_comment_filter, comments.QUALITY_COMMENT_FILTER_SQL),
    "word_count_range_filter": (comments.word_count_range_filter, comments.WORD_COUNT_RANGE_FILTER_SQL),
    "comment_hashtags": (comments.comment_hashtags, comments.COMMENT_HASHTAGS_SQL),
    "comment_mentions": (comments.comment_mentions, comments.COMMENT_MENTIONS_SQL),
    "comment_urls": (comments.comment_urls, comments.COMMENT_URLS_SQL),
    "comment_category": (comments.comment_category, comments.COMMENT_CATEGORY_SQL),
    "top_hashtags_by_tag": (comments.top_hashtags_by_tag, comments.TOP_HASHTAGS_BY_TAG_SQL),
    "target_list_stats": (videos.target_list_stats, videos.TARGET_LIST_STATS_SQL),
    "positional_append": (labels.positional_append, labels.POSITIONAL_APPEND_SQL),
    "video_catalog_typed": (videos.video_catalog_typed, videos.VIDEO_CATALOG_TYPED_SQL),
    "video_eligibility": (videos.video_eligibility, videos.VIDEO_ELIGIBILITY_SQL),
    "comment_video_join": (videos.comment_video_join, videos.COMMENT_VIDEO_JOIN_SQL),
    "search_query_expansion": (videos.search_query_expansion, videos.SEARCH_QUERY_EXPANSION_SQL),
    "top_liked_per_video": (videos.top_liked_per_video, videos.TOP_LIKED_PER_VIDEO_SQL),
    "top_and_recent_per_video": (videos.top_and_recent_per_video, videos.TOP_AND_RECENT_PER_VIDEO_SQL),
    "crawl_summary_per_video": (videos.crawl_summary_per_video, videos.CRAWL_SUMMARY_PER_VIDEO_SQL),
    "target_video_list": (videos.target_video_list, videos.TARGET_VIDEO_LIST_SQL),
    "crawl_comments_from_pages": (videos.crawl_comments_from_pages, videos.CRAWL_COMMENTS_FROM_PAGES_SQL),
    "union_comment_sources": (videos.union_comment_sources, videos.UNION_COMMENT_SOURCES_SQL),
    "like_count_stats": (videos.like_count_stats, videos.LIKE_COUNT_STATS_SQL),
    "latest_profile_snapshots": (threads.latest_profile_snapshots, threads.LATEST_PROFILE_SNAPSHOTS_SQL),
    "bulk_profile_summary": (threads.bulk_profile_summary, threads.BULK_PROFILE_SUMMARY_SQL),
    "viral_posts": (threads.viral_posts, threads.VIRAL_POSTS_SQL),
    "post_engagement_rate": (threads.post_engagement_rate, threads.POST_ENGAGEMENT_RATE_SQL),
    "bulk_top_posts": (threads.bulk_top_posts, threads.BULK_TOP_POSTS_SQL),
    "user_comparison": (threads.user_comparison, threads.USER_COMPARISON_SQL),
    "snapshot_progress_history": (threads.snapshot_progress_history, threads.SNAPSHOT_PROGRESS_HISTORY_SQL),
    "thread_posts_flat": (threads.thread_posts_flat, threads.THREAD_POSTS_FLAT_SQL),
    "thread_comments_flat": (threads.thread_comments_flat, threads.THREAD_COMMENTS_FLAT_SQL),
    "english_letter_ratio_filter": (tweets.english_letter_ratio_filter, tweets.ENGLISH_LETTER_RATIO_FILTER_SQL),
    "tweet_normalize": (tweets.tweet_normalize, tweets.TWEET_NORMALIZE_SQL),
    "tweet_stats": (tweets.tweet_stats, tweets.TWEET_STATS_SQL),
    "tweets_by_author": (tweets.tweets_by_author, tweets.TWEETS_BY_AUTHOR_SQL),
    "topic_preset_filter": (tweets.topic_preset_filter, tweets.TOPIC_PRESET_FILTER_SQL),
    "film_and_music_presets": (tweets.film_and_music_presets, tweets.FILM_AND_MUSIC_PRESETS_SQL),
    "bulk_engagement": (threads.bulk_engagement, threads.BULK_ENGAGEMENT_SQL),
    "bulk_overall_totals": (threads.bulk_overall_totals, threads.BULK_OVERALL_TOTALS_SQL),
    "thread_engagement_per_profile": (threads.thread_engagement_per_profile, threads.THREAD_ENGAGEMENT_PER_PROFILE_SQL),
    "video_post_lift": (threads.video_post_lift, threads.VIDEO_POST_LIFT_SQL),
    "profile_resume_pending": (threads.profile_resume_pending, threads.PROFILE_RESUME_PENDING_SQL),
    "tiered_comment_cap": (threads.tiered_comment_cap, threads.TIERED_COMMENT_CAP_SQL),
    "top_comments_of_post": (threads.top_comments_of_post, threads.TOP_COMMENTS_OF_POST_SQL),
    "first_posts_top_comments": (threads.first_posts_top_comments, threads.FIRST_POSTS_TOP_COMMENTS_SQL),
    "bulk_top_comments": (threads.bulk_top_comments, threads.BULK_TOP_COMMENTS_SQL),
    "label_merge_into_comments": (labels.label_merge_into_comments, labels.LABEL_MERGE_INTO_COMMENTS_SQL),
    "recheck_label_merge": (labels.recheck_label_merge, labels.RECHECK_LABEL_MERGE_SQL),
    "label_parts_missing": (labels.label_parts_missing, labels.LABEL_PARTS_MISSING_SQL),
    "score_basic_stats": (labels.score_basic_stats, labels.SCORE_BASIC_STATS_SQL),
    "score_stats_by_label": (labels.score_stats_by_label, labels.SCORE_STATS_BY_LABEL_SQL),
    "score_quantiles": (labels.score_quantiles, labels.SCORE_QUANTILES_SQL),
    "score_histogram": (labels.score_histogram, labels.SCORE_HISTOGRAM_SQL),
    "distinct_scores_first": (labels.distinct_scores_first, labels.DISTINCT_SCORES_FIRST_SQL),
    "frequent_scores": (labels.frequent_scores, labels.FREQUENT_SCORES_SQL),
    "monthly_sentiment_by_tag": (labels.monthly_sentiment_by_tag, labels.MONTHLY_SENTIMENT_BY_TAG_SQL),
    "row_range_select": (labeling.row_range_select, labeling.ROW_RANGE_SELECT_SQL),
    "label_part_split": (labeling.label_part_split, labeling.LABEL_PART_SPLIT_SQL),
    "labeling_queue": (planning.labeling_queue, planning.LABELING_QUEUE_SQL),
    "video_sentiment": (planning.video_sentiment, planning.VIDEO_SENTIMENT_SQL),
    "video_list_from_search_pages": (planning.video_list_from_search_pages, planning.VIDEO_LIST_FROM_SEARCH_PAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf_small, name):
    job, sql = CASES[name]
    compare(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name", ["cleaning_stats", "label_merge_into_comments", "score_quantiles", "bulk_profile_summary", "top_liked_per_video",
                                  "thread_posts_flat", "thread_engagement_per_profile", "tiered_comment_cap", "bulk_top_comments",
                                  "top_hashtags_by_tag", "target_list_stats", "positional_append", "top_and_recent_per_video",
                                  "monthly_sentiment_by_tag", "crawl_summary_per_video",
                                  "target_video_list", "crawl_comments_from_pages", "thread_comments_flat",
                                  "english_letter_ratio_filter", "tweet_normalize",
                                  "tweet_stats", "tweets_by_author", "topic_preset_filter", "film_and_music_presets"])
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    compare(job(spark, odd), sql, odd)
