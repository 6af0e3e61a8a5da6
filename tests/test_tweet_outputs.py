"""Microblog outputs: dated bounds, the two presets together, and the
normalised table written as Parquet, JSON Lines and CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentiflow.plans import tweets


def test_period_bounds_since_inclusive_until_exclusive(spark):
    rows = [
        ("a", dt.datetime(2025, 3, 1, 0, 0, 0)),
        ("b", dt.datetime(2025, 3, 1, 23, 59, 59)),
        ("c", dt.datetime(2025, 3, 2, 0, 0, 0)),
        ("d", dt.datetime(2025, 2, 28, 23, 59, 59)),
        ("e", None),
    ]
    df = spark.createDataFrame(rows, "tweet_id string, published_at timestamp")

    def ids(d):
        return sorted(r["tweet_id"] for r in d.collect())

    assert ids(tweets.in_period(df, "2025-03-01", "2025-03-02")) == ["a", "b"]
    assert ids(tweets.in_period(df, since="2025-03-01")) == ["a", "b", "c"]
    assert ids(tweets.in_period(df, until="2025-03-01")) == ["d"]
    assert ids(tweets.in_period(df)) == ["a", "b", "c", "d", "e"]


def test_presets_together_are_each_preset_in_turn(spark, sf_small):
    both = tweets.film_and_music_presets(spark, sf_small)
    film = tweets.topic_preset_filter(spark, sf_small, "film")
    music = tweets.topic_preset_filter(spark, sf_small, "music")
    assert both.exceptAll(film.unionByName(music)).count() == 0
    assert film.unionByName(music).exceptAll(both).count() == 0
    totals = {r["entertainment_category"]: r["tweets"] for r in tweets.preset_totals(both).collect()}
    assert totals["film"] == film.count() and totals["music"] == music.count()
    assert totals[None] == totals["film"] + totals["music"]


def test_written_formats_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path / "tweets")
    report = tweets.write_tweets(spark, sf_small, out, formats=("parquet", "json", "csv"))
    want = tweets.tweet_normalize(spark, sf_small)
    n = want.count()
    assert report["written"] == n
    assert set(report["skipped"]) <= {"no_id", "empty_text", "not_english_declared", "not_english_text", "no_category"}
    as_json = spark.read.json(f"{out}/json")
    as_csv = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{out}/csv")
    assert as_json.count() == n and as_csv.count() == n
    keys = want.select("tweet_id", F.to_json("hashtags").alias("tags"))
    assert keys.exceptAll(as_json.select("tweet_id", F.to_json("hashtags").alias("tags"))).count() == 0
    assert keys.exceptAll(as_csv.select("tweet_id", F.col("hashtags").alias("tags"))).count() == 0
