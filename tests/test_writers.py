"""Stored outputs read back: the profile summary as Parquet and as CSV with
a byte-order mark at the start of every part file."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import labeling, threads


def test_profile_summary_csv_round_trip(spark, sf_small, tmp_path):
    summary = threads.bulk_profile_summary(spark, sf_small).repartition(3)
    out = str(tmp_path / "summary")
    threads.write_profile_summary(summary, out)
    parts = [p for p in glob.glob(os.path.join(out, "csv", "part-*")) if os.path.getsize(p) > 0]
    assert parts
    for p in parts:
        with open(p, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    # Spark's CSV reader drops the byte-order mark from the header again.
    back = spark.read.option("header", True).option("escape", '"').csv(os.path.join(out, "csv"))
    assert back.columns == summary.columns
    want = summary.select([summary[c].cast("string").alias(c) for c in summary.columns])
    assert want.exceptAll(back.select(*summary.columns)).count() == 0
    assert back.count() == summary.count()
    stored = spark.read.parquet(os.path.join(out, "table"))
    assert stored.exceptAll(summary).count() == 0 and stored.count() == summary.count()


def _newest_snapshots_by_hand(spark, sf_dir):
    rows = spark.read.parquet(os.path.join(sf_dir, "profile_snapshots.parquet")).collect()
    newest = {}
    for r in rows:
        key = (r["stats"]["scraped_at"], r["source_file"])
        if r["username"] not in newest or key > newest[r["username"]][0]:
            newest[r["username"]] = (key, r)
    return [r for _, r in newest.values()]


def test_post_summaries_match_a_plain_reading(spark, sf_small):
    want = []
    for snap in _newest_snapshots_by_hand(spark, sf_small):
        for item in snap["posts_with_comments"] or []:
            post = item["post"]
            want.append((snap["username"], post["url"] or "", (post["text"] or "")[:100], post["like_count"] or 0, item["comment_count"]))
    got = [tuple(r) for r in threads.profile_post_summaries(spark, sf_small).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_post_summary_folders_per_profile(spark, sf_small, tmp_path):
    summaries = threads.profile_post_summaries(spark, sf_small)
    out = str(tmp_path / "posts")
    threads.write_post_summaries(summaries, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "username=*")))
    assert folders == sorted(f"username={r['username']}" for r in summaries.select("username").distinct().collect())
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(out)
    want = summaries.select([summaries[c].cast("string").alias(c) for c in summaries.columns])
    assert back.select(*summaries.columns).exceptAll(want).count() == 0 and back.count() == summaries.count()


def test_profile_tables_and_report_bundle(spark, sf_small, tmp_path):
    out = str(tmp_path / "export")
    threads.write_profile_tables(spark, sf_small, out)
    user = spark.read.parquet(os.path.join(out, "user"))
    assert sorted(r["username"] for r in user.collect()) == sorted(s["username"] for s in _newest_snapshots_by_hand(spark, sf_small))
    posts = threads.thread_posts_flat(spark, sf_small)
    stored = spark.read.parquet(os.path.join(out, "threads"))
    assert stored.exceptAll(posts).count() == 0 and stored.count() == posts.count()

    report = str(tmp_path / "report")
    threads.write_bulk_report(spark, sf_small, report)
    for name, n in (("top_posts", 20), ("top_comments", 50)):
        back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(os.path.join(report, name))
        assert back.count() == n and back.columns[0] == "rank"
    engagement = spark.read.json(os.path.join(report, "engagement"))
    assert engagement.count() == threads.bulk_engagement(spark, sf_small).count()
    totals = spark.read.json(os.path.join(report, "totals")).first()
    assert totals["profiles"] == len(_newest_snapshots_by_hand(spark, sf_small))


def test_write_csv_keeps_text_exactly(spark, tmp_path):
    from sentiflow.sources.files import write_csv

    # Made-up comment texts with the awkward cases of a CSV export.
    rows = [("1", "  padded  "), ("2", 'say "hi"'), ("3", "line one\nline two"), ("4", ""), ("5", None), ("6", "tab\tend\t")]
    df = spark.createDataFrame(rows, "comment_id string, comment_text string")
    out = str(tmp_path / "csv")
    write_csv(df, out, bom=True)
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(out)
    got = {r["comment_id"]: r["comment_text"] for r in back.collect()}
    assert got["1"] == "  padded  " and got["2"] == 'say "hi"' and got["3"] == "line one\nline two"
    assert got["6"] == "tab\tend\t" and got["5"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_fields_equal_exploded_posts(spark, data_root, folder):
    from pyspark.sql import functions as F

    newest = threads.newest_snapshots(spark.read.parquet(os.path.join(data_root, folder, "profile_snapshots.parquet")))
    got = threads.post_fields(newest, post_id="post.id", likes="post.like_count", comment_count="comment_count")
    want = threads.posts_of(newest, with_index=False).select(
        "username", "followers", F.col("post.id").alias("post_id"), F.col("post.like_count").alias("likes"), "comment_count"
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_parts_hold_all_rows_and_are_written_by_several_tasks(spark, sf_small, tmp_path):
    out = str(tmp_path / "parts")
    # Small runs would share a task otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        labeling.write_parts(spark, sf_small, out, n=2, file_rows=50)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(out)
    want = {(r["row_id"], r["part_no"], r["row_in_part"]) for r in labeling.label_part_split(spark, sf_small, 2).collect()}
    got = written.select("row_id", "part_no", "row_in_part").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    files = written.select("part_no", F.col("_metadata.file_path").alias("file")).distinct().groupBy("part_no").count().collect()
    assert len(files) == 2 and all(r["count"] > 1 for r in files)
