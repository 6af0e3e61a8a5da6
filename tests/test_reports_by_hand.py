"""Reports against plain readings of the stored tables they are made from."""

from __future__ import annotations

import bisect
import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.plans import cascade, labels, summaries, threads, tweets
from sentiflow.sources.tables import read_table


@pytest.fixture(scope="module")
def decisions(spark, sf_small):
    return cascade.cascade_labels(spark, sf_small).collect()


def test_distributions_count_every_decision(spark, sf_small, decisions):
    total = len(decisions)
    by_label = Counter(r["final_label"] for r in decisions)
    got = {r["final_label"]: (r["count"], pytest.approx(r["pct"])) for r in cascade.cascade_label_distribution(spark, sf_small).collect()}
    assert {None: (by_label[None], by_label[None] / total * 100)} | {k: (n, n / total * 100) for k, n in by_label.items()} == got
    by_strategy = Counter(r["strategy"] for r in decisions)
    got = {r["strategy"]: (r["count"], pytest.approx(r["pct"])) for r in cascade.cascade_strategy_distribution(spark, sf_small).collect()}
    assert {k: (n, n / total * 100) for k, n in by_strategy.items()} == got
    rates = cascade.cascade_quality_rates(spark, sf_small).first()
    want = [total, by_strategy["agreement"] / total * 100, by_strategy["human_review"] / total * 100, (total - by_label[None]) / total * 100]
    assert list(rates) == pytest.approx(want)


def test_margin_statistics(spark, sf_small, decisions):
    voted = [r["margin"] for r in decisions if r["strategy"] == "soft_voting"]
    review = [r["margin"] for r in decisions if r["strategy"] == "human_review"]
    want = [
        len(voted), statistics.fmean(voted), statistics.median(voted), min(voted), max(voted), statistics.stdev(voted),
        sum(m < 0.2 for m in voted), sum(0.2 <= m < 0.3 for m in voted), sum(m >= 0.3 for m in voted), statistics.fmean(review),
    ]
    assert list(cascade.cascade_margin_stats(spark, sf_small).first()) == pytest.approx(want)


def test_review_list_has_every_unsettled_row(spark, sf_small, decisions, tmp_path):
    rows = {r["row_id"]: r for r in cascade.human_review_list(spark, sf_small).collect()}
    assert {i: r["margin"] for i, r in rows.items()} == {r["row_id"]: r["margin"] for r in decisions if r["strategy"] == "human_review"}
    texts = {r["row_id"]: r for r in read_table(spark, sf_small, "feature_rows").collect()}
    for i, r in rows.items():
        assert all(r[c] == texts[i][c] for c in ("comment_text", "title_youtube", "source_query"))
        assert r["fast_label"] != r["second_label"] or r["fast_label"] == "error"
    cascade.write_review_list(spark, sf_small, str(tmp_path / "review"))
    assert len(spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(tmp_path / "review")).collect()) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_run_report(spark, data_root, folder):
    snapshots = read_table(spark, f"{data_root}/{folder}", "profile_snapshots").select("username", "source_file", "stats").collect()
    newest = {}
    for s in sorted(snapshots, key=lambda s: (s["stats"]["scraped_at"] or "", s["source_file"])):
        newest[s["username"]] = s["stats"]
    times = [dt.datetime.fromisoformat(s["stats"]["scraped_at"]) for s in snapshots if s["stats"]["scraped_at"]]
    row = threads.crawl_run_report(spark, f"{data_root}/{folder}").first()
    open_ = sorted((u, s["interrupted_at"], dt.datetime.fromisoformat(s["scraped_at"])) for u, s in newest.items() if not s["is_complete"])
    assert row["profiles_scraped"] == len(newest) - len(open_) and [tuple(e) for e in row["errors"]] == open_
    assert (row["total_posts"], row["total_comments"]) == tuple(sum(s[c] or 0 for s in newest.values()) for c in ("total_posts", "total_comments"))
    assert row["duration_seconds"] == pytest.approx((max(times) - min(times)).total_seconds())


def test_merged_days_estimate_any_period(spark, sf_small, tmp_path):
    comments = read_table(spark, sf_small, "video_comments")
    # Two deliveries, one of them twice: repeated rows change nothing.
    for part in (comments.where("is_reply"), comments.where("not is_reply"), comments.where("is_reply")):
        summaries.append_summaries(summaries.summarise_commenters(part), str(tmp_path / "people"))
    days = comments.select("source_tag", F.to_date(parse.iso_timestamp("published_at")).alias("day"), "author_id").where("day is not null and author_id is not null").collect()
    people = defaultdict(set)
    for r in days:
        for later in range(28):
            people[r["source_tag"], r["day"] + dt.timedelta(later)].add(r["author_id"])
    got = {(r["source_tag"], r["day"]): r["commenters"] for r in summaries.active_commenters(spark.read.parquet(str(tmp_path / "people"))).collect()}
    assert set(got) == {(r["source_tag"], r["day"]) for r in days}
    assert all(abs(n - len(people[key])) <= 0.05 * len(people[key]) + 1 for key, n in got.items())


def test_merged_scores_give_quantiles(spark, sf_small):
    scores = labels.usable_scores(spark, sf_small)
    rows = sorted(r["score"] for r in scores.where(F.to_date(parse.iso_timestamp("published_at")).between("2024-06-01", "2025-05-31")).collect())
    found = summaries.score_quantiles_between(summaries.summarise_scores(scores), "2024-06-01", "2025-05-31", [0.1, 0.5, 0.9]).collect()
    for q, value in found:
        assert bisect.bisect_left(rows, value) / len(rows) - 0.02 <= q <= bisect.bisect_right(rows, value) / len(rows) + 0.02
    nothing = summaries.score_quantiles_between(summaries.summarise_scores(scores), "1999-01-01", "1999-01-02", [0.5]).collect()
    assert [tuple(r) for r in nothing] == [(0.5, None)]


def test_conversation_sizes(spark, sf_small):
    roots = tweets.tweet_reply_roots(spark, sf_small).collect()
    sizes = Counter(r["root_id"] for r in roots)
    got = {r["root_id"]: r["tweets"] for r in tweets.thread_size_by_root(spark, sf_small).collect()}
    assert got == {root: n for root, n in sizes.items() if root in got} and sum(got.values()) == sum(sizes[r] for r in got)
