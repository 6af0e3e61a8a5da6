"""Cascade decisions and reply parsing on small replies built here (the
reply texts are made up for the test)."""

from __future__ import annotations

import json

import pytest

from sentiflow.plans import cascade

THIRD = 1.0 / 3.0


def _result_frame(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, label string, conf_positive double, conf_neutral double, conf_negative double")


VOTES = [
    # fast, second, label, margin, strategy
    (("positive", .7, .2, .1), ("negative", .1, .2, .7), "negative", 0.2, "soft_voting"),
    (("positive", .9, .05, .05), ("neutral", .4, .5, .1), "positive", 0.216667, "soft_voting"),
    (("positive", .95, .03, .02), ("neutral", .3, .6, .1), None, 0.106667, "human_review"),
    (("error", THIRD, THIRD, THIRD), ("neutral", .2, .6, .2), "neutral", 0.4, "soft_voting"),
    (("error", THIRD, THIRD, THIRD), ("error", THIRD, THIRD, THIRD), None, 0.0, "human_review"),
    (("positive", .985, .01, .005), None, "positive", None, "fast_accept"),
    (("positive", .985, .01, .005), ("positive", .9, .05, .05), "positive", None, "agreement"),
    (("negative", .2, .1, .7), None, "negative", 0.5, "soft_voting"),
]


def test_vote_cases(spark):
    fast = _result_frame(spark, [(i, *f) for i, (f, _, _, _, _) in enumerate(VOTES)])
    second = _result_frame(spark, [(i, *s) for i, (_, s, _, _, _) in enumerate(VOTES) if s is not None])
    got = {r["row_id"]: r for r in cascade.decide(fast, second).collect()}
    for i, (_, _, label, margin, strategy) in enumerate(VOTES):
        r = got[i]
        assert r["final_label"] == label, (i, r)
        assert r["strategy"] == strategy, (i, r)
        if margin is None:
            assert r["margin"] is None
        else:
            assert r["margin"] == pytest.approx(margin, abs=1e-6)


def _reply_rows(spark, bodies):
    rows = [(i, "fast", ids, body) for i, (ids, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "reply_id bigint, model string, row_ids array<bigint>, body string")
    return {(r["reply_id"], r["position"]): r for r in cascade.parse_array_reply_rows(df).collect()}


def _conf(r):
    return (r["conf_positive"], r["conf_neutral"], r["conf_negative"])


def test_reply_parsing(spark):
    item = {"label": "Positive", "confidence": {"positive": 2, "neutral": 1, "negative": 1}}
    bodies = [
        ([1, 2], "```json\n" + json.dumps([item, {"label": "irrelevant", "confidence": {"neutral": 1}}]) + "\n```"),
        ([3, 4], "Here are the labels:\n" + json.dumps([item, item])),
        ([5, 6], json.dumps(item)),
        ([7, 8, 9], json.dumps([item, "oops"])),
        ([10], json.dumps([{"label": "mixed", "confidence": {}}, item])),
        ([11], json.dumps([{"label": 5, "confidence": {}}])),
    ]
    got = _reply_rows(spark, bodies)
    r = got[(0, 1)]
    assert r["label"] == "positive" and _conf(r) == pytest.approx((0.5, 0.25, 0.25))
    r = got[(0, 2)]
    assert r["label"] == "neutral" and _conf(r) == pytest.approx((0.0, 1.0, 0.0))
    for pos in (1, 2):
        r = got[(1, pos)]
        assert r["label"] == "error" and _conf(r) == pytest.approx((THIRD, THIRD, THIRD))
    assert got[(2, 1)]["label"] == "positive"
    assert got[(2, 2)]["label"] == "error" and _conf(got[(2, 2)]) == pytest.approx((THIRD,) * 3)
    assert got[(3, 2)]["label"] == "error" and _conf(got[(3, 2)]) == (0.0, 0.0, 0.0)
    assert got[(3, 3)]["label"] == "error" and _conf(got[(3, 3)]) == pytest.approx((THIRD,) * 3)
    assert got[(4, 1)]["label"] == "error" and _conf(got[(4, 1)]) == pytest.approx((THIRD,) * 3)
    assert len([k for k in got if k[0] == 4]) == 1
    assert got[(5, 1)]["label"] == "error" and _conf(got[(5, 1)]) == pytest.approx((THIRD,) * 3)


def test_cascade_on_sample_tables(spark, sf_small):
    out = cascade.cascade_labels(spark, sf_small).toPandas()
    assert out.row_id.is_unique
    assert set(out.strategy) <= {"fast_accept", "agreement", "soft_voting", "human_review"}
    assert out[out.strategy == "human_review"].final_label.isna().all()
    voted = out[out.strategy == "soft_voting"]
    assert ((voted.margin >= 0.2) & (voted.margin <= 1.0 + 1e-12)).all()
    cross = cascade.cascade_label_strategy_crosstab(spark, sf_small).toPandas()
    grand = cross[(cross.final_label == "All") & (cross.strategy == "All")]["count"].iloc[0]
    inner = cross[(cross.final_label != "All") & (cross.strategy != "All")]["count"].sum()
    assert grand == inner == out.final_label.notna().sum()


def test_latest_reply_wins_per_row(spark):
    # Made-up replies: row 2 is sent in two differently composed fast batches,
    # and the [1, 2] batch is answered twice (a retry after prose).
    pos = json.dumps({"label": "positive", "confidence": {"positive": 0.99, "neutral": 0.01, "negative": 0.0}})
    neg = json.dumps({"label": "negative", "confidence": {"positive": 0.0, "neutral": 0.01, "negative": 0.99}})
    rows = [
        (1, "fast", [1, 2], "2027-01-01 00:00:00", "no labels today"),
        (2, "fast", [1, 2], "2027-01-01 00:01:00", f"[{pos}, {pos}]"),
        (3, "fast", [2, 3], "2027-01-01 00:02:00", f"[{neg}, {neg}]"),
    ]
    df = spark.createDataFrame(rows, "reply_id bigint, model string, row_ids array<bigint>, received_at string, body string")
    df = df.withColumn("received_at", df["received_at"].cast("timestamp"))
    got = {r["row_id"]: r for r in cascade.cascade_of(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["final_label"] == "positive" and got[1]["strategy"] == "fast_accept"
    assert got[2]["final_label"] == "negative" and got[3]["final_label"] == "negative"


def test_audit_draw_rate_and_reruns(spark):
    from pyspark.sql import functions as F

    rows = spark.range(1, 200001).withColumnRenamed("id", "row_id")
    drawn = rows.where(cascade.audit_draw(F.col("row_id")))
    share = drawn.count() / 200000
    assert abs(share - cascade.AUDIT_RATE) < 0.005
    again = rows.repartition(7).where(cascade.audit_draw(F.col("row_id")))
    assert drawn.exceptAll(again).count() == 0 and again.exceptAll(drawn).count() == 0
    other_seed = rows.where(cascade.audit_draw(F.col("row_id"), seed=7))
    assert other_seed.exceptAll(drawn).count() > 0


def test_routing_sends_unconfident_and_audited_rows(spark):
    fast = _result_frame(spark, [
        (1, "positive", .99, .005, .005),
        (2, "positive", .9, .05, .05),
        (3, "error", THIRD, THIRD, THIRD),
        *[(i, "negative", 0.0, 0.01, 0.99) for i in range(10, 2010)],
    ])
    got = {r["row_id"]: r["reason"] for r in cascade.route_to_second(fast).collect()}
    assert got[2] == "not_confident" and got[3] == "not_confident"
    confident = [1, *range(10, 2010)]
    audited = [i for i in confident if got.get(i) == "audit"]
    assert all(got.get(i) in (None, "audit") for i in confident)
    assert 0.08 < len(audited) / len(confident) < 0.16
