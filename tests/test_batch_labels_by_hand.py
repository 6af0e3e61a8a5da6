"""Batch labels over the stored replies, recomputed row by row in plain
Python and compared with the job."""

from __future__ import annotations

import json
import math
import os

import pytest

from sentiflow.plans import labeling

VALID = ("positive", "neutral", "negative")


def _parse(body):
    """{row_index: (label, score)} of a good reply, or None when the batch fails."""
    try:
        start, end = body.find("{"), body.rfind("}")
        if start == -1 or end == -1 or end <= start:
            return None
        data = json.loads(body[start:end + 1])
        results = data.get("results")
        if not isinstance(results, list):
            return None
        parsed = {}
        for item in results:
            if not isinstance(item, dict) or not isinstance(item.get("row_index"), int) or isinstance(item.get("row_index"), bool):
                continue
            label = str(item.get("sentiment_label", "")).lower()
            if label not in VALID:
                return None
            score = max(0.0, min(1.0, float(item.get("sentiment_score", 0))))
            parsed[item["row_index"]] = (label, score)
        return parsed or None
    except Exception:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_labels_match_a_plain_python_reading(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    features = spark.read.parquet(f"{base}/feature_rows.parquet").collect()
    replies = [r for r in spark.read.parquet(f"{base}/model_replies.parquet").collect() if r["model"] == "batch"]
    latest = {}
    for r in replies:
        key = tuple(r["row_ids"])
        if key not in latest or (r["received_at"], r["reply_id"]) > (latest[key]["received_at"], latest[key]["reply_id"]):
            latest[key] = r
    outcome = {}
    for key, r in latest.items():
        parsed = _parse(r["body"])
        for row_id in key:
            if parsed is None:
                outcome[row_id] = ("neutral", 0.0, "failed")
            elif row_id in parsed:
                outcome[row_id] = (*parsed[row_id], "labeled")
            else:
                outcome[row_id] = ("neutral", 0.0, "missing")
    want = {}
    for f in features:
        text = f["comment_text"]
        if text is None or not text.strip():
            want[f["row_id"]] = ("neutral", 0.0, "blank")
        else:
            want[f["row_id"]] = outcome.get(f["row_id"], ("neutral", 0.0, "missing"))
    got = {r["row_id"]: (r["sentiment_label"], r["sentiment_score"], r["status"]) for r in labeling.batch_sentiment_labels(spark, base).collect()}
    assert set(got) == set(want)
    for row_id, (label, score, status) in want.items():
        g = got[row_id]
        assert (g[0], g[2]) == (label, status) and math.isclose(g[1], score, abs_tol=1e-12), (row_id, g, want[row_id])
