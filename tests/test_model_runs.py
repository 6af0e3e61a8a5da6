"""Labeling runs with models and comments made up for the test."""

from __future__ import annotations

import json
import os

import pytest

from sentiflow.plans import model_runs


def _model(folder, fail_until=0, broken=(), answer=True):
    """Labels every row positive.  Notes each call as a file; fails before call
    `fail_until` and always for the batches `broken`."""

    def model(payload, call):
        rows = json.loads(payload)
        batch = (rows[0]["row_index"] - 1) // 100
        with open(os.path.join(folder, f"{batch}-{call}"), "a") as file:
            file.write("x")
        if batch in broken or call < fail_until:
            raise TimeoutError("too slow")
        if not answer:
            return '{"results": [{"row_index": 1, "sentiment_label": "happy"}]}'
        return json.dumps({"results": [{"row_index": r["row_index"], "sentiment_label": "positive", "sentiment_score": 0.25} for r in rows]})

    return model


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "calls").mkdir()
    return str(tmp_path / "calls"), str(tmp_path / "out")


def _features(spark, rows=450):
    return spark.createDataFrame([(i, i, " " if i % 50 == 0 else f"text {i}") for i in range(1, rows + 1)], "row_id bigint, like_count bigint, comment_text string")


def test_each_row_is_labeled_once_after_two_failures(spark, folders):
    calls, out = folders
    rows = model_runs.label_with_model(_features(spark), _model(calls, fail_until=3, broken=(2,)), out, wait=0.01, step=2).collect()
    assert sorted(r["row_id"] for r in rows) == list(range(1, 451))
    for r in rows:
        if r["row_id"] % 50 == 0:
            assert tuple(r)[1:] == ("neutral", "0.0000", 0)
        elif 200 < r["row_id"] <= 300:
            assert tuple(r)[1:] == ("neutral", "0.0000", 3)
        else:
            assert tuple(r)[1:] == ("positive", "0.2500", 3)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/failed").collect()] == [(2, 3, "TimeoutError: too slow")]


def test_a_stopped_run_calls_only_for_unfinished_batches(spark, folders):
    calls, out = folders
    model_runs.call_model(_features(spark, 250), _model(calls), out, calls=1)
    assert sorted(os.listdir(calls)) == ["0-1", "1-1", "2-1"]
    # The last batch has grown since, and two are new.
    rows = model_runs.label_with_model(_features(spark), _model(calls), out, wait=0.01)
    assert sorted(os.listdir(calls)) == ["0-1", "1-1", "2-1", "3-1", "4-1"]
    assert {f: os.path.getsize(os.path.join(calls, f)) for f in os.listdir(calls)} == {"0-1": 1, "1-1": 1, "2-1": 2, "3-1": 1, "4-1": 1}
    assert rows.where("sentiment_label = 'positive'").count() == 441
    model_runs.label_with_model(_features(spark), _model(calls), out)
    assert sum(os.path.getsize(os.path.join(calls, f)) for f in os.listdir(calls)) == 6 and rows.count() == 450


def test_replies_with_unknown_labels_fail(spark, folders):
    calls, out = folders
    rows = model_runs.label_with_model(_features(spark, 30), _model(calls, answer=False), out, calls=2, wait=0.01).collect()
    assert {tuple(r)[1:] for r in rows} == {("neutral", "0.0000", 2)} and sorted(os.listdir(calls)) == ["0-1", "0-2"]
