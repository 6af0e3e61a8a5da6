"""The keyed table against a dictionary, over rows made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from sentiflow.operators.keyed_table import KeyedTable

SCHEMA = "id string, day int, seen int, text string"


def _order():
    return F.struct("seen", "text")


def _folders(path):
    return {f"{d}/{b}" for d in os.listdir(path / "rows") for b in os.listdir(path / "rows" / d) if b.startswith("_bucket")}


def test_merges_equal_a_dictionary(spark, tmp_path):
    draw, held = random.Random(2), {}
    for number in range(5):
        table = KeyedTable(spark, str(tmp_path), ["id", "day"], buckets=7)
        rows = [(draw.choice(["a", "b", "c", None, "d"]), draw.randrange(9), draw.randrange(20), draw.choice("xyz")) for _ in range(60)]
        table.merge(spark.createDataFrame(rows, SCHEMA), number, _order())
        for row in rows:
            held[row[:2]] = max(held.get(row[:2], row), row, key=lambda r: r[2:])
        assert sorted(map(str, map(tuple, table.rows().collect()))) == sorted(map(str, held.values()))


def test_a_batch_counts_once_and_copies_cost_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=8)
    rows = spark.createDataFrame([(str(i), 0, 1, "x") for i in range(100)], SCHEMA)
    assert len(table.merge(rows, 0, _order())) == 8
    written = _folders(tmp_path)
    assert table.merge(rows.withColumn("seen", F.lit(9)), 0, _order()) == []
    assert table.merge(rows.union(rows), 1, _order()) == [] and _folders(tmp_path) == written
    assert len(table.merge(rows.where("id = '7'").withColumn("seen", F.lit(2)), 2, _order())) == 1
    assert table.rows().count() == 100 and table.rows().where("seen = 2").count() == 1


def test_rows_replace_stored_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=2)
    table.merge(spark.createDataFrame([("a", 1, 5, "x"), ("b", 1, 5, None)], SCHEMA), 3)
    assert table.merge(spark.createDataFrame([("b", 1, 5, None)], SCHEMA), 4) == []
    table.merge(spark.createDataFrame([("a", 1, 2, "y")], SCHEMA), 5)
    assert {tuple(r) for r in table.rows().collect()} == {("a", 1, 2, "y"), ("b", 1, 5, None)}


def test_replaced_folders_do_not_pile_up(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=1)
    for number in range(5):
        table.merge(spark.createDataFrame([("a", 1, number, "x")], SCHEMA), number, _order())
    assert len(_folders(tmp_path)) == 2 and table.rows().first()["seen"] == 4


def test_a_merge_that_was_stopped_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=1)
    table.merge(spark.createDataFrame([("a", 1, 1, "x")], SCHEMA), 0, _order())
    monkeypatch.setattr(KeyedTable, "_commit", lambda self, state: 1 / 0)
    rows = spark.createDataFrame([("a", 1, 2, "x")], SCHEMA)
    try:
        table.merge(rows, 1, _order())
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    again = KeyedTable(spark, str(tmp_path), ["id"])
    assert again.rows().first()["seen"] == 1
    again.merge(rows, 1, _order())
    assert again.rows().first()["seen"] == 2
