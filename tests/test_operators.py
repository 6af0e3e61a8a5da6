"""Distributed operators against plain Python on data built here, including
a group that holds most of the rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.indexing import even_part, with_global_index
from sentiflow.operators.quantiles import exact_quantiles
from sentiflow.operators.topk import top_k, top_k_per_group


def test_quantiles_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.9]).collect()}
    assert got[0.25] == pytest.approx(1.75)
    assert got[0.5] == pytest.approx(3.0)
    assert got[0.9] == pytest.approx(8.2)


def test_grouped_quantiles_with_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", float(rng.randint(0, 300))) for _ in range(5000)]
    rows += [("single", 5.0)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(6)
    qs = [0.25, 0.5, 0.75, 0.99]
    got = {(r["k"], r["q"]): r["value"] for r in exact_quantiles(df, "x", qs, ["k"], partitions=7).collect()}
    for k in {r[0] for r in rows}:
        xs = np.array([x for kk, x in rows if kk == k])
        for q in qs:
            assert got[(k, q)] == pytest.approx(float(np.quantile(xs, q)))


def test_global_index_is_dense_and_ordered(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10**9), 3000)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, s string").repartition(5)
    out = with_global_index(df, [F.col("k")], "pos", partitions=9).toPandas().sort_values("pos")
    assert out.pos.tolist() == list(range(1, 3001))
    assert out.k.tolist() == sorted(keys)


@pytest.mark.parametrize("n,parts", [(7, 3), (10, 5), (3, 5), (101, 4)])
def test_even_part_rule(spark, n, parts):
    df = spark.createDataFrame([(i, n) for i in range(1, n + 1)], "p bigint, total bigint")
    part, row = even_part("p", "total", parts)
    got = df.select("p", part.alias("part"), row.alias("row")).orderBy("p").collect()
    q, r = divmod(n, parts)
    sizes = [q + 1 if i < r else q for i in range(parts)]
    want = [(i + 1, j + 1) for i, s in enumerate(sizes) for j in range(s)]
    assert [(g["part"], g["row"]) for g in got] == want


def test_keep_extreme_and_topk(spark):
    rows = [("a", 1, 5), ("a", 3, 1), ("a", 3, 2), ("b", 2, 9), ("b", 2, 9)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {r["k"]: (r["t"], r["v"]) for r in keep_extreme(df, ["k"], [F.col("t")]).collect()}
    assert got == {"a": (3, 2), "b": (2, 9)}
    big = spark.createDataFrame([("hot" if i % 3 else "cold", i) for i in range(1000)], "g string, v int")
    ranked = top_k_per_group(big, ["g"], [F.col("v").desc()], 3).orderBy("g", "rank").collect()
    assert [(r["g"], r["v"]) for r in ranked] == [("cold", 999), ("cold", 996), ("cold", 993), ("hot", 998), ("hot", 997), ("hot", 995)]
    assert [r["v"] for r in top_k(big, [F.col("v").asc()], 4).orderBy("rank").collect()] == [0, 1, 2, 3]
