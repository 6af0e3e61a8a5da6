"""Connected groups of random links against a plain union-find, and how rows
that share a signature are brought together."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components, with_first
from sentiflow.llm.simhash import signatures


@pytest.mark.parametrize("seed", [0, 1])
def test_components_equal_union_find(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)]
    parents = {}

    def root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parents[b] = a
    want = {node: root(node) for link in links if link[0] != link[1] for node in link}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_signatures_are_not_broadcast(spark):
    prints = spark.range(500).groupBy((F.col("id") % 250 * 1000).alias("fingerprint")).count()
    met = with_first(signatures(prints))
    rows = met.collect()
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert rows and all(r["n"] > 1 and r["first"]["node"] <= r["node"] for r in rows)
