"""Groups of linked rows, entirely as joins and aggregates.

`connected_components` alternates two steps until every node has one link, to
a node that itself has none.  The large-star step
points every neighbour greater than a node at the node's least neighbour;
the small-star step does the same for its lesser neighbours and itself.
Each step is a `min` per node (aggregated before the shuffle, so a node with
very many links costs one row per task) joined back to the links.  At the
end every node links to the least node of its component.  The number of
rounds grows with the logarithm of the longest path.

`near_groups` links fingerprints that are few bits apart and meet under a
common signature.  All pairs of a large group would be far more links than
its members, so each signature first links its members to one of them only;
pairs are then sought just between members that are still in different
groups.  The groups are the same as those of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.materialize import checkpointed


def _settled(links: DataFrame) -> bool:
    """Whether the `links` from greater to lesser nodes form stars: every node
    has at most one, and none leads to a node that has one."""
    ends = links.select("u", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(links.select(F.col("v").alias("u"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return ends.groupBy("u").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 0 and out + into > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two columns of one
    ordered type); component is the least node that can be reached."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links = checkpointed(links)
    while not _settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        links = large.join(small, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        links = checkpointed(links.select("l.u", "l.v").where("u <> v").distinct())
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def bits_apart(a: Column | str, b: Column | str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def with_first(members: DataFrame) -> DataFrame:
    """`members` that share their signature, with the least of its members
    (`first`) and their number (`n`).

    Signatures are often exploded from few rows.  Spark takes their size for
    that of these rows and would broadcast them all, so the join is a merge."""
    first = members.groupBy("signature").agg(F.min(F.struct("node", "print")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return members.join(first.hint("merge"), "signature")


def near_groups(members: DataFrame, max_bits: int, verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """(node, component) for every node with a link.

    `members` has a row (signature, node, print) for each signature of each
    node.  Two nodes are linked if they share a signature, their prints differ
    in at most `max_bits` bits, and `verify` keeps their pair (a, b)."""
    to_first = (F.col("node") != F.col("first.node")) & (bits_apart("print", "first.print") <= max_bits)
    # Of a signature with two members, their own link is all there is to know.
    met = checkpointed(with_first(members).where((F.col("n") > 2) | to_first).drop("n"))
    stars = met.where(to_first)
    links = checkpointed(verify(stars.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()))
    groups = connected_components(links)

    grouped = met.drop("first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_ = checkpointed(grouped.join(several.select("signature"), "signature"))
    a, b = open_.alias("a"), open_.alias("b")
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") < F.col("b.component")) & (bits_apart("a.print", "b.print") <= max_bits))
    more = checkpointed(verify(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()))
    return groups if more.isEmpty() else connected_components(links.unionByName(more))
