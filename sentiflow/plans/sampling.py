"""Reproducible samples and splits of labeled rows.

Every draw is a deterministic function of (seed, row_id): rows are ordered
by a 64-bit hash of both, and exact sizes come from positions in that order.
Positions are computed with the distributed index of
`sentiflow.operators.indexing` (range partitions over (label, hash, row_id)),
so a label holding a third of all rows is still spread over many tasks,
and a rerun (or a retried task) draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.indexing import with_global_index
from sentiflow.operators.materialize import checkpointed
from sentiflow.operators.topk import top_k_per_group
from sentiflow.plans.cascade import cascade_labels
from sentiflow.sources.tables import read_table

SEED = 42


def draw_key(seed: int = SEED):
    return F.xxhash64(F.lit(seed), F.col("row_id"))


def rank_within(df: DataFrame, keys: list[str], seed: int = SEED) -> DataFrame:
    """Add `_rank` (1-based position in hash order within `keys`) and
    `_group_rows` (rows in the group)."""
    keyed = df.withColumn("_h", draw_key(seed))
    order = [F.col(k) for k in keys] + [F.col("_h"), F.col("row_id")]
    indexed = with_global_index(keyed, order, "_pos")
    bounds = indexed.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count("*").alias("_group_rows"))
    joined = indexed.join(F.broadcast(bounds), keys) if keys else indexed.crossJoin(F.broadcast(bounds))
    return joined.withColumn("_rank", F.col("_pos") - F.col("_first") + 1).drop("_pos", "_first", "_h")


def cascade_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cascade decisions, materialised once before sampling."""
    return checkpointed(cascade_labels(spark, base_dir))


def labeled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cascade_output(spark, base_dir).where(F.col("final_label").isNotNull())


def with_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """`df` with `split`: 'test' for the round(test_fraction * n) first rows of
    each label in hash order, 'train' for the rest."""
    ranked = rank_within(df, [label], seed)
    test = F.col("_rank") <= F.round(F.col("_group_rows") * test_fraction)
    return ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_rank", "_group_rows")


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """The split of each labeled row."""
    return with_split(df, "final_label", test_fraction, seed).select("row_id", "final_label", "split")


def stratified_train_test_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    return stratified_split(labeled_rows(spark, base_dir), 0.2, seed)


def review_sample(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """round(fraction * population) rows of the cascade output, chosen by
    hash order (independent of label and strategy)."""
    pop = cascade_output(spark, base_dir)
    ranked = rank_within(pop, [], seed)
    return ranked.where(F.col("_rank") <= F.round(F.col("_group_rows") * fraction)).select("row_id", "final_label", "strategy")


def oversample(df: DataFrame, minority: str = "negative", seed: int = SEED) -> DataFrame:
    """All rows once, plus copies of `minority` rows until the class matches
    the largest class; copies are spread evenly (each minority row appears
    floor or ceil of target / minority times)."""
    counts = df.groupBy("final_label").agg(F.count("*").alias("_n"))
    sizes = counts.agg(F.max("_n").alias("_target"), F.max(F.when(F.col("final_label") == minority, F.col("_n"))).alias("_m"))
    minor = rank_within(df.where(F.col("final_label") == minority), [], seed).crossJoin(F.broadcast(sizes))
    q = F.floor(F.col("_target") / F.col("_m"))
    r = F.col("_target") - q * F.col("_m")
    copies = F.when(F.col("_rank") <= r, q + 1).otherwise(q)
    extra = minor.select("row_id", "final_label", F.explode(F.sequence(F.lit(1), F.greatest(copies.cast("int"), F.lit(1)))).alias("copy_no"))
    extra = extra.where(F.col("copy_no") < copies)
    originals = df.select("row_id", "final_label", F.lit(0).alias("copy_no"))
    return originals.unionByName(extra.select("row_id", "final_label", F.col("copy_no").cast("int")))


def minority_oversample(spark: SparkSession, base_dir: str) -> DataFrame:
    return oversample(labeled_rows(spark, base_dir))


def first_k_per_class(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The first k rows (row_id order) of each final label, with their text.
    The ranked set is at most k rows per label, so it is broadcast to fetch
    the texts."""
    ranked = top_k_per_group(labeled_rows(spark, base_dir), ["final_label"], [F.col("row_id").asc()], k)
    features = read_table(spark, base_dir, "feature_rows").select("row_id", "comment_text")
    out = features.join(F.broadcast(ranked.select("final_label", "rank", "row_id")), "row_id")
    return out.select("final_label", F.col("rank").cast("int"), "row_id", "comment_text")
