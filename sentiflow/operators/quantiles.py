"""Exact quantiles and medians without holding a group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
task's memory.  Here the values are first collapsed to (group, value, count)
with a partial aggregate, range-partitioned by (group, value), and running
counts are computed per range partition plus an offset per (group,
partition) taken from a table whose size is the number of partitions times
groups.  The two order statistics that each quantile interpolates between
are then picked by a range match against a tiny table of wanted ranks.

Quantile q of n sorted values x[0..n-1] uses h = q*(n-1) and returns
x[floor(h)] + (h - floor(h)) * (x[floor(h)+1] - x[floor(h)]): the linear
interpolation of pandas and NumPy (q = 0.5 gives the usual median).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value_col: str, qs, keys: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per (keys..., q) with the interpolated quantile `value`.

    Null values are ignored; groups with no values are absent."""
    keys = list(keys or [])
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    ranged = counts.repartitionByRange(nparts, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)

    per_part = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_pc"))
    gw = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*keys, "_pid", F.coalesce(F.sum("_pc").over(gw), F.lit(0)).alias("_off"))
    totals = per_part.groupBy(*keys).agg(F.sum("_pc").alias("_n"))

    iw = Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(iw), F.lit(0)))
    cum = local.join(offsets, [*keys, "_pid"]).select(*keys, "_v", (F.col("_off") + F.col("_before")).alias("_lo"), "_c")

    qdf = spark.createDataFrame([(float(q),) for q in qs], "q double")
    wanted = totals.crossJoin(F.broadcast(qdf)).select(
        *keys, "q", "_n", (F.col("q") * (F.col("_n") - 1)).alias("_h")
    )
    wanted = wanted.select(
        *keys, "q", "_h",
        F.floor("_h").cast("bigint").alias("_r0"),
        F.least(F.floor("_h").cast("bigint") + 1, F.col("_n") - 1).alias("_r1"),
    )
    ranks = wanted.select(*keys, "q", F.explode(F.array("_r0", "_r1")).alias("_r")).distinct()
    rk = ranks.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], "q", "_r")
    cm = cum.select(*[F.col(k).alias(f"_cm{i}") for i, k in enumerate(keys)], "_v", "_lo", "_c")
    cond = [F.col(f"_rk{i}").eqNullSafe(F.col(f"_cm{i}")) for i in range(len(keys))]
    cond += [F.col("_r") >= F.col("_lo"), F.col("_r") < F.col("_lo") + F.col("_c")]
    hits = rk.join(cm, cond).select(*[F.col(f"_rk{i}").alias(k) for i, k in enumerate(keys)], "q", "_r", "_v")
    lo = hits.select(*keys, "q", F.col("_r").alias("_r0"), F.col("_v").alias("_x0"))
    hi = hits.select(*keys, "q", F.col("_r").alias("_r1"), F.col("_v").alias("_x1"))
    joined = wanted.join(lo, [*keys, "q", "_r0"]).join(hi, [*keys, "q", "_r1"])
    frac = F.col("_h") - F.col("_r0")
    value = F.when(frac == 0, F.col("_x0")).otherwise(F.col("_x0") + frac * (F.col("_x1") - F.col("_x0")))
    return joined.select(*keys, "q", value.alias("value"))


def exact_median(df: DataFrame, value_col: str, keys: list[str] | None = None, out_col: str = "median") -> DataFrame:
    """Median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, value_col, [0.5], keys).select(*(keys or []), F.col("value").alias(out_col))


def with_one_row(single: DataFrame, extra: DataFrame) -> DataFrame:
    """Attach the columns of a zero-or-one-row DataFrame to a one-row
    DataFrame (nulls when `extra` is empty)."""
    return single.join(F.broadcast(extra), on=F.lit(True), how="left")
