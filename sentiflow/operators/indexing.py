"""Row positions without a single-task sort.

Several jobs are defined by row position: row ranges, contiguous parts for
parallel labeling, positional appends.  `row_number()` over an unpartitioned
window would pull the whole table into one task, so positions are computed
the distributed way:

1. range-partition the table by the order key and sort inside partitions;
2. number rows inside each partition (`monotonically_increasing_id` holds
   the partition id in its upper bits and the in-partition position in the
   lower 33 bits);
3. count rows per partition - a table with one row per partition - and turn
   the counts into starting offsets;
4. add each row's partition offset (broadcast: its size is the partition
   count, not the data size).

The numbered table is persisted so both uses of it (counts and rows) see the
same range partitioning; a lost cached block is recomputed from the same
plan, with the same partition bounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_global_index(df: DataFrame, order: list[Column], index_col: str = "position", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add `index_col` = position of each row in `order` (which must be a
    total order, i.e. end with a unique key), starting at `start`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    counts = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(index_col, (F.col("_off") + F.col("_local") + F.lit(start)).cast("bigint")).drop("_mid", "_pid", "_local", "_off")


def with_file_position(df: DataFrame, index_col: str = "position", start: int = 1) -> DataFrame:
    """Position of each row in the concatenation of its input files (files in
    name order, rows in stored order), computed from per-file row counts: no
    sort of the data at all.  `df` must come straight from a file scan."""
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    counts = tagged.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_file", F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    out = tagged.join(F.broadcast(offsets), "_file")
    return out.withColumn(index_col, (F.col("_off") + F.col("_row") + F.lit(start)).cast("bigint")).drop("_file", "_row", "_off")


def even_part(position_col: str, total_col: str, parts: int | Column) -> tuple[Column, Column]:
    """(part_no, row_in_part), both 1-based, for 1-based positions split into
    `parts` contiguous parts where the first N mod parts parts get one extra
    row."""
    i = F.col(position_col) - 1
    total = F.col(total_col)
    q = F.floor(total / parts)
    r = total - q * parts
    big = r * (q + 1)
    part0 = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    start0 = F.when(part0 < r, part0 * (q + 1)).otherwise(big + (part0 - r) * q)
    return (part0 + 1).cast("int"), (i - start0 + 1).cast("int")
