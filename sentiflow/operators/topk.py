"""Top-k selection.

`top_k_per_group` ranks with `row_number()` and filters `rank <= k`; Spark
plans this as a WindowGroupLimit that keeps only k rows per group inside
each map task *before* the shuffle, so a group holding a third of the data
ships at most k rows per task.  `top_k` over the whole table becomes a
TakeOrderedAndProject (per-task top k, then a k-row merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of `keys` by `order` (which must
    end with a unique tiebreak for a deterministic result)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of the whole table by `order`, with rank 1..k.

    The ordered limit is planned as a per-task top k plus a final k-row
    merge; the rank is then numbered over those k rows only."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))
