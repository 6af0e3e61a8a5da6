"""Keep-one-row-per-key operators.

Implemented as a hash aggregate with `max_by` / `min_by` over a struct of
the row, so every map task collapses its own copies before the shuffle
(partial aggregation) and a hot key never gathers more than one row per
map task.  Ties on the ordering struct are broken by the remaining columns
so that a rerun after a lost executor returns the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[Column], tiebreak: list[str]) -> Column:
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)])


def keep_extreme(df: DataFrame, keys: list[str], order: list[Column], keep: str = "max", tiebreak: list[str] | None = None) -> DataFrame:
    """One row per `keys`: the row with the greatest (`keep='max'`) or least
    (`keep='min'`) value of the `order` expressions, compared left to right.
    `tiebreak` columns (default: all other columns) settle exact ties."""
    others = [c for c in df.columns if c not in keys]
    tiebreak = others if tiebreak is None else tiebreak
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by if keep == "max" else F.min_by
    agg = df.groupBy(*keys).agg(pick(row, _order_struct(order, tiebreak)).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def latest_per_key(df: DataFrame, keys: list[str], *order_cols: str) -> DataFrame:
    """One row per key with the greatest value of `order_cols`."""
    return keep_extreme(df, keys, [F.col(c) for c in order_cols], keep="max")
