"""Join helpers.

`lookup_join` broadcasts the lookup side only when the optimizer's size
estimate of that side is under a limit; otherwise it leaves the choice to
adaptive execution, which splits skewed partitions of a sort-merge join
(a hot video can hold a tenth of all comments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer size estimate of a DataFrame's output (no job is run)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return 1 << 62


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left", limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join `left` to a lookup table `right`, broadcasting `right` only when
    its estimated size is at most `limit` bytes."""
    if estimated_bytes(right) <= limit:
        right = F.broadcast(right)
    return left.join(right, on, how)
