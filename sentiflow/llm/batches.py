"""Small helpers shared by the Arrow-batch functions of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.session import ship_library

#: Text handled at once by one Python worker, so its memory does not depend
#: on how long the texts of a batch are.
SLICE_BYTES = 2 << 20
#: Rows sent to a Python worker at once hold about so many bytes, unless the session
#: has a limit of its own.
BATCH_BYTES = 8 << 20
#: Rows of a few numbers each that may be sent to every task.
BROADCAST_ROWS = 500_000


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in row slices that hold about `limit` bytes of `column` each
    (a longer single text makes a slice of its own)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 texts of the batch with ASCII letters lower-cased; null is empty."""
    return [(t or "").encode("utf-8", "replace").lower() for t in batch.column(column).to_pylist()]


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """`df.mapInArrow`, with this package importable where `function` runs, in
    batches of limited bytes.  Workers outlive their tasks, so they return the
    memory that Arrow holds in reserve."""
    spark, limit = df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    ship_library(spark)
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))

    def work(batches):
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(work, schema)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """`rows`, marked for a broadcast join if there are at most `most`; more
    are left to a shuffled join.  They are counted, so they should be stored."""
    return F.broadcast(rows) if rows.count() <= most else rows
