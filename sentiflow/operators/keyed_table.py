"""A stored table with one row per key, into which new rows are merged.

Keys are dealt to buckets by hash, and each bucket is a folder of Parquet
files.  A merge writes new folders for the buckets whose rows really change and
then a small version file that names the folder of every bucket.  Readers take
the newest version file, so they see the table as it was before a merge or as it
is after it, and a merge that was stopped half-way changes nothing.

Each merge has a number that grows, such as the batch number of a stream.  A
number that was merged before is skipped, so a restarted stream cannot apply a
batch twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.dedupe import keep_extreme

BUCKETS = 64


class KeyedTable:
    """The table in the folder `path`, keyed by `keys`.

    `buckets` counts for a new table only; choose it so that a bucket fits a
    task.  One writer at a time may merge."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.new_buckets = spark, path.rstrip("/"), keys, buckets
        self.written: set[str] = set()
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        files = self._fs.globStatus(self._hadoop_path(f"{self.path}/versions/*.json")) or []
        return sorted(f.getPath().toString() for f in files)

    def _state(self) -> dict:
        """The newest version: its number, the number of buckets and the folder
        of each bucket that has rows."""
        versions = self._versions()
        if not versions:
            return {"number": -1, "buckets": self.new_buckets, "folders": {}}
        stream = self._fs.open(self._hadoop_path(versions[-1]))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _commit(self, state: dict) -> None:
        # Seen under its final name only once it is complete.
        name = f"{self.path}/versions/{state['number']:012d}.json"
        draft = self._hadoop_path(f"{self.path}/versions/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(json.dumps(state).encode())
        stream.close()
        if not self._fs.rename(draft, self._hadoop_path(name)):
            raise RuntimeError(f"{name} could not be written")

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{f}" for f in folders))

    def rows(self) -> DataFrame:
        """The table as of its newest version."""
        folders = self._state()["folders"]
        if not folders:
            raise ValueError(f"no rows were merged into {self.path} yet")
        return self._read(sorted(folders.values()))

    def number(self) -> int:
        """Number of the last merge; -1 before the first."""
        return self._state()["number"]

    def merge(self, rows: DataFrame, number: int, order: Column | None = None, keep: Column | None = None) -> list[int]:
        """Merge `rows` and return the buckets that were written.

        With `order`, the greatest value of a key wins, stored rows included;
        it must tell all different rows of a key apart.  Without it, `rows` has
        one row per key and replaces the stored ones.  Stored rows that do not
        fulfil `keep` leave the table when their bucket is written."""
        state = self._state()
        if number <= state["number"]:
            return []
        columns, folders = rows.columns, state["folders"]
        if order is not None:
            rows = keep_extreme(rows, self.keys, [order], tiebreak=[])
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(state["buckets"])).cast("int")
        content = F.struct(*columns) if order is None else order
        new = rows.select(*columns, bucket.alias("_bucket"), content.alias("_new")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # At most one row per bucket.
            touched = [str(r[0]) for r in new.select("_bucket").distinct().collect()]
            known = [folders[b] for b in touched if b in folders]
            if known:
                old = self._read(known).select(*(F.col(k).alias(f"_{k}") for k in self.keys), content.alias("_old"))
                same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
                better = ~F.col("_new").eqNullSafe(F.col("_old")) if order is None else F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
                changed = new.join(old, same, "left").where(better).select(*columns, "_bucket").persist(StorageLevel.MEMORY_AND_DISK)
            else:
                changed = new.select(*columns, "_bucket")
            buckets = sorted(r[0] for r in changed.select("_bucket").distinct().collect())
            folder = f"rows/{number:012d}-{uuid.uuid4().hex[:8]}"
            if buckets:
                merged, stored = changed, [folders[str(b)] for b in buckets if str(b) in folders]
                if stored:
                    gone = changed.select(*(F.col(k).alias(f"_{k}") for k in self.keys))
                    kept = self._read(stored).where(F.lit(True) if keep is None else keep).join(gone, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], "left_anti")
                    merged = changed.unionByName(kept.withColumn("_bucket", bucket))
                merged.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
            if known:
                changed.unpersist()
        finally:
            new.unpersist()
        made = {str(b): f"{folder}/_bucket={b}" for b in buckets}
        self._commit({"number": number, "buckets": state["buckets"], "folders": folders | made})
        self._remove_replaced(set(folders.values()) | set(made.values()))
        self.written |= set(made.values())
        return buckets

    def _remove_replaced(self, needed: set[str]) -> None:
        """Remove folders that this object wrote and that neither the newest
        version nor the one before it, which may still be read, names."""
        for folder in self.written - needed:
            self._fs.delete(self._hadoop_path(f"{self.path}/{folder}"), True)
        self.written &= needed
