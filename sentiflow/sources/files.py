"""File sources with declared schemas: comment CSV files, list files and saved
profile JSON files.

CSV exports of the crawler hold quoted multi-line comment text with `""`
escapes and sometimes a byte-order mark; every field is read as a string and
typed later, so a bad count never fails the read.  Profile files are nested
JSON documents read with the declared snapshot schema (inference would type
all-null arrays as strings); broken files are skipped, not fatal.

`write_csv` is the one CSV writer of the library: header, `""` escapes, and
text written exactly as stored (Spark's CSV writer trims white space around
values unless told not to), optionally with a byte-order mark.
"""

from __future__ import annotations

import csv
import io
import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.sources.schemas import COMMENT_CSV_COLUMNS, PROFILE_FILE_SCHEMA

log = logging.getLogger(__name__)


class CsvFile(NamedTuple):
    path: str
    columns: tuple[str, ...]
    has_rows: bool


def csv_files(spark: SparkSession, path: str) -> list[CsvFile]:
    """The CSV files at `path` (a file, a folder or a pattern), with the column
    names of each and whether any row follows them.  Only the first lines of a
    file are read."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs, listed = root.getFileSystem(conf), []
    for match in fs.globStatus(root) or []:
        inside = fs.listFiles(match.getPath(), True)
        while inside.hasNext():
            listed.append(inside.next().getPath())
    for file in sorted((f for f in listed if f.getName()[0] not in "._"), key=str):
        name, stream = file.toString(), fs.open(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            header = lines.readLine() or ""
            # A quoted column name may hold a line break.
            while header.count('"') % 2 and (more := lines.readLine()) is not None:
                header += "\n" + more
            rest = lines.readLine()
            while rest == "":
                rest = lines.readLine()
        finally:
            lines.close()
        columns = next(csv.reader(io.StringIO(header.removeprefix("\ufeff"), newline="")), [])
        found.append(CsvFile(name, tuple(columns), rest is not None))
    return found


def _number_rows():
    """Adds each row's number in its file, from 1.  Files of multi-line values
    are read whole and in order, so rows are counted as they pass.  Built as a
    closure so that it travels to the Python workers by value."""

    def work(batches):
        import numpy as np
        import pyarrow as pa

        current, passed = None, 0
        for batch in batches:
            files = batch.column("source_file").to_numpy(zero_copy_only=False)
            row = np.arange(len(files))
            new = np.flatnonzero(np.append(files[:1] != current, files[1:] != files[:-1])[: len(files)])
            first = np.full(len(files), -passed)
            for at in new:
                first[at:] = at
            numbers = row - first + 1
            if len(files):
                current, passed = files[-1], int(numbers[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "file_row"])

    return work


def read_comment_csv(spark: SparkSession, path: str, required=COMMENT_CSV_COLUMNS) -> DataFrame:
    """Read crawler CSV files as all-string columns, each file by its own header.

    Values are as written, line breaks and white space included; an empty one is
    null.  Columns beyond the `required` ones are kept, and are null for files
    without them; a file that lacks a required column raises.  Files without
    any row are left out and logged.  The file name (`source_file`) and the
    row's number in its file (`file_row`, from 1) are added for merges that
    depend on the order of rows.
    """
    files = csv_files(spark, path)
    for file in files:
        missing = [c for c in required if c not in file.columns]
        if missing and (file.columns or file.has_rows):
            raise ValueError(f"{file.path} lacks required column(s): {', '.join(missing)}")
    empty = [f.path for f in files if not f.has_rows]
    if empty:
        log.warning("files without rows: %s", ", ".join(empty))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        if file.has_rows:
            by_header.setdefault(file.columns, []).append(file.path)
    if not by_header:
        return spark.createDataFrame([], T.StructType([*(T.StructField(c, T.StringType()) for c in required), T.StructField("source_file", T.StringType()), T.StructField("file_row", T.LongType())]))
    tables = []
    for columns, paths in by_header.items():
        # Of columns with one name, the first counts.
        own = [c if columns.index(c) == i else f"_{i}" for i, c in enumerate(columns)]
        rows = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in own])).option("header", True).option("multiLine", True)
        rows = rows.option("escape", '"').option("encoding", "UTF-8").csv(paths)
        kept = [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in dict.fromkeys(columns)]
        rows = rows.select(*kept, F.col("_metadata.file_name").alias("source_file"))
        tables.append(rows.mapInArrow(_number_rows(), T.StructType([*rows.schema, T.StructField("file_row", T.LongType())])))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """One value per non-blank line (e.g. a list of keys or video links)."""
    return (
        spark.read.text(path)
        .select(F.regexp_replace("value", r"^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$", "").alias("value"))
        .where(F.col("value") != "")
    )


def read_profile_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Read saved profile files (one JSON document per file) with the declared
    schema.  Files that do not parse are dropped; the username defaults to the
    file stem before `_full` / `_incremental`."""
    schema = T.StructType(PROFILE_FILE_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("pathGlobFilter", glob)
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    df = df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    stem = F.regexp_extract("source_file", r"^(.*?)_(full|incremental)", 1)
    return df.withColumn("username", F.coalesce(F.col("username"), F.when(stem != "", stem)))


def write_csv(df: DataFrame, path: str, bom: bool = False, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write `df` as CSV with a header and `""` escapes, keeping leading and
    trailing white space of every value.  With `bom` each part file starts
    with a UTF-8 byte-order mark (carried by the first header name), as
    spreadsheet tools expect; `partition_by` writes one folder per value."""
    parts = list(partition_by or [])
    if bom:
        first = [c for c in df.columns if c not in parts][0]
        df = df.withColumnRenamed(first, "\ufeff" + first)
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)
