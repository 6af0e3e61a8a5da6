"""Readers for the project's stored tables.

Every collected data set lives as a Parquet table named after its content
(`video_comments`, `profile_snapshots`, ...) inside one base folder.  Readers
take the base folder as an argument so the same job runs against any copy of
the data.  Parquet keeps its own schema; column pruning and predicate pushdown
reach the scan because every job selects only what it needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "video_comments",
    "video_catalog",
    "video_targets",
    "search_terms",
    "comment_api_pages",
    "profile_snapshots",
    "tweet_payloads",
    "feature_rows",
    "model_replies",
    "label_parts",
    "social_label_parts",
    "video_search_pages",
    "thread_site_pages",
    "tweet_markup",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail early when a required column is absent from `df`."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def append_new_rows(rows: DataFrame, out_dir: str, key: str) -> int:
    """Append `rows` whose `key` is not yet stored in `out_dir`; returns how
    many were appended.  Only an absent folder counts as empty: any other
    failure to read it is raised, since all rows would be written again."""
    stored = rows.sparkSession.read.schema(rows.schema)
    try:
        before = stored.parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = None
    count = before.count() if before else 0
    (rows if before is None else rows.join(before.select(key), key, "left_anti")).write.mode("append").parquet(out_dir)
    return stored.parquet(out_dir).count() - count
