"""Materialising an intermediate table.

Reports that filter a computed table (the cascade decisions, for instance)
would otherwise have their filters pushed into the computation, inlining
its whole expression tree into one condition.  Writing the intermediate
table once to the session's shared checkpoint folder cuts the lineage,
keeps the filters small, and lets several reports reuse the result; a lost
executor re-reads the written files instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sentiflow.session import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`checkpointed`, with the shuffle files of `df` deleted as soon as it is written,
    so that a job of many large steps needs the disk of one at a time."""
    spark, option = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, "true")
    try:
        # The option holds for data frames made while it is set.
        return checkpointed(df.select("*"))
    finally:
        spark.conf.set(option, before)
