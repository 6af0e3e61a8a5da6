"""Web documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the packed sequences.  The result of
every stage is written to the session's shared folder, so a later stage never
repeats an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import decontamination, line_dedup, packing, queries, simhash, toxicity
from sentiflow.session import work_dir
from sentiflow.sources.tables import read_table

#: Probability from which a document counts as toxic.
TOXIC = 0.5


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, with n_chars, if it is there, as the text now is."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scored = toxicity.score_toxicity(docs, queries.training_labels(spark, sf_dir, "toxic"), docs.columns)
    return scored.where(F.col("score") < TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; those that
    keep nothing are dropped."""
    kept = line_dedup.drop_repeated_lines(docs)
    return _with_text_of(kept.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that were nothing else are
    dropped."""
    found = decontamination.locate_phrases(docs, read_table(spark, sf_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return _with_text_of(decontamination.remove_spans(found.where((F.size("spans") == 0) | (covered < F.col("n_words")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, queries.read_vocabulary(), queries.read_special_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the stored documents."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
