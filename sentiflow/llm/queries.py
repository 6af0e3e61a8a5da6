"""The operators of this package applied to the stored tables, with their
production settings.  Each function takes (spark, folder of the tables)."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import decontamination, language, packing, quality, sharding, simhash, substring_dedup, token_alignment, toxicity, vector_search
from sentiflow.llm.learning import in_fold
from sentiflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
ADDED_TOKENS_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark phrases, and of which items."""
    found = decontamination.locate_phrases(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), ["doc_id"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in `folder` (default: the folder in
    the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as lines:
        return packing.read_ranks(list(lines))


def read_special_tokens(folder: str | None = None) -> dict[str, int]:
    """Special tokens of the same vocabulary, by their strings."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], ADDED_TOKENS_FILE), encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), read_vocabulary(), read_special_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return vector_search.top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and row number of each document, by near equal bytes."""
    placed = sharding.assign_shards(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def training_labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """Labels that may be learned from: all but every fifth fold."""
    labels = read_table(spark, base_dir, "labels")
    return labels.where(~in_fold(5)).select("doc_id", F.col(column).alias("label"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out."""
    scored = quality.score_quality(read_table(spark, base_dir, "documents"), training_labels(spark, base_dir, "quality"))
    return scored.select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the labels is held out."""
    scored = toxicity.score_toxicity(read_table(spark, base_dir, "documents"), training_labels(spark, base_dir, "toxic"))
    return scored.select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document; a quarter of the declared ones is held out."""
    docs = read_table(spark, base_dir, "documents")
    found = language.identify(docs, docs.where(~in_fold(4, 2)).select("doc_id", "text", "lang"))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        pieces = file.read()
    linked = token_alignment.link_tokens(read_table(spark, base_dir, "documents"), read_vocabulary(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = token_alignment.count_links(linked.withColumn("groups_sha256", digest))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of the corpus."""
    found = substring_dedup.drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
