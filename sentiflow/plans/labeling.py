"""Batch sentiment labeling over the feature table.

Labeling sends comments in batches of 100 to a model and stores its raw
replies; this module builds the batch payloads (and the contextual 5-row
prompts of the two-model cascade), parses the replies into one
label per row (with the fallbacks of the labeling protocol), selects rows by
position and splits the table into contiguous parts for parallel labeling.

Replies are parsed with Spark's VARIANT functions (`try_parse_json`,
`try_variant_get`, `schema_of_variant`), so a malformed reply costs a null,
never a failed task, and no Python runs per row.  A batch is the unit of
failure: one invalid label fails the whole batch, which is decided with a
`bool_or` over the batch's items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.functions.text import clean_text, is_blank, strip_ws
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.indexing import even_part, with_global_index
from sentiflow.sources.tables import append_new_rows, read_table

BATCH_SIZE = 100
#: What the file names of the first labeling run contain.
FIRST_RUN = "_labeled_part_"
VALID_LABELS = ("positive", "neutral", "negative")
INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def batch_number(row_id: Column, size: int = BATCH_SIZE) -> Column:
    return F.floor((row_id - 1) / size).cast("bigint")


def batch_payloads_of(features: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per batch with at least one non-blank row: row_ids in order
    and the JSON payload [{row_index, like_count, comment_text}, ...]."""
    rows = features.where(~is_blank("comment_text")).select(
        batch_number(F.col("row_id"), size).alias("batch_no"),
        F.struct(F.col("row_id").alias("row_index"), "like_count", strip_ws(F.col("comment_text")).alias("comment_text")).alias("item"),
    )
    grouped = rows.groupBy("batch_no").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return grouped.select("batch_no", F.transform("items", lambda x: x["row_index"]).alias("row_ids"), F.to_json("items").alias("payload"))


def batch_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_payloads_of(read_table(spark, base_dir, "feature_rows"))


def _cleaned_parts(parts: DataFrame) -> DataFrame:
    """Rows of the first labeling run with their text cleaned."""
    return parts.where(F.col("part_file").contains(FIRST_RUN)).withColumn("comment_text", clean_text("comment_text"))


def recheck_payloads_of(parts: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One request per `size` row numbers of each part file of the first run,
    with the cleaned texts; rows whose cleaned text is empty are not sent."""
    item = F.struct(
        "row_index", F.coalesce("comment_id", F.lit("")).alias("comment_id"), parse.integer_or_zero("like_count").alias("like_count"), "comment_text",
    )
    rows = _cleaned_parts(parts).where("comment_text <> ''").select("part_file", batch_number(F.col("row_index"), size).alias("batch_no"), item.alias("item"))
    grouped = rows.groupBy("part_file", "batch_no").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return grouped.select("part_file", "batch_no", F.col("items.row_index").alias("row_indexes"), F.to_json("items").alias("payload"))


def recheck_batch_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return recheck_payloads_of(read_table(spark, base_dir, "label_parts"))


def unsent_recheck_labels(parts: DataFrame) -> DataFrame:
    """The rows that `recheck_payloads_of` leaves out, labeled neutral with
    score 0."""
    unsent = _cleaned_parts(parts).where("comment_text = ''")
    return unsent.select("part_file", "row_index", "comment_id", F.lit("neutral").alias("sentiment_label"), F.lit(0.0).alias("sentiment_score"))


CASCADE_BATCH_SIZE = 5
PROMPT_HEADER = (
    "Label the sentiment of each YouTube comment below as positive, neutral or negative, "
    "taking its video title and search context into account. Answer with a JSON array holding, "
    'in order, one {"label": ..., "confidence": {"positive": p, "neutral": n, "negative": g}} '
    "object per comment, the three confidences summing to 1."
)


def cascade_prompts_of(features: DataFrame, size: int = CASCADE_BATCH_SIZE, header: str = PROMPT_HEADER) -> DataFrame:
    """One row per 5-row cascade batch (batch_no = (row_id - 1) div size)
    with at least one non-blank comment: row_ids in order and the prompt
    text, which gives every comment with its context as a block of lines
    ("--- Comment i ---", "Comment: ...", "Video Title: ...", "Context: ...");
    a missing title or search query reads 'N/A'.  Blank comments are never
    sent.  A group holds at most `size` rows."""
    na = F.lit("N/A")
    rows = features.where(~is_blank("comment_text")).select(
        batch_number(F.col("row_id"), size).alias("batch_no"),
        F.struct(
            F.col("row_id").alias("row_id"),
            F.col("comment_text").alias("text"),
            F.coalesce(F.col("title_youtube"), na).alias("title"),
            F.coalesce(F.col("source_query"), na).alias("query"),
        ).alias("item"),
    )
    grouped = rows.groupBy("batch_no").agg(F.array_sort(F.collect_list("item")).alias("items"))
    blocks = F.transform(
        "items",
        lambda x, i: F.format_string("--- Comment %d ---\nComment: %s\nVideo Title: %s\nContext: %s", i + 1, x["text"], x["title"], x["query"]),
    )
    prompt = F.concat_ws("\n", F.lit(header), F.lit(""), F.array_join(blocks, "\n"))
    return grouped.select("batch_no", F.transform("items", lambda x: x["row_id"]).alias("row_ids"), prompt.alias("prompt"))


def cascade_batch_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cascade_prompts_of(read_table(spark, base_dir, "feature_rows"))


def latest_replies(replies: DataFrame, model: str) -> DataFrame:
    """Replies of one model, the latest received per identical row_ids list."""
    r = replies.where(F.col("model") == model).select("reply_id", "row_ids", "received_at", "body")
    return keep_extreme(r, ["row_ids"], [F.col("received_at"), F.col("reply_id")], keep="max", tiebreak=[])


def _object_snippet(body: Column) -> Column:
    """Text from the first '{' to the last '}' (null when there is none)."""
    start = F.instr(body, "{")
    last = F.length(body) - F.instr(F.reverse(body), "}") + 1
    ok = (start > 0) & (F.instr(body, "}") > 0) & (last > start)
    return F.when(ok, body.substr(start, last - start + 1))


def parse_batch_replies(replies: DataFrame) -> DataFrame:
    """Parse object replies {"results": [...]}.

    Returns one row per (reply, result item) of good replies plus a
    `batch_ok` flag per reply.  An item counts when it is an object with an
    integer row_index; a reply fails when it has no results array, no
    counted item, or a counted item with an invalid label or a score that is
    not a number."""
    v = F.try_parse_json(_object_snippet(F.col("body")))
    parsed = replies.select("reply_id", "row_ids", v.alias("v"))
    parsed = parsed.withColumn("results", F.expr("try_variant_get(v, '$.results', 'array<variant>')"))
    items = parsed.select("reply_id", "row_ids", "results", F.posexplode_outer("results").alias("pos", "item"))
    kind = F.expr("schema_of_variant(item)")
    idx_kind = F.expr("schema_of_variant(try_variant_get(item, '$.row_index', 'variant'))")
    counted = kind.startswith("OBJECT") & idx_kind.isin(*INTEGER_VARIANTS)
    label = F.lower(F.expr("try_variant_get(item, '$.sentiment_label', 'string')"))
    score_v = F.expr("try_variant_get(item, '$.sentiment_score', 'variant')")
    score = F.when(score_v.isNull(), F.lit(0.0)).otherwise(F.expr("try_variant_get(item, '$.sentiment_score', 'double')"))
    items = items.select(
        "reply_id", "row_ids", F.col("results").isNotNull().alias("has_results"), "pos",
        F.when(counted, F.expr("try_variant_get(item, '$.row_index', 'bigint')")).alias("row_index"),
        label.alias("label"), score.alias("score"), counted.alias("counted"),
    )
    bad_item = F.col("counted") & (F.coalesce(~F.col("label").isin(*VALID_LABELS), F.lit(True)) | F.col("score").isNull())
    per_reply = items.groupBy("reply_id").agg(
        (F.bool_and("has_results") & F.bool_or("counted") & ~F.bool_or(bad_item)).alias("batch_ok")
    )
    good_items = items.where(F.col("counted")).select(
        "reply_id", "row_index", "pos", "label", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))).alias("score")
    )
    last_item = keep_extreme(good_items, ["reply_id", "row_index"], [F.col("pos")], keep="max", tiebreak=[])
    return per_reply, last_item


def _labels_and_replies(features: DataFrame, replies: DataFrame) -> DataFrame:
    """`label_batches` with the reply_id that each label comes from.  A row
    sent in several batches takes the latest reply."""
    chosen = latest_replies(replies, "batch")
    per_reply, items = parse_batch_replies(chosen)
    sent = chosen.select("reply_id", "received_at", F.explode("row_ids").alias("row_id"))
    sent = keep_extreme(sent, ["row_id"], [F.col("received_at"), F.col("reply_id")], keep="max", tiebreak=[]).select("reply_id", "row_id")
    sent = sent.join(per_reply, "reply_id", "left")
    sent = sent.join(items.withColumnRenamed("row_index", "row_id"), ["reply_id", "row_id"], "left")
    f = features.select("row_id", is_blank("comment_text").alias("blank"))
    joined = f.join(sent, "row_id", "left")
    ok = F.coalesce(F.col("batch_ok"), F.lit(False))
    status = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("reply_id").isNull(), F.lit("missing"))
        .when(~ok, F.lit("failed"))
        .when(F.col("label").isNull(), F.lit("missing"))
        .otherwise(F.lit("labeled"))
    )
    out = joined.withColumn("status", status)
    labeled = F.col("status") == "labeled"
    return out.select(
        "row_id",
        F.when(labeled, F.col("label")).otherwise(F.lit("neutral")).alias("sentiment_label"),
        F.when(labeled, F.col("score")).otherwise(F.lit(0.0)).alias("sentiment_score"),
        "status",
        "reply_id",
    )


def label_batches(features: DataFrame, replies: DataFrame) -> DataFrame:
    """One label per feature row with status blank / failed / missing / labeled."""
    return _labels_and_replies(features, replies).drop("reply_id")


def batch_sentiment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_batches(read_table(spark, base_dir, "feature_rows"), read_table(spark, base_dir, "model_replies"))


def write_batch_labels(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Append the labels of rows not yet in `out_dir`; returns their number.

    Only finished rows are stored: blank ones, and those whose batch has been
    answered.  A row still waiting for its reply is written by a later run."""
    labels = _labels_and_replies(read_table(spark, base_dir, "feature_rows"), read_table(spark, base_dir, "model_replies"))
    finished = labels.where((F.col("status") == "blank") | F.col("reply_id").isNotNull()).drop("reply_id")
    return append_new_rows(finished, out_dir, "row_id")


# ---------------------------------------------------------------- positions and parts

def row_positions(features: DataFrame) -> DataFrame:
    """1-based position of each feature row in row_id order."""
    return with_global_index(features, [F.col("row_id")], "position")


def row_range_select(spark: SparkSession, base_dir: str, l: int = 1, r: int | None = None) -> DataFrame:
    """Rows at positions l..r (1-based, inclusive) in row_id order.

    The range is validated against the row count before any row is read
    further; an invalid range raises ValueError.  Without r the range ends
    at the last row."""
    features = read_table(spark, base_dir, "feature_rows").select("row_id")
    n = features.count()
    r = n if r is None else r
    if not (1 <= l <= r <= n):
        raise ValueError(f"invalid row range {l}..{r} for {n} rows")
    return row_positions(features).where(F.col("position").between(l, r)).select("position", "row_id")


def split_parts(features: DataFrame, n: int = 5, first_n: int | None = None, clamp: bool = False) -> DataFrame:
    """Contiguous near-equal parts: with N rows, parts 1..N mod n get one row
    more; part_no and row_in_part are 1-based.

    `first_n` splits only the first first_n rows in row_id order (a trial
    run on a sample); with `clamp` the number of parts is lowered to N when
    there are fewer rows than parts, so no part is empty."""
    if n < 1:
        raise ValueError("number of parts must be positive")
    if first_n is not None and first_n < 0:
        raise ValueError("first_n must not be negative")
    positioned = row_positions(features.select("row_id"))
    if first_n is not None:
        positioned = positioned.where(F.col("position") <= first_n)
    total = positioned.agg(F.count("*").alias("_N"))
    p = positioned.crossJoin(F.broadcast(total))
    parts = F.least(F.lit(n), F.col("_N")) if clamp else n
    part_no, row_in_part = even_part("position", "_N", parts)
    return p.select("row_id", part_no.alias("part_no"), row_in_part.alias("row_in_part"))


def label_part_split(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return split_parts(read_table(spark, base_dir, "feature_rows"), n)


#: Rows that one task writes of a part.
FILE_ROWS = 1_000_000


def write_parts(spark: SparkSession, base_dir: str, out_dir: str, n: int = 5, first_n: int | None = None, clamp: bool = False, file_rows: int = FILE_ROWS) -> None:
    """Write the feature rows with one output folder per part.  A part is
    divided into runs of `file_rows` rows, so large parts are written by many
    tasks."""
    features = read_table(spark, base_dir, "feature_rows")
    parts = split_parts(features, n, first_n, clamp).join(features, "row_id")
    run = F.floor((F.col("row_in_part") - 1) / file_rows)
    parts.repartition("part_no", run).write.mode("overwrite").partitionBy("part_no").parquet(out_dir)


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

ROW_RANGE_SELECT_SQL = "SELECT row_number() OVER (ORDER BY row_id) AS position, row_id FROM feature_rows"

LABEL_PART_SPLIT_SQL = """
SELECT row_id, CAST(part_no AS INTEGER) AS part_no,
  CAST(row_number() OVER (PARTITION BY part_no ORDER BY row_id) AS INTEGER) AS row_in_part
FROM (SELECT row_id, ntile(5) OVER (ORDER BY row_id) AS part_no FROM feature_rows)
"""
