"""Labeling comments by calling a model, batch by batch.

The caller supplies the model as a function from a batch's payload and the
number of the call to the raw reply.  Batches are dealt to tasks; an error or a
reply that does not parse fails only its own batch, which is sent again after a
wait that doubles from call to call.  Rows of batches that fail every time are
labeled neutral with score 0.

Every reply is stored before it is read.  A run that was stopped therefore goes
on with the batches that have no good reply yet, and with the calls they have
left; at most the replies of one step are lost."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.materialize import checkpointed
from sentiflow.plans.labeling import batch_payloads_of, label_batches, parse_batch_replies
from sentiflow.sources.tables import append_new_rows

log = logging.getLogger(__name__)

CALLS = 3
#: Seconds between the first and the second call of a failed batch.
WAIT_SECONDS = 2.0
#: Batches whose replies are stored together.
STEP_BATCHES = 20_000

REPLIES = "batch_no bigint, row_ids array<bigint>, call int, reply_id bigint, received_at timestamp, body string, error string"


def _call_fn(model: Callable[[str, int], str], call: int):
    """Built as a closure so that it travels to the Python workers by value."""

    def work(batches):
        import pandas as pd

        for pdf in batches:
            answers = []
            for payload in pdf["payload"]:
                try:
                    answers.append((model(payload, call), None))
                except Exception as error:  # the model may fail in any way
                    answers.append((None, f"{type(error).__name__}: {error}"[:1000]))
            yield pd.DataFrame({
                "batch_no": pdf["batch_no"], "row_ids": pdf["row_ids"], "call": call, "reply_id": pdf["batch_no"] * 1000 + call,
                "received_at": pd.Timestamp.now(), "body": [a[0] for a in answers], "error": [a[1] for a in answers],
            })

    return work


def stored_replies(spark: SparkSession, out_dir: str) -> DataFrame:
    """All replies of a run so far."""
    try:
        return spark.read.schema(REPLIES).parquet(f"{out_dir}/replies")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPLIES)


def batch_calls(replies: DataFrame) -> DataFrame:
    """(batch_no, row_ids, calls, answered, error) per batch that was sent."""
    good = parse_batch_replies(replies)[0]
    sent = replies.join(good, "reply_id", "left").groupBy("batch_no", "row_ids")
    return sent.agg(F.max("call").alias("calls"), F.coalesce(F.bool_or("batch_ok"), F.lit(False)).alias("answered"), F.max_by("error", "call").alias("error"))


def call_model(features: DataFrame, model: Callable[[str, int], str], out_dir: str, calls: int = CALLS, wait: float = WAIT_SECONDS, tasks: int | None = None, step: int = STEP_BATCHES) -> None:
    """Send every batch of `features` to `model` until it has a good reply or
    was sent `calls` times.  `tasks` bounds the calls at one time."""
    spark, payloads = features.sparkSession, batch_payloads_of(features)
    tasks = tasks or spark.sparkContext.defaultParallelism
    for call in range(1, calls + 1):
        done = batch_calls(stored_replies(spark, out_dir)).where(F.col("answered") | (F.col("calls") >= call))
        # A batch that has got more rows since it was sent is a new one.
        open_ = checkpointed(payloads.join(done, ["batch_no", "row_ids"], "left_anti").select("batch_no"))
        waiting = open_.count()
        if not waiting:
            continue
        if call > 1:
            time.sleep(wait * 2 ** (call - 2))
        steps = -(-waiting // step)
        for number in range(steps):
            own = open_.where(F.pmod(F.xxhash64("batch_no"), F.lit(steps)) == number)
            sent = payloads.join(own, "batch_no", "left_semi").repartition(tasks, "batch_no")
            sent.mapInPandas(_call_fn(model, call), REPLIES).write.mode("append").parquet(f"{out_dir}/replies")


def model_labels(features: DataFrame, replies: DataFrame) -> DataFrame:
    """(row_id, sentiment_label, sentiment_score, attempts) per feature row; the
    score is text with four decimals, as label files have it."""
    labels = label_batches(features, replies.withColumn("model", F.lit("batch")))
    attempts = replies.select(F.explode("row_ids").alias("row_id"), "call").groupBy("row_id").agg(F.max("call").alias("attempts"))
    return labels.join(attempts, "row_id", "left").select(
        "row_id", "sentiment_label", F.format_string("%.4f", "sentiment_score").alias("sentiment_score"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
    )


def label_with_model(features: DataFrame, model: Callable[[str, int], str], out_dir: str, **options) -> DataFrame:
    """Label `features` (row_id, like_count, comment_text) with `model`, store
    the labeled rows in `out_dir/labels` and the batches that failed for good,
    with their last error, in `out_dir/failed`; returns the labeled rows.
    `options` are those of `call_model`."""
    spark = features.sparkSession
    call_model(features, model, out_dir, **options)
    replies = stored_replies(spark, out_dir)
    append_new_rows(model_labels(features, replies), f"{out_dir}/labels", "row_id")
    failed = append_new_rows(batch_calls(replies).where("not answered").select("batch_no", "calls", "error"), f"{out_dir}/failed", "batch_no")
    if failed:
        log.warning("%d batches failed for good; see %s/failed", failed, out_dir)
    return spark.read.parquet(f"{out_dir}/labels")
