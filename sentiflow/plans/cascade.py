"""Two-model confidence cascade.

A fast model labels every row with a confidence triple; confident rows that
were not picked for audit are accepted at once.  The others (and audited
rows) also get a second model's answer: the same label from both is an
agreement; otherwise a weighted soft vote (fast 1.0, second 2.0) decides, and
a margin below 0.2 sends the row to human review.

Replies are JSON arrays (possibly fenced, possibly malformed) parsed with
VARIANT functions into one (label, confidence triple) per sent row; the whole
decision is column arithmetic, and rows are paired with their replies by an
equi-join on row_id.  The distribution reports are single aggregates over
the cascade output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import strip_ws
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.materialize import checkpointed
from sentiflow.operators.quantiles import exact_median, with_one_row
from sentiflow.plans.labeling import latest_replies
from sentiflow.sources.files import write_csv
from sentiflow.sources.tables import append_new_rows, read_table

LABELS = ("positive", "neutral", "negative")
FAST_ACCEPT = 0.985
WEIGHT_FAST = 1.0
WEIGHT_SECOND = 2.0
MARGIN_MIN = 0.2
THIRD = 1.0 / 3.0
AUDIT_RATE = 0.12
AUDIT_SEED = 42


def unfenced(body: Column) -> Column:
    """Text inside the first ```json (else ```) fence, if there is one."""
    t = strip_ws(body)
    j = F.instr(t, "```json")
    b = F.instr(t, "```")
    rest = F.lit(1 << 30)
    return (
        F.when(j > 0, F.substring_index(t.substr(j + 7, rest), "```", 1))
        .when(b > 0, F.substring_index(t.substr(b + 3, rest), "```", 1))
        .otherwise(t)
    )


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _rejects(item: Column) -> Column:
    """True for an entry that is rejected as a whole: an object
    whose label is not a string, or whose confidence is not an object or
    holds a value that is not a number."""
    label_v = F.try_variant_get(item, "$.label", "variant")
    conf_v = F.try_variant_get(item, "$.confidence", "variant")
    bad = label_v.isNotNull() & (F.schema_of_variant(label_v) != "STRING")
    bad = bad | (conf_v.isNotNull() & ~_is_object(conf_v))
    for k in LABELS:
        raw = F.try_variant_get(conf_v, f"$.{k}", "variant")
        bad = bad | (raw.isNotNull() & F.try_variant_get(conf_v, f"$.{k}", "double").isNull())
    return _is_object(item) & F.coalesce(bad, F.lit(False))


def parse_array_reply_rows(replies: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (reply, position) with label and normalised confidences;
    `carry` names reply columns passed through to every row.

    The fence is stripped, the body parsed as JSON, a non-list wrapped as a
    list; entry i belongs to row_ids[i], extra entries are ignored, missing
    entries are 'error' with 1/3 each, non-objects 'error' with zeros; labels
    are lower-cased, 'irrelevant' read as 'neutral', others 'error';
    confidences are divided by their sum (sum 0: 1/3 each).  A body that does
    not parse, or holds content the parser rejects, gives 'error' and 1/3 for
    every sent row."""
    v = F.try_parse_json(unfenced(F.col("body")))
    r = replies.select("reply_id", "model", "row_ids", *carry, v.alias("v"))
    items = F.when(F.col("v").isNotNull(), F.coalesce(F.try_variant_get(F.col("v"), "$", "array<variant>"), F.array(F.col("v"))))
    r = r.select("reply_id", "model", "row_ids", *carry, F.col("v").isNull().alias("_nojson"), items.alias("items"))
    used = F.slice(F.col("items"), 1, F.greatest(F.size("row_ids"), F.lit(1)))
    r = r.withColumn("reply_bad", F.col("_nojson") | F.coalesce(F.exists(used, _rejects), F.lit(False)))
    x = r.select("reply_id", "model", *carry, "reply_bad", "items", F.posexplode("row_ids").alias("_i", "row_id"))
    present = F.col("_i") < F.coalesce(F.size("items"), F.lit(0))
    x = x.select("reply_id", "model", *carry, "reply_bad", "row_id", (F.col("_i") + 1).cast("int").alias("position"),
                 present.alias("present"), F.when(present, F.element_at("items", F.col("_i") + 1)).alias("item"))
    conf_v = F.try_variant_get(F.col("item"), "$.confidence", "variant")
    raw_label = F.coalesce(F.lower(F.try_variant_get(F.col("item"), "$.label", "string")), F.lit(""))
    x = x.select("reply_id", "model", *carry, "reply_bad", "row_id", "position", "present", _is_object(F.col("item")).alias("is_obj"),
                 raw_label.alias("raw_label"),
                 *[F.coalesce(F.try_variant_get(conf_v, f"$.{k}", "double"), F.lit(0.0)).alias(f"c{j}") for j, k in enumerate(LABELS)])
    raw = F.col("raw_label")
    lab = F.when(raw == "irrelevant", F.lit("neutral")).when(raw.isin(*LABELS), raw).otherwise(F.lit("error"))
    total = F.col("c0") + F.col("c1") + F.col("c2")
    unusable = F.col("reply_bad") | ~F.col("present")
    cols = []
    for j, k in enumerate(LABELS):
        normal = F.when(total > 0, F.col(f"c{j}") / total).otherwise(F.lit(THIRD))
        cols.append(F.when(unusable, F.lit(THIRD)).when(~F.col("is_obj"), F.lit(0.0)).otherwise(normal).alias(f"conf_{k}"))
    label = F.when(unusable | ~F.col("is_obj"), F.lit("error")).otherwise(lab)
    return x.select("reply_id", "position", "row_id", "model", label.alias("label"), *cols, *carry)


def parse_array_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "model_replies").where(F.col("model").isin("fast", "second"))
    return parse_array_reply_rows(r)


def model_results(replies: DataFrame, model: str) -> DataFrame:
    """Per row, the parsed result of the latest reply per identical row_ids.

    A row sent again in a differently composed batch keeps the result of the
    latest reply, so row_id stays a key of the result."""
    chosen = latest_replies(replies, model).withColumn("model", F.lit(model))
    parsed = parse_array_reply_rows(chosen, carry=("received_at",))
    cols = ["label", "conf_positive", "conf_neutral", "conf_negative"]
    latest = keep_extreme(parsed.select("row_id", "received_at", "reply_id", *cols), ["row_id"], [F.col("received_at"), F.col("reply_id")], keep="max")
    return latest.select("row_id", *cols)


RESULT_COLUMNS = ("label", "conf_positive", "conf_neutral", "conf_negative")


def audit_draw(row_id: Column, rate: float = AUDIT_RATE, seed: int = AUDIT_SEED) -> Column:
    """True for about `rate` of the rows: a uniform number in [0, 1) made
    from a 64-bit hash of (seed, row_id), so a rerun or a retried task audits
    the same rows."""
    u = F.xxhash64(F.lit(seed), row_id).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return u < rate


def route_to_second(fast: DataFrame, rate: float = AUDIT_RATE, seed: int = AUDIT_SEED) -> DataFrame:
    """Fast results that need the second model: every row that is not a
    confident fast accept, plus confident rows drawn for audit.  Columns:
    row_id, reason ('audit' or 'not_confident')."""
    label = F.col("label")
    conf = F.when(label == "positive", F.col("conf_positive")).when(label == "neutral", F.col("conf_neutral")).when(
        label == "negative", F.col("conf_negative")
    )
    confident = (label != "error") & (F.coalesce(conf, F.lit(0.0)) >= FAST_ACCEPT)
    reason = F.when(~confident, F.lit("not_confident")).when(audit_draw(F.col("row_id"), rate, seed), F.lit("audit"))
    return fast.select("row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def second_model_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the stored fast replies that a labeling run sends to the
    second model, with the reason."""
    return route_to_second(model_results(read_table(spark, base_dir, "model_replies"), "fast"))


def decide(fast: DataFrame, second: DataFrame) -> DataFrame:
    """Cascade decision per fast-labelled row: final_label, strategy, margin."""
    f = fast.select("row_id", *[F.col(c).alias(f"f_{c}") for c in RESULT_COLUMNS])
    s = second.select("row_id", F.lit(True).alias("audited"), *[F.col(c).alias(f"s_{c}") for c in RESULT_COLUMNS])
    return decide_paired(f.join(s, "row_id", "left"))


def decide_paired(j: DataFrame) -> DataFrame:
    """The decision on rows that already carry both results: row_id,
    f_label / f_conf_* (fast), s_label / s_conf_* (second, null when the row
    was not audited) and audited."""
    audited = F.coalesce(F.col("audited"), F.lit(False))
    f_label = F.col("f_label")
    s_label = F.coalesce(F.col("s_label"), F.lit("error"))
    f_conf_of_label = F.when(f_label == "positive", F.col("f_conf_positive")).when(f_label == "neutral", F.col("f_conf_neutral")).when(
        f_label == "negative", F.col("f_conf_negative")
    )
    fast_accept = (f_label != "error") & (F.coalesce(f_conf_of_label, F.lit(0.0)) >= FAST_ACCEPT) & ~audited
    agreement = (f_label != "error") & (f_label == s_label)
    f_ok = f_label != "error"
    s_ok = s_label != "error"
    weight = F.when(f_ok, F.lit(WEIGHT_FAST)).otherwise(F.lit(0.0)) + F.when(s_ok, F.lit(WEIGHT_SECOND)).otherwise(F.lit(0.0))
    scores = []
    for k in LABELS:
        acc = F.lit(0.0)
        acc = F.when(f_ok, acc + F.col(f"f_conf_{k}") * WEIGHT_FAST).otherwise(acc)
        acc = F.when(s_ok, acc + F.col(f"s_conf_{k}") * WEIGHT_SECOND).otherwise(acc)
        scores.append(F.when(weight > 0, acc / weight).otherwise(acc))
    j = j.select("row_id", fast_accept.alias("_fa"), agreement.alias("_ag"), f_label.alias("_fl"), *[sc.alias(f"_v{i}") for i, sc in enumerate(scores)])
    v0, v1, v2 = F.col("_v0"), F.col("_v1"), F.col("_v2")
    best = F.when((v0 >= v1) & (v0 >= v2), F.lit("positive")).when(v1 >= v2, F.lit("neutral")).otherwise(F.lit("negative"))
    top = F.greatest(v0, v1, v2)
    second_best = F.when(best == "positive", F.greatest(v1, v2)).when(best == "neutral", F.greatest(v0, v2)).otherwise(F.greatest(v0, v1))
    margin = top - second_best
    voted = margin >= MARGIN_MIN
    return j.select(
        "row_id",
        F.when(F.col("_fa") | F.col("_ag"), F.col("_fl")).when(voted, best).alias("final_label"),
        F.when(F.col("_fa"), F.lit("fast_accept")).when(F.col("_ag"), F.lit("agreement")).when(voted, F.lit("soft_voting")).otherwise(F.lit("human_review")).alias("strategy"),
        F.when(F.col("_fa") | F.col("_ag"), F.lit(None).cast("double")).otherwise(margin).alias("margin"),
    )


def cascade_of(replies: DataFrame) -> DataFrame:
    return decide(model_results(replies, "fast"), model_results(replies, "second"))


def cascade_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return cascade_of(read_table(spark, base_dir, "model_replies"))


def write_cascade_output(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Append the feature columns plus final_label, strategy and margin of
    rows not yet in `out_dir`; returns their number.

    Only finished rows are stored: those with an answer of the second model,
    and those that are not sent to it.  The rest is written by a later run."""
    replies = read_table(spark, base_dir, "model_replies")
    fast, second = checkpointed(model_results(replies, "fast")), checkpointed(model_results(replies, "second"))
    waiting = route_to_second(fast).join(second, "row_id", "left_anti").select("row_id")
    finished = decide(fast, second).join(waiting, "row_id", "left_anti")
    return append_new_rows(read_table(spark, base_dir, "feature_rows").join(finished, "row_id"), out_dir, "row_id")


def review_rows(features: DataFrame, replies: DataFrame) -> DataFrame:
    """The rows that the two models couldn't settle, with the text and context a
    person needs and each model's label ('error' where it gave none)."""
    fast, second = checkpointed(model_results(replies, "fast")), checkpointed(model_results(replies, "second"))
    rows = decide(fast, second).where("strategy = 'human_review'").select("row_id", "margin")
    for name, found in (("fast_label", fast), ("second_label", second)):
        rows = rows.join(found.select("row_id", F.col("label").alias(name)), "row_id", "left").fillna("error", name)
    texts = features.select("row_id", "comment_text", "title_youtube", "source_query")
    return rows.join(texts, "row_id", "left").select("row_id", "comment_text", "title_youtube", "source_query", "margin", "fast_label", "second_label")


def human_review_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_rows(read_table(spark, base_dir, "feature_rows"), read_table(spark, base_dir, "model_replies"))


def write_review_list(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The review list as CSV for spreadsheets, the closest votes first."""
    write_csv(human_review_list(spark, base_dir).orderBy("margin", "row_id"), out_dir, bom=True)


# ---------------------------------------------------------------- reports over the cascade output

def _cascade(spark, base_dir):
    """The cascade decisions, materialised for the reports that filter them."""
    return checkpointed(cascade_labels(spark, base_dir))


def cascade_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    c = cascade_labels(spark, base_dir)
    lab = F.when(F.col("final_label") != "", F.col("final_label"))
    counted = c.groupBy(lab.alias("final_label")).agg(F.count("*").alias("count"))
    # The unlabeled row is always reported, with 0 when every row has a label.
    zero = spark.createDataFrame([(None, 0)], "final_label string, count bigint")
    rows = counted.unionByName(zero).groupBy("final_label").agg(F.sum("count").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return rows.select("final_label", "count", F.when(total > 0, F.col("count") / total * 100).alias("pct"))


def cascade_strategy_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    c = cascade_labels(spark, base_dir)
    g = c.groupBy("strategy").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return g.select("strategy", "count", (F.col("count") / total * 100).alias("pct"))


def cascade_margin_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cascade(spark, base_dir)
    sv = c.where(F.col("strategy") == "soft_voting")
    m = F.col("margin")
    basic = c.agg(
        F.count_if(F.col("strategy") == "soft_voting").alias("n"),
        F.avg(F.when(F.col("strategy") == "soft_voting", m)).alias("mean"),
        F.min(F.when(F.col("strategy") == "soft_voting", m)).alias("min"),
        F.max(F.when(F.col("strategy") == "soft_voting", m)).alias("max"),
        F.stddev_samp(F.when(F.col("strategy") == "soft_voting", m)).alias("std"),
        F.count_if((F.col("strategy") == "soft_voting") & (m < 0.2)).alias("below_02"),
        F.count_if((F.col("strategy") == "soft_voting") & (m >= 0.2) & (m < 0.3)).alias("from_02_to_03"),
        F.count_if((F.col("strategy") == "soft_voting") & (m >= 0.3)).alias("from_03"),
        F.avg(F.when(F.col("strategy") == "human_review", m)).alias("review_mean_margin"),
    )
    return with_one_row(basic, exact_median(sv, "margin")).select(
        "n", "mean", "median", "min", "max", "std", "below_02", "from_02_to_03", "from_03", "review_mean_margin"
    )


def cascade_label_strategy_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cascade(spark, base_dir).where(F.col("final_label").isNotNull() & F.col("strategy").isNotNull())
    g = c.cube("final_label", "strategy").agg(F.count("*").alias("count"), F.grouping("final_label").alias("_gl"), F.grouping("strategy").alias("_gs"))
    return g.select(
        F.when(F.col("_gl") == 1, F.lit("All")).otherwise(F.col("final_label")).alias("final_label"),
        F.when(F.col("_gs") == 1, F.lit("All")).otherwise(F.col("strategy")).alias("strategy"),
        "count",
    )


def cascade_quality_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    c = cascade_labels(spark, base_dir)
    agg = c.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("strategy") == "agreement").alias("_a"),
        F.count_if(F.col("strategy") == "human_review").alias("_h"),
        F.count("final_label").alias("_l"),
    )
    t = F.col("total")

    def pct(c: str) -> Column:
        return F.when(t > 0, F.col(c) / t * 100)

    return agg.select("total", pct("_a").alias("agreement_pct"), pct("_h").alias("review_pct"), pct("_l").alias("labeled_pct"))
