"""Label part files: merging labels into the comment table, recheck merges,
part bookkeeping, and sentiment-score reports.

A labeling run writes numbered part files (`…_labeled_part_k.csv`, and a
later recheck run `…_recheck_part_k.csv`); rows are ordered by file name then
row number.  The first run's merge keeps the first label per comment id, the
recheck merge the last one.  Both picks are `min_by` / `max_by` aggregates
over (file, row), and the merge is one left join on comment_id.

Score reports read the usable scores of the merged table (non-null, non-NaN,
non-zero).  Medians and quantiles are exact and distributed
(`sentiflow.operators.quantiles`); the approximate variant uses Spark's
Greenwald-Khanna sketch with a stated rank error.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.functions.text import strip_ws
from sentiflow.operators.dedupe import keep_extreme
from sentiflow.operators.indexing import with_global_index
from sentiflow.operators.quantiles import exact_median, exact_quantiles, with_one_row
from sentiflow.operators.topk import top_k
from sentiflow.plans.videos import _ISO_SQL, _WS
from sentiflow.sources.files import read_comment_csv
from sentiflow.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL_RUN = "_labeled_part_"
RECHECK_RUN = "_recheck_part_"
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
HISTOGRAM_EDGES = (0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1.0)
SENTINEL_LABEL = "neutral"


def _present(col):
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def first_labels(parts: DataFrame) -> DataFrame:
    """Per comment_id the first label row (file name, then row number) of
    the first labeling run; '' and null ids are dropped."""
    rows = parts.where(F.col("part_file").contains(LABEL_RUN) & _present("comment_id"))
    rows = rows.select("comment_id", "part_file", "row_index", "sentiment_label", "sentiment_score")
    return keep_extreme(rows, ["comment_id"], [F.col("part_file"), F.col("row_index")], keep="min", tiebreak=[])


def last_recheck_labels(parts: DataFrame) -> DataFrame:
    """Per trimmed comment_id the last recheck row (file name, then row)."""
    rows = parts.where(F.col("part_file").contains(RECHECK_RUN)).withColumn("comment_id", strip_ws(F.col("comment_id")))
    rows = rows.where(_present("comment_id")).select("comment_id", "part_file", "row_index", "sentiment_label", "sentiment_score")
    return keep_extreme(rows, ["comment_id"], [F.col("part_file"), F.col("row_index")], keep="max", tiebreak=[])


def merge_first_labels(comments: DataFrame, parts: DataFrame, drop_sentinel: bool = True) -> DataFrame:
    """Comment rows (repeats kept) with first-run labels filled in; the
    failure sentinel (neutral with score 0) removed when `drop_sentinel`."""
    return _fill_labels(comments, first_labels(parts), drop_sentinel)


def _fill_labels(comments: DataFrame, labels: DataFrame, drop_sentinel: bool) -> DataFrame:
    labels = labels.select("comment_id", F.col("sentiment_label").alias("_new_label"), parse.number_or_null("sentiment_score").alias("_new_score"))
    merged = comments.join(labels, "comment_id", "left")
    merged = merged.withColumn("sentiment_label", F.when(_present("_new_label"), F.col("_new_label")).otherwise(F.col("sentiment_label")))
    merged = merged.withColumn("sentiment_score", F.coalesce(F.col("_new_score"), F.col("sentiment_score").cast("double")))
    merged = merged.withColumn("_labeled", F.col("_new_label").isNotNull() | F.col("_new_score").isNotNull()).drop("_new_label", "_new_score")
    if drop_sentinel:
        merged = merged.where(~is_sentinel())
    return merged


def is_sentinel():
    """neutral with score 0; a null label or score is never the sentinel."""
    return F.coalesce((F.col("sentiment_label") == SENTINEL_LABEL) & (F.col("sentiment_score") == 0), F.lit(False))


def label_merge_into_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = merge_first_labels(read_table(spark, base_dir, "video_comments"), read_table(spark, base_dir, "label_parts"))
    return merged.select("comment_id", "post_id", "sentiment_label", "sentiment_score")


def write_label_merge(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the comments with their first-run labels to `out_dir` and return
    what the merge did: label rows before and after keeping one per comment,
    labeled rows and removed sentinel rows.  All are counted while the table is
    written, in one pass over comments and labels."""
    before, after, rows = Observation("before"), Observation("after"), Observation("rows")
    parts = read_table(spark, base_dir, "label_parts").where(F.col("part_file").contains(LABEL_RUN))
    labels = first_labels(parts.observe(before, F.count(F.lit(1)).alias("n"))).observe(after, F.count(F.lit(1)).alias("n"))
    merged = _fill_labels(read_table(spark, base_dir, "video_comments"), labels, drop_sentinel=False)
    merged = merged.observe(rows, F.count_if("_labeled").alias("labeled"), F.count_if(is_sentinel()).alias("removed"))
    merged.where(~is_sentinel()).drop("_labeled").write.mode("overwrite").parquet(out_dir)
    return {
        "label_rows_before_dedupe": before.get["n"], "label_rows_after_dedupe": after.get["n"],
        "labeled_rows": rows.get["labeled"], "removed_sentinel_rows": rows.get["removed"],
    }


def merge_recheck_labels(comments: DataFrame, parts: DataFrame) -> DataFrame:
    labels = last_recheck_labels(parts).select(
        "comment_id", F.lit(True).alias("_hit"), F.col("sentiment_label").alias("_new_label"),
        parse.number_or_null("sentiment_score").alias("_new_score"),
    )
    merged = comments.join(labels, "comment_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    merged = merged.withColumn("sentiment_label", F.when(hit, F.col("_new_label")).otherwise(F.col("sentiment_label")))
    merged = merged.withColumn("sentiment_score", F.when(hit, F.col("_new_score")).otherwise(F.col("sentiment_score").cast("double")))
    return merged.drop("_hit", "_new_label", "_new_score")


def recheck_label_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = merge_recheck_labels(read_table(spark, base_dir, "video_comments"), read_table(spark, base_dir, "label_parts"))
    return merged.select("comment_id", "post_id", "sentiment_label", "sentiment_score")


# ---------------------------------------------------------------- import

LABEL_FILE_COLUMNS = ("comment_id", "like_count", "comment_text", "sentiment_label", "sentiment_score")


def import_label_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of labeled CSV part files with their file and position, as the
    label merges expect them.  A file that lacks a column raises; files without
    rows are logged."""
    rows = read_comment_csv(spark, path, LABEL_FILE_COLUMNS)
    return rows.select(F.col("source_file").alias("part_file"), F.col("file_row").alias("row_index"), *LABEL_FILE_COLUMNS)


# ---------------------------------------------------------------- part bookkeeping

PART_NAME = r"_(labeled|recheck)_part_([0-9]+)\.csv$"


def label_parts_missing(spark: SparkSession, base_dir: str, expected: dict | None = None) -> DataFrame:
    """Per run kind and expected part number: present flag and row count."""
    expected = expected or {"labeled": 5, "recheck": 2}
    parts = read_table(spark, base_dir, "label_parts").select(
        F.regexp_extract("part_file", PART_NAME, 1).alias("run_kind"), F.regexp_extract("part_file", PART_NAME, 2).alias("_k")
    ).where(F.col("run_kind") != "")
    found = parts.groupBy("run_kind", F.col("_k").cast("int").alias("part_no")).agg(F.count("*").alias("rows"))
    want = spark.createDataFrame([(kind, k) for kind, n in expected.items() for k in range(1, n + 1)], "run_kind string, part_no int")
    out = want.join(found, ["run_kind", "part_no"], "left")
    return out.select("run_kind", "part_no", F.col("rows").isNotNull().alias("present"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


APPEND_COLUMNS = ("part_file", "row_index", "comment_id", "sentiment_label", "sentiment_score")


def append_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of `second` after those of `first`, matched by column position
    and named as in `first` (a name mismatch is only logged)."""
    if len(first.columns) != len(second.columns):
        raise ValueError("positional append needs tables of the same width")
    if first.columns != second.columns:
        log.warning("column names differ: %s vs %s; keeping %s", second.columns, first.columns, first.columns)
    return first.union(second.toDF(*first.columns))


def positional_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-run rows then recheck rows (each in file/row order), numbered."""
    parts = read_table(spark, base_dir, "label_parts")
    b = parts.where(F.col("part_file").contains(LABEL_RUN)).select(F.lit(0).alias("_run"), *APPEND_COLUMNS)
    a = parts.where(F.col("part_file").contains(RECHECK_RUN)).select(F.lit(1).alias("_run"), *APPEND_COLUMNS)
    both = append_by_position(b, a)
    numbered = with_global_index(both, [F.col("_run"), F.col("part_file"), F.col("row_index")], "position")
    return numbered.select("position", *APPEND_COLUMNS)


def rows_added(spark: SparkSession, base_dir: str) -> int:
    return read_table(spark, base_dir, "label_parts").where(F.col("part_file").contains(RECHECK_RUN)).count()


# ---------------------------------------------------------------- score reports

def usable_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged comment rows with a usable score (non-null, non-NaN, non-zero)."""
    merged = merge_first_labels(read_table(spark, base_dir, "video_comments"), read_table(spark, base_dir, "label_parts"))
    s = F.col("sentiment_score")
    return merged.where(s.isNotNull() & ~F.isnan(s) & (s != 0)).select("comment_id", "post_id", "source_tag", "published_at", "sentiment_label", F.col("sentiment_score").alias("score"))


def _basic(df: DataFrame, keys=()) -> DataFrame:
    aggs = [F.count("score").alias("count"), F.avg("score").alias("mean"), F.stddev_samp("score").alias("std"), F.min("score").alias("min"), F.max("score").alias("max")]
    return df.groupBy(*keys).agg(*aggs)


def score_basic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    s = usable_scores(spark, base_dir)
    return with_one_row(_basic(s), exact_median(s, "score")).select("count", "mean", "median", "std", "min", "max")


def score_stats_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    s = usable_scores(spark, base_dir).where(F.col("sentiment_label").isNotNull())
    med = exact_median(s, "score", ["sentiment_label"])
    return _basic(s, ["sentiment_label"]).join(med, "sentiment_label", "left").select("sentiment_label", "count", "mean", "median", "std", "min", "max")


def score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = usable_scores(spark, base_dir)
    qs = spark.createDataFrame([(q,) for q in QUANTILES], "q double")
    return qs.join(exact_quantiles(s, "score", QUANTILES), "q", "left").select("q", "value")


def approx_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles within a rank error of n/accuracy (Greenwald-Khanna)."""
    s = usable_scores(spark, base_dir)
    arr = s.agg(F.percentile_approx("score", list(QUANTILES), accuracy).alias("v"))
    return arr.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES))).alias("value"))).alias("_i", "z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares in the bins (0,0.5], (0.5,0.6], ... (0.95,1] with 0
    in the first bin; every bin listed, out-of-range scores only in the total."""
    s = usable_scores(spark, base_dir).select("score")
    edges = HISTOGRAM_EDGES
    x = F.col("score")
    bin_expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (x >= lo) & (x <= hi) if i == 0 else (x > lo) & (x <= hi)
        bin_expr = F.when(cond, F.lit(i)) if bin_expr is None else bin_expr.when(cond, F.lit(i))
    counted = s.groupBy(bin_expr.alias("bin")).agg(F.count("*").alias("n"))
    total = counted.agg(F.sum("n").alias("total"))
    bins = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)], "bin int, lower double, upper double")
    out = bins.join(counted.where(F.col("bin").isNotNull()), "bin", "left").crossJoin(F.broadcast(total))
    cnt = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("lower", "upper", cnt.alias("count"), F.when(F.col("total") > 0, cnt / F.col("total") * 100).alias("pct"))


def distinct_scores_first(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    s = usable_scores(spark, base_dir).select("score").distinct()
    return top_k(s, [F.col("score").asc()], n).select(F.col("rank").cast("int"), "score")


def frequent_scores(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    s = usable_scores(spark, base_dir).groupBy("score").agg(F.count("*").alias("count"))
    total = s.agg(F.sum("count").alias("_total"))
    ranked = top_k(s, [F.col("count").desc(), F.col("score").desc()], n).crossJoin(F.broadcast(total))
    return ranked.select(F.col("rank").cast("int"), "score", "count", (F.col("count") / F.col("_total") * 100).alias("pct"))


def monthly_sentiment_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of each label per crawl tag over the merged labels."""
    merged = merge_first_labels(read_table(spark, base_dir, "video_comments"), read_table(spark, base_dir, "label_parts"))
    t = parse.iso_timestamp("published_at")
    m = merged.where(F.col("sentiment_label").isNotNull() & t.isNotNull()).select(
        "source_tag", F.trunc(F.to_date(t), "month").alias("month"), "sentiment_label"
    )
    g = m.groupBy("source_tag", "month", "sentiment_label").agg(F.count("*").alias("rows"))
    w = Window.partitionBy("source_tag", "month")
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(w))


# ---------------------------------------------------------------- DuckDB statements of the same results
# Used by the test-suite to check the jobs above over the stored tables.

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_sql(col: str) -> str:
    t = f"trim({col})"
    return f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END)"


_MERGED_SQL = f"""
first_labels AS (
  SELECT * FROM (
    SELECT comment_id, sentiment_label AS new_label, {_num_sql('sentiment_score')} AS new_score,
      row_number() OVER (PARTITION BY comment_id ORDER BY part_file, row_index) AS rn
    FROM label_parts WHERE contains(part_file, '_labeled_part_') AND comment_id IS NOT NULL AND comment_id <> '')
  WHERE rn = 1),
merged_all AS (
  SELECT c.comment_id, c.post_id, c.source_tag, c.published_at,
    CASE WHEN l.new_label IS NOT NULL AND l.new_label <> '' THEN l.new_label ELSE c.sentiment_label END AS sentiment_label,
    coalesce(l.new_score, c.sentiment_score) AS sentiment_score
  FROM video_comments c LEFT JOIN first_labels l ON c.comment_id = l.comment_id),
merged AS (
  SELECT * FROM merged_all WHERE NOT coalesce(sentiment_label = 'neutral' AND sentiment_score = 0, false)),
scores AS (
  SELECT sentiment_label, sentiment_score AS score FROM merged
  WHERE sentiment_score IS NOT NULL AND NOT isnan(sentiment_score) AND sentiment_score <> 0)
"""

LABEL_MERGE_INTO_COMMENTS_SQL = f"WITH {_MERGED_SQL} SELECT comment_id, post_id, sentiment_label, sentiment_score FROM merged"

RECHECK_LABEL_MERGE_SQL = f"""
WITH last_labels AS (
  SELECT * FROM (
    SELECT trim(comment_id) AS cid, sentiment_label AS new_label, {_num_sql('sentiment_score')} AS new_score,
      row_number() OVER (PARTITION BY trim(comment_id) ORDER BY part_file DESC, row_index DESC) AS rn
    FROM label_parts WHERE contains(part_file, '_recheck_part_') AND comment_id IS NOT NULL AND trim(comment_id) <> '')
  WHERE rn = 1)
SELECT c.comment_id, c.post_id,
  CASE WHEN l.cid IS NOT NULL THEN l.new_label ELSE c.sentiment_label END AS sentiment_label,
  CASE WHEN l.cid IS NOT NULL THEN l.new_score ELSE c.sentiment_score END AS sentiment_score
FROM video_comments c LEFT JOIN last_labels l ON c.comment_id = l.cid
"""

LABEL_PARTS_MISSING_SQL = """
WITH want AS (
  SELECT 'labeled' AS run_kind, CAST(k AS INTEGER) AS part_no FROM range(1, 6) t(k)
  UNION ALL SELECT 'recheck', CAST(k AS INTEGER) FROM range(1, 3) t(k)),
found AS (
  SELECT regexp_extract(part_file, '_(labeled|recheck)_part_([0-9]+)\\.csv$', 1) AS run_kind,
    CAST(regexp_extract(part_file, '_(labeled|recheck)_part_([0-9]+)\\.csv$', 2) AS INTEGER) AS part_no, count(*) AS rows
  FROM label_parts WHERE regexp_matches(part_file, '_(labeled|recheck)_part_([0-9]+)\\.csv$') GROUP BY 1, 2)
SELECT w.run_kind, w.part_no, f.rows IS NOT NULL AS present, coalesce(f.rows, 0) AS rows
FROM want w LEFT JOIN found f USING (run_kind, part_no)
"""

SCORE_BASIC_STATS_SQL = f"""
WITH {_MERGED_SQL}
SELECT count(score) AS count, avg(score) AS mean, quantile_cont(score, 0.5) AS median, stddev_samp(score) AS std,
  min(score) AS min, max(score) AS max FROM scores
"""

SCORE_STATS_BY_LABEL_SQL = f"""
WITH {_MERGED_SQL}
SELECT sentiment_label, count(score) AS count, avg(score) AS mean, quantile_cont(score, 0.5) AS median,
  stddev_samp(score) AS std, min(score) AS min, max(score) AS max
FROM scores WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""

SCORE_QUANTILES_SQL = f"WITH {_MERGED_SQL} " + " UNION ALL ".join(
    f"SELECT CAST({q} AS DOUBLE) AS q, quantile_cont(score, {q}) AS value FROM scores" for q in QUANTILES
)

SCORE_HISTOGRAM_SQL = f"""
WITH {_MERGED_SQL},
bins AS (SELECT * FROM (VALUES (0, 0.0, 0.5), (1, 0.5, 0.6), (2, 0.6, 0.7), (3, 0.7, 0.8), (4, 0.8, 0.9), (5, 0.9, 0.95), (6, 0.95, 1.0)) t(b, lower, upper)),
total AS (SELECT count(*) AS n FROM scores)
SELECT lower, upper,
  (SELECT count(*) FROM scores WHERE (b = 0 AND score >= lower AND score <= upper) OR (b > 0 AND score > lower AND score <= upper)) AS count,
  CASE WHEN (SELECT n FROM total) > 0 THEN
    (SELECT count(*) FROM scores WHERE (b = 0 AND score >= lower AND score <= upper) OR (b > 0 AND score > lower AND score <= upper)) * 100.0 / (SELECT n FROM total) END AS pct
FROM bins
"""

DISTINCT_SCORES_FIRST_SQL = f"""
WITH {_MERGED_SQL}
SELECT CAST(row_number() OVER (ORDER BY score) AS INTEGER) AS rank, score
FROM (SELECT DISTINCT score FROM scores) ORDER BY score LIMIT 20
"""

FREQUENT_SCORES_SQL = f"""
WITH {_MERGED_SQL},
c AS (SELECT score, count(*) AS count FROM scores GROUP BY score)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, score DESC) AS INTEGER) AS rank, score, count,
    count * 100.0 / (SELECT sum(count) FROM c) AS pct FROM c) WHERE rank <= 10
"""

POSITIONAL_APPEND_SQL = """
SELECT row_number() OVER (ORDER BY run, part_file, row_index) AS position,
  part_file, row_index, comment_id, sentiment_label, sentiment_score
FROM (
  SELECT 0 AS run, part_file, row_index, comment_id, sentiment_label, sentiment_score
  FROM label_parts WHERE contains(part_file, '_labeled_part_')
  UNION ALL
  SELECT 1, part_file, row_index, comment_id, sentiment_label, sentiment_score
  FROM label_parts WHERE contains(part_file, '_recheck_part_'))
"""

MONTHLY_SENTIMENT_BY_TAG_SQL = f"""
WITH {_MERGED_SQL},
m AS (
  SELECT source_tag, sentiment_label,
    CASE WHEN regexp_matches(regexp_replace(published_at, '^{_WS}+|{_WS}+$', '', 'g'), '{_ISO_SQL}')
      THEN TRY_CAST(regexp_replace(published_at, '^{_WS}+|{_WS}+$', '', 'g') AS TIMESTAMPTZ) END AS t
  FROM merged WHERE sentiment_label IS NOT NULL),
g AS (
  SELECT source_tag, CAST(date_trunc('month', t) AS DATE) AS month, sentiment_label, count(*) AS rows
  FROM m WHERE t IS NOT NULL GROUP BY ALL)
SELECT source_tag, month, sentiment_label, rows, rows / sum(rows) OVER (PARTITION BY source_tag, month) AS share FROM g
"""
