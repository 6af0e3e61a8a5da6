"""Daily summaries that answer for any period.

Distinct people and quantiles cannot be added up from daily figures, but their
sketches can be merged: a HyperLogLog sketch of the people who commented on a
topic, and a KLL sketch of the usable scores.  Each day's sketches are a few
kilobytes whatever the number of comments.  Later rows are summarised on their
own and appended; earlier comments are never read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import parse
from sentiflow.plans.labels import usable_scores
from sentiflow.session import work_dir
from sentiflow.sources.tables import read_table

#: Registers (as a power of two) of a sketch of people: 0.8% standard error.
REGISTERS = 14
#: Size of a score sketch: ranks are within 0.7% of the true ones, almost always.
SCORE_SKETCH = 400
PERIOD_DAYS = 28


def day_of(column: str):
    """UTC date of ISO-8601 text; null where it can't be read."""
    return F.to_date(parse.iso_timestamp(column))


def summarise_commenters(comments: DataFrame) -> DataFrame:
    """(source_tag, day, people) for the comments of known authors and days."""
    rows = comments.select("source_tag", day_of("published_at").alias("day"), "author_id").where("day is not null and author_id is not null")
    return rows.groupBy("source_tag", "day").agg(F.hll_sketch_agg("author_id", REGISTERS).alias("people"))


def summarise_scores(scores: DataFrame) -> DataFrame:
    """(day, scores) of usable scores (published_at, score)."""
    rows = scores.select(day_of("published_at").alias("day"), "score").where("day is not null")
    return rows.groupBy("day").agg(F.kll_sketch_agg_double("score", SCORE_SKETCH).alias("scores"))


def append_summaries(summaries: DataFrame, out_dir: str) -> None:
    summaries.write.mode("append").parquet(out_dir)


def active_commenters(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """People who commented on each topic in the `days` up to each day that has
    a summary, estimated."""
    daily = summaries.groupBy("source_tag", "day").agg(F.hll_union_agg("people").alias("people"))
    # A topic has one row per day, however many comments.
    period = Window.partitionBy("source_tag").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select("source_tag", "day", F.hll_sketch_estimate(F.hll_union_agg("people").over(period)).alias("commenters"))


def score_quantiles_between(summaries: DataFrame, first: str, last: str, quantiles: list[float]) -> DataFrame:
    """(q, value) of the scores of the days from `first` to `last`; null values
    if there are none."""
    merged = summaries.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).agg(F.kll_merge_agg_double("scores").alias("s"), F.count("*").alias("n"))
    values = [F.struct(F.lit(q).alias("q"), F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("s", F.lit(q))).alias("value")) for q in quantiles]
    return merged.select(F.explode(F.array(*values)).alias("v")).select("v.*")


def rolling_active_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active commenters of each topic over the last 28 days, for every day."""
    folder = work_dir(spark, "commenters")
    append_summaries(summarise_commenters(read_table(spark, base_dir, "video_comments")), folder)
    return active_commenters(spark.read.parquet(folder))


def monthly_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and outer deciles of the usable scores of each month, merged from
    the days' summaries."""
    folder = work_dir(spark, "scores")
    append_summaries(summarise_scores(usable_scores(spark, base_dir)), folder)
    months = spark.read.parquet(folder).groupBy(F.trunc("day", "month").alias("month")).agg(F.kll_merge_agg_double("scores").alias("s"))
    return months.select("month", F.kll_sketch_get_n_double("s").alias("scores"), *[F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.1, 0.5, 0.9)])
