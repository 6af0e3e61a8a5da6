"""URL filter lists as of the time of each capture.

List entries come dated: added on one day, removed on another.  They become
validity intervals, and an as-of join holds every capture against the entries
that were active when it was fetched, so a page is judged by the lists of its
own day and not by today's.

A pattern is a host, which covers its subdomains, or a host with the first
folders of a path.  A URL has few patterns that could cover it, so the join is
one of equality on the pattern, with the interval as a further condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.batches import broadcast_if_small
from sentiflow.operators.materialize import checkpointed


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_until) from dated `changes`
    (list_name, pattern, action, changed_at), action 'add' or 'remove'.

    An interval starts with an addition and ends before the next change of the
    same entry; the last one is open (null).  Repeated additions follow on each
    other; of changes at one time, a removal counts last.  Changes with a null
    in any column are left out."""
    known = changes.dropna(subset=["list_name", "pattern", "action", "changed_at"]).select("list_name", F.lower("pattern").alias("pattern"), "action", "changed_at").distinct()
    entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at", "action")
    dated = known.withColumn("valid_until", F.lead("changed_at").over(entry))
    return dated.where("action = 'add' and (valid_until is null or valid_until > changed_at)").select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_until")


def candidate_patterns(url: str = "url"):
    """Patterns that could cover a URL: its host and each parent domain, and
    its host with one to all folders of the path."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://|[?#].*$", "")
    bare = F.regexp_replace(bare, r"^[^/@]*@|(?<=^[^/]{1,255}):\d+(?=/|$)", "")
    labels = F.split(F.element_at(F.split(bare, "/"), 1), r"\.")
    parts = F.filter(F.split(bare, "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, folders))


def evaluate(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, lists, blocked) per different capture:
    the names of the lists with an active entry for it, in order.

    A capture without a URL or a time is on no list.  Captures that are equal in
    all three columns give one row; other columns are left out."""
    intervals = checkpointed(validity_intervals(changes))
    pages = captures.select("page_id", "url", "fetched_at", F.explode_outer(candidate_patterns()).alias("pattern"))
    intervals = broadcast_if_small(intervals)
    active = (pages["pattern"] == intervals["pattern"]) & (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    found = pages.join(intervals, active, "left").groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return found.withColumn("blocked", F.size("lists") > 0)
