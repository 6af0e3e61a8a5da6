"""Column expressions that type the crawler's string fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions.text import strip_ws

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integer_or_null(col) -> Column:
    """Integer value of a count string (surrounding white space allowed);
    null for null, '', decimals, '1.2K', 'n/a' and the like."""
    t = strip_ws(_c(col).cast("string"))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def integer_or_zero(col) -> Column:
    """Integer value of a count string, 0 when absent or not an integer."""
    return F.coalesce(integer_or_null(col), F.lit(0).cast("bigint"))


def number_or_null(col) -> Column:
    """Numeric value of integer or decimal text, null otherwise."""
    t = strip_ws(_c(col).cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def iso_timestamp(col) -> Column:
    """ISO-8601 text (date, date-time, optional fraction, `Z` or offset) as a
    UTC timestamp; anything else null."""
    t = strip_ws(_c(col))
    return F.when(t.rlike(ISO_TIMESTAMP_TEXT), F.try_to_timestamp(t))


def epoch_seconds(col) -> Column:
    return F.timestamp_seconds(_c(col))


def video_id_from_url(col) -> Column:
    """Video id of a crawl link: after 'watch?v=' up to '&', or after the
    short-link host 'vids.example/' up to '?'; null for other links."""
    u = _c(col)
    watch = F.instr(u, "watch?v=")
    short = F.instr(u, "vids.example/")
    rest = F.lit(1 << 30)
    after_watch = F.substring_index(u.substr(watch + 8, rest), "&", 1)
    after_short = F.substring_index(u.substr(short + 13, rest), "?", 1)
    return F.when(watch > 0, after_watch).when(short > 0, after_short)


def non_empty_array(col) -> Column:
    """True when the array has at least one element (null -> false)."""
    return F.coalesce(F.size(_c(col)) > 0, F.lit(False))
