"""Reading rules for the raw statistics text, as JVM-side column expressions.

Raw CSV values arrive as text. These functions turn them into typed values
without ever failing a job: a value that breaks a rule becomes null. All of
them are built-in expressions, so they stay inside whole-stage code
generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": ASCII space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"

# An integer is an optional sign and 1 to 19 digits that fit in 64 bits.
INT_PATTERN = r"^[+-]?[0-9]{1,19}$"

# A trending date is a real calendar day written YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The two accepted publish_time layouts, both in UTC:
# YYYY-MM-DDTHH:MM:SS.fffZ and YYYY-MM-DD HH:MM:SS.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
PLAIN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The Unicode replacement character left behind by a wrong text encoding.
REPLACEMENT_CHAR = "�"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty after trimming."""
    return _col(c).isNotNull() & (F.length(trim_ws(c)) == 0)


def int_rule(c: Column | str) -> Column:
    """64-bit integer from text, or null when the text is not an integer."""
    t = trim_ws(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def bool_rule(c: Column | str) -> Column:
    """Boolean from ``true``/``false`` text in any case, else null."""
    t = F.lower(trim_ws(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def date_rule(c: Column | str) -> Column:
    """Date from exact ``YYYY-MM-DD`` text naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def timestamp_rule(c: Column | str) -> Column:
    """UTC timestamp from either publish_time layout, else null.

    Both layouts are parsed with an explicit zero offset, so the result does
    not depend on the session time zone.
    """
    c = _col(c)
    iso = F.when(
        c.rlike(ISO_TIME_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )
    plain = F.when(
        c.rlike(PLAIN_TIME_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
    return F.coalesce(iso, plain)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(86_400)) / F.lit(3_600)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """Day of week of a date, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(d)) + F.lit(1)).cast("int")


def has_encoding_damage(*cols: Column | str) -> Column:
    """True when any of the columns holds the replacement character."""
    hits = [F.coalesce(F.contains(_col(c), F.lit(REPLACEMENT_CHAR)), F.lit(False)) for c in cols]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out
