"""Time expressions that do not depend on the session time zone.

Event days are UTC calendar days.  ``utc_day`` and ``utc_iso_text`` compute
them from epoch seconds, so a session left in another zone still gets UTC
results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Accepted wire time forms: ISO-8601 with 'T', optional fraction of up to six
# digits and Z or an offset; or zoneless 'yyyy-MM-dd HH:mm:ss' read as UTC.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
ZONELESS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def within_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """Range predicate on a timestamp covering UTC days first..last.

    Written as a comparison on the raw column so it reaches the Parquet scan as
    a pushed filter (a function of the column would not).
    """
    lo = day_start(first)
    hi = day_start(last) + dt.timedelta(days=1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def utc_iso_text(ts: Column, with_fraction: bool = True) -> Column:
    """ISO-8601 text of an instant in UTC with the suffix '+00:00'.

    The six-digit fraction is written only when the microseconds are not zero
    (and only if ``with_fraction``), like Python's ``datetime.isoformat``.
    """
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = (micros - secs * F.lit(1_000_000)).cast("long")
    day = F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))
    sod = (secs - F.floor(secs / F.lit(SECONDS_PER_DAY)) * F.lit(SECONDS_PER_DAY)).cast("long")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(sod / 3600)), two(F.floor((sod % 3600) / 60)), two(sod % 60))
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock)
    if with_fraction:
        text = F.concat(text, F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
                        .otherwise(F.lit("")))
    return F.concat(text, F.lit("+00:00"))


def wire_time_form_ok(text: Column) -> Column:
    """True when the text has one of the accepted shapes (the date is checked on parsing)."""
    return text.rlike(ISO_WITH_ZONE) | text.rlike(ZONELESS)


def parse_wire_time(text: Column) -> Column:
    """Instant of an accepted wire time, fraction dropped; null for any other text.

    The shape is checked first because Spark's lenient cast would read a bare
    clock time as today and a year as 1 January.  The cast then rejects dates
    that do not exist.
    """
    normalized = (F.when(text.rlike(ZONELESS), F.concat(F.regexp_replace(text, " ", "T"), F.lit("+00:00")))
                  .when(text.rlike(ISO_WITH_ZONE), F.regexp_replace(text, "Z$", "+00:00")))
    parsed = normalized.try_cast("timestamp")
    return F.when(wire_time_form_ok(text), F.date_trunc("second", parsed))


