"""Swipe-time fields and message timestamps.

The transaction producer sends year, month, day and ``HH:mm`` time as separate texts.
They stay independent: the hour comes from the time text even when the date is invalid,
and a malformed field yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SWIPE_FORMAT = "yyyy-MM-dd HH:mm"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
CURSOR_FORMAT = "dd-MM-yyyy HH:mm"
DATE_FORMAT = "yyyy-MM-dd"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad2(part: Column | str) -> Column:
    """Left-pad with 0 to two characters; a longer value is kept as it is."""
    p = _c(part)
    return F.when(F.length(p) < 2, F.lpad(p, 2, "0")).otherwise(p)


def swipe_text(year, month, day, time) -> Column:
    """``year-MM-dd HH:mm`` with month and day padded; null when any part is null."""
    return F.concat(_c(year), F.lit("-"), pad2(month), F.lit("-"), pad2(day), F.lit(" "), _c(time))


def swipe_timestamp(year="year", month="month", day="day", time="time") -> Column:
    """The swipe instant in UTC, or null unless the text is exactly ``yyyy-MM-dd HH:mm``.

    ``6:05``, ``06:05:09`` and dates such as 2023-2-30 give null.  Needs a UTC session.
    """
    return F.try_to_timestamp(swipe_text(year, month, day, time), F.lit(SWIPE_FORMAT))


def date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a UTC timestamp."""
    return F.date_format(_c(ts), DATE_FORMAT)


INT_TEXT = r"^[+-]?[0-9]+\z"


def hour_of_time(time: Column | str = "time") -> Column:
    """The integer before the first colon of the time text (all of it without a colon)."""
    head = F.substring_index(_c(time), ":", 1)
    return F.when(head.rlike(INT_TEXT), head.try_cast("int"))


def parse_iso_seconds(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, null when the text has another form."""
    return F.try_to_timestamp(_c(text), F.lit(ISO_SECONDS))


def cursor_text(ts: Column | str) -> Column:
    """Day-first cursor text ``dd-MM-yyyy HH:mm``."""
    return F.date_format(_c(ts), CURSOR_FORMAT)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down (exact integer arithmetic)."""
    d = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return ((d - F.pmod(d, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
