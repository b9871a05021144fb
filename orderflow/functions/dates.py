"""Date and time helpers.

The feeds write dates as text. A *strict* date is exactly ``yyyy-MM-dd``
(four ASCII digits, dash, two, dash, two, nothing else) naming a real
calendar day. Anything else reads as null rather than failing the run, which
is the behaviour wanted with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import WHITESPACE_CLASS, trim_whitespace

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UNPADDED_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
WITH_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; null unless the text is exact."""
    c = _col(c)
    return F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_strict_date(c: Column | str) -> Column:
    """True when ``strict_date`` yields a date; false for nulls."""
    return F.coalesce(strict_date(c).isNotNull(), F.lit(False))


def date_format_class(c: Column | str) -> Column:
    """Classify how a raw date is written.

    Classes are tested in order and the first match wins: null, blank, iso,
    iso_impossible, padded, unpadded, day_first, with_time, other.
    """
    c = _col(c)
    trimmed = trim_whitespace(c)
    return (
        F.when(c.isNull(), "null")
        .when(c.rlike(rf"^{WHITESPACE_CLASS}*\z"), "blank")
        .when(c.rlike(ISO_SHAPE) & strict_date(c).isNotNull(), "iso")
        .when(c.rlike(ISO_SHAPE), "iso_impossible")
        .when(strict_date(trimmed).isNotNull(), "padded")
        .when(c.rlike(UNPADDED_SHAPE), "unpadded")
        .when(c.rlike(DAY_FIRST_SHAPE), "day_first")
        .when(c.rlike(WITH_TIME_SHAPE), "with_time")
        .otherwise("other")
    )


def utc_date(ts: Column | str, session_time_zone: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone))


def utc_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (
        F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    ).cast("double") / 1_000_000.0
