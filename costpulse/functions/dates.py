"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_day(c: Column | str) -> Column:
    """Parse strict ``yyyy-MM-dd`` text into a date; anything else becomes NULL.

    The shape check rejects one-digit months and days, other separators, padding
    and a trailing time; the cast then rejects days that do not exist, such as
    2024-02-30, and never raises under ANSI mode. A cast is several times
    cheaper than a pattern-based ``to_date``, which matters on the scan.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ISO_DAY_PATTERN), x.try_cast("date"))


def month_text(d: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (2024-12-30 is week 1)."""
    return F.weekofyear(d)


def day_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(d) >= 5
