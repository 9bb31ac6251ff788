"""Date parsing, truncation, formatting and the activity rule, as Column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tether.settings import AS_OF, WINDOW_DAYS

# Year-month-day text with a four-digit year and optional zero padding
# ("2017-1-4" and "2017-01-04" are both valid).
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: Column | str) -> Column:
    """Parse year-month-day text into a date; null when it is not a real date.

    Trailing times, three-digit months and impossible days give null, so a
    caller can tell unreadable text from a valid date.
    """
    t = _col(text)
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def calendar_date(ts: Column | str) -> Column:
    """Drop the time of day: 2017-01-03 23:59:59 becomes 2017-01-03."""
    return F.to_date(_col(ts))


def format_date(d: Column | str) -> Column:
    """Render a date or timestamp as yyyy-MM-dd text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def wall_time(t: datetime.datetime | None) -> Column:
    """A time without zone as written, whatever zone the session or the machine is in."""
    return F.lit(None if t is None else t.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_date(as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS) -> datetime.date:
    """The last inactive day: as_of minus days."""
    return as_of - datetime.timedelta(days=days)


def activity_flag(
    d: Column | str, as_of: datetime.date = AS_OF, days: int = WINDOW_DAYS
) -> Column:
    """True when the calendar date is after as_of minus days.

    The cutoff day itself is inactive and future dates are active; a null date
    gives null.
    """
    return _col(d) > F.lit(cutoff_date(as_of, days))


def require(ok: Column, message: str | Column) -> Column:
    """A filter condition that stops the job when ``ok`` is false or null.

    Written as a predicate so that Catalyst can never prune it away: every row
    the filter sees is checked.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(ok.isNull() | ~ok, F.raise_error(msg)).isNull()
