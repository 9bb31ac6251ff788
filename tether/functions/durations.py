"""Human-readable durations: 5600 seconds reads '1 hour, 33 minutes, 20 seconds'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names with their length in seconds and how many of them make the next
# larger unit (weeks are not wrapped).
_UNITS = (
    ("week", 604_800, None),
    ("day", 86_400, 7),
    ("hour", 3_600, 24),
    ("minute", 60, 60),
    ("second", 1, 60),
)


def duration_label(seconds: Column | str) -> Column:
    """Whole seconds as weeks, days, hours, minutes and seconds.

    Largest unit first, joined by ', ', zero units left out, singular for 1.
    Fractions are dropped, 0 gives '' and null or negative input gives null.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    whole = F.floor(s).cast("bigint")
    parts = []
    for name, size, wrap in _UNITS:
        n = F.floor(whole / F.lit(size)).cast("bigint")
        if wrap is not None:
            n = F.pmod(n, F.lit(wrap))
        parts.append(
            F.when(
                n > 0,
                F.concat(n.cast("string"), F.lit(" " + name), F.when(n != 1, F.lit("s")).otherwise(F.lit(""))),
            )
        )
    return F.when(whole >= 0, F.concat_ws(", ", *parts))
