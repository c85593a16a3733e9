"""Strict parsing of the text dates and times the source systems export.

A moment is valid when the date is ``YYYY-MM-DD`` naming a real calendar day and
the time is ``HH:MM`` or ``HH:MM:SS`` with an optional fraction, hours 00-23 and
minutes and seconds 00-59, with nothing around it. Missing seconds read as
``:00`` and a fraction is cut off, not rounded. Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would let a line end follow.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date(date: str | Column) -> Column:
    """True when the text is a real ``YYYY-MM-DD`` day; NULL text gives False."""
    d = _col(date)
    return F.coalesce(d.rlike(DATE_PATTERN) & F.try_to_date(d, "yyyy-MM-dd").isNotNull(), F.lit(False))


def parse_moment(date: str | Column, time: str | Column) -> Column:
    """Zone-less timestamp from separate date and time text, NULL when not a valid moment."""
    d, t = _col(date), _col(time)
    whole_seconds = F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(F.substring(t, 1, 8))
    text = F.concat(d, F.lit(" "), whole_seconds)
    ok = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    return F.when(ok, text.try_cast("timestamp_ntz"))
