"""Date and time parsing with explicit, documented leniency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A booking date: surrounding white space is ignored; a four-digit year,
# optionally followed by a one- or two-digit month and day.
_LENIENT_DATE = r"^\s*(\d{4}(?:-\d{1,2}){0,2})\s*\z"
# A weather date: exactly yyyy-MM-dd.
_STRICT_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# A booking time: exactly yyyy-MM-dd HH:mm:ss (seconds below 60).
_BOOKING_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: Column | str) -> Column:
    """Read a booking date such as ``2016-08-04``, `` 2016-8-4``, ``2016-8`` or ``2016``.

    A missing month or day means 1. Anything else - other separators, text,
    impossible days such as ``2016-02-30`` - gives null rather than an error.
    """
    core = F.regexp_extract(_col(c), _LENIENT_DATE, 1)
    return core.try_cast("date")


def strict_date(c: Column | str) -> Column:
    """Read an exact ``yyyy-MM-dd`` text naming a real day; else null."""
    c = _col(c)
    return F.when(c.rlike(_STRICT_DATE), c.try_cast("date"))


def booking_time(c: Column | str) -> Column:
    """Read a ``yyyy-MM-dd HH:mm:ss`` booking time as a UTC timestamp.

    Times that are not real (bad pattern, hour 24, day 30 of February) give
    null. The result does not depend on the session time zone.
    """
    c = _col(c)
    part = [F.regexp_extract(c, _BOOKING_TIME, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(_BOOKING_TIME),
        F.try_make_timestamp(*part[:5], part[5].cast("decimal(8,6)"), F.lit("UTC")),
    )
