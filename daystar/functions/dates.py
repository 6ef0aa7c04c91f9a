"""Date and day-window expressions.

Feeds carry dates as text.  The landing day (``partition_date``) is always a
clean ``YYYY-MM-DD``; the event date of a record (``arrest_date``) may be an
ISO date, an ISO timestamp, or junk.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date, optionally followed by a time of day and a fraction of a second.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(at: dt.datetime | dt.date) -> Column:
    """A fixed wall-clock time as ``timestamp_ntz``.

    Written as text: a Python datetime passed to Spark as it is would be
    shifted by the time zone of the machine that plans the job.
    """
    moment = at if isinstance(at, dt.datetime) else dt.datetime.combine(at, dt.time())
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_prefix(c: str | Column) -> Column:
    """First ten characters of a partition key (``YYYY-MM-DD``)."""
    return F.substring(_col(c), 1, 10)


def as_day(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to date; malformed text is an error."""
    return F.to_date(_col(c), "yyyy-MM-dd")


def is_valid_iso_datetime(c: str | Column) -> Column:
    """True when the text is ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS[.f]``
    naming a real calendar date and time of day; NULL input gives false."""
    c = _col(c)
    shaped = F.coalesce(c.rlike(ISO_DATETIME_PATTERN), F.lit(False))
    real_date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    real_time = (F.length(c) == 10) | F.try_to_timestamp(
        F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    return shaped & real_date & real_time


def event_day(c: str | Column) -> Column:
    """The calendar day a record happened on: the leading date of a valid ISO
    date or timestamp, else NULL."""
    c = _col(c)
    return F.when(is_valid_iso_datetime(c), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def clock_time(c: str | Column) -> Column:
    """A feed's clock time ``YYYY-MM-DDTHH:MM:SS[.f]`` as a zone-less timestamp; NULL for anything else."""
    c = _col(c)
    return F.when(is_valid_iso_datetime(c) & (F.length(c) > 10), c.try_cast("timestamp_ntz"))


def midnight(day: str | Column | dt.date) -> Column:
    """Start of a day as a zone-less timestamp."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return d.cast("timestamp_ntz")


def next_midnight(day: str | Column | dt.date) -> Column:
    """Start of the following day as a zone-less timestamp: the run time of a
    daily load, and the exclusive end of the day's window."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.date_add(d, 1).cast("timestamp_ntz")


def closed_day_bounds(day: str | Column) -> tuple[Column, Column]:
    """The fetch window of a day as text: ``dayT00:00:00`` to ``dayT23:59:59``
    inclusive.  The last fraction of a second falls outside it."""
    d = day_prefix(day)
    return F.concat(d, F.lit("T00:00:00")), F.concat(d, F.lit("T23:59:59"))
