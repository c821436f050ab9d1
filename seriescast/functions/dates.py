"""Calendar expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Weekdays are derived from the epoch day rather than from
``dayofweek`` so that Monday is 1 regardless of locale conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-01, day 0 of the epoch, was a Thursday (ISO weekday 4).
_EPOCH_ISO_WEEKDAY_OFFSET = 3


def calendar_day(col: Column | str) -> Column:
    """The calendar day of a date, timestamp or ISO text; times of day are dropped."""
    return F.to_date(col)


def epoch_day(col: Column | str) -> Column:
    """Whole days since 1970-01-01 of a date column, as an integer."""
    return F.unix_date(F.to_date(col))


def iso_weekday(col: Column | str) -> Column:
    """ISO weekday of a date: 1 = Monday .. 7 = Sunday."""
    return (F.pmod(epoch_day(col) + F.lit(_EPOCH_ISO_WEEKDAY_OFFSET), F.lit(7)) + F.lit(1)).cast("int")


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.to_date(col), iso_weekday(col) - F.lit(1))


def is_midnight(col: Column | str) -> Column:
    """True when a timestamp has no time of day."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date").cast("timestamp_ntz") == c.cast("timestamp_ntz")


def iso_date_text(col: Column | str) -> Column:
    """A date written ``YYYY-MM-DD``."""
    return F.date_format(F.to_date(col), "yyyy-MM-dd")


def iso_midnight_text(col: Column | str) -> Column:
    """A date written ``YYYY-MM-DDT00:00:00``, the served-forecast form."""
    return F.concat(F.date_format(F.to_date(col), "yyyy-MM-dd"), F.lit("T00:00:00"))


def strict_iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional ``T00:00:00``; NULL unless a real calendar date."""
    t = F.col(text) if isinstance(text, str) else text
    day = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})(T00:00:00)?$", 1)
    return F.when(day != F.lit(""), F.try_to_date(day, "yyyy-MM-dd"))


def date_part_of_text(text: Column | str) -> Column:
    """The date in the first ten characters of an ISO date or datetime text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")


def day_range(start: Column, stop: Column) -> Column:
    """Array of consecutive days from ``start`` to ``stop`` inclusive; empty when stop < start.

    ``sequence`` counts down when its end precedes its start, so the guard
    keeps an empty range empty.
    """
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<date>"))


def offsets(first: int, last: int) -> Column:
    """Literal array of the integers ``first..last`` (empty when last < first)."""
    if last < first:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(first), F.lit(last))
