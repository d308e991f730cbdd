"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start times are read only when the text is exactly two-digit hours,
# minutes and seconds.
CLOCK_PATTERN = r"^\d{2}:\d{2}:\d{2}$"
# Lap and session times: M:SS.mmm (minutes one or more digits).
MINUTE_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"
# Long laps under a suspension: H:MM:SS.mmm.
HOUR_TIME_PATTERN = r"^(\d+):(\d{2}):(\d{2})\.(\d{3})$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Date and start time read together as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Any other time text (``\\N``, ``TBC``, ``HH:MM``) gives NULL instead of
    failing the job.
    """
    d, t = col_(date), col_(time)
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(CLOCK_PATTERN), parsed)


def joined_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, untrimmed; NULL when either part is NULL."""
    return F.concat(col_(forename), F.lit(" "), col_(surname))


def name_token(name: str | Column, index: int) -> Column:
    """The ``index``-th piece (0-based) of a split on single spaces, NULL when absent."""
    return F.get(F.split(col_(name), " "), index)


def position_points(position: str | Column) -> Column:
    """Era-neutral score of a finish: eleven minus the position."""
    return F.lit(11) - col_(position)


def _int(c: Column) -> Column:
    return c.try_cast("bigint")


def minute_time_ms(text: str | Column) -> Column:
    """``M:SS.mmm`` as milliseconds; NULL for any other text."""
    t = col_(text)
    ms = (_int(F.regexp_extract(t, MINUTE_TIME_PATTERN, 1)) * 60000
          + _int(F.regexp_extract(t, MINUTE_TIME_PATTERN, 2)) * 1000
          + _int(F.regexp_extract(t, MINUTE_TIME_PATTERN, 3)))
    return F.when(t.rlike(MINUTE_TIME_PATTERN), ms)


def hour_time_ms(text: str | Column) -> Column:
    """``H:MM:SS.mmm`` as milliseconds; NULL for any other text."""
    t = col_(text)
    ms = (_int(F.regexp_extract(t, HOUR_TIME_PATTERN, 1)) * 3600000
          + _int(F.regexp_extract(t, HOUR_TIME_PATTERN, 2)) * 60000
          + _int(F.regexp_extract(t, HOUR_TIME_PATTERN, 3)) * 1000
          + _int(F.regexp_extract(t, HOUR_TIME_PATTERN, 4)))
    return F.when(t.rlike(HOUR_TIME_PATTERN), ms)


def lap_time_ms(text: str | Column) -> Column:
    """A lap time text (``M:SS.mmm`` or ``H:MM:SS.mmm``) as milliseconds, else NULL."""
    return F.coalesce(minute_time_ms(text), hour_time_ms(text))
