"""Calendar columns computed in UTC, independent of the session time zone.

Timestamps are instants. Every helper derives the UTC calendar date from the
epoch microseconds, so a session set to another zone gives the same days,
names and stamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the instant, in UTC."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_start(ts) -> Column:
    """The instant 00:00:00 UTC of the timestamp's UTC day."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def _utc_clock(ts) -> tuple[Column, Column, Column]:
    micros = F.unix_micros(_col(ts))
    sec_of_day = (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("long")
    hh = F.lpad((sec_of_day / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(sec_of_day, F.lit(3600)) / 60).cast("long").cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sec_of_day, F.lit(60)).cast("string"), 2, "0")
    return hh, mm, ss


def photo_stamp(ts) -> Column:
    """UTC send time as ``yyyy-MM-dd_HH-mm-ss``: the key in photo file names.

    Fractions of a second are dropped. NULL when the timestamp is NULL.
    """
    hh, mm, ss = _utc_clock(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    return F.concat(day, F.lit("_"), hh, F.lit("-"), mm, F.lit("-"), ss)


def iso_utc(ts) -> Column:
    """ISO 8601 text in UTC: ``yyyy-MM-ddTHH:mm:ss+00:00``.

    A non-zero fraction is written as six digits (``.ffffff``), as Python's
    ``datetime.isoformat`` does. NULL when the timestamp is NULL.
    """
    micros = F.unix_micros(_col(ts))
    frac = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    hh, mm, ss = _utc_clock(ts)
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        micros.isNotNull(),
        F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, fraction, F.lit("+00:00")),
    )


def calendar_parts(d) -> dict[str, Column]:
    """Calendar parts of a DATE: year, month, day, yyyymmdd and day of week (Sunday = 0)."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "yyyymmdd": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
        "day_of_week": (F.dayofweek(d) - 1).cast("int"),
    }


def calendar_names(d) -> dict[str, Column]:
    """English day and month names of a DATE, right-padded with spaces to nine characters."""
    d = _col(d)
    return {
        "day_name": F.rpad(F.date_format(d, "EEEE"), 9, " "),
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
    }


def period_starts(d) -> dict[str, Column]:
    """First days of the week (Monday), month, quarter and year of a DATE."""
    d = _col(d)
    return {
        "week_start": F.trunc(d, "week"),
        "month_start": F.trunc(d, "month"),
        "quarter_start": F.trunc(d, "quarter"),
        "year_start": F.trunc(d, "year"),
    }
