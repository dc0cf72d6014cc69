"""Calendar parts, partition parts and zone-free time truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """year, month, day, day_of_week (Monday = 0) and ISO week_of_year of a date."""
    d = _col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "week_of_year": F.weekofyear(d),
    }


def partition_parts(ts_col: Column | str, with_hour: bool = False, prefix: str = "") -> dict[str, Column]:
    """Zero-padded text year, month, day (and hour) used as lake partition values."""
    t = _col(ts_col)
    parts = {
        f"{prefix}year": F.date_format(t, "yyyy"),
        f"{prefix}month": F.date_format(t, "MM"),
        f"{prefix}day": F.date_format(t, "dd"),
    }
    if with_hour:
        parts[f"{prefix}hour"] = F.date_format(t, "HH")
    return parts


def day_start(ts_col: Column | str) -> Column:
    """Midnight of a zone-free timestamp, staying a timestamp without zone."""
    return _col(ts_col).cast("date").cast("timestamp_ntz")


def hour_start(ts_col: Column | str) -> Column:
    """A zone-free timestamp truncated to its hour, built from its own fields."""
    t = _col(ts_col)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def utc_date(instant_col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(instant_col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (NULL if either is NULL)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
