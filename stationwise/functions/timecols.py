"""Time arithmetic on UTC wall-clock (TIMESTAMP_NTZ) columns.

Every expression here is independent of the session time zone: Spark's
``timestamp_diff`` and ``date_trunc`` pass NTZ values through the session
zone, which shifts results around daylight-saving changes, so they are
avoided.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_or_col(v: str | Column) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a UTC wall-clock time."""
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def to_local(ts: ColumnOrName, tz: str | Column) -> Column:
    """Local wall-clock time in zone ``tz`` of a UTC wall-clock time."""
    zone = _lit_or_col(tz)
    if isinstance(tz, Column):
        zone = F.when(zone == "ROC", "Asia/Taipei").otherwise(zone)  # the one IANA name that Java lacks
    return F.convert_timezone(F.lit("UTC"), zone, _col(ts))


def local_date(ts: ColumnOrName, tz: str | Column) -> Column:
    """Local calendar date in zone ``tz`` of a UTC wall-clock time."""
    return to_local(ts, tz).cast("date")


def known_zone(name: Column) -> Column:
    """``name`` where it is an IANA zone name, else NULL."""
    return F.when(name.isin(*sorted(available_timezones() - {"Factory", "localtime"})), name)


def hour_start(ts: ColumnOrName) -> Column:
    """The UTC hour holding ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_start(d: ColumnOrName) -> Column:
    """00:00 of a date, as a UTC wall-clock time."""
    c = _col(d)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0))


def hms(seconds: ColumnOrName) -> Column:
    """``HH:MM:SS`` of a non-negative number of seconds; hours may exceed 23."""
    s = _col(seconds)
    return F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("bigint"), ((s % 3600) / 60).cast("bigint"), s % 60
    )


def ntz_literal(value: str) -> Column:
    """A UTC wall-clock literal such as ``'2023-01-01 00:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")
