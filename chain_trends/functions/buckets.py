"""UTC calendar buckets of a timestamp, computed from epoch microseconds.

Built-ins such as ``to_date`` and ``date_trunc`` follow the session time
zone; these do not, so a job gives the same days and hours in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def _floor_micros(ts, unit: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / unit).cast("bigint") * unit)


def utc_minute(ts) -> Column:
    return _floor_micros(ts, MICROS_PER_MINUTE)


def utc_hour(ts) -> Column:
    return _floor_micros(ts, MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    """The UTC calendar day as a ``date``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_week(ts) -> Column:
    """The Monday (UTC) that starts the week, as a ``date``.  1970-01-01 was a Thursday."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(F.floor((days + 3) / 7).cast("int") * 7 - 3)
