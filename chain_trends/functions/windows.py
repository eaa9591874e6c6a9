"""Window parameters: lengths, bounds and the ``as_of`` instant.

Bounds are computed on the driver from one fixed ``as_of`` and enter the
plan as timestamp literals, so Catalyst pushes them into the Parquet scan.
The current window is ``start < timestamp <= as_of``; the previous one is
``previous_start < timestamp < start``.  A row exactly at ``start`` is in
neither window.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_LIMIT = 120
"""The minute trend refuses windows of this many minutes or more."""

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def check_minutes(minutes, limit: int | None = MINUTE_LIMIT) -> int:
    """Validate a minute window: an integer from 1 to ``limit - 1``."""
    if isinstance(minutes, bool) or not isinstance(minutes, int):
        raise ValueError(f"window must be a whole number of minutes, not {minutes!r}")
    if minutes < 1:
        raise ValueError(f"window must be at least 1 minute, not {minutes}")
    if limit is not None and minutes >= limit:
        raise ValueError(f"window must be shorter than {limit} minutes, not {minutes}")
    return minutes


@dataclass(frozen=True)
class Span:
    """A window length: whole calendar months, or a fixed duration."""

    months: int = 0
    duration: timedelta = timedelta(0)

    def before(self, t: datetime) -> datetime:
        """``t`` minus this span; months keep the time of day and clip the day to the month's end."""
        if self.months:
            month_index = t.year * 12 + (t.month - 1) - self.months
            year, month = divmod(month_index, 12)
            month += 1
            day = min(t.day, calendar.monthrange(year, month)[1])
            t = t.replace(year=year, month=month, day=day)
        return t - self.duration

    @classmethod
    def minutes(cls, n: int, limit: int | None = MINUTE_LIMIT) -> "Span":
        return cls(duration=timedelta(minutes=check_minutes(n, limit)))


PERIODS = {
    "day": Span(duration=timedelta(days=1)),
    "week": Span(duration=timedelta(days=7)),
    "month": Span(months=1),
}
"""Report periods: one day, seven days, one calendar month."""


def period(name: str) -> Span:
    """The span of a report period; only ``day``, ``week`` and ``month`` exist."""
    if name not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}, not {name!r}")
    return PERIODS[name]


def to_utc(t) -> datetime:
    """Accept an aware or naive (taken as UTC) datetime or ISO text."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def micros(t: datetime) -> int:
    delta = to_utc(t) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> datetime:
    return EPOCH + timedelta(microseconds=us)


def ts_lit(t: datetime) -> Column:
    """A timestamp literal, independent of the session and Python time zones."""
    return F.timestamp_micros(F.lit(micros(t)))


def latest_block_time(transactions: DataFrame) -> datetime:
    """The latest ``timestamp`` of a transaction table (epoch for an empty one).

    This is the default ``as_of``: a replay of the service at the end of the
    feed.  It costs one aggregate over a single column.
    """
    row = transactions.agg(F.max(F.unix_micros("timestamp")).alias("t")).first()
    return EPOCH if row is None or row["t"] is None else from_micros(row["t"])


@dataclass(frozen=True)
class TrendWindows:
    as_of: datetime
    start: datetime
    previous_start: datetime

    @classmethod
    def ending(cls, as_of, span: Span) -> "TrendWindows":
        as_of = to_utc(as_of)
        start = span.before(as_of)
        return cls(as_of=as_of, start=start, previous_start=span.before(start))

    def current(self, ts: Column | str = "timestamp") -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts > ts_lit(self.start)) & (ts <= ts_lit(self.as_of))

    def previous(self, ts: Column | str = "timestamp") -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts > ts_lit(self.previous_start)) & (ts < ts_lit(self.start))

    def either(self, ts: Column | str = "timestamp") -> Column:
        """Both windows, boundary row excluded, as one range the scan can prune with."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts > ts_lit(self.previous_start)) & (ts <= ts_lit(self.as_of)) & (ts != ts_lit(self.start))

    def scan(self, df: DataFrame, which: str = "either", day_column: str = "day") -> DataFrame:
        """Rows of ``df`` in the ``current``, ``previous`` or ``either`` window.

        When the table is stored partitioned by a UTC ``day`` column, the day
        range is added as well: Spark prunes partitions on that column but
        does not derive it from the timestamp bounds.
        """
        window = {"either": self.either, "current": self.current, "previous": self.previous}[which]()
        if day_column in df.columns:
            first = (self.previous_start if which != "current" else self.start).date()
            window = window & (F.col(day_column) >= F.lit(first)) & (F.col(day_column) <= F.lit(self.as_of.date()))
        return df.where(window)

    def side(self, ts: Column | str = "timestamp") -> Column:
        """``'current'``, ``'previous'`` or NULL."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return F.when(ts > ts_lit(self.start), F.lit("current")).when(ts < ts_lit(self.start), F.lit("previous"))
