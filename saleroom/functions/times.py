"""Time buckets and time ranges in UTC.

All arithmetic uses epoch microseconds, so bucket boundaries are independent of the session
time zone and daylight saving time.
"""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Partition column for all tables partitioned by UTC day.
DAY_COLUMN = "day"

# The epoch fell on a Thursday; using the following Monday as the origin aligns weekly buckets to Mondays.
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
BUCKET_ORIGIN = EPOCH + 4 * DAY


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def as_utc(dt: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(dt, datetime):
        return utc(dt.year, dt.month, dt.day)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of the target month."""
    dt = as_utc(dt)
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))


def timestamp_lit(dt: date | datetime) -> Column:
    return lit(as_utc(dt))


def time_bucket(width: timedelta, time: Column | str = "time") -> Column:
    """Return the start of the tumbling window containing the timestamp, as a column named `bucket`."""
    micros = unix_micros(time)
    offset_micros = pmod(
        micros - (BUCKET_ORIGIN - EPOCH) // MICROSECOND, lit(width // MICROSECOND)
    )
    return timestamp_micros(micros - offset_micros).alias("bucket")


def utc_day(time: Column | str = "time") -> Column:
    """Return the UTC date of the timestamp, as a column named `day`."""
    epoch_days = floor(unix_seconds(time) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int")).alias(DAY_COLUMN)


def on_calendar(time: Column) -> Column:
    """Check whether a timestamp is within UTC years 1 to 9999, the range of representable dates."""
    return time.between(timestamp_lit(datetime.min), timestamp_lit(datetime.max))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + offset // MICROSECOND)


@dataclass(frozen=True)
class Period:
    """A half-open time interval [start, end). None leaves that side unbounded.

    Timestamps have microsecond precision, so both inclusive and exclusive bounds can be expressed this way.
    """

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def after(cls, dt: datetime) -> Period:
        """Return the period strictly after `dt`, with no upper bound."""
        return cls(start=as_utc(dt) + MICROSECOND)

    @classmethod
    def past_months(cls, months: int, now: datetime) -> Period:
        """Return the period strictly after `now` minus `months`, with no upper bound."""
        return cls.after(subtract_months(now, months))

    @classmethod
    def through(cls, dt: date | datetime) -> Period:
        """Return the period up to and including `dt`."""
        return cls(end=as_utc(dt) + MICROSECOND)

    @classmethod
    def between(cls, first: datetime, last: datetime) -> Period:
        """Return the period from `first` to `last`, inclusive."""
        if as_utc(last) < as_utc(first):
            raise ValueError(f"the range ends at {last}, before its start at {first}")
        return cls(as_utc(first), as_utc(last) + MICROSECOND)

    @classmethod
    def days(cls, first: date, last: date) -> Period:
        """Return the period covering the full days from `first` to `last`, inclusive."""
        return cls(as_utc(first), as_utc(last) + DAY if last < date.max else None)

    def contains(self, dt: date | datetime) -> bool:
        dt = as_utc(dt)
        return (not self.start or as_utc(self.start) <= dt) and (
            not self.end or dt < as_utc(self.end)
        )

    def holds(self, time: str) -> Column:
        """Build a predicate that checks whether a timestamp column is within the period."""
        predicate = lit(True)
        if self.start:
            predicate &= col(time) >= timestamp_lit(self.start)
        if self.end:
            predicate &= col(time) < timestamp_lit(self.end)
        return predicate

    def touches(self, day_col: str) -> Column:
        """Build a predicate that checks whether the day in a date column overlaps the period."""
        predicate = lit(True)
        if self.start:
            predicate &= col(day_col) >= utc_day(timestamp_lit(self.start))
        if self.end:
            predicate &= col(day_col) <= utc_day(
                shift_timestamp(timestamp_lit(self.end), -MICROSECOND)
            )
        return predicate


ALL_TIME = Period()


def filter_by_period(df: DataFrame, period: Period, time: str = "time") -> DataFrame:
    """Filter to rows within the period.

    Spark cannot infer the day partition from the timestamp, so both are filtered:
    the day predicate prunes partitions, and the timestamp predicate skips Parquet row groups.
    """
    df = df.filter(period.holds(time))
    return df.filter(period.touches(DAY_COLUMN)) if DAY_COLUMN in df.columns else df


def filter_by_days(
    df: DataFrame, days: Collection[date], time: str = "time"
) -> DataFrame:
    """Filter to rows on the given UTC days, with the same pruning as `filter_by_period`."""
    if not days:
        return df.limit(0)
    day_col = col(DAY_COLUMN) if DAY_COLUMN in df.columns else utc_day(time)
    return df.filter(
        Period.days(min(days), max(days)).holds(time) & day_col.isin(sorted(days))
    )


def days_of(df: DataFrame, time: str = "time") -> set[date]:
    """Collect the distinct UTC days. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(utc_day(time)).distinct().collect()}
