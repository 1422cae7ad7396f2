"""Helpers for dates, periods and relative date filters.

Dates are in UTC. They are derived from epoch time rather than by casting, so they do not depend on
the session time zone. Nothing here reads the system clock: the current date is always an argument.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000

GRAINS = ("day", "week", "month", "quarter", "year")
RELATIVE_PERIODS = ("last_month", "this_quarter", "last_week")
LOCAL_ZONE = "America/Sao_Paulo"


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, counting `bucket_seconds`-long buckets from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    """Return a timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(instant, DAY_SECONDS).cast("int"))


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def local_day(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return a timestamp's date in `zone`, a region name or a fixed offset such as "-03:00"."""
    return utc_day(F.from_utc_timestamp(instant, zone))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end`, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, truncating toward zero."""
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))


def period_start(day: Column, grain: str) -> Column:
    """Return the first day of the period containing `day`. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return day if grain == "day" else F.trunc(day, grain)


def month_of(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def previous_month_bounds(as_of: date) -> tuple[date, date]:
    """Return the first and last day of the calendar month before `as_of`."""
    month_end = as_of.replace(day=1) - timedelta(days=1)
    return month_end.replace(day=1), month_end


def in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column's value is in `dates`. A None entry matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
    is_match = (
        F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return is_match | F.col(column).isNull() if None in dates else is_match


def period_bounds(period: str, as_of: date) -> tuple[date, date | None]:
    """Return the inclusive start and end dates of a named period.

    "last_month" is the previous calendar month. "this_quarter" starts on the first day of the
    quarter containing `as_of`, and "last_week" starts seven days before `as_of`; both are
    open-ended, so their end date is None.
    """
    if period == "last_month":
        return previous_month_bounds(as_of)
    if period == "this_quarter":
        return date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1), None
    if period == "last_week":
        return as_of - timedelta(days=7), None
    raise ValueError(
        f"unknown period {period!r}; choose from {', '.join(RELATIVE_PERIODS)}"
    )


def in_period(day: Column, period: str, as_of: date) -> Column:
    """Check whether `day` is within the range returned by `period_bounds`."""
    start_date, end_date = period_bounds(period, as_of)
    return day >= start_date if end_date is None else day.between(start_date, end_date)


def in_utc_date_range(
    instant: Column, start_date: Column | date, end_date: Column | date | None = None
) -> Column:
    """Check whether a timestamp's UTC date is in an inclusive range, in a form that allows predicate pushdown."""
    on_or_after_start = instant >= utc_midnight(F.lit(start_date))
    return (
        on_or_after_start
        if end_date is None
        else on_or_after_start
        & (instant < utc_midnight(F.date_add(F.lit(end_date), 1)))
    )


def is_local_today(day: Column, now: datetime, zone: str = LOCAL_ZONE) -> Column:
    """Check whether `day` equals the local date of `now` in `zone`.

    If `day` is a UTC date, sales made late in the local evening count toward the next day. Pass
    `local_day(created_at)` to compare local dates on both sides.
    """
    return day == local_day(timestamp_literal(now), zone)


def timestamp_literal(instant: datetime) -> Column:
    """Return a timestamp literal column. Naive datetimes are rejected because they are ambiguous."""
    if instant.tzinfo is None:
        raise ValueError(f"{instant} has no time zone")
    return F.lit(instant)
