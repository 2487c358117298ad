"""Date keys (yyyymmdd integers) and month arithmetic."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for an unknown due date.
SENTINEL_DATE = date(1900, 1, 1)


def to_date_key(day: date) -> int:
    """Convert a Python date to a date key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_literal(day: date) -> Column:
    """Convert a Python date to a literal column. Unlike `lit`, this supports years before 1000, e.g. 0001-01-01."""
    return F.expr(f"DATE '{day.isoformat()}'")


def date_key(day: Column | str) -> Column:
    """Convert a date column to a yyyymmdd integer, preserving nulls."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def year_from_date_key(key: Column) -> Column:
    return F.floor(key / 10000).cast("int")


def month_from_date_key(key: Column) -> Column:
    return (F.floor(key / 100) % 100).cast("int")


def key_to_date(key: Column) -> Column:
    """Convert a date key to a date, or null if invalid. For example, 20240431 does not roll over to 1 May."""
    year = year_from_date_key(key)
    month = month_from_date_key(key)
    day = key % 100
    first_of_month = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(first_of_month))),
        F.make_date(year, month, day),
    )


def strict_key_to_date(key: Column) -> Column:
    """Like `key_to_date`, but fail the job on an invalid non-null key."""
    invalid_key_error = F.raise_error(
        F.concat(F.lit("Not a date key: "), key.cast("string"))
    )
    return F.when(key.isNotNull(), F.coalesce(key_to_date(key), invalid_key_error))


def text_key_to_date(text: Column) -> Column:
    """Parse a yyyymmdd string of exactly eight digits as a date. Return null for anything else."""
    return key_to_date(F.when(text.rlike(r"\A[0-9]{8}\z"), text.try_cast("int")))


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return F.year(day) * 12 + F.month(day) - 1


def to_month_number(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def expand_months_forward(months: Iterable[int], days_after: int) -> list[int]:
    """Return the given month numbers plus any month starting within `days_after` days after one of them ends."""
    expanded_months = set()
    for month in months:
        month_end = month_start_date(month).replace(
            day=monthrange(month // 12, month % 12 + 1)[1]
        )
        expanded_months.update(
            range(month, to_month_number(add_days_clamped(month_end, days_after)) + 1)
        )
    return sorted(expanded_months)


def add_days_clamped(day: date, days: int) -> date:
    """Add `days` to a date, clamping the result to `date.max`."""
    return date.fromordinal(min(day.toordinal() + days, date.max.toordinal()))


def month_start_date(number: int) -> date:
    """Convert a `month_number` to the first day of that month, as a Python date."""
    return date(number // 12, number % 12 + 1, 1)


def month_start(number: Column) -> Column:
    """Convert a `month_number` column to the first day of that month."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (F.pmod(number, 12) + 1).cast("int"), F.lit(1)
    )
