"""Calendar and fiscal date attributes, and time-zone-independent timestamp helpers."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    dayofmonth,
    floor,
    get,
    hour,
    lit,
    month,
    pmod,
    reflect,
    rtrim,
    timestamp_add,
    trunc,
    weekday,
    year,
)

# The retailer numbers fiscal months from October, but its fiscal year rolls over in March.
FISCAL_FIRST_MONTH = 10
FISCAL_YEAR_START_MONTH = 3

# English name lookups, used because ``date_format`` depends on the session time zone.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, avoiding the time zone shifts of ``lit(datetime)``."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def task_timestamp() -> Column:
    """Return each row's UTC processing time; ``current_timestamp`` is constant per query."""
    now = reflect(lit("java.time.Instant"), lit("now"))
    return rtrim(now, lit("Z")).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, even within a daylight saving time gap."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_start(date_col: Column) -> Column:
    """Return the first day of the month."""
    return trunc(date_col.cast("date"), "month")


def date_key(date_col: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def day_name(date_col: Column) -> Column:
    """Return the full name of the weekday."""
    return get(lit(DAY_NAMES), weekday(date_col))


def month_name(date_col: Column) -> Column:
    """Return the full name of the month."""
    return get(lit(MONTH_NAMES), month(date_col) - 1)


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age on ``as_of_date``. Leap-day birthdays fall on 1 March in non-leap years."""
    return floor((date_key(as_of_date) - date_key(birth_date)) / 10000)


def fiscal_month(date_col: Column, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the fiscal month number, counting ``first_month`` as month 1."""
    return pmod(month(date_col) - first_month, lit(12)) + 1


def fiscal_quarter(date_col: Column, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the fiscal quarter, with Q1 starting in ``first_month``."""
    return ceil(fiscal_month(date_col, first_month) / 3).cast("int")


def fiscal_year(date_col: Column, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Return the calendar year in which the date's fiscal year began."""
    return year(add_months(date_col, 1 - start_month))
