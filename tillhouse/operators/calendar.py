"""The calendar and fiscal date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from tillhouse.functions import dates

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2029, 12, 31)


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Generate one ``full_date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    )


def date_dimension(
    days: DataFrame,
    fiscal_first_month: int = dates.FISCAL_FIRST_MONTH,
    fiscal_year_start_month: int = dates.FISCAL_YEAR_START_MONTH,
) -> DataFrame:
    """Derive date attributes from ``full_date``. Uses ISO weeks, but calendar (not ISO) years."""
    day = col("full_date")
    return days.select(
        dates.date_key(day).alias("date_key"),
        day,
        dates.day_name(day).alias("day_of_week"),
        when(dates.is_weekend(day), "Weekend")
        .otherwise("Weekday")
        .alias("weekday_indicator"),
        lit("Non-Holiday").alias("holiday_indicator"),
        dayofmonth(day).alias("day_in_month"),
        dayofyear(day).alias("day_in_year"),
        weekofyear(day).alias("week_in_year"),
        (day == last_day(day)).alias("is_last_day_in_month"),
        month(day).alias("calendar_month"),
        dates.month_name(day).alias("calendar_month_name"),
        quarter(day).alias("calendar_quarter"),
        year(day).alias("calendar_year"),
        dates.fiscal_month(day, fiscal_first_month).alias("fiscal_month"),
        dates.fiscal_quarter(day, fiscal_first_month).alias("fiscal_quarter"),
        dates.fiscal_year(day, fiscal_year_start_month).alias("fiscal_year"),
    )
