"""Demand models based on weather and calendar effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    weekday,
    weekofyear,
    when,
)

from tillhouse.functions.retail import total
from tillhouse.functions.weather import rain_band, temperature_band
from tillhouse.models.rates import RateModel, factors
from tillhouse.plans.star import DAILY_WEATHER_COLUMNS, Source, open_star
from tillhouse.reports.stores import count_daily_invoices
from tillhouse.session import checkpointed

# Temperature and rain are treated as collinear when 1 - r^2 falls below this threshold.
COLLINEARITY_THRESHOLD = 1e-12


def weather_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of daily store units on temperature and rain, per category.

    All categories share the same store days, so their normal equations share one matrix. A day
    with no sales in a category contributes zero to its right-hand side and needs no row. The
    coefficients are null if the weather does not vary enough to determine them.
    """
    star = open_star(spark, source)
    store_day_key = ["store_id", "sale_day"]
    daily_units = (
        star.sales(*store_day_key, "product_id", "trn_qty")
        .join(star.products(), "product_id")
        .groupBy(*store_day_key, "product_category")
        .agg(total("trn_qty").alias("units"))
    )
    observations = checkpointed(
        star.with_weather(daily_units.join(star.stores(), "store_id"))
        .dropna(subset=DAILY_WEATHER_COLUMNS)
        .select(*daily_units.columns, *DAILY_WEATHER_COLUMNS)
    )
    temp = col("temperature_avg")
    rain = col("precipitation")
    units = col("units")
    moments = [
        avg(temp),
        avg(rain),
        var_pop(temp),
        var_pop(rain),
        covar_pop(temp, rain),
    ]
    stats = (
        observations.select(*store_day_key, temp, rain)
        .distinct()
        .agg(count("*"), *moments)
        .first()
    )
    num_days, mean_temp, mean_rain, var_temp, var_rain, covariance = (
        value or 0 for value in stats
    )

    determinant = var_temp * var_rain - covariance**2
    is_full_rank = (
        num_days > 2 and determinant > COLLINEARITY_THRESHOLD * var_temp * var_rain
    )
    denominator = lit(num_days * determinant if is_full_rank else None).cast("double")
    cross_temp = F.sum(units * (temp - mean_temp))
    cross_rain = F.sum(units * (rain - mean_rain))
    temp_slope = (cross_temp * var_rain - cross_rain * covariance) / denominator
    rain_slope = (cross_rain * var_temp - cross_temp * covariance) / denominator
    intercept = (
        F.sum(units) / max(num_days, 1)
        - temp_slope * mean_temp
        - rain_slope * mean_rain
    )
    return (
        observations.dropna(subset=["product_category"])
        .groupBy("product_category")
        .agg(
            lit(num_days).cast("long").alias("observations"),
            intercept.alias("intercept"),
            temp_slope.alias("temperature_slope"),
            rain_slope.alias("precipitation_slope"),
        )
    )


def forecast_store_demand(
    spark: SparkSession, source: Source, holdout_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on daily invoice counts before ``holdout_start`` and predict the holdout period.

    ``baseline`` is the store's mean over its training days. Only days with sales are observed, so
    the target is the invoice count minus one, modeled as the store's average times the effects of
    weekday, rain, temperature and week of year. The week factor keeps a seasonal peak in the
    training data from inflating other weeks.
    """
    star = open_star(spark, source)
    day = col("sale_day")
    is_training = day < lit(holdout_start)
    train_invoices = when(is_training, col("invoices"))
    by_store = Window.partitionBy("store_id")
    # A pseudocount of 0.5 avoids a zero rate for stores that never had more than one invoice a day.
    exposure = try_divide(
        F.sum(train_invoices - 1).over(by_store) + 0.5,
        count(train_invoices).over(by_store),
    )
    daily_invoices = (
        count_daily_invoices(star.sales("store_id", "sale_day", "trn_invc_id"))
        .withColumns(
            {"baseline": avg(train_invoices).over(by_store), "exposure": exposure}
        )
        .dropna(subset=["baseline"])
    )
    factor_levels = factors(
        weekday=weekday(day),
        week=weekofyear(day),
        rain=rain_band(col("precipitation")),
        temperature=temperature_band(col("temperature_avg")),
    )
    observations = checkpointed(
        star.with_weather(daily_invoices.join(star.stores(), "store_id")).select(
            *daily_invoices.columns, factor_levels.alias("factors")
        )
    )
    model = RateModel(
        observations.filter(is_training).withColumn("count", col("invoices") - 1)
    )
    return model.with_expected(observations.filter(~is_training)).select(
        "store_id",
        day,
        col("invoices").alias("actual"),
        "baseline",
        F.round(col("expected") + 1, 4).alias("predicted"),
    )
