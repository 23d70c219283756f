"""Reports on weather cache status and sales by weather conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    isnull,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.retail import total
from tillhouse.functions.weather import (
    DEFAULT_TIME_ZONE,
    MEASURES,
    WEATHER_KEY_COLUMNS,
    is_wet,
    rain_band,
    temperature_band,
)
from tillhouse.operators.versions import latest_per_key
from tillhouse.plans.star import (
    DAILY_WEATHER_COLUMNS,
    LOCATION_KEY,
    Source,
    open_star,
    open_store,
)
from tillhouse.plans.weather import WeatherCache, with_request
from tillhouse.reports.stores import count_daily_invoices
from tillhouse.sources.weather import (
    RECORDED_RESPONSES_TABLE,
    RECORDED_RESPONSES_SCHEMA,
    parse_responses,
)


def weather_requests(
    spark: SparkSession, source: Source, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return the API requests the weather job would make, without sending them.

    There is one request per uncached location and date with a staged line item. Historical versions
    are included, so a store that relocated gets requests for both locations.
    """
    return with_request(WeatherCache(open_store(spark, source)).missing(), time_zone)


def weather_daily_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily measures or the failure reason for each recorded response.

    ``outcome`` is ``no_answer`` unless the status is 200, and ``bad_body`` for malformed JSON or a
    null hourly value. Hourly temperatures are averaged and the other measures are summed.
    """
    responses_df = open_store(spark, source).read(
        RECORDED_RESPONSES_TABLE, RECORDED_RESPONSES_SCHEMA
    )
    return parse_responses(responses_df).select(
        "response_id", *WEATHER_KEY_COLUMNS, "outcome", *MEASURES
    )


def sales_by_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by country, product category, temperature band and rain band.

    Bands differ in frequency, so normalize by ``store_days`` to compare them. Totals are net of
    returns, and line items without weather data fall in the ``unknown`` bands.
    """
    star = open_star(spark, source)
    lines_df = (
        star.lines(
            "sale_day",
            "store_id",
            "product_id",
            "trn_invc_id",
            "trn_line_ttl",
            "trn_qty",
        )
        .join(star.products(), "product_id")
        .join(star.stores(), "store_id")
    )
    return (
        star.with_weather(lines_df)
        .groupBy(
            "store_country",
            "product_category",
            temperature_band(col("temperature_avg")).alias("temperature_band"),
            rain_band(col("precipitation")).alias("rain_band"),
        )
        .agg(
            F.sum("trn_line_ttl").alias("sales_total"),
            F.sum("trn_qty").alias("quantity_total"),
            count_distinct("trn_invc_id").alias("transaction_count"),
            count_distinct("store_id", "sale_day").alias("store_days"),
        )
    )


def rain_effect_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each store's mean invoice count on wet and dry days, from its first to its last sale.

    Days are counted from the weather table rather than the line items, to include zero-sale days.
    """
    star = open_star(spark, source)
    is_wet_day = is_wet(col("precipitation"))
    invoice_count = col("invoices")
    daily_invoices_df = count_daily_invoices(
        star.sales("store_id", "sale_day", "trn_invc_id")
    )
    store_totals_df = (
        star.with_weather(daily_invoices_df.join(star.stores(), "store_id"))
        .groupBy("store_id", *LOCATION_KEY)
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            total(when(is_wet_day, invoice_count)).alias("wet_invoices"),
            total(when(~is_wet_day, invoice_count)).alias("dry_invoices"),
        )
    )
    in_sales_period = col("sale_day").between(col("first_day"), col("last_day"))
    wet_days = count_if(in_sales_period & is_wet_day)
    dry_days = count_if(in_sales_period & ~is_wet_day)
    return (
        store_totals_df.join(star.weather(), LOCATION_KEY, "left")
        .groupBy("store_id")
        .agg(
            wet_days.alias("wet_days"),
            dry_days.alias("dry_days"),
            try_divide(F.max("wet_invoices"), wet_days).alias("wet_mean"),
            try_divide(F.max("dry_invoices"), dry_days).alias("dry_mean"),
        )
        .withColumn("wet_ratio", try_divide("wet_mean", "dry_mean"))
    )


def fill_weather_gaps(
    spark: SparkSession, source: Source, carry_days: int = 3
) -> DataFrame:
    """Return weather for each store and date with line items, forward-filled up to ``carry_days``.

    ``coverage`` is ``exact``, ``carried``, ``missing`` if nothing is cached in the lookback window,
    or ``no_location`` if the store has no coordinates. Values are never filled from later dates.
    """
    star = open_star(spark, source)
    sale_day = col("sale_day")
    candidates_df = (
        star.lines("store_id", "sale_day")
        .groupBy("store_id", "sale_day")
        .agg(count("*").alias("line_count"))
        .dropna()
        .join(star.stores(), "store_id")
        .withColumn(
            "tried_day", explode(sequence(date_sub(sale_day, carry_days), sale_day))
        )
    )
    weather_df = (
        star.weather()
        .withColumns({"tried_day": sale_day, "source_date": sale_day})
        .drop("sale_day")
    )
    joined_df = candidates_df.join(weather_df, ["tried_day", *LOCATION_KEY], "left")
    coverage = (
        when(col("source_date") == sale_day, "exact")
        .when(col("source_date") < sale_day, "carried")
        .when(isnull("latitude") | isnull("longitude"), "no_location")
        .otherwise("missing")
    )
    return latest_per_key(joined_df, ["store_id", sale_day], ["source_date"]).select(
        "store_id",
        sale_day,
        "line_count",
        coverage.alias("coverage"),
        "source_date",
        *DAILY_WEATHER_COLUMNS
    )
