"""Serving tables: the sales and weather fact table, and the denormalized invoice line table."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from tillhouse.contracts.retail import CUSTOMERS, EMPLOYEES
from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans.star import DAILY_WEATHER_COLUMNS, Star
from tillhouse.sources.plain import PlainTables
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse

Grain = Literal["time", "day"]

FACT_TABLES = {"time": "fact_sales_weather", "day": "fact_sales_weather_daily"}
DETAIL_TABLE = "sale_detail"

# At the "time" grain, ``weather_date`` holds the full sale timestamp.
FACT_KEY = ["weather_date", "store_id", "product_id"]
FACT_TOTALS = ["sales_total", "quantity_total", "transaction_count"]

_DAY_KEY = "sale_day_key"
_STORE_DAY = ["store_id", _DAY_KEY]


def aggregate_sales(lines: DataFrame, *derived_columns: str) -> DataFrame:
    """Aggregate lines by ``FACT_KEY``, regardless of currency or transaction type.

    ``transaction_count`` counts distinct invoices, so it is not additive across products.
    ``derived_columns`` are retained and must be functionally dependent on the key.
    """
    return lines.groupBy(*FACT_KEY, *derived_columns).agg(
        F.sum("trn_line_ttl").alias("sales_total"),
        F.sum("trn_qty").alias("quantity_total"),
        count_distinct("trn_invc_id").alias("transaction_count"),
    )


def enrich_totals(
    totals: DataFrame, store_days: DataFrame, star: Star, many: bool = False
) -> DataFrame:
    """Join totals to their dimensions to build fact rows, dropping unknown stores and products.

    Store and weather attributes are first joined to ``store_days``, which must be distinct and
    cover the totals. The totals then get both in one join on store and day, which limits skew from
    busy stores. Set ``many`` for large inputs to count the products and broadcast them if small.
    """
    enriched_days = star.with_weather(store_days.join(star.stores(), "store_id"))
    products = broadcast_if_small(star.products()) if many else star.products()
    keyed_totals = (
        totals if _DAY_KEY in totals.columns else _with_day_key(totals, "weather_date")
    )
    enriched = keyed_totals.join(products, "product_id").join(
        _with_day_key(enriched_days, "sale_day"), _STORE_DAY
    )
    return enriched.select(
        "weather_date",
        "store_id",
        "store_city",
        "store_country",
        "store_tier",
        "product_id",
        "product_category",
        *DAILY_WEATHER_COLUMNS,
        *FACT_TOTALS,
    )


def sales_fact(star: Star, grain: Grain = "time") -> DataFrame:
    """Aggregate sales by time or day, store and product, adding store tier and daily weather.

    Lines are aggregated by the fact key first to keep descriptive columns out of that shuffle.
    Large inputs are partitioned by store and day, so the store and weather join does not reshuffle
    the totals.
    """
    time_column = {"time": "trn_date", "day": "sale_day"}[grain]
    lines = star.lines(
        time_column, "store_id", "product_id", "trn_invc_id", "trn_line_ttl", "trn_qty"
    )
    keyed_lines = _with_day_key(lines, time_column).withColumnRenamed(
        time_column, "weather_date"
    )
    totals = aggregate_sales(star.gather_lines(keyed_lines, *_STORE_DAY), _DAY_KEY)
    return enrich_totals(totals, star.store_days(), star, many=star.has_many_lines())


def sale_details(star: Star) -> DataFrame:
    """Return one row per current invoice line, enriched with its dimension attributes."""
    line_columns = ["trn_type", "trn_qty", "trn_line_ttl", "trn_crncy"]
    foreign_keys = ["cstmr_id", "emply_id", "store_id", "product_id"]
    customers = star.current(CUSTOMERS, "cstmr_id", "cstmr_cntry", "cstmr_gender")
    enriched = (
        star.lines(
            "trn_invc_id",
            "trn_line",
            "trn_date",
            "sale_day",
            *line_columns,
            *foreign_keys,
        )
        .join(customers, "cstmr_id", "left")
        .join(star.current(EMPLOYEES, "emply_id", "emply_pstn"), "emply_id", "left")
        .join(star.products("prd_cost"), "product_id", "left")
        .join(star.stores(), "store_id", "left")
    )
    return star.with_weather(enriched).select(
        "trn_invc_id",
        "trn_line",
        "trn_date",
        date_key(col("sale_day")).alias("date_key"),
        *line_columns,
        *customers.columns,
        "emply_id",
        "emply_pstn",
        col("store_id").alias("str_id"),
        col("store_city").alias("str_city"),
        col("store_country").alias("str_cntry"),
        col("product_id").alias("trn_prd_id"),
        col("product_category").alias("prd_ctgry"),
        col("product_sub_category").alias("prd_sub_ctgry"),
        "prd_cost",
        *DAILY_WEATHER_COLUMNS,
    )


def publish_fact(star: Star, serving: Store, grain: Grain = "time") -> DataFrame:
    """Overwrite the fact table for the given grain and return the stored table."""
    return serving.keep(
        FACT_TABLES[grain], sales_fact(star, grain), by_month="weather_date"
    )


def export_fact(serving: Store, target: PlainTables, grain: Grain = "time") -> None:
    """Export the stored fact table to a fixed path for consumers that do not use this library."""
    target.keep(FACT_TABLES[grain], serving.read(FACT_TABLES[grain]))


def publish_details(star: Star, serving: Store) -> DataFrame:
    """Overwrite the sale detail table and return the stored table."""
    return serving.keep(DETAIL_TABLE, sale_details(star))


def fact_sales_weather(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: publish and return the fact table by sale time, store and product."""
    warehouse = Warehouse.trial(spark, location)
    return publish_fact(Star(warehouse), warehouse)


def fact_sales_weather_daily(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: publish and return the fact table by sale day, store and product."""
    warehouse = Warehouse.trial(spark, location)
    return publish_fact(Star(warehouse), warehouse, "day")


def sale_detail_table(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: publish and return one denormalized row per invoice line."""
    warehouse = Warehouse.trial(spark, location)
    return publish_details(Star(warehouse), warehouse)


def _with_day_key(df: DataFrame, time_column: str) -> DataFrame:
    """Add the day key, using 0 for null dates since a null-safe join would reshuffle both sides."""
    return df.withColumn(_DAY_KEY, zeroifnull(date_key(col(time_column).cast("date"))))
