"""Fetch the weather for a location and date when its first sale arrives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.functions.weather import DEFAULT_TIME_ZONE, MEASURES, WEATHER_KEY_COLUMNS
from tillhouse.operators.versions import typed_column
from tillhouse.plans.exports import raw_sale_day
from tillhouse.plans.star import LOCATION_KEY, Star
from tillhouse.plans.weather import (
    WeatherCache,
    cache_coordinate,
    deduplicate_location_days,
    recorded_source,
    with_request,
)
from tillhouse.run import Run, utc_now
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.weather import OK, WeatherSource
from tillhouse.streaming.runner import StreamSettings


def fetch_weather_on_arrival(
    raw_df: DataFrame,
    store: Store,
    source: WeatherSource,
    run: Run,
    settings: StreamSettings,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> StreamingQuery:
    """Request weather once per uncached location-day in the stream, using current store locations.

    Requests are deduplicated against the request log, so replays are idempotent. Failed requests
    stay in the log for the daily job or a backfill to retry.
    """
    store_days_df = raw_df.select(
        typed_column(TRANSACTIONS, "str_id").alias("store_id"),
        raw_sale_day().alias("weather_date"),
    ).dropna()

    def fetch_batch_weather(batch_df: DataFrame, _token: str) -> None:
        # Distinct dates are few enough to collect, and enable Parquet data skipping on the cache.
        dates = batch_df.agg(collect_set("weather_date")).first()[0]
        cache = WeatherCache(store, dates)
        batch_run = replace(run, time=utc_now())
        locations_df = (
            Star(store)
            .stores()
            .select(
                "store_id",
                *[cache_coordinate(col(name)).alias(name) for name in LOCATION_KEY],
                col("store_city").alias("city"),
                col("store_country").alias("country"),
            )
        )
        uncached_df = cache.uncached(
            deduplicate_location_days(
                locations_df.join(batch_df.distinct(), "store_id")
            )
        )
        first_requests_df = cache.next_requests(uncached_df).filter(col("attempt") == 1)
        cache.log(source.ask(with_request(first_requests_df, time_zone)), batch_run)
        cache.fill_from_log(batch_run)

    return settings.for_each_batch(store_days_df, fetch_batch_weather)


def stream_weather_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw invoice lines using a trial warehouse and return each requested location-day."""
    warehouse = Warehouse.trial(spark, location)
    fetch_weather_on_arrival(
        warehouse.delivered_stream(TRANSACTIONS),
        warehouse,
        recorded_source(warehouse),
        Run(utc_now()),
        StreamSettings.inside(warehouse, "weather"),
    ).awaitTermination()
    return (
        WeatherCache(warehouse.without_base())
        .latest_attempts()
        .select(
            *WEATHER_KEY_COLUMNS, (col("outcome") == OK).alias("fetched"), *MEASURES
        )
    )
