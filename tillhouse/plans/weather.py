"""Populate the weather cache for every location and day with a sale.

Every request is logged in ``weather_attempts`` with its outcome and measures, and the cache is
populated from that log. As a result, rereading responses never repeats a request, rejected
location-days keep their failure reason, and a run interrupted between the two writes can resume
without refetching.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType

from tillhouse.contracts.retail import COORDINATE_TYPE, STORES, TRANSACTIONS, WEATHER
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.lineage import lineage_columns
from tillhouse.functions.weather import (
    DEFAULT_TIME_ZONE,
    MEASURES,
    WEATHER_KEY_COLUMNS,
    build_request_query,
    round_coordinate,
)
from tillhouse.operators.stack import union_all
from tillhouse.operators.versions import latest_per_key, typed_column, typed_columns
from tillhouse.run import TRIAL_RUN, Run
from tillhouse.session import checkpointed
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.weather import (
    OK,
    RECORDED_RESPONSES_TABLE,
    RECORDED_RESPONSES_SCHEMA,
    UNAVAILABLE,
    RecordedWeatherSource,
    WeatherSource,
)

ATTEMPTS_TABLE = "weather_attempts"
ATTEMPTS_SCHEMA = (
    WEATHER.typed_schema.add("attempt", IntegerType())
    .add("http_status", IntegerType())
    .add("outcome", StringType())
    .add("requested_at", TimestampNTZType())
)

_LOCATION_DAY_COLUMNS = [*WEATHER_KEY_COLUMNS, "city", "country"]
_STORE_LOCATION_COLUMNS = ["str_id", "str_lat", "str_lon", "str_city", "str_cntry"]

log = logging.getLogger(__name__)


def get_sale_location_days(
    lines: DataFrame, stores: DataFrame, store_days: DataFrame | None = None
) -> DataFrame:
    """Return the location-days of staged lines, across each store's current and past locations.

    Lines are first reduced to distinct store-days to avoid skew from busy stores.
    If ``store_days`` (a typed store id and a date) is provided, ``lines`` is not read.
    """
    if store_days is None:
        sale_day = (
            typed_column(TRANSACTIONS, "trn_date").cast("date").alias("weather_date")
        )
        store_days = lines.select(
            *typed_columns(TRANSACTIONS, ["str_id"]), sale_day
        ).distinct()
    locations = stores.select(
        *typed_columns(STORES, ["str_id"]),
        cache_coordinate(typed_column(STORES, "str_lat")).alias("latitude"),
        cache_coordinate(typed_column(STORES, "str_lon")).alias("longitude"),
        col("str_city").alias("city"),
        col("str_cntry").alias("country"),
    ).distinct()
    return deduplicate_location_days(
        store_days.toDF("str_id", "weather_date").join(locations, "str_id")
    )


def deduplicate_location_days(store_days: DataFrame) -> DataFrame:
    """Drop null keys and keep the minimum ``(city, country)`` per location-day, nulls last."""
    city, country = col("city"), col("country")
    return (
        store_days.dropna(subset=WEATHER_KEY_COLUMNS)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(
            F.min(struct(city.isNull(), city, country.isNull(), country)).alias("name")
        )
        .select(*WEATHER_KEY_COLUMNS, "name.city", "name.country")
    )


def cache_coordinate(coordinate: Column) -> Column:
    """Round a coordinate and cast it to the cache's coordinate type."""
    return round_coordinate(coordinate).try_cast(COORDINATE_TYPE)


def with_request(location_days: DataFrame, time_zone: str) -> DataFrame:
    """Add a ``request`` column containing the query for each location-day."""
    return location_days.withColumn(
        "request", build_request_query(*map(col, WEATHER_KEY_COLUMNS), time_zone)
    )


class WeatherCache:
    """A store's weather cache and request log. Reads are limited to ``days`` if provided."""

    def __init__(self, store: Store, days: Sequence[date] | None = None):
        self._store = store
        self._in_scope = lit(True) if days is None else col("weather_date").isin(*days)

    def uncached(self, location_days: DataFrame) -> DataFrame:
        """Return the location-days that are not in the cache."""
        coordinates = [
            cache_coordinate(col(name)).alias(name) for name in WEATHER_KEY_COLUMNS[1:]
        ]
        cached = self._store.staged(WEATHER).filter(self._in_scope)
        return location_days.join(
            cached.select("weather_date", *coordinates),
            WEATHER_KEY_COLUMNS,
            "left_anti",
        )

    def missing(
        self, since: datetime | None = None, store_days: DataFrame | None = None
    ) -> DataFrame:
        """Return the uncached location-days of all staged lines, using ``store_days`` if provided.

        Passing ``since`` assumes weather was already requested for earlier loads, and checks only
        later lines and failed requests. Earlier lines are read only if a store has a new location.
        """
        store = self._store
        stores = self._store.staged(STORES)
        if since is None:
            return self.uncached(
                get_sale_location_days(store.staged(TRANSACTIONS), stores, store_days)
            )
        candidates = [
            get_sale_location_days(store.staged_since(TRANSACTIONS, since), stores),
            self.latest_attempts()
            .filter(col("outcome") != OK)
            .select(_LOCATION_DAY_COLUMNS),
        ]
        previous = stores.filter(col("created_at") < timestamp_ntz_literal(since))
        new_locations = checkpointed(
            stores.select(_STORE_LOCATION_COLUMNS).subtract(
                previous.select(_STORE_LOCATION_COLUMNS)
            )
        )
        if not new_locations.isEmpty():
            candidates.append(
                get_sale_location_days(
                    store.staged(TRANSACTIONS), new_locations, store_days
                )
            )
        return self.uncached(deduplicate_location_days(union_all(candidates)))

    def latest_attempts(self) -> DataFrame:
        """Return the latest logged request per location-day; ``attempt`` is the request count."""
        attempts = self._store.read_or_empty(ATTEMPTS_TABLE, ATTEMPTS_SCHEMA).filter(
            self._in_scope
        )
        return latest_per_key(attempts, WEATHER_KEY_COLUMNS, ["attempt"])

    def next_requests(
        self, location_days: DataFrame, *terminal_outcomes: str
    ) -> DataFrame:
        """Return location-days whose latest outcome is not terminal, with the next ``attempt``."""
        latest = self.latest_attempts().select(
            *WEATHER_KEY_COLUMNS, "attempt", "outcome"
        )
        return (
            location_days.join(latest, WEATHER_KEY_COLUMNS, "left")
            .filter(isnull("outcome") | ~col("outcome").isin(*terminal_outcomes))
            .withColumn("attempt", coalesce("attempt", lit(0)) + 1)
            .drop("outcome")
        )

    def log(self, responses: DataFrame, run: Run) -> None:
        """Log all responses, including failures. This write triggers the lazy requests."""
        attempts = responses.withColumn("requested_at", timestamp_ntz_literal(run.time))
        self._store.append(ATTEMPTS_TABLE, attempts.select(*ATTEMPTS_SCHEMA.names))

    def fill_from_log(self, run: Run) -> None:
        """Append successful responses from the log to the cache, skipping cached location-days."""
        new_weather = self.uncached(self.latest_attempts().filter(col("outcome") == OK))
        fetch_time = lit(f"{run.time:%Y-%m-%d %H:%M:%S}")
        rows = new_weather.select(*WEATHER.columns, *lineage_columns(run, fetch_time))
        self._store.append(WEATHER.staging_table, rows)


def fetch_missing_weather(
    store: Store,
    source: WeatherSource,
    run: Run,
    time_zone: str = DEFAULT_TIME_ZONE,
    since: datetime | None = None,
    store_days: DataFrame | None = None,
) -> None:
    """Request each missing location-day once. Rejected ones stay missing for the next run.

    Set ``since`` to the time of an earlier run of this job to skip lines loaded before it.
    Pass the precomputed ``store_days`` of all staged lines to avoid a full scan.
    """
    cache = WeatherCache(store)
    requests = cache.next_requests(cache.missing(since, store_days), OK)
    cache.log(source.ask(with_request(requests, time_zone)), run)
    cache.fill_from_log(run)


def backfill_weather(
    store: Store,
    source: WeatherSource,
    run: Run,
    time_zone: str = DEFAULT_TIME_ZONE,
    max_passes: int | None = None,
) -> int:
    """Retry each missing location-day until it succeeds or the source reports it unavailable.

    Each pass requests every pending location-day once. Retries are unlimited unless ``max_passes``
    is set; the number still pending is logged and returned. Progress is tracked in the request
    log, so an interrupted or capped backfill resumes where it left off.
    """
    cache = WeatherCache(store)
    requests = checkpointed(cache.next_requests(cache.missing(), OK, UNAVAILABLE))
    requests = with_request(requests, time_zone)
    passes = 0
    while (pending_count := requests.count()) and passes != max_passes:
        if passes:
            source.rest(passes)
        log.info("Asking for the weather of %d place-days.", pending_count)
        responses = checkpointed(source.ask(requests))
        cache.log(responses, run)
        failed = responses.filter(~col("outcome").isin(OK, UNAVAILABLE)).select(
            requests.columns
        )
        requests = failed.withColumn("attempt", col("attempt") + 1)
        passes = passes + 1
    cache.fill_from_log(run)
    if pending_count:
        log.warning(
            "%d place-days are still open after %d passes.", pending_count, passes
        )
    return pending_count


def recorded_source(store: Store) -> RecordedWeatherSource:
    """Return a weather source that replays the store's ``weather_responses`` table."""
    return RecordedWeatherSource(
        store.read(RECORDED_RESPONSES_TABLE, RECORDED_RESPONSES_SCHEMA)
    )


def enrich_weather(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: fetch missing weather from the recorded responses; return the new cache rows."""
    warehouse = Warehouse.trial(spark, location)
    fetch_missing_weather(warehouse, recorded_source(warehouse), run)
    return warehouse.without_base().staged(WEATHER)


def rejected_weather_days(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: fetch missing weather; return the failed location-days and failure reasons."""
    warehouse = Warehouse.trial(spark, location)
    fetch_missing_weather(warehouse, recorded_source(warehouse), run)
    failed = (
        WeatherCache(warehouse.without_base())
        .latest_attempts()
        .filter(col("outcome") != OK)
    )
    return failed.select(
        *WEATHER_KEY_COLUMNS, "city", "country", "http_status", "outcome"
    )


def weather_backfill(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: backfill from the recorded responses; return each location-day's final status."""
    warehouse = Warehouse.trial(spark, location)
    backfill_weather(warehouse, recorded_source(warehouse), run)
    return (
        WeatherCache(warehouse.without_base())
        .latest_attempts()
        .select(
            *WEATHER_KEY_COLUMNS,
            col("attempt").alias("requests"),
            (col("outcome") == OK).alias("filled"),
            *MEASURES,
        )
    )
