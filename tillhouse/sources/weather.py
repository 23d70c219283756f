"""Hourly weather sources: an HTTP archive API, or responses recorded from one."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tillhouse.functions.weather import (
    WEATHER_KEY_COLUMNS,
    daily_measures,
    parse_response,
    valid_hourly_series,
)
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import checkpointed

# Pickle this module's functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDED_RESPONSES_TABLE = "weather_responses"
RECORDED_RESPONSES_SCHEMA = (
    StructType()
    .add("response_id", LongType())
    .add("weather_date", DateType())
    .add("latitude", DecimalType(8, 4))
    .add("longitude", DecimalType(8, 4))
    .add("http_status", IntegerType())
    .add("body", StringType())
)

# The public Open-Meteo archive.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
TIMEOUT_SECONDS = 10.0
MAX_BACKOFF_SECONDS = 300

# Request outcomes. ``UNAVAILABLE`` is final: retrying that location and date will not return data.
OK = "ok"
NO_ANSWER = "no_answer"
BAD_BODY = "bad_body"
UNAVAILABLE = "unavailable"

Response = tuple[int | None, str | None]


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response ``body`` with its ``outcome`` and, if valid, the daily measures."""
    passthrough_columns = [name for name in responses_df.columns if name != "body"]
    parsed, hourly, result_columns = _build_parse_expressions()
    responses_df = responses_df.withColumn("_parsed", parsed).withColumn(
        "_hourly", hourly
    )
    return responses_df.select(*passthrough_columns, *result_columns)


@cache
def _build_parse_expressions() -> tuple[Column, Column, list[Column]]:
    """Build the column expressions that parse a response.

    They are cached because they are slow to build and a backfill needs them in every pass.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    hourly = col("_hourly")
    outcome = when(~is_http_ok, NO_ANSWER).when(hourly.isNull(), BAD_BODY).otherwise(OK)
    result_columns = [outcome.alias("outcome"), *daily_measures(hourly)]
    return (
        parse_response(when(is_http_ok, col("body"))),
        valid_hourly_series(col("_parsed")),
        result_columns,
    )


class WeatherSource(ABC):
    """Fetches weather for rows with a location, date, ``request`` string and ``attempt`` number."""

    @abstractmethod
    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status``, ``body`` and ``unavailable`` to every request, even failed ones."""

    def rest(self, failed_attempts: int) -> None:
        """Back off before retrying requests that have failed ``failed_attempts`` times."""

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request, with its ``outcome`` and the daily measures.

        Each evaluation of the result sends the requests, so materialize it before reusing it.
        """
        outcome = when(col("unavailable"), UNAVAILABLE).otherwise(col("outcome"))
        responses_df = parse_responses(self.fetch(requests_df))
        return responses_df.withColumn("outcome", outcome).drop("unavailable")


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request and return its status and body, aborting if it exceeds ``timeout``."""
    deadline = time.monotonic() + timeout
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            chunks = []
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    return None, None
                chunks.append(chunk)
            return response.status, b"".join(chunks).decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None


class HttpWeatherSource(WeatherSource):
    """Calls the archive API from executors, with at most ``tasks * threads`` concurrent requests."""

    def __init__(
        self,
        url: str = ARCHIVE_URL,
        tasks: int = 8,
        threads: int = 4,
        timeout: float = TIMEOUT_SECONDS,
        get: Callable[[str, float], Response] = http_get,
    ):
        self._url = url
        self._tasks = tasks
        self._threads = threads
        self._timeout, self._get = timeout, get

    def rest(self, failed_attempts: int) -> None:
        time.sleep(min(2 ** (failed_attempts - 1), MAX_BACKOFF_SECONDS))

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        url = self._url
        threads = self._threads
        timeout = self._timeout
        get = self._get

        def send_request(query_string: str) -> Response:
            try:
                return get(f"{url}?{query_string}", timeout)
            except (OSError, http.client.HTTPException):
                return None, None

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    responses = list(
                        pool.map(send_request, batch["request"].to_pylist())
                    )
                    statuses = pa.array([status for status, _ in responses], pa.int32())
                    bodies = pa.array([body for _, body in responses], pa.string())
                    yield batch.append_column("http_status", statuses).append_column(
                        "body", bodies
                    )

        schema = f"{requests_df.schema.toDDL()}, http_status int, body string"
        responses_df = requests_df.repartition(self._tasks).mapInArrow(
            fetch_partition, schema
        )
        return responses_df.withColumn("unavailable", col("http_status").isin(400, 404))


class RecordedWeatherSource(WeatherSource):
    """Replays recorded responses.

    The n-th attempt for a location and date gets its n-th response, ordered by ``response_id``.
    """

    def __init__(self, responses_df: DataFrame):
        numbered_df = OrderedGroups(responses_df, WEATHER_KEY_COLUMNS).with_sum_before(
            responses_df, "_earlier", lit(1), ["response_id"]
        )
        self._responses = numbered_df.select(
            *WEATHER_KEY_COLUMNS,
            (col("_earlier") + 1).alias("attempt"),
            "http_status",
            "body",
            lit(False).alias("unavailable"),
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        responses_df = requests_df.join(
            self._responses, [*WEATHER_KEY_COLUMNS, "attempt"], "left"
        )
        return responses_df.fillna(True, ["unavailable"])

    def rest(self, failed_attempts: int) -> None:
        """Skip the backoff, but checkpoint the responses so that retries do not renumber them."""
        if failed_attempts == 1:
            self._responses = checkpointed(self._responses)
