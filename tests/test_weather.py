"""Tests for the weather jobs using a mock service. No test makes a network connection."""

import io
import json
import time
import urllib.error
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    failing,
    create_session_with_conf,
    write_staging_table,
    write_table,
)
from tillhouse.contracts.retail import STORES, TRANSACTIONS, WEATHER
from tillhouse.functions.weather import MEASURES, WEATHER_KEY_COLUMNS
from tillhouse.plans.weather import (
    ATTEMPTS_TABLE,
    WeatherCache,
    backfill_weather,
    fetch_missing_weather,
    recorded_source,
    weather_backfill,
)
from tillhouse.run import Run
from tillhouse.sources.weather import (
    RECORDED_RESPONSES_TABLE,
    RECORDED_RESPONSES_SCHEMA,
    HttpWeatherSource,
    http_get,
)

RUN = Run(datetime(2024, 5, 15))


@pytest.fixture
def service(tmp_path):
    """Stage four days of sales for one store and return a mock source that logs requested days."""
    write_staging_table(
        tmp_path,
        STORES,
        [{"str_id": "1", "str_lat": "1.00005", "str_lon": "116.407450"}],
    )
    sales = [
        {"str_id": "01", "trn_date": f"2024-03-0{day} 10:00:00"}
        for day in (1, 1, 2, 3, 4)
    ]
    write_staging_table(tmp_path, TRANSACTIONS, sales)

    def mock_get(url: str, timeout: float):
        assert url.startswith("http://weather.test?latitude=1.0001&longitude=116.4075&")
        assert timeout == 10
        day = url.partition("start_date=2024-03-0")[2][0]
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(day)
        if day == "2":
            raise TimeoutError
        rain = [0.5, None if day == "3" else 0.25]
        body = json.dumps(
            {"hourly": {"temperature_2m": [10, 20], "rain": rain, "showers": []}}
        )
        return (404, None) if day == "4" else (200, body)

    return HttpWeatherSource("http://weather.test", tasks=2, get=mock_get)


def read_recorded_calls(tmp_path) -> str:
    return "".join(sorted((tmp_path / "calls").read_text()))


def test_fetches_only_missing_days_and_does_not_cache_failures(
    warehouse, service, tmp_path
):
    fetch_missing_weather(warehouse, service, RUN)
    assert read_recorded_calls(tmp_path) == "1234"
    attempts = warehouse.read(ATTEMPTS_TABLE).orderBy("weather_date").collect()
    assert [row.outcome for row in attempts] == [
        "ok",
        "no_answer",
        "bad_body",
        "unavailable",
    ]

    fetch_missing_weather(warehouse, service, RUN)
    assert read_recorded_calls(tmp_path) == "1223344"
    cached_df = warehouse.staged(WEATHER).select("latitude", *MEASURES)
    assert_same_rows(cached_df, [(Decimal("1.000100"), 15.0, 0.75, 0.75, None, None)])


def test_does_not_refetch_response_logged_before_crash(warehouse, service, tmp_path):
    with failing(WeatherCache, "fill_from_log"):
        fetch_missing_weather(warehouse, service, RUN)
    assert backfill_weather(warehouse, service, RUN, max_passes=2) == 2
    assert read_recorded_calls(tmp_path) == "12223334"
    assert warehouse.staged(WEATHER).count() == 1


def test_backfill_succeeds_after_many_consecutive_failures(spark, service, tmp_path):
    weather_key = dict(
        zip(
            WEATHER_KEY_COLUMNS,
            [date(2024, 3, 1), Decimal("1.0001"), Decimal("116.4075")],
        )
    )
    responses = [
        weather_key
        | {"response_id": n, "http_status": 200 if n > 150 else 429}
        | {"body": json.dumps({"hourly": {"rain": [n]}})}
        for n in range(1, 200)
    ]
    write_table(
        tmp_path, RECORDED_RESPONSES_TABLE, RECORDED_RESPONSES_SCHEMA, responses
    )
    result_df = weather_backfill(
        create_session_with_conf(spark, LARGE_DATA_CONF), str(tmp_path)
    )
    expected = [(151, True, 151.0)] + [(1, False, None)] * 3
    assert_same_rows(result_df.select("requests", "filled", "rain"), expected)


def test_http_get_handles_errors_and_timeouts_without_raising():
    class SlowResponse(io.BytesIO):
        status = 200

        def read1(self):
            time.sleep(0.02)
            return super().read1(1)

    http_error = urllib.error.HTTPError(
        "http://weather.test", 429, "slow down", {}, None
    )
    with mock.patch(
        "urllib.request.urlopen",
        side_effect=[SlowResponse(b"{}"), SlowResponse(b"{}"), http_error],
    ):
        assert http_get("http://weather.test", 10) == (200, "{}")
        assert http_get("http://weather.test", 0.01) == (None, None)
        assert http_get("http://weather.test", 10) == (429, None)
