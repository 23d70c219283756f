"""Build weather API requests by date and location, and aggregate hourly responses by day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    size,
    try_divide,
    when,
)

from tillhouse.contracts.retail import PLACE_DECIMALS
from tillhouse.functions.parsing import finite_or_null

WEATHER_KEY_COLUMNS = ["weather_date", "latitude", "longitude"]
MEASURES = ["temperature_avg", "precipitation", "rain", "showers", "snowfall"]

# The hourly series to request, and the time zone the API uses for day boundaries.
HOURLY_SERIES = ("temperature_2m", "rain", "showers", "snowfall")
DEFAULT_TIME_ZONE = "Asia/Bangkok"

WET_DAY_MILLIMETRES = 1

_SERIES_FIELDS = ", ".join(f"{name}: array<double>" for name in HOURLY_SERIES)
_ENVELOPE_SCHEMA = f"body array<struct<hourly: struct<{_SERIES_FIELDS}>>>, closed boolean, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def round_coordinate(coordinate: Column) -> Column:
    """Round a decimal coordinate to the precision used to compare locations."""
    return F.round(coordinate, PLACE_DECIMALS)


def build_request_query(
    day: Column, latitude: Column, longitude: Column, time_zone: str
) -> Column:
    """Build the archive API query string for one day of hourly data at one location."""
    return format_string(
        "latitude=%1$s&longitude=%2$s&start_date=%3$s&end_date=%3$s&hourly=%4$s&timezone=%5$s",
        round_coordinate(latitude).cast("string"),
        round_coordinate(longitude).cast("string"),
        day.cast("string"),
        lit(",".join(HOURLY_SERIES)),
        lit(time_zone.replace("+", "%2B")),
    )


def parse_response(body: Column) -> Column:
    """Parse a response body for ``valid_hourly_series``.

    The body is wrapped in an envelope, because ``from_json`` stops at the end of the first value
    and would not detect trailing text.
    """
    envelope = concat(lit('{"body":['), body, lit('],"closed":true}'))
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def valid_hourly_series(parsed: Column) -> Column:
    """Return the hourly series, or null if the response is malformed or has a null reading."""
    hourly = get(parsed["body"], 0)["hourly"]
    is_valid = (
        parsed["closed"] & parsed["broken"].isNull() & (size(parsed["body"]) == 1)
    )
    for name in HOURLY_SERIES:
        is_valid &= hourly[name].isNull() | forall(
            hourly[name], lambda x: x.isNotNull()
        )
    return when(is_valid, hourly)


def daily_measures(hourly: Column) -> list[Column]:
    """Compute daily ``MEASURES``. Missing or empty series yield null; precipitation equals rain."""

    def daily_sum(name: str) -> Column:
        total = aggregate(hourly[name], lit(0.0), lambda acc, x: acc + x)
        return finite_or_null(when(size(hourly[name]) > 0, total))

    num_hours = size(hourly["temperature_2m"])
    return [
        try_divide(daily_sum("temperature_2m"), num_hours).alias("temperature_avg"),
        daily_sum("rain").alias("precipitation"),
        daily_sum("rain").alias("rain"),
        daily_sum("showers").alias("showers"),
        daily_sum("snowfall").alias("snowfall"),
    ]


def is_wet(precipitation: Column) -> Column:
    """Return whether precipitation meets the wet-day threshold, or null if it is missing."""
    return precipitation >= WET_DAY_MILLIMETRES


def rain_band(precipitation: Column) -> Column:
    """Classify precipitation as ``wet``, ``dry`` or ``unknown``."""
    wet = is_wet(precipitation)
    return when(wet, "wet").when(~wet, "dry").otherwise("unknown")


def temperature_band(celsius: Column) -> Column:
    """Classify a temperature as ``freezing``, ``cold``, ``mild``, ``warm`` or ``unknown``."""
    return (
        when(celsius.isNull(), "unknown")
        .when(celsius < 0, "freezing")
        .when(celsius < 10, "cold")
        .when(celsius < 20, "mild")
        .otherwise("warm")
    )
