"""Test column expressions. All email addresses and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, create_session_with_conf
from tillhouse.contracts import retail
from tillhouse.functions import dates, lineage, parsing, text, weather
from tillhouse.functions.retail import store_tier
from tillhouse.operators.calendar import date_dimension, date_spine


def assert_column_results(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            retail.COUNT_TYPE,
            {"007": 7, " +5\r\n": 5, "-0": 0},
            ["1.0", "2 pcs", "2147483648", "１"],
        ),
        (retail.ID, {"4000000001": 4000000001}, ["9" * 19, "1e3", "1\x0b"]),
        (
            retail.FRACTION_TYPE,
            {
                "1.004": Decimal("1.00"),
                "-0.005": Decimal("-0.01"),
                "\t1": Decimal("1.00"),
            },
            ["12.5", "9.995", ".5", "1.", "0,5", "NaN"],
        ),
        (
            retail.DATE_TYPE,
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-1", "0000-01-01"],
        ),
        (
            retail.TIMESTAMP_TYPE,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10", "2024-03-10 24:00:00", "2024-03-10 02:30:00Z"],
        ),
    ],
)
def test_try_parse_accepts_only_well_formed_values(
    spark, ansi, data_type, readable, unreadable
):
    spark = create_session_with_conf(spark, {"spark.sql.ansi.enabled": ansi})
    missing_values = [None, "", " \t"]
    expected = readable | dict.fromkeys(unreadable + missing_values)
    assert_column_results(
        spark, lambda value: parsing.try_parse(value, data_type), expected
    )
    expected_malformed = {value: value in unreadable for value in expected}
    assert_column_results(
        spark, lambda value: parsing.is_malformed(value, data_type), expected_malformed
    )


def test_stripping_preserves_non_breaking_and_inner_whitespace(spark):
    expected = "\N{NO-BREAK SPACE}a\nb"
    assert_column_results(
        spark,
        text.stripped,
        {f"\t {expected}\r\n": expected, " \t": None, "": None, None: None},
    )


def test_normalizes_emails_and_phone_numbers(spark):
    assert_column_results(
        spark,
        text.normalize_email,
        {" ÉVA@Example.TEST ": "éva@example.test", " ": None},
    )
    assert_column_results(
        spark,
        text.normalize_phone,
        {"+1 (555) 010-0199 x12": "+1555010019912", "n/a": None},
    )


def test_parse_date_uses_first_matching_format(spark):
    cases = {"2024-03-15": date(2024, 3, 15), " 01/02/2024": date(2024, 2, 1)}
    cases |= dict.fromkeys(
        ["2024-02-30", "1/2/2024", "+12024-01-01", "2024-03-15 10:00:00", None]
    )
    assert_column_results(
        spark, lambda value: parsing.parse_date(value, retail.DATE_FORMATS), cases
    )


def test_extracts_batch_id_and_timestamp(spark):
    batch_id = "stores_2024-03-15_01-02-03"
    path_cases = {
        f"a/{batch_id}/stores_2025-01-01_00-00-00": batch_id,
        "a/stores_latest/b.csv": "",
    }
    assert_column_results(
        spark, lambda path: lineage.extract_batch_id(path, "stores"), path_cases
    )
    timestamp_cases = {
        batch_id: datetime(2024, 3, 15, 1, 2, 3),
        "stores_2024-04-31_00-00-00": None,
        "": None,
    }
    assert_column_results(spark, lineage.batch_time, timestamp_cases)


def test_store_tiers(spark):
    tiers = {19: "Small", 20: "Medium", 49: "Medium", 50: "Large", None: "Small"}
    assert_column_results(spark, store_tier, tiers, "int")


def test_age_increments_on_march_first_for_leap_day_birthday(spark):
    ages = {date(2025, 2, 28): 24, date(2025, 3, 1): 25, date(2000, 2, 28): -1}
    assert_column_results(
        spark, lambda day: dates.age_in_years(lit(date(2000, 2, 29)), day), ages, "date"
    )


def test_request_query_uses_four_decimal_coordinates_and_given_timezone(spark):
    def build_query(latitude):
        return weather.build_request_query(
            lit(date(2024, 3, 1)), latitude, -latitude, "Etc/GMT+5"
        )

    expected = (
        "latitude=-0.5000&longitude=0.5000&start_date=2024-03-01&end_date=2024-03-01"
        "&hourly=temperature_2m,rain,showers,snowfall&timezone=Etc/GMT%2B5"
    )
    assert_column_results(
        spark, build_query, {Decimal("-0.499950"): expected}, "decimal(9,6)"
    )


def test_default_date_dimension(spark):
    rows_by_date = {
        row.full_date: row for row in date_dimension(date_spine(spark)).collect()
    }
    assert len(rows_by_date) == 10_958
    assert sum(row.is_last_day_in_month for row in rows_by_date.values()) == 360
    assert (
        sum(row.weekday_indicator == "Weekend" for row in rows_by_date.values())
        == 3_132
    )
    assert all(
        row.week_in_year == day.isocalendar().week for day, row in rows_by_date.items()
    )
    expected_fiscal_periods = {
        date(2000, 1, 1): (4, 2, 1999),
        date(2024, 2, 29): (5, 2, 2023),
        date(2024, 3, 1): (6, 2, 2024),
        date(2024, 10, 1): (1, 1, 2024),
    }
    assert {
        day: rows_by_date[day][-3:] for day in expected_fiscal_periods
    } == expected_fiscal_periods


def test_fiscal_calendar_supports_custom_start_month(spark):
    dates_df = date_dimension(
        date_spine(spark, date(2024, 3, 31), date(2024, 4, 1)), 4, 4
    )
    assert [row[-3:] for row in dates_df.collect()] == [(12, 4, 2023), (1, 1, 2024)]
