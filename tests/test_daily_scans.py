"""Test the daily run's table scan counts and that shared scans drop no transactions."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_same_rows,
    create_df,
    make_lineage,
    write_text_file,
    create_session_with_conf,
    write_staging_table,
)
from tillhouse.contracts.retail import PRODUCTS, STORES, TRANSACTIONS, WEATHER
from tillhouse.operators import sieve
from tillhouse.plans.daily import run_daily
from tillhouse.plans.weather import WeatherCache, recorded_source
from tillhouse.run import TRIAL_RUN
from tillhouse.sources.warehouse import Warehouse

BASE_TRANSACTION = {
    "trn_invc_id": "A",
    "trn_line": "1",
    "str_id": "1",
    "trn_prd_id": "7",
}


@pytest.fixture
def large(spark):
    return create_session_with_conf(
        spark,
        {
            sieve.PREFILTER_MIN_BYTES_SETTING: 0,
            "spark.sql.maxMetadataStringLength": 2000,
        },
    )


@pytest.fixture
def shop(large, tmp_path) -> Warehouse:
    write_staging_table(
        tmp_path, TRANSACTIONS, [BASE_TRANSACTION | {"trn_date": "2024-01-01 10:00:00"}]
    )
    write_staging_table(tmp_path, STORES, [{"str_id": "1"}])
    write_staging_table(tmp_path, PRODUCTS, [{"prd_id": "7"}])
    return Warehouse(large, str(tmp_path))


@pytest.fixture
def no_weather(large, locations):
    return recorded_source(Warehouse(large, locations["empty"]))


def get_executed_plans(spark: SparkSession) -> dict[int, str]:
    """Return the physical plans of the most recent queries, keyed by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(200)
    )
    queries = map(executions.apply, range(executions.size()))
    return {query.executionId(): query.physicalPlanDescription() for query in queries}


def test_daily_run_avoids_redundant_scans(large, shop, lake, no_weather):
    write_text_file(lake.drop, "stores.csv", "Store ID\n2\n")
    write_text_file(lake.drop, "products.csv", "Product ID\n8\n")
    previous_plans = get_executed_plans(large)
    run_daily(lake, shop, shop, no_weather, TRIAL_RUN)
    plans = [
        plan
        for execution_id, plan in get_executed_plans(large).items()
        if execution_id not in previous_plans
    ]

    def count_queries_scanning(path: str) -> int:
        return sum(
            any(
                line.startswith("Location") and path in line
                for line in plan.splitlines()
            )
            for plan in plans
        )

    assert count_queries_scanning(TRANSACTIONS.staging_table) == 2
    assert count_queries_scanning(TRANSACTIONS.snapshot_table) == 1
    assert (
        max(
            plan.count(TRANSACTIONS.snapshot_table) for plan in plans if "month" in plan
        )
        == 1
    )
    assert count_queries_scanning("records/table_name=stores") == 3


def test_fact_includes_transactions_staged_during_weather_fetch(
    large, shop, lake, no_weather
):
    def stage_late_transaction(*_) -> None:
        late_row = (
            BASE_TRANSACTION
            | make_lineage(2)
            | {"trn_invc_id": "B", "trn_date": "2024-01-02 10:00:00"}
        )
        shop.append(
            TRANSACTIONS.staging_table,
            create_df(large, TRANSACTIONS.staging_schema, [late_row]),
        )

    with mock.patch.object(WeatherCache, "fill_from_log", stage_late_transaction):
        run_daily(lake, shop, shop, no_weather, TRIAL_RUN)
    timestamps_df = shop.read("fact_sales_weather").select("weather_date")
    assert_same_rows(timestamps_df, [(datetime(2024, 1, day, 10),) for day in (1, 2)])
