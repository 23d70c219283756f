"""End-to-end tests from file drop to fact table, through the Python API and the CLI."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_same_rows,
    failing,
    read_file_contents,
    write_text_file,
    read_table_rows,
    write_table,
)
from tillhouse import cli
from tillhouse.contracts import Field
from tillhouse.contracts.retail import (
    SOURCE_TABLES,
    STAGED_TABLES,
    TRANSACTIONS,
    WEATHER,
)
from tillhouse.plans.daily import run_daily
from tillhouse.plans.serving import sales_fact
from tillhouse.plans.star import Star
from tillhouse.plans.weather import recorded_source
from tillhouse.run import Run
from tillhouse.sources import files
from tillhouse.sources.database import embedded_database
from tillhouse.sources.folders import Folders
from tillhouse.sources.ledger import read_ledger
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.weather import (
    RECORDED_RESPONSES_TABLE,
    RECORDED_RESPONSES_SCHEMA,
)
from tillhouse.streaming import totals

RUN = Run(datetime(2024, 5, 15))
STAGES = ["land", "clean", "load", "weather", "snapshots", "fact"]
LINES_HEADER = "Invoice ID,Line,Store ID,Product ID,Date,Quantity,Line Total\n"
REPORT_COLUMNS = [
    "store_city",
    "product_category",
    "temperature_avg",
    "sales_total",
    "quantity_total",
]


@pytest.fixture(autouse=True)
def first_delivery(lake, tmp_path):
    write_text_file(
        lake.drop, "stores.csv", "Latitude,Longitude,City,Store ID\n1.5,2.5, Oslo ,1\n"
    )
    write_text_file(lake.drop, "products.csv", "Product ID,Category\r\n7,Coats\r\n")
    lines = "A,1,1,7,2024-05-14 10:00:00,1,10.00\nA,2,1,07,2024-05-14 10:00:00,2,5.50\n"
    write_text_file(lake.drop, "transactions_1.csv", LINES_HEADER + lines)
    weather_key = (date(2024, 5, 14), Decimal("1.5"), Decimal("2.5"))
    response_values = (1, *weather_key, 200, '{"hourly":{"temperature_2m":[8,10]}}')
    response = dict(zip(RECORDED_RESPONSES_SCHEMA.names, response_values))
    write_table(
        tmp_path, RECORDED_RESPONSES_TABLE, RECORDED_RESPONSES_SCHEMA, [response]
    )


@pytest.fixture
def tillhouse(lake, warehouse):
    """Return a CLI runner that replaces the LAKE and HOUSE placeholders with test paths."""
    paths = {"LAKE": str(Path(lake.drop).parent), "HOUSE": warehouse.location}
    return lambda command: cli.main([paths.get(arg, arg) for arg in command.split()])


def test_restart_after_each_stage_loads_no_duplicates(lake, warehouse):
    def run_pipeline() -> list[str]:
        return run_daily(lake, warehouse, warehouse, recorded_source(warehouse), RUN)

    for stage in STAGES:
        with failing(
            Folders, "mark", lambda _, path, stage=stage: path.endswith(f"/{stage}")
        ):
            run_pipeline()
    assert run_pipeline() == ["fact"]
    assert run_pipeline() == []

    fact_df = warehouse.read("fact_sales_weather").select(*REPORT_COLUMNS)
    assert_same_rows(fact_df, [("Oslo", "Coats", 9.0, Decimal("15.50"), 3)])
    stored_dfs = [
        warehouse.staged(TRANSACTIONS),
        warehouse.staged(WEATHER),
        read_ledger(warehouse),
    ]
    assert [df.count() for df in stored_dfs] == [2, 1, 3]


def test_file_tasks_are_idempotent_on_retry(lake, warehouse, monkeypatch, tmp_path):
    original_on_executors = files._on_executors

    def fail_first_attempt(df, step, *args, **kwargs):
        def flaky_step(**row):
            yield from step(**row)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise ConnectionError("made-up executor loss")

        return original_on_executors(df, flaky_step, *args, **kwargs)

    monkeypatch.setattr(files, "_on_executors", fail_first_attempt)
    run_daily(lake, warehouse, warehouse, recorded_source(warehouse), RUN)
    assert (tmp_path / "lost").exists()
    assert read_file_contents(lake.drop) == read_file_contents(lake.raw) == {}
    assert warehouse.staged(TRANSACTIONS).count() == 2


def test_daily_run_accepts_contracts_with_custom_column_types(lake, warehouse):
    string_contracts = [
        replace(
            table,
            fields=tuple(Field(field.name, field.header) for field in table.fields),
        )
        for table in SOURCE_TABLES
    ]
    run_daily(
        lake, warehouse, warehouse, recorded_source(warehouse), RUN, string_contracts
    )
    fact_df = warehouse.read("fact_sales_weather").select(*REPORT_COLUMNS)
    assert_same_rows(fact_df, [("Oslo", "Coats", 9.0, Decimal("15.50"), 3)])


def test_daily_run_supports_database_for_staging_and_serving(spark, lake, warehouse):
    database = embedded_database(spark)
    assert (
        run_daily(lake, database, database, recorded_source(warehouse), RUN) == STAGES
    )
    fact_df = database.read("fact_sales_weather").select(*REPORT_COLUMNS)
    assert_same_rows(fact_df, [("Oslo", "Coats", 9.0, Decimal("15.50"), 3)])


def test_incremental_run_matches_full_rebuild(spark, locations, lake):
    warehouse = Warehouse.trial(spark, locations["messy"])
    source = recorded_source(warehouse)
    run_daily(lake, warehouse, warehouse, source, RUN, incremental=True)
    for file in read_table_rows(locations["messy"], "drop_files"):
        write_text_file(
            lake.drop, f"{file['file_id']}/{file['file_name']}", file["content"]
        )
    with mock.patch("tillhouse.plans.daily.publish_fact", side_effect=AssertionError):
        run_daily(
            lake,
            warehouse,
            warehouse,
            source,
            Run(datetime(2024, 5, 16)),
            incremental=True,
        )

    star = Star(warehouse)
    assert_same_rows(warehouse.read("fact_sales_weather"), sales_fact(star))
    for table in STAGED_TABLES:
        assert_same_rows(warehouse.snapshot(table), star.current(table))


def test_batch_commands_propagate_corrected_records(spark, tillhouse, lake, warehouse):
    def read_exported_fact():
        return spark.read.parquet(
            f"{Path(lake.drop).parent}/fact_sales_weather"
        ).select(*REPORT_COLUMNS)

    options = "--weather recorded --run-time 2024-05-15 --export-to LAKE"
    tillhouse(f"daily-run --lake LAKE --staging HOUSE {options}")
    assert_same_rows(
        read_exported_fact(), [("Oslo", "Coats", 9.0, Decimal("15.50"), 3)]
    )
    lines = "A,1,1,7,2024-05-14 10:00:00,1,10.00\nA,2,1,7,2024-05-14 10:00:00,4,11.00\n"
    write_text_file(lake.drop, "transactions_1.csv", LINES_HEADER + lines)
    tillhouse("land --lake LAKE --run-time 2024-05-16")
    tillhouse("clean --lake LAKE --run-time 2024-05-16")
    tillhouse("load --lake LAKE --staging HOUSE --run-time 2024-05-16 --run-id second")
    tillhouse("fetch-weather --staging HOUSE --weather recorded")
    tillhouse("backfill-weather --staging HOUSE --weather recorded")
    tillhouse("refresh-fact --staging HOUSE --since 2024-05-16")
    tillhouse("merge-snapshot --staging HOUSE --since 2024-05-16")
    tillhouse("publish-fact --staging HOUSE --grain day --from-snapshots")
    for table in ("fact_sales_weather", "fact_sales_weather_daily"):
        assert_same_rows(
            warehouse.read(table).select(*REPORT_COLUMNS),
            [("Oslo", "Coats", 9.0, 21, 5)],
        )
    tillhouse("export-fact --staging HOUSE --output LAKE")
    assert_same_rows(read_exported_fact(), [("Oslo", "Coats", 9.0, 21, 5)])

    tillhouse("purge --staging HOUSE")
    tillhouse("compact --staging HOUSE")
    tillhouse("rebuild-snapshots --staging HOUSE --strict")
    tillhouse("publish-details --staging HOUSE")
    tillhouse("publish-history --staging HOUSE --table stores")
    tillhouse("report store_sale_spans --staging HOUSE --from-snapshots")
    expected_counts = {"stg_transactions": 3, "sale_detail": 2, "history_stores": 1}
    expected_counts |= {"stg_weather": 1, "report_store_sale_spans": 1}
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts


def test_streaming_commands_run_end_to_end(tillhouse, warehouse):
    tillhouse("stream-ingest --lake LAKE --staging HOUSE")
    for table in ("stores", "products", "transactions"):
        tillhouse(f"stream-clean --staging HOUSE --table {table}")
    tillhouse("check-quality --staging HOUSE")
    tillhouse("quarantine --staging HOUSE")
    tillhouse("stream-weather --staging HOUSE --weather recorded")
    for name in ("versions", "snapshot", "quality", "hourly-sales", "daily-sales"):
        tillhouse(f"stream-{name} --staging HOUSE")

    daily_sales_df = totals.read_totals(warehouse, totals.DAILY_SALES_TABLE).select(
        *REPORT_COLUMNS[1:]
    )
    assert_same_rows(daily_sales_df, [("Coats", 9.0, Decimal("15.50"), 3)])
    expected_counts = {"versions_transactions": 2, "snapshot_transactions": 2}
    expected_counts |= {
        "quality_report": 10,
        "quarantined_transactions": 2,
        "accepted_transactions": 0,
    }
    expected_counts |= {totals.HOURLY_SALES_TABLE: 1, totals.QUALITY_COUNTERS_TABLE: 3}
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts


def test_export_commands(spark, lake, tmp_path, capsys):
    cli.main(["split-by-day", "--input", lake.drop, "--output", f"{tmp_path}/days"])
    assert "from 2024-05-14 to 2024-05-14" in capsys.readouterr().out

    cli.main(["export-dates", "--output", str(tmp_path), "--last", "2000-01-31"])
    (export_path,) = (tmp_path / "dim_date").glob("*.csv")
    header, first_row, *remaining_rows = export_path.read_text().splitlines()
    assert header.startswith("date_key,full_date,day_of_week,")
    assert (
        first_row.startswith("20000101,2000-01-01,Saturday,Weekend,")
        and len(remaining_rows) == 30
    )
