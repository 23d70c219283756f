"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import REPORTS
from tillhouse.contracts import TableContract, load_contracts
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS, WEATHER
from tillhouse.functions.weather import DEFAULT_TIME_ZONE
from tillhouse.operators.calendar import FIRST_DAY, LAST_DAY
from tillhouse.plans import (
    cleaning,
    daily,
    exports,
    file_loads,
    landing,
    loading,
    maintenance,
    marts,
    refresh,
    serving,
    snapshots,
    weather,
)
from tillhouse.plans.star import Star
from tillhouse.run import Run, utc_now
from tillhouse.session import build_session
from tillhouse.sources.csv_folders import scan_csv
from tillhouse.sources.database import SETTINGS_PREFIX, configured_database
from tillhouse.sources.deliveries import DROP_FILES, DROP_FILES_SCHEMA
from tillhouse.sources.lake import Lake
from tillhouse.sources.plain import PlainTables
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.weather import ARCHIVE_URL, HttpWeatherSource, WeatherSource
from tillhouse.streaming import files, staging, totals
from tillhouse.streaming.runner import StreamSettings
from tillhouse.streaming.weather import fetch_weather_on_arrival

_STORE_HELP = "a warehouse folder, or jdbc:<schema> in the configured database"

_OPTIONS = {
    "--lake": dict(
        required=True, help="the folder that holds drop, raw, cleaned and archive"
    ),
    "--drop": dict(
        help="a drop folder outside the lake; it is archived to <folder>_archive"
    ),
    "--staging": dict(required=True, help=_STORE_HELP),
    "--serving": dict(help=f"{_STORE_HELP}; by default the same as --staging"),
    "--contracts": dict(
        help="a JSON file of table contracts, in place of the retail ones"
    ),
    "--table": dict(default=TRANSACTIONS.name, help="the table to work on"),
    "--run-time": dict(type=datetime.fromisoformat, help="repeat it to restart a run"),
    "--run-id": dict(default=Run.run_id),
    "--task-id": dict(default=Run.task_id),
    "--weather": dict(
        default=ARCHIVE_URL, help="the archive's URL, or 'recorded' to replay"
    ),
    "--time-zone": dict(
        default=DEFAULT_TIME_ZONE, help="the zone in which weather days are cut"
    ),
    "--max-passes": dict(
        type=int, help="stop early and report what is open; by default no limit"
    ),
    "--incremental": dict(
        action="store_true", help="update snapshots and fact, not rebuild them"
    ),
    "--strict": dict(
        action="store_true", help="fail on an unreadable value in a current row"
    ),
    "--from-snapshots": dict(
        action="store_true", help="read the snapshots stored in --serving"
    ),
    "--grain": dict(choices=list(serving.FACT_TABLES), default="time"),
    "--since": dict(
        required=True, type=datetime.fromisoformat, help="the first load to apply"
    ),
    "--first": dict(type=date.fromisoformat, default=FIRST_DAY),
    "--last": dict(type=date.fromisoformat, default=LAST_DAY),
    "--input": dict(required=True, help="a folder of transactions_*.csv files"),
    "--output": dict(required=True, help="the folder to write to"),
    "--export-to": dict(help="a folder that also gets the fact, as plain Parquet"),
    "--interval": dict(help="keep running and look this often, such as '1 minute'"),
    "name": dict(choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"),
}
_RUN_OPTIONS = ("--run-time", "--run-id", "--task-id")
_LAKE_OPTIONS = ("--lake", "--drop")
_STORE_OPTIONS = ("--staging", "--serving")
_TABLE_OPTIONS = ("--contracts", "--table")
_WEATHER_OPTIONS = ("--weather", "--time-zone")


class Job:
    """A command's parsed options and the resources lazily built from them."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def run(self) -> Run:
        run_time = self.options.run_time or utc_now().replace(microsecond=0)
        return Run(run_time, self.options.run_id, self.options.task_id)

    @cached_property
    def contracts(self) -> Sequence[TableContract]:
        path = self.options.contracts
        return load_contracts(path) if path else SOURCE_TABLES

    @cached_property
    def table(self) -> TableContract:
        for contract in self.contracts:
            if contract.name == self.options.table:
                return contract
        raise SystemExit(f"No contract declares the table {self.options.table}.")

    @cached_property
    def lake(self) -> Lake:
        return Lake.under(self.options.lake, self.options.drop)

    @cached_property
    def staging(self) -> Store:
        return self._store(self.options.staging)

    @cached_property
    def serving(self) -> Store:
        return self._store(self.options.serving or self.options.staging)

    @cached_property
    def star(self) -> Star:
        return Star(
            self.staging,
            snapshots=self.serving if self.options.from_snapshots else None,
        )

    @cached_property
    def weather(self) -> WeatherSource:
        if self.options.weather == "recorded":
            return weather.recorded_source(self.staging)
        return HttpWeatherSource(self.options.weather)

    def stream_into(self, store: Store) -> tuple[Warehouse, StreamSettings]:
        """Return the sink warehouse and the stream settings for this command and table."""
        warehouse = _as_warehouse(store)
        name = "-".join(
            filter(None, [self.options.command, getattr(self.options, "table", None)])
        )
        return warehouse, StreamSettings.inside(warehouse, name, self.options.interval)

    def _store(self, location: str) -> Store:
        if not location.startswith("jdbc:"):
            return Warehouse(self.spark, location)
        if database := configured_database(self.spark, location.removeprefix("jdbc:")):
            return database
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to use {location}.")


Command = Callable[[Job], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, accepting the given ``_OPTIONS``."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command(
    *_LAKE_OPTIONS,
    *_STORE_OPTIONS,
    "--contracts",
    "--incremental",
    "--export-to",
    *_WEATHER_OPTIONS,
    *_RUN_OPTIONS,
)
def daily_run(job: Job) -> None:
    """Ingest, clean and load incoming files, fetch weather and rebuild the fact table."""
    daily.run_daily(
        job.lake,
        job.staging,
        job.serving,
        job.weather,
        job.run,
        job.contracts,
        job.options.time_zone,
        job.options.incremental,
        (
            PlainTables(job.spark, job.options.export_to)
            if job.options.export_to
            else None
        ),
    )


@command(*_LAKE_OPTIONS, "--contracts", *_RUN_OPTIONS)
def land(job: Job) -> None:
    """Ingest files from the drop folder into the raw layer."""
    landing.land_files(job.spark, job.contracts, job.lake, job.run)


@command(*_LAKE_OPTIONS, "--contracts", *_RUN_OPTIONS)
def clean(job: Job) -> None:
    """Validate and normalize raw files into cleaned batches."""
    cleaning.clean_raw_files(job.spark, job.contracts, job.lake, job.run)


@command(*_LAKE_OPTIONS, "--staging", "--contracts", *_RUN_OPTIONS)
def load(job: Job) -> None:
    """Load cleaned batches into staging, skipping those marked as loaded in the ledger."""
    loading.load_batches(job.contracts, job.lake, job.staging, job.run)


@command("--staging", "--contracts", *_RUN_OPTIONS)
def load_files(job: Job) -> None:
    """Load each file in the drop_files table into staging as a separate batch."""
    files_df = job.staging.read(DROP_FILES, DROP_FILES_SCHEMA)
    file_loads.load_files(files_df, job.contracts, job.staging, job.run)


@command("--staging", *_TABLE_OPTIONS)
def check_quality(job: Job) -> None:
    """Count the violations of each data quality rule in a raw table."""
    cleaning.publish_quality_report([job.table], job.staging).show(1000, truncate=False)


@command("--staging", *_TABLE_OPTIONS)
def quarantine(job: Job) -> None:
    """Split a raw table into valid typed rows and quarantined rows with rejection reasons."""
    cleaning.quarantine(job.staging.delivered(job.table), job.table, job.staging)


@command("--staging", *_WEATHER_OPTIONS, *_RUN_OPTIONS)
def fetch_weather(job: Job) -> None:
    """Request weather once for each uncached location and date that has sales."""
    weather.fetch_missing_weather(
        job.staging, job.weather, job.run, job.options.time_zone
    )


@command("--staging", *_WEATHER_OPTIONS, "--max-passes", *_RUN_OPTIONS)
def backfill_weather(job: Job) -> None:
    """Retry requests for missing weather until no more data is available."""
    options = job.options
    weather.backfill_weather(
        job.staging, job.weather, job.run, options.time_zone, options.max_passes
    )


@command(*_STORE_OPTIONS, "--contracts", "--strict")
def rebuild_snapshots(job: Job) -> None:
    """Rebuild every table's typed snapshot, deduplicated by key."""
    contracts = [*job.contracts, WEATHER]
    snapshots.rebuild_snapshots(contracts, job.staging, job.serving, job.options.strict)


@command(*_STORE_OPTIONS, *_TABLE_OPTIONS, "--since")
def merge_snapshot(job: Job) -> None:
    """Upsert rows staged since the given time into a table's snapshot."""
    updates_df = job.staging.staged_since(job.table, job.options.since)
    snapshots.merge_into_snapshot(updates_df, job.table, _as_warehouse(job.serving))


@command(*_STORE_OPTIONS, *_TABLE_OPTIONS)
def publish_history(job: Job) -> None:
    """Rebuild a table's version history with validity periods."""
    snapshots.publish_history(job.table, job.staging, job.serving)


@command(*_STORE_OPTIONS, "--grain", "--from-snapshots")
def publish_fact(job: Job) -> None:
    """Run a full refresh of the sales fact table."""
    serving.publish_fact(job.star, job.serving, job.options.grain)


@command(*_STORE_OPTIONS, "--grain", "--output")
def export_fact(job: Job) -> None:
    """Export the stored fact table as plain Parquet for downstream tools."""
    serving.export_fact(
        job.serving, PlainTables(job.spark, job.options.output), job.options.grain
    )


@command(*_STORE_OPTIONS, "--from-snapshots")
def publish_details(job: Job) -> None:
    """Run a full refresh of the denormalized invoice line table."""
    serving.publish_details(job.star, job.serving)


@command(*_STORE_OPTIONS, "--from-snapshots", "--output")
def publish_star(job: Job) -> None:
    """Overwrite the dimension, line fact and sales fact tables as plain Parquet."""
    marts.publish_star(job.star, PlainTables(job.spark, job.options.output))


@command(*_STORE_OPTIONS, "--since")
def refresh_fact(job: Job) -> None:
    """Incrementally refresh the fact table with loads since the given time."""
    refresh.refresh_fact(job.staging, _as_warehouse(job.serving), job.options.since)


@command("--staging", *_TABLE_OPTIONS)
def compact(job: Job) -> None:
    """Deduplicate staged rows that were redelivered unchanged."""
    maintenance.compact(job.table, job.staging)


@command("--staging", *_TABLE_OPTIONS)
def purge(job: Job) -> None:
    """Move rows out of staging if their load was never confirmed in the ledger."""
    maintenance.purge_unconfirmed(job.table, job.staging)


@command("--input", "--output")
def split_by_day(job: Job) -> None:
    """Partition a bulk export of invoice lines into one CSV folder per day."""
    lines_df = scan_csv(job.spark, job.options.input, TRANSACTIONS)
    first_date, last_date = exports.split_by_day(lines_df, job.options.output)
    print(f"Sale days run from {first_date} to {last_date}.")


@command("--output", "--first", "--last")
def export_dates(job: Job) -> None:
    """Write the calendar and fiscal date dimension as CSV."""
    options = job.options
    exports.export_date_dimension(
        job.spark, options.output, options.first, options.last
    )


@command("name", *_STORE_OPTIONS, "--from-snapshots")
def report(job: Job) -> None:
    """Publish a report or a model's output as the table report_<name>."""
    name = job.options.name
    job.serving.keep(f"report_{name}", REPORTS[name](job.spark, job.star)).show(
        truncate=40
    )


@command(*_LAKE_OPTIONS, "--staging", "--contracts", "--interval")
def stream_ingest(job: Job) -> StreamingQuery:
    """Append incoming files to the raw tables as they arrive, and archive them."""
    return files.ingest_and_archive(
        job.contracts, job.lake, *job.stream_into(job.staging)
    )


@command("--staging", *_TABLE_OPTIONS, "--interval", *_RUN_OPTIONS)
def stream_clean(job: Job) -> StreamingQuery:
    """Normalize a raw table's new rows and write them to staging."""
    warehouse, settings = job.stream_into(job.staging)
    raw_df = warehouse.delivered_stream(job.table)
    return staging.clean_to_staging(raw_df, job.table, warehouse, job.run, settings)


@command("--staging", *_WEATHER_OPTIONS, "--interval", *_RUN_OPTIONS)
def stream_weather(job: Job) -> StreamingQuery:
    """Fetch weather when the first invoice line for a location and date arrives."""
    warehouse, settings = job.stream_into(job.staging)
    lines_df = warehouse.delivered_stream(TRANSACTIONS)
    time_zone = job.options.time_zone
    return fetch_weather_on_arrival(
        lines_df, warehouse, job.weather, job.run, settings, time_zone
    )


@command(*_STORE_OPTIONS, *_TABLE_OPTIONS, "--interval")
def stream_versions(job: Job) -> StreamingQuery:
    """Deduplicate a table's staged rows, emitting each distinct version once."""
    staged_df = _as_warehouse(job.staging).staged_stream(job.table)
    return staging.drop_resends(staged_df, job.table, *job.stream_into(job.serving))


@command(*_STORE_OPTIONS, *_TABLE_OPTIONS, "--interval")
def stream_snapshot(job: Job) -> StreamingQuery:
    """Update a table's snapshot as rows are staged."""
    staged_df = _as_warehouse(job.staging).staged_stream(job.table)
    return staging.maintain_snapshot(
        staged_df, job.table, *job.stream_into(job.serving)
    )


@command(*_STORE_OPTIONS, "--interval")
def stream_quality(job: Job) -> StreamingQuery:
    """Count data quality violations per store as invoice lines arrive."""
    lines_df = _as_warehouse(job.staging).delivered_stream(TRANSACTIONS)
    return totals.count_violations_by_store(lines_df, *job.stream_into(job.serving))


@command(*_STORE_OPTIONS, "--interval")
def stream_hourly_sales(job: Job) -> StreamingQuery:
    """Aggregate provisional hourly sales per store as invoice lines arrive."""
    lines_df = _as_warehouse(job.staging).delivered_stream(TRANSACTIONS)
    return totals.aggregate_hourly_sales(lines_df, *job.stream_into(job.serving))


@command(*_STORE_OPTIONS, "--from-snapshots", "--interval")
def stream_daily_sales(job: Job) -> StreamingQuery:
    """Aggregate daily sales by category, enriched with weather, as invoice lines are staged."""
    lines_df = _as_warehouse(job.staging).staged_stream(TRANSACTIONS)
    return totals.aggregate_daily_category_sales(
        lines_df, job.star, *job.stream_into(job.serving)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Spark configuration comes from ``spark-submit`` or its defaults."""
    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillhouse {options.command}"
    )
    if query := _COMMANDS[options.command][0](Job(spark, options)):
        query.awaitTermination()


def _as_warehouse(store: Store) -> Warehouse:
    if not isinstance(store, Warehouse):
        raise SystemExit("Streams and upserts need a warehouse folder, not a database.")
    return store
