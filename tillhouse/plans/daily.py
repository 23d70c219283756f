"""The daily pipeline, from the drop directory to the serving fact table."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS, WEATHER
from tillhouse.functions.weather import DEFAULT_TIME_ZONE
from tillhouse.plans.cleaning import clean_raw_files
from tillhouse.plans.landing import land_files
from tillhouse.plans.loading import load_batches
from tillhouse.plans.refresh import refresh_fact
from tillhouse.plans.serving import export_fact, publish_fact
from tillhouse.plans.snapshots import merge_into_snapshot, rebuild_snapshots
from tillhouse.plans.star import LineStats, Star
from tillhouse.plans.weather import fetch_missing_weather
from tillhouse.run import STAMP_FORMAT, Run
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folders
from tillhouse.sources.lake import Lake
from tillhouse.sources.plain import PlainTables
from tillhouse.sources.store import Store, create_empty_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.weather import WeatherSource

log = logging.getLogger(__name__)

Stage = Callable[[], object]


def run_daily(
    lake: Lake,
    staging: Store,
    serving: Store,
    weather: WeatherSource,
    run: Run,
    contracts: Sequence[TableContract] = SOURCE_TABLES,
    time_zone: str = DEFAULT_TIME_ZONE,
    incremental: bool = False,
    export_target: PlainTables | None = None,
) -> list[str]:
    """Run the pending stages in order and return their names.

    Each completed stage writes a marker, so a restart with the same run time skips it. Interrupted
    stages are rerun, and every stage is idempotent. Snapshots are published alongside the fact
    table for reporting. The fact table is also copied to ``export_target``, if given.

    An ``incremental`` run updates the weather, snapshots and fact table using only data loaded
    since the last completed run. The result is the same, but far cheaper for a large history.
    It requires ``serving`` to be a warehouse, and must not be the first run after a purge.
    """
    spark, folders = staging.spark, Folders(staging.spark)
    if incremental and not isinstance(serving, Warehouse):
        raise ValueError("An incremental run needs a warehouse to serve from.")

    def load() -> None:
        load_batches(contracts, lake, staging, run)
        for contract in contracts:
            if not staging.exists(contract.staging_table):
                staging.append(
                    contract.staging_table,
                    create_empty_df(spark, contract.staging_schema),
                )

    stats: LineStats | None = None

    def fetch_weather() -> None:
        nonlocal stats
        stats = Star(staging).tally_lines()
        fetch_missing_weather(
            staging, weather, run, time_zone, store_days=stats.store_days
        )

    def get_valid_stats() -> LineStats | None:
        """Return the line stats, or None if they may be stale or the weather stage was skipped."""
        return stats if stats and stats.covers(staging.staged(TRANSACTIONS)) else None

    def build_snapshots() -> None:
        row_counts = {TRANSACTIONS: stats.lines} if get_valid_stats() else None
        rebuild_snapshots(
            [*contracts, WEATHER], staging, serving, row_counts=row_counts
        )

    def build_fact() -> None:
        # The fact table expects the retail column types; snapshots of other contracts may differ.
        snapshots = serving if set(SOURCE_TABLES) <= set(contracts) else None
        publish_fact(Star(staging, snapshots, tally=get_valid_stats()), serving)

    stages: dict[str, Stage] = {
        "land": lambda: land_files(spark, contracts, lake, run),
        "clean": lambda: clean_raw_files(spark, contracts, lake, run),
        "load": load,
        "weather": fetch_weather,
        "snapshots": build_snapshots,
        "fact": build_fact,
    }
    if incremental and (last_run_time := _last_finished_run(folders, lake)):
        since = min(last_run_time, run.time)
        stages["weather"] = lambda: fetch_missing_weather(
            staging, weather, run, time_zone, since
        )
        stages["snapshots"] = lambda: _update_snapshots(
            contracts, staging, serving, since
        )
        stages["fact"] = lambda: refresh_fact(staging, serving, since)
    if export_target:
        stages["export"] = lambda: export_fact(serving, export_target)

    return _run_pending_stages(stages, folders, f"{lake.progress}/{run.stamp}")


def _run_pending_stages(
    stages: dict[str, Stage], folders: Folders, progress_dir: str
) -> list[str]:
    pending_stages = [
        name for name in stages if not folders.exists(f"{progress_dir}/{name}")
    ]
    for name in pending_stages:
        log.info("Starting stage %s; progress is kept in %s.", name, progress_dir)
        stages[name]()
        folders.mark(f"{progress_dir}/{name}")
    return pending_stages


def _last_finished_run(folders: Folders, lake: Lake) -> datetime | None:
    timestamps = [path.split("/")[-2] for path in folders.glob(lake.progress, "*/fact")]
    return datetime.strptime(max(timestamps), STAMP_FORMAT) if timestamps else None


def _update_snapshots(
    contracts: Sequence[TableContract],
    staging: Store,
    serving: Warehouse,
    since: datetime,
) -> None:
    def merge(contract: TableContract) -> None:
        merge_into_snapshot(staging.staged_since(contract, since), contract, serving)

    run_concurrently(staging.spark, merge, contracts)
    rebuild_snapshots([WEATHER], staging, serving)
