"""Load cleaned batches into staging idempotently."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql.functions import col

from tillhouse.contracts import TableContract
from tillhouse.functions.lineage import lineage_columns
from tillhouse.operators.conform import text_columns
from tillhouse.run import Run, utc_now
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folders
from tillhouse.sources.lake import Lake, list_batch_folders, read_batches
from tillhouse.sources.ledger import (
    LEDGER_TABLE,
    LoadAttempt,
    create_attempts_df,
    build_ledger_entries,
    read_ledger,
    filter_successful_loads,
)
from tillhouse.sources.store import Store, create_empty_df

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when batches fail to load. They are recorded in the ledger and retried on a rerun."""


def load_batches(
    contracts: Sequence[TableContract],
    lake: Lake,
    staging: Store,
    run: Run,
    file_format: str = "csv",
) -> list[LoadAttempt]:
    """Stage every batch with no successful load in the ledger, then archive the loaded batches.

    Each table's pending batches are written together, as strings with lineage columns, and tables
    load concurrently. A failed batch does not block others: it is left in place and reported in
    ``LoadFailed`` after all have been attempted. The ledger is written after the data, so a run
    interrupted in between is safe to retry: the batch's rows replace those of the earlier attempt.
    """
    spark = staging.spark
    folders = Folders(staging.spark)
    batches_by_table = {
        contract: list_batch_folders(spark, lake.cleaned, contract)
        for contract in contracts
    }
    pending = _find_pending_batches(batches_by_table, staging)
    folders.mark_all(
        lake.seal(batch) for batches in pending.values() for batch in batches.values()
    )
    attempts_per_table = run_concurrently(
        spark,
        lambda item: _load_table(*item, staging, run, file_format),
        pending.items(),
    )
    attempts = [
        attempt for table_attempts in attempts_per_table for attempt in table_attempts
    ]
    if attempts:
        entries_df = build_ledger_entries(
            staging, create_attempts_df(staging, attempts), run
        )
        staging.append_numbered(LEDGER_TABLE, entries_df)

    errors = {
        attempt.source_name: attempt.error for attempt in attempts if attempt.error
    }
    batch_by_path = {
        path: batch
        for batches in batches_by_table.values()
        for path, batch in batches.items()
    }
    if already_loaded := set(batch_by_path.values()) - {
        attempt.source_name for attempt in attempts
    }:
        log.warning(
            "Only archiving what the ledger shows as loaded: %s",
            ", ".join(sorted(already_loaded)),
        )
    archive_dir = f"{lake.archive}/cleaned/{utc_now():%Y%m%dT%H%M%S%f}"
    folders.move_all(
        {
            path: f"{archive_dir}/{batch}"
            for path, batch in batch_by_path.items()
            if batch not in errors
        }
    )
    if errors:
        raise LoadFailed(
            "\n".join(f"{batch}: {error}" for batch, error in errors.items())
        )
    return attempts


def _find_pending_batches(
    batches_by_table: dict[TableContract, dict[str, str]], staging: Store
) -> dict[TableContract, dict[str, str]]:
    """Return the batches with no successful ledger entry, so loaded batches are never scanned.

    The ledger stays distributed; only entries from the listing are collected to the driver.
    """
    batch_records = [
        {"dest_name": contract.name, "source_name": batch_id, "path": path}
        for contract, batches in batches_by_table.items()
        for path, batch_id in batches.items()
    ]
    if not batch_records:
        return {}
    pending_df = staging.spark.createDataFrame(
        pa.Table.from_pylist(batch_records)
    ).join(
        filter_successful_loads(read_ledger(staging)),
        ["dest_name", "source_name"],
        "left_anti",
    )
    contracts_by_name = {contract.name: contract for contract in batches_by_table}
    pending = {}
    for batch in pending_df.collect():
        pending.setdefault(contracts_by_name[batch.dest_name], {})[
            batch.path
        ] = batch.source_name
    return pending


def _load_table(
    contract: TableContract,
    batches: dict[str, str],
    staging: Store,
    run: Run,
    file_format: str,
) -> list[LoadAttempt]:
    """Stage a table's batches, returning errors instead of raising so the ledger records them.

    On failure, bisect and retry to isolate the bad batches, unless the store is unavailable.
    """
    started_at, row_counts, error = utc_now(), {}, None
    try:
        batches_df = read_batches(staging.spark, list(batches), contract, file_format)
        collected_counts = batches_df.groupBy("batch_id").count().collect()
        row_counts = dict.fromkeys(batches.values(), 0) | dict(collected_counts)
        staged_df = batches_df.select(
            *text_columns(contract), *lineage_columns(run, col("batch_id"))
        )
        staging.append_batches(contract.staging_table, staged_df)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    if error and len(batches) > 1 and _is_table_writable(staging, contract):
        items = sorted(batches.items())
        halves = dict(items[: len(items) // 2]), dict(items[len(items) // 2 :])
        retries = [
            _load_table(contract, half, staging, run, file_format) for half in halves
        ]
        return [*retries[0], *retries[1]]
    ended_at = max(started_at, utc_now())
    return [
        LoadAttempt(
            contract.name,
            batch_id,
            row_counts.get(batch_id),
            started_at,
            ended_at,
            error,
        )
        for batch_id in sorted(batches.values())
    ]


def _is_table_writable(staging: Store, contract: TableContract) -> bool:
    empty_df = create_empty_df(staging.spark, contract.staging_schema)
    try:
        staging.append_batches(contract.staging_table, empty_df)
    except Exception as exc:
        log.warning("Table %s takes no rows at all: %s", contract.staging_table, exc)
        return False
    return True
