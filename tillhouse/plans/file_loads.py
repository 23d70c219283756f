"""Load source files directly into staging, one batch per file."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    size,
    when,
)

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES
from tillhouse.functions.dates import task_timestamp, timestamp_ntz_literal
from tillhouse.functions.lineage import lineage_columns
from tillhouse.operators.stack import union_table_results, union_all
from tillhouse.plans.loading import LoadFailed
from tillhouse.run import TRIAL_RUN, Run, utc_now
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_text import (
    conform_records,
    declared_headers,
    named_fields,
    record_blocks,
    has_valid_quoting,
)
from tillhouse.sources.deliveries import DROP_FILES, DROP_FILES_SCHEMA
from tillhouse.sources.files import match_table_name
from tillhouse.sources.ledger import (
    FAIL,
    LEDGER_TABLE,
    build_ledger_entries,
    read_ledger,
    filter_successful_loads,
)
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse, working_tables

_BATCH_KEY = ["dest_name", "source_name"]

log = logging.getLogger(__name__)


def load_files(
    files_df: DataFrame, contracts: Sequence[TableContract], staging: Store, run: Run
) -> None:
    """Stage each file that matches a table and has no successful load in the ledger.

    ``files_df`` has ``file_id`` (used as the batch ID), ``file_name`` and ``content``. A file fails
    if its quoting is malformed, or if it has records and lacks a required header; other files with
    no records are skipped. A table's valid files are written together. Each file gets its own
    ledger entry, timed from when it was read until it was committed or rejected. If any file
    fails, ``LoadFailed`` is raised after all files have been attempted.
    """
    matched_df = files_df.select(
        match_table_name(col("file_name"), contracts).alias("dest_name"),
        col("file_id").cast("string").alias("source_name"),
        "content",
    ).dropna(subset=["dest_name"])
    pending_df = matched_df.join(
        filter_successful_loads(read_ledger(staging)), _BATCH_KEY, "left_anti"
    )
    with working_tables(staging.spark) as temp_store:
        blocks_df = temp_store.keep("blocks", _validate_blocks(pending_df, contracts))
        attempt_dfs = run_concurrently(
            staging.spark,
            lambda table: _stage_valid_files(blocks_df, table, staging, run),
            contracts,
        )
        entries_df = build_ledger_entries(staging, union_all(attempt_dfs), run)
        staging.append_numbered(LEDGER_TABLE, entries_df)
        if failure_count := entries_df.filter(col("status") == FAIL).count():
            raise LoadFailed(
                f"{failure_count} files could not be loaded; {LEDGER_TABLE} says why."
            )


def load_batch_outcomes(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: load incoming files into empty tables and return the ledger with row counts."""
    files_df = Warehouse(spark, location).read(DROP_FILES, DROP_FILES_SCHEMA)
    staging = Warehouse.scratch(spark)
    try:
        load_files(files_df, SOURCE_TABLES, staging, run)
    except LoadFailed as exc:
        log.warning("%s", exc)

    def count_rows_per_batch(table: TableContract) -> DataFrame:
        df = staging.read_or_empty(table.staging_table, table.staging_schema)
        return df.groupBy("batch_id").count()

    counts_df = union_table_results(SOURCE_TABLES, count_rows_per_batch).toDF(
        *_BATCH_KEY, "staged_rows"
    )
    result_columns = [
        "status",
        "record_count",
        "staged_rows",
        "message",
        "dest_created_at",
        "duration",
    ]
    entries_df = (
        read_ledger(staging)
        .join(counts_df, _BATCH_KEY, "left")
        .fillna(0, ["staged_rows"])
    )
    return entries_df.select("id", *_BATCH_KEY, *result_columns)


def _validate_blocks(
    files_df: DataFrame, contracts: Sequence[TableContract]
) -> DataFrame:
    """Split files into record blocks with the file's validation error (``fault``) and timings."""
    missing_headers = array_except(
        declared_headers(contracts, only_required=True), "header"
    )
    header_error = format_string(
        "The header lacks %s.", array_join(missing_headers, ", ")
    )
    validation_error = when(
        ~col("sound"), "A quote is out of place or never closed."
    ).when((size("records") > 0) & (size(missing_headers) > 0), header_error)
    return (
        files_df.withColumns(
            {"table_name": col("dest_name"), "started": task_timestamp()}
        )
        .withColumn("sound", has_valid_quoting(col("content")))
        .transform(record_blocks)
        .withColumns({"fault": validation_error, "checked": task_timestamp()})
        .filter(col("fault").isNotNull() | (size("records") > 0))
    )


def _stage_valid_files(
    blocks_df: DataFrame, contract: TableContract, staging: Store, run: Run
) -> DataFrame:
    """Stage a table's valid files and return one load attempt per file, valid or not."""
    table_blocks_df = blocks_df.filter(col("dest_name") == contract.name)
    write_error = None
    valid_df = table_blocks_df.filter(col("fault").isNull()).hint(
        "rebalance", "source_name"
    )
    columns = [*named_fields(contract), *lineage_columns(run, col("source_name"))]
    try:
        records_df = conform_records(valid_df, [contract]).select(columns)
        staging.append_batches(contract.staging_table, records_df)
    except Exception as exc:
        write_error = f"{type(exc).__name__}: {exc}"

    validation_error = F.max("fault")
    started_at = F.min("started")
    error = coalesce(validation_error, lit(write_error))
    ended_at = when(
        validation_error.isNull(), timestamp_ntz_literal(utc_now())
    ).otherwise(F.max("checked"))
    return table_blocks_df.groupBy(*_BATCH_KEY).agg(
        when(error.isNull(), F.sum(size("records"))).alias("record_count"),
        started_at.alias("started"),
        greatest(started_at, ended_at).alias("ended"),
        error.alias("error"),
    )
