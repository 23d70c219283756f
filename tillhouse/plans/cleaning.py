"""Validate and normalize source data, and write it as cleaned batches."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substring_index, when
from pyspark.sql.types import DateType

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import CUSTOMERS, TRANSACTIONS, WATCHED_TABLES
from tillhouse.operators.conform import normalize_table
from tillhouse.operators.quality import (
    any_of,
    count_violations,
    metrics_in_order,
    true_flag_names,
    rejection_flags,
)
from tillhouse.operators.stack import union_table_results, union_all
from tillhouse.operators.versions import latest_per_key, typed_columns
from tillhouse.run import TRIAL_RUN, Run
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_folders import csv_writer, read_written_csv
from tillhouse.sources.deliveries import records_by_table
from tillhouse.sources.files import FileSet, list_files
from tillhouse.sources.folders import Folders, escape_glob
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import Store, create_empty_df
from tillhouse.sources.warehouse import Warehouse

QUALITY_REPORT = "quality_report"
VERDICTS_SCHEMA = "table_name string, file_count long, record_count long, verdict string, findings array<string>"

log = logging.getLogger(__name__)


class Verdict(NamedTuple):
    """Validation result for a table: ``passed``, ``issues``, or ``skipped`` if it has no records."""

    table_name: str
    file_count: int
    record_count: int = 0
    verdict: str = "skipped"
    findings: Sequence[str] = ()


def clean_table(
    df: DataFrame,
    contract: TableContract,
    cleaned_dir: str,
    run: Run,
    may_be_empty: bool = True,
) -> str | None:
    """Write a quality report for conformed rows, then normalize and write them as the run's batch.

    The report goes to ``<cleaned_dir>/quality_report/batch_id=<batch>`` and the rows, as CSV with
    a header, to ``<cleaned_dir>/<batch>``; a rerun overwrites both. Violations do not drop rows or
    fail the job. Returns the batch ID, or ``None`` if the input is empty and nothing was written.
    """
    if may_be_empty and df.isEmpty():
        return None
    batch_id = run.batch_id(contract.prefix)
    count_violations(df, contract).write.parquet(
        _report_path(cleaned_dir, batch_id), mode="overwrite"
    )
    normalized_df = normalize_table(df.select(*contract.columns), contract)
    csv_writer(normalized_df).save(f"{cleaned_dir}/{batch_id}", mode="overwrite")
    return batch_id


def clean_raw_files(
    spark: SparkSession, contracts: Sequence[TableContract], lake: Lake, run: Run
) -> list[Verdict]:
    """Clean each table's raw files into one batch, archive them, and log the validation results.

    Each file is parsed using its own header, and tables with no records are skipped. Files already
    archived by this run are re-read, so a rerun can overwrite a batch without losing rows. Once a
    load has started reading the run's batch, the table's files are deferred to a later run.
    """
    folders = Folders(spark)
    sealed_tables = [
        table
        for table in contracts
        if folders.exists(lake.seal(run.batch_id(table.prefix)))
    ]
    for table in sealed_tables:
        log.warning(
            "This run's %s are loaded; new files wait for a later run time.", table.name
        )
    contracts = [table for table in contracts if table not in sealed_tables]
    if not contracts:
        return []

    archive_dir = folders.qualified(f"{lake.archive}/raw/{run.stamp}")
    listing_df = list_files(spark, lake.raw, archive_dir).withColumns(
        {
            "table_name": substring_index("name", "/", 1),
            "in_raw": ~col("path").startswith(f"{archive_dir}/"),
        }
    )
    is_selected_table = col("table_name").isin(
        [contract.name for contract in contracts]
    )
    csv_files_df = listing_df.filter(is_selected_table & col("name").endswith(".csv"))
    # Object stores move by copying, so an interrupted move can leave a file in both locations.
    files = FileSet(latest_per_key(csv_files_df, ["name"], ["in_raw"]))
    file_counts = dict(files.files.groupBy("table_name").count().collect())
    with records_by_table(files, contracts) as table_dfs:
        record_counts = _count_records(table_dfs)

        def clean(table: TableContract) -> Verdict:
            if table not in table_dfs:
                return Verdict(table.name, file_counts.get(table.name, 0))
            batch_id = clean_table(
                table_dfs[table], table, lake.cleaned, run, may_be_empty=False
            )
            findings = _read_findings(
                spark, _report_path(lake.cleaned, batch_id), table
            )
            status = "issues" if findings else "passed"
            counts = file_counts[table.name], record_counts[table.name]
            return Verdict(table.name, *counts, status, findings)

        results = run_concurrently(spark, clean, contracts)
    for *summary, findings in results:
        level = logging.WARNING if findings else logging.INFO
        log.log(
            level, "%s: %d files, %d records, %s. %s", *summary, "; ".join(findings)
        )
    files.move_to(when(col("in_raw"), concat_ws("/", lit(archive_dir), "name")))
    return results


def read_cleaned_batch(
    spark: SparkSession, contract: TableContract, cleaned_dir: str, run: Run
) -> DataFrame:
    """Read a table's batch for ``run`` as strings with its ``batch_id``; empty if none exists."""
    batch_id = run.batch_id(contract.prefix)
    if Folders(spark).exists(f"{cleaned_dir}/{batch_id}"):
        df = read_written_csv(spark, contract.text_schema, f"{cleaned_dir}/{batch_id}")
    else:
        df = create_empty_df(spark, contract.text_schema)
    return df.withColumn("batch_id", lit(batch_id))


def publish_quality_report(
    contracts: Sequence[TableContract], store: Store
) -> DataFrame:
    """Overwrite ``quality_report`` with the raw tables' violation counts per rule and return it."""
    count_dfs = [
        count_violations(store.delivered(contract), contract) for contract in contracts
    ]
    return store.keep(QUALITY_REPORT, union_all(count_dfs))


def quarantine(df: DataFrame, contract: TableContract, store: Store) -> None:
    """Split source rows into ``accepted_<table>`` (typed) and ``quarantined_<table>``.

    Quarantined rows keep their original strings and list every rejection reason, so all errors can
    be fixed upstream at once. Neither output requires a shuffle.
    """
    flags = rejection_flags(contract)
    is_rejected = any_of(flags.values())
    extra_columns = [name for name in df.columns if name not in contract.columns]
    outputs = {
        f"accepted_{contract.name}": df.filter(~is_rejected).select(
            *typed_columns(contract, contract.columns), *extra_columns
        ),
        f"quarantined_{contract.name}": df.filter(is_rejected).withColumn(
            "reasons", true_flag_names(flags)
        ),
    }
    run_concurrently(
        store.spark, lambda output: store.replace(*output), outputs.items()
    )


def clean_transactions(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: clean the source invoice lines and return the written batch."""
    return _run_cleaning_trial(Warehouse.trial(spark, location), TRANSACTIONS, run)


def clean_customers(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Trial run: clean the source customer records and return the written batch."""
    return _run_cleaning_trial(Warehouse.trial(spark, location), CUSTOMERS, run)


def quality_report(
    spark: SparkSession,
    location: str,
    contracts: Sequence[TableContract] = WATCHED_TABLES,
) -> DataFrame:
    """Trial run: write and return the violation counts per rule for the source tables."""
    warehouse = Warehouse.trial(spark, location)
    return publish_quality_report(contracts, warehouse)


def quarantine_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: validate the source invoice lines and return the quarantined rows."""
    warehouse = Warehouse.trial(spark, location)
    quarantine(warehouse.delivered(TRANSACTIONS), TRANSACTIONS, warehouse)
    return warehouse.read(f"quarantined_{TRANSACTIONS.name}")


def _count_records(table_dfs: dict[TableContract, DataFrame]) -> dict[str, int]:
    if not table_dfs:
        return {}
    table_names_df = union_table_results(
        table_dfs, lambda table: table_dfs[table].select()
    )
    return dict(table_names_df.groupBy("table_name").count().collect())


def _report_path(cleaned_dir: str, batch_id: str) -> str:
    return f"{cleaned_dir}/{QUALITY_REPORT}/batch_id={batch_id}"


def _read_findings(
    spark: SparkSession, report_path: str, contract: TableContract
) -> list[str]:
    report_df = spark.read.schema("metric string, violations long").parquet(
        escape_glob(report_path)
    )
    violation_counts = dict(report_df.filter(col("violations") > 0).collect())
    failed_metrics = filter(violation_counts.__contains__, metrics_in_order(contract))
    return [
        f"{metric}: {violation_counts[metric]} error(s)" for metric in failed_metrics
    ]


def _run_cleaning_trial(
    warehouse: Warehouse, contract: TableContract, run: Run
) -> DataFrame:
    cleaned_dir = Lake.under(warehouse.location).cleaned
    clean_table(warehouse.delivered(contract), contract, cleaned_dir, run)
    date_columns = [field.name for field in contract.fields if field.type == DateType()]
    batch_df = read_cleaned_batch(warehouse.spark, contract, cleaned_dir, run)
    return batch_df.withColumns({name: col(name).cast("date") for name in date_columns})
