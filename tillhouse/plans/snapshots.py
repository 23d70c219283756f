"""Typed snapshot tables with one row per key, and their history tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import CUSTOMERS, STAGED_TABLES, TRANSACTIONS, WEATHER
from tillhouse.operators.changes import get_rows_to_upsert
from tillhouse.operators.history import validity_periods
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.profile import count_occurrences_where, value_counts
from tillhouse.operators.stack import union_table_results
from tillhouse.operators.versions import current_rows, strict_current_rows
from tillhouse.plans.star import Star
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse


def rebuild_snapshots(
    contracts: Sequence[TableContract],
    staging: Store,
    target: Store,
    strict: bool = False,
    row_counts: Mapping[TableContract, int] | None = None,
) -> None:
    """Overwrite each ``snapshot_<table>`` with the table's typed current rows and lineage.

    Unparseable values become null. In ``strict`` mode, such a value in a current row fails that
    table's rebuild instead, leaving its previous snapshot intact. In non-strict mode, pass
    ``row_counts`` to avoid recounting the staging tables.
    """

    def rebuild(contract: TableContract) -> None:
        staged = staging.staged(contract)
        if strict:
            snapshot = strict_current_rows(staged, contract)
        else:
            snapshot = current_rows(
                staged, contract, row_count=(row_counts or {}).get(contract)
            )
        target.replace(contract.snapshot_table, snapshot)

    run_concurrently(staging.spark, rebuild, contracts)


def merge_into_snapshot(
    incoming: DataFrame, contract: TableContract, warehouse: Warehouse
) -> DataFrame:
    """Upsert newly staged loads into the stored snapshot, ignoring stale and replayed rows.

    Returns the upserted rows, each with its ``merge_action``.
    """
    existing = warehouse.read_or_empty(
        contract.snapshot_table, contract.snapshot_schema
    )
    upsert_rows = checkpointed(
        get_rows_to_upsert(existing, current_rows(incoming, contract), contract)
    )
    warehouse.upsert(
        contract.snapshot_table, upsert_rows.drop("merge_action"), contract.key
    )
    return upsert_rows


def publish_history(contract: TableContract, staging: Store, target: Store) -> None:
    """Overwrite ``history_<table>`` with the validity periods of each key."""
    target.replace(
        f"history_{contract.name}", validity_periods(staging.staged(contract), contract)
    )


def summarize_snapshots(
    contracts: Sequence[TableContract], staging: Store, snapshots: Store
) -> DataFrame:
    """Return row, null and distinct counts for every business column of the stored snapshots."""
    counts = run_concurrently(
        staging.spark, lambda table: staging.staged(table).count(), contracts
    )
    staged_counts = dict(zip(contracts, counts))

    def summarize(contract: TableContract) -> DataFrame:
        return (
            value_counts(snapshots.snapshot(contract), contract.columns)
            .groupBy("column_name")
            .agg(
                lit(staged_counts[contract]).cast("long").alias("staged_rows"),
                F.sum("occurrences").alias("current_rows"),
                count_occurrences_where(col("value").isNull()).alias("null_values"),
                count("value").alias("distinct_values"),
            )
        )

    return union_table_results(contracts, summarize)


def current_snapshots(
    spark: SparkSession,
    location: str,
    contracts: Sequence[TableContract] = STAGED_TABLES,
) -> DataFrame:
    """Trial run: rebuild every snapshot and summarize what was written."""
    warehouse = Warehouse.trial(spark, location)
    rebuild_snapshots(contracts, warehouse, warehouse)
    return summarize_snapshots(contracts, warehouse, warehouse)


def snapshot_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: rebuild and return the latest loaded version of every invoice line."""
    return _run_rebuild_trial(Warehouse.trial(spark, location), TRANSACTIONS)


def snapshot_weather(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: rebuild and return one weather row per day and rounded location."""
    return _run_rebuild_trial(Warehouse.trial(spark, location), WEATHER)


def merge_customer_snapshot(
    spark: SparkSession, location: str, since: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Trial run: build the customer snapshot from loads before ``since``, then merge later loads.

    Returns the merged table, with ``merge_action`` recording the action applied to each row.
    """
    warehouse = Warehouse.trial(spark, location)
    warehouse.replace(
        CUSTOMERS.snapshot_table, Star(warehouse, before=since).current(CUSTOMERS)
    )
    incoming = warehouse.staged_since(CUSTOMERS, since)
    actions = merge_into_snapshot(incoming, CUSTOMERS, warehouse).select(
        "cstmr_id", "merge_action"
    )
    merged = join_on_keys(warehouse.snapshot(CUSTOMERS), actions, CUSTOMERS.key, "left")
    return merged.fillna("untouched", ["merge_action"])


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: publish and return the customers' validity periods."""
    warehouse = Warehouse.trial(spark, location)
    publish_history(CUSTOMERS, warehouse, warehouse)
    return warehouse.read(f"history_{CUSTOMERS.name}")


def _run_rebuild_trial(warehouse: Warehouse, contract: TableContract) -> DataFrame:
    rebuild_snapshots([contract], warehouse, warehouse)
    return warehouse.snapshot(contract)
