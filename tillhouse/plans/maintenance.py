"""Jobs that rewrite a staging table. Do not run them concurrently with loads into that table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.contracts import LINEAGE, TableContract
from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.functions.retail import total
from tillhouse.operators.history import drop_unchanged_versions
from tillhouse.operators.versions import with_typed_key
from tillhouse.sources.ledger import read_ledger, filter_successful_loads
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse, working_tables

_LOAD_KEY = ["batch_id", "run_id"]


def compact(contract: TableContract, staging: Store) -> None:
    """Remove unchanged row versions while preserving each key's change history.

    Purge first: a removed duplicate can no longer replace a row from an unconfirmed first load.
    """
    compacted_df = drop_unchanged_versions(staging.staged(contract), contract)
    staging.replace(contract.staging_table, compacted_df)


def purge_unconfirmed(contract: TableContract, staging: Store) -> None:
    """Move rows from loads with no successful ledger entry to ``purged_<table>``.

    A load is one batch staged by one run. The purge table is written first, skipping loads it
    already contains, so an interrupted purge is always safe to rerun.
    """
    confirmed_df = (
        filter_successful_loads(read_ledger(staging))
        .filter(col("dest_name") == contract.name)
        .select(col("source_name").alias("batch_id"), "run_id")
    )
    staged_df = staging.staged(contract)
    purged_loads_df = read_purged(contract, staging).select(*LINEAGE).distinct()
    with working_tables(staging.spark) as temp_store:
        # Materialize the confirmed loads so both joins use the same snapshot of the ledger.
        confirmed_df = temp_store.keep("confirmed", confirmed_df.distinct())
        removed_df = staged_df.join(confirmed_df, _LOAD_KEY, "left_anti").join(
            purged_loads_df, [*LINEAGE], "left_anti"
        )
        staging.append(f"purged_{contract.name}", removed_df.select(*staged_df.columns))
        retained_df = staged_df.join(confirmed_df, _LOAD_KEY, "left_semi")
        staging.replace(contract.staging_table, retained_df.select(*staged_df.columns))


def read_purged(contract: TableContract, staging: Store) -> DataFrame:
    """Read all rows that have been purged from a table."""
    return staging.read_or_empty(f"purged_{contract.name}", contract.staging_schema)


def summarize_purge(retained_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Count loads, retained rows and removed rows per batch, and flag batches to reload."""
    is_removed = col("is_removed")
    row_count = col("count")
    combined_df = retained_df.withColumn("is_removed", lit(False)).unionByName(
        removed_df.withColumn("is_removed", lit(True))
    )
    return (
        combined_df.groupBy(*_LOAD_KEY, is_removed)
        .count()
        .groupBy("batch_id")
        .agg(
            count("*").alias("loads"),
            count_if(is_removed).alias("unconfirmed_loads"),
            total(when(~is_removed, row_count)).alias("kept_rows"),
            total(when(is_removed, row_count)).alias("removed_rows"),
        )
        .withColumn("needs_reload", col("kept_rows") == 0)
    )


def compact_staging(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: compact the staged invoice lines and return them with typed key columns."""
    warehouse = Warehouse.trial(spark, location)
    compact(TRANSACTIONS, warehouse)
    return with_typed_key(warehouse.staged(TRANSACTIONS), TRANSACTIONS)


def purge_unconfirmed_loads(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: purge the staged invoice lines and count the retained and removed rows."""
    warehouse = Warehouse.trial(spark, location)
    purge_unconfirmed(TRANSACTIONS, warehouse)
    output_store = warehouse.without_base()
    return summarize_purge(
        output_store.staged(TRANSACTIONS), read_purged(TRANSACTIONS, output_store)
    )
