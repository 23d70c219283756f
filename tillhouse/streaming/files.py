"""Append the records of CSV files to raw tables as the files arrive."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS
from tillhouse.run import Run, utc_now
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.csv_text import conform_records, named_fields, record_blocks
from tillhouse.sources.deliveries import DROP_FILES, DROP_FILES_SCHEMA, records_by_table
from tillhouse.sources.files import (
    FileSet,
    list_files,
    assign_files_to_tables,
    match_table_name,
)
from tillhouse.sources.folders import Folders, escape_glob, get_basename
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamSettings


def ingest_file_texts(
    files_df: DataFrame,
    contract: TableContract,
    warehouse: Warehouse,
    settings: StreamSettings,
    contracts: Sequence[TableContract] = SOURCE_TABLES,
) -> StreamingQuery:
    """Append one table's records to ``ingested_<table>`` from a stream of whole files.

    ``files_df`` has ``file_id``, ``file_name`` and ``content`` columns. File names are matched
    against all ``contracts`` to determine their table. Values are neither trimmed nor cast.
    """
    contents_df = files_df.select(
        "file_id",
        match_table_name(col("file_name"), contracts).alias("table_name"),
        "content",
    ).filter(col("table_name") == contract.name)
    blocks_df = record_blocks(contents_df).hint("rebalance")
    records_df = conform_records(blocks_df, [contract]).select(
        "file_id", *named_fields(contract)
    )
    return settings.for_each_batch(
        records_df,
        lambda batch_df, token: warehouse.append(
            f"ingested_{contract.name}", batch_df, token
        ),
    )


def ingest_and_archive(
    contracts: Sequence[TableContract],
    lake: Lake,
    warehouse: Warehouse,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each incoming file's records to ``raw_<table>``, then archive the file.

    A record's ``source_path`` is a batch id based on its arrival time, followed by the file's path
    relative to the drop folder. Files that match no table are left in place.

    Spark's file source processes each path only once and skips empty and hidden files, so a rate
    source triggers the micro-batches instead and each one lists the drop folder. Listings are saved
    with the checkpoint, so a replayed micro-batch first finishes the ones it had started.
    """
    spark = warehouse.spark
    folders = Folders(spark)

    def write_and_archive(listing_path: str) -> None:
        token = get_basename(listing_path)
        files = FileSet(spark.read.parquet(escape_glob(listing_path)))
        # On replay, some files may already be archived. Don't replace the full write with a partial one.
        if not folders.exists(f"{listing_path}/_stored"):
            _write_records(files, contracts, warehouse, token)
            folders.mark(f"{listing_path}/_stored")
        archive_path = folders.qualified(f"{lake.drop_archive}/{token}")
        files.move_to(concat_ws("/", lit(archive_path), "name"))

    def process_batch(_: DataFrame, batch_token: str) -> None:
        listings_root = f"{settings.checkpoint}/listings/{batch_token}"
        for success_marker in folders.glob(listings_root, "*/_SUCCESS"):
            write_and_archive(success_marker.removesuffix("/_SUCCESS"))
        new_files_df = checkpointed(
            assign_files_to_tables(list_files(spark, lake.drop), contracts)
        )
        if not new_files_df.isEmpty():
            listing_path = f"{listings_root}/{uuid.uuid4().hex}"
            new_files_df.write.parquet(listing_path)
            write_and_archive(listing_path)

    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return settings.for_each_batch(trigger_df, process_batch)


def stream_ingest_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream the drop files table into a scratch warehouse and return the ingested transactions."""
    source = Warehouse(spark, location)
    target = Warehouse.scratch(spark)
    files_df = source.read_stream(DROP_FILES, DROP_FILES_SCHEMA)
    settings = StreamSettings.inside(target, "ingest")
    ingest_file_texts(files_df, TRANSACTIONS, target, settings).awaitTermination()
    schema = TRANSACTIONS.text_schema.add(DROP_FILES_SCHEMA["file_id"])
    ingested_df = target.read_or_empty(f"ingested_{TRANSACTIONS.name}", schema)
    return ingested_df.select("file_id", *TRANSACTIONS.columns)


def _write_records(
    files: FileSet, contracts: Sequence[TableContract], warehouse: Warehouse, token: str
) -> None:
    run = Run(utc_now())
    with records_by_table(files, contracts) as table_dfs:

        def append_raw_records(contract: TableContract) -> None:
            path = concat_ws("/", lit(run.batch_id(contract.prefix)), "source_path")
            warehouse.append(
                contract.raw_table,
                table_dfs[contract].withColumn("source_path", path),
                token,
            )

        run_concurrently(warehouse.spark, append_raw_records, table_dfs)
