"""Incoming files, stored either in a directory or in a table with one row per file."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tillhouse.contracts import TableContract
from tillhouse.sources.csv_text import conform_records, named_fields, record_blocks
from tillhouse.sources.files import FileSet
from tillhouse.sources.folders import Folders, working_folder

DROP_FILES = "drop_files"
DROP_FILES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("arrived_at", TimestampNTZType())
    .add("content", StringType())
)


@contextmanager
def records_by_table(
    file_set: FileSet, contracts: Sequence[TableContract]
) -> Iterator[dict[TableContract, DataFrame]]:
    """Yield conformed records with ``source_path``, keyed by contract and omitting empty tables.

    All files are parsed in one job into a temporary table, which is deleted when the context exits.
    """
    spark = file_set.files.sparkSession
    with working_folder(spark) as temp_dir:
        records_df = conform_records(record_blocks(file_set.csv_pieces()), contracts)
        records_df.write.partitionBy("table_name").parquet(f"{temp_dir}/records")
        schema = records_df.drop("table_name").schema
        partition_paths = {
            contract: f"{temp_dir}/records/table_name={contract.name}"
            for contract in contracts
        }
        yield {
            contract: spark.read.schema(schema)
            .parquet(path)
            .select(*named_fields(contract), col("name").alias("source_path"))
            for contract, path in partition_paths.items()
            if Folders(spark).exists(path)
        }
