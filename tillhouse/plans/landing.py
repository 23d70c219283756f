"""Ingest files from the drop directory into the raw layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    when,
)

from tillhouse.contracts import TableContract
from tillhouse.run import Run
from tillhouse.sources.files import FileSet, list_files, assign_files_to_tables
from tillhouse.sources.folders import Folders
from tillhouse.sources.lake import Lake


def land_files(
    spark: SparkSession, contracts: Sequence[TableContract], lake: Lake, run: Run
) -> DataFrame:
    """Copy each table's incoming files to ``<table>/<table>_<run time>/`` and archive them.

    Files that match no table are left in place. Returns the listing of ingested files.

    A file is identified by its modification time and name, which together form its landed name.
    File names can therefore be reused, and a file that an interrupted run landed but did not
    archive is not landed again, regardless of the next run's time.
    """
    raw_dir, archive_dir = map(
        Folders(spark).qualified, (lake.raw, f"{lake.drop_archive}/{run.stamp}")
    )
    in_raw = col("path").startswith(f"{raw_dir}/")
    file_key = when(in_raw, regexp_replace("name", r"\A[^/]+/[^/]+/", "")).otherwise(
        concat_ws("/", "modified", "name")
    )
    incoming_df = (
        list_files(spark, lake.drop, raw_dir)
        .withColumn("delivery", file_key)
        .withColumn("landed", bool_or(in_raw).over(Window.partitionBy("delivery")))
        .filter(~in_raw)
    )
    matched_files = FileSet(assign_files_to_tables(incoming_df, contracts))

    prefix = format_string("%1$s/%1$s_%2$s", "table_name", lit(run.stamp))
    matched_files.copy_to(
        when(~col("landed"), concat_ws("/", lit(raw_dir), prefix, "delivery"))
    )
    matched_files.move_to(concat_ws("/", lit(archive_dir), "delivery"))
    return matched_files.files
