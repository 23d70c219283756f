"""CSV exports: source transactions partitioned by day, and the date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.operators.calendar import FIRST_DAY, LAST_DAY, date_dimension, date_spine
from tillhouse.operators.versions import typed_column
from tillhouse.sources.csv_folders import csv_writer, read_written_csv
from tillhouse.sources.warehouse import Warehouse


def raw_sale_day() -> Column:
    """Return the sale date of a raw invoice line, or null if its timestamp is unparseable."""
    return typed_column(TRANSACTIONS, "trn_date").cast("date")


def sale_day_bounds(lines_df: DataFrame) -> tuple[date | None, date | None]:
    """Return the min and max sale dates of raw invoice lines; both ``None`` if there are none."""
    sale_day = raw_sale_day()
    return tuple(lines_df.agg(F.min(sale_day), F.max(sale_day)).first())


def split_by_day(
    lines_df: DataFrame, output_dir: str
) -> tuple[date | None, date | None]:
    """Write source invoice lines as CSV, partitioned by ``sale_day``.

    Only partitions present in the input are overwritten. Lines without a valid timestamp are
    dropped. Large partitions are split across tasks and files. Returns the min and max sale dates.
    """
    dated_df = lines_df.select(*TRANSACTIONS.columns, raw_sale_day().alias("sale_day"))
    rebalanced_df = dated_df.dropna(subset=["sale_day"]).hint("rebalance", "sale_day")
    writer = (
        csv_writer(rebalanced_df)
        .partitionBy("sale_day")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.save(output_dir, mode="overwrite")
    return sale_day_bounds(lines_df)


def read_day_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the partitions written by ``split_by_day``, with ``sale_day`` as the first column."""
    schema = TRANSACTIONS.text_schema.add("sale_day", DateType())
    return read_written_csv(spark, schema, input_dir).select(
        "sale_day", *TRANSACTIONS.columns
    )


def export_date_dimension(
    spark: SparkSession,
    output_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write the date dimension to ``<output_dir>/dim_date`` in date order and read it back."""
    dim_df = date_dimension(date_spine(spark, start_date, end_date))
    csv_writer(dim_df).save(f"{output_dir}/dim_date", mode="overwrite")
    return read_written_csv(spark, dim_df.schema, f"{output_dir}/dim_date")


def split_transactions_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: partition the source invoice lines by day and return all written rows."""
    warehouse = Warehouse.trial(spark, location)
    split_by_day(warehouse.delivered(TRANSACTIONS), f"{warehouse.location}/days")
    return read_day_folders(spark, f"{warehouse.location}/days")


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: export and return the date dimension for the date range of the staged sales."""
    warehouse = Warehouse.trial(spark, location)
    start_date, end_date = sale_day_bounds(warehouse.staged(TRANSACTIONS))
    return export_date_dimension(
        spark, warehouse.location, start_date or LAST_DAY, end_date or FIRST_DAY
    )
