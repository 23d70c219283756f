"""Read corpus tables, and normalize and deduplicate documents for downstream operators."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
)

from tillhouse.operators.joins import broadcast_if_small

# A single file with at most this many rows usually has one row group, so only one task reads it.
SMALL_FILE_ROWS = 50_000


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning a single small file to use all cores."""
    df = spark.read.parquet(f"{base_path}/{name}.parquet")
    if len(df.inputFiles()) == 1 and df.count() <= SMALL_FILE_ROWS:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts highest.

    The ids are checked first to avoid shuffling text when there are no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    rank = f"rank_{uuid.uuid4().hex}"
    window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    return (
        docs.withColumn(rank, row_number().over(window))
        .filter(col(rank) == 1)
        .drop(rank)
    )


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, with the cleaning every operator applies.

    Null text becomes an empty string, and invalid UTF-8 becomes U+FFFD. Null and duplicate ids are
    handled by ``deduplicate_by_id``. All other columns are dropped, regardless of their names.
    """
    df = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text", *extra_cols))
    return df.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the materialized ``ids``."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized ``ids``, leaving columns unchanged."""
    excluded_ids = broadcast_if_small(
        ids.select(col("doc_id").alias(f"gone_{uuid.uuid4().hex}"))
    )
    return docs.join(excluded_ids, col("doc_id") == excluded_ids[0], "left_anti")
