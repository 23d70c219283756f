"""Pre-load reports on delivered files and batches and their data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS, WATCHED_TABLES
from tillhouse.functions.lineage import extract_batch_id, batch_time
from tillhouse.functions.retail import total
from tillhouse.functions.text import stripped
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.profile import profile_columns
from tillhouse.operators.quality import any_of, missing_flags, range_flags
from tillhouse.operators.stack import union_table_results
from tillhouse.operators.versions import typed_columns
from tillhouse.plans.star import Source, open_star, open_store
from tillhouse.session import checkpointed
from tillhouse.sources.csv_text import declared_headers, record_blocks, split_fields
from tillhouse.sources.deliveries import DROP_FILES, DROP_FILES_SCHEMA
from tillhouse.sources.files import match_table_name
from tillhouse.sources.ledger import SUCCESS, read_ledger

# Transaction columns whose value distributions best indicate drift in a delivery.
DRIFT_COLUMNS = tuple(
    "str_id trn_prd_id trn_size trn_clr trn_qty trn_dscnt trn_crncy trn_type trn_pymnt_mthd".split()
)


def drop_file_checks(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = SOURCE_TABLES,
) -> DataFrame:
    """Validate each drop file's header and records against its table contract.

    Cleaning silently fills missing columns with nulls, so schema drift shows up here first.
    Header names must match exactly. A record is *ragged* if its field count differs from that of
    its file's header.
    """
    files = open_store(spark, source).read(DROP_FILES, DROP_FILES_SCHEMA)
    file_contents = files.select(
        "file_id",
        match_table_name(col("file_name"), contracts).alias("table_name"),
        "content",
    ).dropna(subset=["table_name"])

    header = col("header")
    declared = col("declared")
    ragged = F.filter(
        "records", lambda record: size(split_fields(record)) != size(header)
    )
    actual_order = array_intersect(header, declared)
    return (
        record_blocks(file_contents)
        .hint("rebalance")
        .groupBy("file_id", "table_name", "header")
        .agg(
            F.sum(size("records")).alias("record_count"),
            F.sum(size(ragged)).alias("ragged_records"),
        )
        .withColumn("declared", declared_headers(contracts))
        .select(
            "file_id",
            "table_name",
            array_except(declared, header).alias("missing_headers"),
            F.filter(header, lambda name: ~array_contains(declared, name)).alias(
                "extra_headers"
            ),
            (actual_order != array_intersect(declared, header)).alias("reordered"),
            "record_count",
            "ragged_records",
        )
    )


def batch_backlog(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = WATCHED_TABLES,
) -> DataFrame:
    """List every delivered batch with its size, timestamp and load status from the ledger.

    Rows that belong to no batch are listed under an empty ``batch_id``, which is never pending.
    """
    store = open_store(spark, source)

    def get_batch_sizes(contract: TableContract) -> DataFrame:
        return (
            store.delivered(contract)
            .groupBy("source_path")
            .count()
            .groupBy(
                extract_batch_id(col("source_path"), contract.prefix).alias("batch_id")
            )
            .agg(
                F.sum("count").alias("row_count"),
                F.count("source_path").alias("file_count"),
            )
        )

    load_status = (
        read_ledger(store)
        .groupBy(
            col("dest_name").alias("table_name"), col("source_name").alias("batch_id")
        )
        .agg(
            F.count("*").alias("attempts"),
            max_by("status", "id").alias("last_status"),
            bool_or(col("status") == SUCCESS).alias("loaded"),
        )
    )
    batches = union_table_results(contracts, get_batch_sizes).join(
        load_status, ["table_name", "batch_id"], "left"
    )
    return batches.select(
        "table_name",
        "batch_id",
        batch_time(col("batch_id")).alias("source_created_at"),
        "row_count",
        "file_count",
        coalesce("attempts", lit(0)).alias("attempts"),
        "last_status",
        ((col("batch_id") != "") & ~col("loaded").eqNullSafe(True)).alias("pending"),
    )


def quality_by_batch(
    spark: SparkSession, source: Source, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Count incomplete rows, out-of-range rows and duplicate keys in each delivered batch.

    Checks run on the raw values to trace bad data to its delivery. ``bad_share`` counts a row that
    fails both checks only once, and ``surplus_keys`` counts the rows beyond the first for each key.
    """
    incomplete = col("incomplete")
    out_of_range = col("out_of_range")
    flagged = (
        open_store(spark, source)
        .delivered(contract)
        .select(
            extract_batch_id(col("source_path"), contract.prefix).alias("batch_id"),
            *contract.key,
            any_of(missing_flags(contract).values()).alias("incomplete"),
            any_of(range_flags(contract).values()).alias("out_of_range"),
        )
    )
    metrics = flagged.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        count_if(incomplete).alias("incomplete_rows"),
        count_if(out_of_range).alias("out_of_range_rows"),
        (F.count("*") - count_distinct(struct(*contract.key))).alias("surplus_keys"),
        (count_if(incomplete | out_of_range) / F.count("*")).alias("bad_share"),
    )
    return metrics.withColumn(
        "passed", (col("bad_share") == 0) & (col("surplus_keys") == 0)
    )


def column_profile(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = WATCHED_TABLES,
) -> DataFrame:
    """Compute exact statistics for every delivered column, as a basis for data quality rules.

    Values are compared as exact strings. A *blank* value is empty or all whitespace, and a *padded*
    value is non-blank with surrounding whitespace. Ties for ``top_value`` go to the smallest value.
    """
    store = open_store(spark, source)
    return union_table_results(
        contracts,
        lambda contract: profile_columns(store.delivered(contract), contract.columns),
    )


def delivery_drift(
    spark: SparkSession, source: Source, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each delivered batch's distribution drift against a baseline of all current lines.

    This detects anomalies that pass validation, such as a new payment code or a single-store
    delivery. Values are trimmed and cast, and null counts as a value. ``new_values`` and
    ``new_rows`` count values absent from the baseline and their rows. ``distance`` is the total
    variation distance, or null if the baseline is empty. It sums only the positive frequency
    differences, which avoids joining each batch to values found only in the baseline.
    """
    star = open_star(spark, source)
    value_key = ["column_name", "value"]

    def count_values(df: DataFrame, *keys: str) -> DataFrame:
        values = [stripped(col(name).cast("string")).alias(name) for name in columns]
        unpivoted = df.select(*keys, *values).unpivot([*keys], [*columns], *value_key)
        return checkpointed(unpivoted.groupBy(*keys, *value_key).count())

    baseline = count_values(star.lines(*columns)).withColumnRenamed("count", "usual")
    baseline_size = baseline.agg(total("usual")).first()[0] // len(columns)
    batch_id = extract_batch_id(col("source_path"), TRANSACTIONS.prefix).alias(
        "batch_id"
    )
    delivered = star.store.delivered(TRANSACTIONS)
    batches = count_values(
        delivered.select(batch_id, *typed_columns(TRANSACTIONS, columns)), "batch_id"
    )
    sizes = batches.groupBy("batch_id", "column_name").agg(
        F.sum("count").alias("row_count")
    )

    count = col("count")
    baseline_count = zeroifnull("usual")
    batch_size = col("row_count").cast("double")
    positive_diff = greatest(
        count * float(baseline_size) - baseline_count * batch_size, lit(0.0)
    )
    return (
        join_on_keys(
            join_on_keys(batches, baseline, value_key, "left"), sizes, sizes.columns[:2]
        )
        .groupBy(*sizes.columns)
        .agg(
            count_if(baseline_count == 0).alias("new_values"),
            total(when(baseline_count == 0, count)).alias("new_rows"),
            try_divide(F.sum(positive_diff), batch_size * baseline_size).alias(
                "distance"
            ),
        )
    )
