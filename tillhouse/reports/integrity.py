"""Integrity reports on data dropped or masked by deduplication, casting and fact table joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import (
    CUSTOMERS,
    SOURCE_TABLES,
    EMPLOYEES,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
)
from tillhouse.functions.retail import money_total
from tillhouse.operators.history import count_unparseable_values, version_conflicts
from tillhouse.operators.stack import union_table_results, union_all
from tillhouse.operators.versions import typed_column
from tillhouse.plans.star import SALE_LOCATION_DAY_KEY, Source, open_star, open_store
from tillhouse.session import run_concurrently

# Each table's foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = {
    TRANSACTIONS: {
        "cstmr_id": CUSTOMERS,
        "trn_prd_id": PRODUCTS,
        "str_id": STORES,
        "emply_id": EMPLOYEES,
    },
    EMPLOYEES: {"str_id": STORES},
}


def cast_failures(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = SOURCE_TABLES,
) -> DataFrame:
    """List staged values that fail to cast to their declared type, and whether they are current.

    A value with ``current_rows`` above 0 becomes null in the snapshot and fails a strict rebuild.
    Blank strings are treated as missing and are not listed.
    """
    store = open_store(spark, source)
    counts = run_concurrently(
        spark,
        lambda table: count_unparseable_values(store.staged(table), table),
        contracts,
    )
    return union_table_results(contracts, dict(zip(contracts, counts)).get)


def key_conflicts(
    spark: SparkSession, source: Source, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """List keys staged more than once, as resends, corrections or conflicting versions.

    This shows what snapshot deduplication discards. An ``ambiguous`` key is resolved only by a
    tie-breaker, so it should be reported to the upstream source.
    """
    return version_conflicts(open_store(spark, source).staged(contract), contract)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List current foreign keys with no dimension row, grouping unparseable ids under null.

    References are aggregated before the anti join, so a placeholder id joins as a single row.
    """
    star = open_star(spark, source)

    def find_orphans(contract: TableContract) -> DataFrame:
        foreign_keys = FOREIGN_KEYS[contract]
        references = (
            star.current(contract, *foreign_keys, "created_at")
            .unpivot("created_at", list(foreign_keys), "column_name", "missing_id")
            .groupBy("column_name", "missing_id")
            .agg(
                count("*").alias("row_count"),
                F.min("created_at").alias("first_loaded_at"),
            )
        )
        dimension_ids = union_all(
            star.staged(dimension).select(
                lit(column).alias("column_name"),
                typed_column(dimension, dimension.key[0]).alias("missing_id"),
            )
            for column, dimension in foreign_keys.items()
        )
        return references.join(
            dimension_ids.distinct(), ["column_name", "missing_id"], "left_anti"
        )

    return union_table_results(FOREIGN_KEYS, find_orphans)


def fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current lines by day, currency and the outcome of the fact table's joins.

    Lines marked ``no_store`` or ``no_product`` are dropped by those joins. The ``no_weather`` and
    ``complete`` lines together reconcile to the fact table.
    """
    star = open_star(spark, source)
    matched = lit(True)
    lines = (
        star.lines(
            "sale_day", "currency", "store_id", "product_id", "trn_line_ttl", "trn_qty"
        )
        .join(star.products().withColumn("has_product", matched), "product_id", "left")
        .join(star.stores().withColumn("has_store", matched), "store_id", "left")
        .join(
            star.weather().withColumn("has_weather", matched),
            SALE_LOCATION_DAY_KEY,
            "left",
        )
    )
    outcome = (
        when(isnull("has_store"), "no_store")
        .when(isnull("has_product"), "no_product")
        .when(isnull("has_weather"), "no_weather")
        .otherwise("complete")
    )
    return lines.groupBy("sale_day", "currency", outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        F.sum("trn_line_ttl").alias("sales_total"),
        F.sum("trn_qty").alias("quantity_total"),
    )


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices with line number gaps, mispriced lines or mismatched totals.

    A line is mispriced if, ignoring sign, its total differs by more than a cent from
    ``price * quantity * (1 - discount)``. Every line repeats the invoice total, so
    ``stated_variants`` should be 1. Invoices that pass all checks are omitted.
    """
    amount_columns = [
        "trn_unit_prc",
        "trn_qty",
        "trn_dscnt",
        "trn_line_ttl",
        "trn_invc_ttl",
    ]
    star = open_star(spark, source)
    lines = star.lines("trn_invc_id", "trn_line", *amount_columns).dropna(
        subset=["trn_invc_id"]
    )

    expected_total = col("trn_unit_prc") * col("trn_qty") * (1 - col("trn_dscnt"))
    diff_cents = F.abs(F.abs("trn_line_ttl") - F.abs(expected_total)) * 100
    mispriced = (diff_cents > 1).alias("mispriced")
    flagged = lines.select(
        "trn_invc_id", "trn_line", "trn_line_ttl", "trn_invc_ttl", mispriced
    )
    # Current line numbers are unique per invoice, so the number missing is the max minus the count.
    missing_count = greatest(F.max("trn_line"), lit(0)) - count_if(col("trn_line") > 0)
    invoices = (
        star.gather_lines(flagged, "trn_invc_id")
        .groupBy("trn_invc_id")
        .agg(
            count("*").alias("line_count"),
            money_total("trn_line_ttl").alias("lines_total"),
            F.max("trn_invc_ttl").alias("stated_total"),
            count_distinct("trn_invc_ttl").alias("stated_variants"),
            missing_count.alias("missing_lines"),
            count_if("mispriced").alias("mispriced_lines"),
        )
    )
    return invoices.filter(
        (col("stated_variants") != 1)
        | (col("stated_total") != col("lines_total"))
        | (col("missing_lines") > 0)
        | (col("mispriced_lines") > 0)
    )
