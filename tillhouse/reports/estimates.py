"""Approximate reports that use sketches and sampling to avoid expensive shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import TRANSACTIONS, WATCHED_TABLES
from tillhouse.operators.profile import (
    distinct_sketch,
    estimate_distinct_values,
    sketch_merge_key,
)
from tillhouse.operators.stack import union_table_results
from tillhouse.operators.versions import typed_columns
from tillhouse.plans.star import Source, open_star, open_store

ID_COLUMNS = ("str_id", "cstmr_id", "trn_prd_id", "emply_id")

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Tracking this many items keeps a frequent item's count error below 0.05% of all rows.
MAX_TRACKED_IDS = 10_000
MIN_SHARE = 0.001


def approx_invoice_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct invoices and customers over a cube of country, category and month.

    HLL sketches are built once at the finest grain and merged for the seven coarser grouping sets.
    """
    star = open_star(spark, source)
    dimensions = ["store_country", "product_category", "sale_month"]
    base_sketches = (
        star.lines("sale_month", "store_id", "product_id", "trn_invc_id", "cstmr_id")
        .dropna(subset=["sale_month"])
        .join(star.products(), "product_id")
        .join(star.stores(), "store_id")
        .groupBy(*dimensions, sketch_merge_key())
        .agg(
            count("*").alias("lines"),
            distinct_sketch("trn_invc_id").alias("invoice_sketch"),
            distinct_sketch("cstmr_id").alias("customer_sketch"),
        )
    )
    rollup = base_sketches.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("invoice_sketch")).alias("invoices"),
        hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("customers"),
    )
    return rollup.select(
        "rollup_level", *dimensions, "line_count", "invoices", "customers"
    )


def approx_uniqueness_check(
    spark: SparkSession,
    source: Source,
    contracts: Sequence[TableContract] = WATCHED_TABLES,
) -> DataFrame:
    """Estimate the distinct and duplicate value counts of every staged column.

    This approximates the exact uniqueness rule, which shuffles every value. All record versions
    are included and compared as exact strings. Estimates are typically within 1%.
    """
    store = open_store(spark, source)
    return union_table_results(
        contracts,
        lambda table: estimate_distinct_values(store.staged(table), table.columns),
    )


def approx_line_total_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the range and approximate p1, p50 and p99 of line totals per currency and category.

    Use these to set minimum and maximum rules. Returns are included, and each estimate is a value
    that occurs in the data.
    """
    star = open_star(spark, source)
    quantiles = percentile_approx("trn_line_ttl", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (
        star.lines("currency", "product_id", "trn_line_ttl")
        .dropna(subset=["trn_line_ttl"])
        .join(star.products(), "product_id")
        .groupBy("currency", "product_category")
        .agg(
            count("*").alias("line_count"),
            F.min("trn_line_ttl").alias("min_total"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])],
            F.max("trn_line_ttl").alias("max_total"),
        )
    )


def approx_dominant_ids(
    spark: SparkSession, source: Source, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy hitters: ids whose estimated share of staged lines is at least ``min_share``.

    A single scan builds a frequent-items sketch per column. Given the sketch's error bound, the
    default finds every id in at least 0.5% of the rows and none in under 0.4%.
    """
    if min_share < MIN_SHARE:
        raise ValueError(f"Shares under {MIN_SHARE} are lost in the sketch's error.")
    lines = open_store(spark, source).staged(TRANSACTIONS)
    ids = lines.select(*typed_columns(TRANSACTIONS, ID_COLUMNS))
    capacity = lit(MAX_TRACKED_IDS)
    sketches = [
        call_function("approx_top_k_accumulate", name, capacity).alias(name)
        for name in ID_COLUMNS
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", capacity)
    # At most 1 / min_share ids can qualify, so requesting twice as many avoids truncation.
    top_k = lit(round(2 / min_share))
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        ids.groupBy(sketch_merge_key())
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(ID_COLUMNS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), frequent_items.alias("frequent"))
        .select("column_name", inline("frequent"), "total_rows")
        .withColumnsRenamed({"item": "id_value", "count": "estimated_rows"})
        .dropna(subset=["id_value"])
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )


def sample_invoices(
    spark: SparkSession, source: Source, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return all staged rows for a random ``share`` of the invoices.

    Sampling uses a hash of the invoice id and the seed, so it needs no shuffle and an invoice's
    inclusion is stable across reruns and added rows.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {share}.")
    hash_fraction = (
        shiftrightunsigned(xxhash64(lit(seed).cast("long"), "trn_invc_id"), 11)
        / 2.0**53
    )
    lines = open_store(spark, source).staged(TRANSACTIONS)
    return lines.filter(col("trn_invc_id").isNotNull() & (hash_fraction < share))
