"""Publish a star schema that external tools can read without this library."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_ym_interval, when

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import CUSTOMERS, EMPLOYEES, PRODUCTS, STORES
from tillhouse.functions.dates import date_key, timestamp_ntz_literal
from tillhouse.operators.calendar import FIRST_DAY, LAST_DAY, date_dimension, date_spine
from tillhouse.operators.history import validity_periods
from tillhouse.operators.joins import MAX_BROADCAST_HASHES
from tillhouse.operators.ordered import as_of_join, with_row_number
from tillhouse.plans.serving import FACT_TABLES, sales_fact
from tillhouse.plans.star import Star
from tillhouse.session import checkpointed, new_shared_path, run_concurrently
from tillhouse.sources.plain import PlainTables
from tillhouse.sources.warehouse import Warehouse

LINE_FACT = "fact_sale_line"
UNKNOWN_KEY = 0

# Maps each dimension to its table contract and the foreign key column on invoice lines.
DIMENSIONS = {
    "customer": (CUSTOMERS, "cstmr_id"),
    "product": (PRODUCTS, "trn_prd_id"),
    "store": (STORES, "str_id"),
    "employee": (EMPLOYEES, "emply_id"),
}

_LINE_ATTRIBUTES = ["trn_invc_id", "trn_line", "trn_date", "trn_type", "trn_crncy"]
_MEASURES = ["trn_qty", "trn_unit_prc", "trn_dscnt", "trn_line_ttl"]


def publish_star(star: Star, serving: PlainTables) -> None:
    """Overwrite the four SCD Type 2 dimensions, the date dimension and both fact tables.

    Each line references the dimension version valid at its timestamp. Lines that predate the first
    version or have no timestamp use the first version; unmatched IDs use the all-null unknown row.
    """
    spark = star.store.spark

    def publish_dimension(name: str) -> DataFrame:
        return serving.keep(
            f"dim_{name}", _build_dimension(star, DIMENSIONS[name][0], f"{name}_key")
        )

    lines_df = star.lines(
        *_LINE_ATTRIBUTES, *_MEASURES, *[column for _, column in DIMENSIONS.values()]
    )
    for name, dim_df in zip(
        DIMENSIONS, run_concurrently(spark, publish_dimension, DIMENSIONS)
    ):
        lines_df = _with_surrogate_key(lines_df, name, dim_df)
    sale_day = col("trn_date").cast("date")
    lines_df = serving.keep(
        LINE_FACT, lines_df.withColumn("date_key", date_key(sale_day))
    )

    extra_dates_df = lines_df.select(sale_day.alias("full_date")).filter(
        ~sale_day.between(FIRST_DAY, LAST_DAY)
    )
    serving.keep(
        "dim_date", date_dimension(date_spine(spark).union(extra_dates_df.distinct()))
    )
    serving.keep(FACT_TABLES["time"], sales_fact(star))


def publish_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Trial run: publish the star schema, and return each line joined to its dimension rows."""
    serving = PlainTables(spark, new_shared_path(spark, "trial"))
    publish_star(Star(Warehouse(spark, location)), serving)
    lines_df = serving.read(LINE_FACT)
    output_columns = [
        "trn_invc_id",
        "trn_line",
        "date_key",
        "trn_qty",
        "trn_line_ttl",
        "trn_crncy",
    ]
    sample_attributes = ["cstmr_city", "prd_ctgry", "str_city", "emply_pstn"]
    for (name, (contract, _)), attribute in zip(DIMENSIONS.items(), sample_attributes):
        valid_from = col("valid_from").alias(f"{name}_from")
        dim_df = serving.read(f"dim_{name}").select(
            f"{name}_key", *contract.key, valid_from, attribute
        )
        if _can_broadcast(name, dim_df):
            dim_df = broadcast(dim_df)
        lines_df = lines_df.join(dim_df, f"{name}_key")
        output_columns = output_columns + dim_df.columns
    return lines_df.select(output_columns)


def _build_dimension(
    star: Star, contract: TableContract, surrogate_key: str
) -> DataFrame:
    """Build an SCD Type 2 dimension with deterministic surrogate keys and an unknown row."""
    periods_df = checkpointed(validity_periods(star.staged(contract), contract))
    numbered_df = with_row_number(
        periods_df, surrogate_key, [*contract.key, "valid_from"]
    )
    unknown_df = star.store.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, 1, 1).toDF(
        surrogate_key
    )
    return unknown_df.unionByName(numbered_df, allowMissingColumns=True)


def _can_broadcast(name: str, dim_df: DataFrame) -> bool:
    """Return whether a dimension can be broadcast. Excludes customers, which grow with sales."""
    return name != "customer" and dim_df.count() <= MAX_BROADCAST_HASHES


def _with_surrogate_key(lines_df: DataFrame, name: str, dim_df: DataFrame) -> DataFrame:
    """Replace a dimension's natural key on each line with its surrogate key via an as-of join."""
    (contract, natural_key), surrogate_key = DIMENSIONS[name], f"{name}_key"
    min_timestamp = timestamp_ntz_literal(datetime.min) - make_ym_interval(lit(1))
    valid_from = when(col("version_no") == 1, min_timestamp).otherwise(
        col("valid_from")
    )
    periods_df = dim_df.select(
        col(*contract.key).alias(natural_key), valid_from.alias("time"), surrogate_key
    )
    timestamped_df = lines_df.withColumn("time", coalesce("trn_date", min_timestamp))
    joined_df = as_of_join(
        timestamped_df,
        periods_df,
        [natural_key],
        "time",
        surrogate_key,
        _can_broadcast(name, dim_df),
    )
    return joined_df.fillna(UNKNOWN_KEY, [surrogate_key]).drop("time", natural_key)
