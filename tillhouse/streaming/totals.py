"""Running totals: rule violations, hourly sales and daily category sales."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.functions.dates import hour_start, month_start
from tillhouse.functions.retail import money_total, total
from tillhouse.operators.conform import normalize_table
from tillhouse.operators.quality import counts_by_metric, violation_flags
from tillhouse.operators.versions import (
    get_latest_by_aggregate,
    typed_column,
    typed_columns,
)
from tillhouse.plans.star import LOCATION_KEY, SALE_LOCATION_DAY_KEY, Star
from tillhouse.session import checkpointed
from tillhouse.sources.warehouse import Warehouse, get_distinct_months, working_tables
from tillhouse.streaming.runner import StreamSettings, first_sightings, updated_totals

QUALITY_COUNTERS_TABLE = "quality_counters"
HOURLY_SALES_TABLE = "hourly_store_sales"
DAILY_SALES_TABLE = "daily_category_sales"
# Each line's current contribution to DAILY_SALES_TABLE, stored so a correction can retract it.
COUNTED_LINES_TABLE = "daily_category_sales_lines"

_HOUR_KEY = ["store_id", "currency", "hour_start"]
_DAY_KEY = ["sale_day", "store_id", "product_category"]
_MEASURES_SCHEMA = "line_count long, sales_total decimal(20,2), quantity_total long"
_SCHEMAS = {
    QUALITY_COUNTERS_TABLE: "store_id long, metric string, violations long, rows_seen long",
    HOURLY_SALES_TABLE: f"store_id long, currency string, hour_start timestamp_ntz, {_MEASURES_SCHEMA}",
    DAILY_SALES_TABLE: (
        "sale_day date, store_id long, product_category string,"
        f" temperature_avg double, precipitation double, {_MEASURES_SCHEMA}"
    ),
}


def read_totals(warehouse: Warehouse, table: str) -> DataFrame:
    """Read one of the three totals tables, which is empty until its stream has processed a row."""
    return warehouse.read_or_empty(table, StructType.fromDDL(_SCHEMAS[table]))


def count_violations_by_store(
    raw_df: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Upsert running counts of data quality violations in the raw lines, per store and rule."""
    count_exprs = {
        metric: count_if(flag) for metric, flag in violation_flags(TRANSACTIONS).items()
    }
    counters_df = (
        raw_df.groupBy(typed_column(TRANSACTIONS, "str_id").alias("store_id"))
        .agg(
            counts_by_metric(count_exprs).alias("counts"), count("*").alias("rows_seen")
        )
        .select("store_id", inline("counts"), "rows_seen")
        .filter(col("violations") > 0)
    )
    return settings.for_each_batch(
        counters_df,
        lambda batch_df, token: warehouse.upsert(
            QUALITY_COUNTERS_TABLE, batch_df, ["store_id", "metric"], token
        ),
    )


def aggregate_hourly_sales(
    raw_df: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Upsert provisional sales per store, currency and hour, deduplicating resent lines."""
    valid_df = raw_df.filter(
        typed_column(TRANSACTIONS, "str_id").isNotNull()
        & typed_column(TRANSACTIONS, "trn_date").isNotNull()
    )
    deduplicated_df = first_sightings(
        normalize_table(valid_df, TRANSACTIONS), TRANSACTIONS.columns
    ).select(
        typed_column(TRANSACTIONS, "str_id").alias("store_id"),
        col("trn_crncy").alias("currency"),
        hour_start(typed_column(TRANSACTIONS, "trn_date")).alias("hour_start"),
        *typed_columns(TRANSACTIONS, ["trn_line_ttl", "trn_qty"]),
        lit(1).alias("sign"),
    )

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        with working_tables(warehouse.spark) as temp_tables:
            # Spark commits state only when the batch is consumed, so read it even on a replay.
            deltas_df = temp_tables.keep(
                "deltas", _aggregate_net_changes(batch_df, _HOUR_KEY)
            )
            if warehouse.last_token(HOURLY_SALES_TABLE) != token:
                hourly_df = updated_totals(
                    warehouse, HOURLY_SALES_TABLE, deltas_df, _HOUR_KEY, "hour_start"
                )
                warehouse.upsert(
                    HOURLY_SALES_TABLE,
                    hourly_df,
                    _HOUR_KEY,
                    token,
                    by_month="hour_start",
                )

    return settings.for_each_batch(deduplicated_df, upsert_batch)


def aggregate_daily_category_sales(
    staged_df: DataFrame, star: Star, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Upsert sales with weather per day, store and category, using each line's latest version.

    For each line in a micro-batch, the previous contribution is retracted and the latest one is
    added. Totals are committed before contributions, so a replay either recomputes the same deltas
    or skips the committed totals. The streaming state tracks every month a line has appeared in,
    so only those monthly partitions of the contributions and totals are read.

    Without a trigger interval, the stream stops once caught up and computes the store, product and
    weather dimensions once. A long-running stream reloads them for each micro-batch, so a dimension
    change affects only groups that are updated afterwards.
    """
    line_key = TRANSACTIONS.key
    required_cols = [
        *line_key,
        "trn_date",
        "str_id",
        "trn_prd_id",
        "trn_line_ttl",
        "trn_qty",
    ]
    month = struct(month_start(typed_column(TRANSACTIONS, "trn_date")).alias("month"))
    latest_df = get_latest_by_aggregate(
        staged_df, TRANSACTIONS, required_cols, months=collect_set(month)
    ).select(
        *line_key,
        col("trn_date").cast("date").alias("sale_day"),
        col("str_id").alias("store_id"),
        col("trn_prd_id").alias("product_id"),
        *["trn_line_ttl", "trn_qty", "months"],
    )

    def load_dimensions() -> list[DataFrame]:
        products_df = star.products().select("product_id", "product_category")
        return [
            products_df,
            star.stores().select("store_id", *LOCATION_KEY),
            star.weather(),
        ]

    get_dimensions = (
        load_dimensions
        if settings.interval
        else cache(lambda: [*map(checkpointed, load_dimensions())])
    )

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        products_df, stores_df, weather_df = get_dimensions()
        with working_tables(warehouse.spark) as temp_tables:
            batch_df = temp_tables.keep("lines", batch_df)
            contributions_df = temp_tables.keep(
                "shares",
                _build_line_contributions(
                    batch_df.drop("months"), products_df, stores_df
                ),
            )
            if warehouse.last_token(DAILY_SALES_TABLE) != token:
                keys_df = contributions_df.select(*line_key)
                months = get_distinct_months(batch_df, inline("months"))
                previous_df = warehouse.lookup(
                    COUNTED_LINES_TABLE, contributions_df.schema, keys_df, months
                )
                changes_df = contributions_df.unionByName(
                    previous_df.withColumn("sign", -col("sign"))
                )
                deltas_df = temp_tables.keep(
                    "deltas",
                    _aggregate_net_changes(changes_df.filter("sign != 0"), _DAY_KEY),
                )
                daily_df = (
                    updated_totals(
                        warehouse, DAILY_SALES_TABLE, deltas_df, _DAY_KEY, "sale_day"
                    )
                    .join(stores_df, "store_id", "left")
                    .join(weather_df, SALE_LOCATION_DAY_KEY, "left")
                    .drop(*LOCATION_KEY)
                )
                warehouse.upsert(
                    DAILY_SALES_TABLE, daily_df, _DAY_KEY, token, by_month="sale_day"
                )
            warehouse.upsert(
                COUNTED_LINES_TABLE,
                contributions_df,
                line_key,
                token,
                by_month="sale_day",
            )

    return settings.for_each_batch(latest_df, upsert_batch)


def stream_quality_counters(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw invoice lines using a scratch warehouse and return the final violation counts."""
    source = Warehouse(spark, location)
    sink = Warehouse.scratch(spark)
    lines_df = source.delivered_stream(TRANSACTIONS)
    settings = StreamSettings.inside(sink, "rules")
    count_violations_by_store(lines_df, sink, settings).awaitTermination()
    return read_totals(sink, QUALITY_COUNTERS_TABLE)


def stream_hourly_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw invoice lines using a scratch warehouse and return the final hourly sales."""
    source = Warehouse(spark, location)
    sink = Warehouse.scratch(spark)
    lines_df = source.delivered_stream(TRANSACTIONS)
    settings = StreamSettings.inside(sink, "hours")
    aggregate_hourly_sales(lines_df, sink, settings).awaitTermination()
    return read_totals(sink, HOURLY_SALES_TABLE)


def stream_daily_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream staged invoice lines using a scratch warehouse and return final daily category sales."""
    source = Warehouse(spark, location)
    sink = Warehouse.scratch(spark)
    lines_df = source.staged_stream(TRANSACTIONS)
    settings = StreamSettings.inside(sink, "days")
    aggregate_daily_category_sales(
        lines_df, Star(source), sink, settings
    ).awaitTermination()
    return read_totals(sink, DAILY_SALES_TABLE)


def _build_line_contributions(
    lines_df: DataFrame, products_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Join lines to products and stores; ``sign`` is 1 for a dated line matching both, else 0."""
    products_df = products_df.withColumn("listed", lit(True))
    stores_df = stores_df.withColumn("known", lit(True))
    is_valid = col("sale_day").isNotNull() & col("listed") & col("known")
    return (
        lines_df.join(products_df, "product_id", "left")
        .join(stores_df, "store_id", "left")
        .withColumn("sign", when(is_valid, 1).otherwise(0))
        .drop("product_id", "listed", "known")
    )


def _aggregate_net_changes(lines_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum line count, sales and quantity per group, weighting each line by its ``sign``."""
    sign = col("sign").cast("long")
    return lines_df.groupBy(*group_cols).agg(
        F.sum(sign).alias("line_count"),
        money_total(sign * col("trn_line_ttl")).alias("sales_total"),
        total(sign * col("trn_qty")).alias("quantity_total"),
    )
