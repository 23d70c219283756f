"""Reports on stores and their employees.

Lines are pre-aggregated by store and day or month, so window partition sizes are bounded by the
date range regardless of a store's transaction volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    struct,
    when,
)

from tillhouse.contracts.retail import EMPLOYEES
from tillhouse.functions.dates import month_start
from tillhouse.functions.retail import MONEY_TOTAL_TYPE, money_total, total
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import with_rank
from tillhouse.plans.star import DAILY_WEATHER_COLUMNS, Source, open_star
from tillhouse.session import checkpointed


def count_daily_invoices(lines: DataFrame) -> DataFrame:
    """Count distinct ``invoices`` per store and sale day, omitting days with none."""
    return (
        lines.dropna(subset=["store_id", "sale_day", "trn_invc_id"])
        .groupBy("store_id", "sale_day")
        .agg(count_distinct("trn_invc_id").alias("invoices"))
    )


def store_sale_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's first and last sale day and its longest gap (the earliest on a tie).

    A long gap usually indicates missing deliveries. All transaction types are included, as are
    stores missing from the store dimension.
    """
    store_days = (
        open_star(spark, source).lines("store_id", "sale_day").distinct().dropna()
    )
    next_day = lead("sale_day").over(Window.partitionBy("store_id").orderBy("sale_day"))
    gap = col("gap")
    longest_gap = F.min(
        when(gap > 0, struct(-gap, date_add("sale_day", 1).alias("start")))
    )
    return (
        store_days.withColumn(
            "gap", coalesce(datediff(next_day, "sale_day") - 1, lit(0))
        )
        .groupBy("store_id")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            count("*").alias("active_days"),
            F.sum(gap).alias("silent_days"),
            F.max(gap).alias("longest_gap_days"),
            longest_gap["start"].alias("longest_gap_start"),
        )
    )


def store_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's daily sales with rolling 7-day, 7-day lagged and month-to-date values.

    The series runs from the store's first sale day to its last, with missing days filled with 0.
    Sales are net of returns.
    """
    daily_sales = (
        open_star(spark, source)
        .lines("store_id", "sale_day", "trn_line_ttl")
        .groupBy("store_id", col("sale_day").alias("sold_on"))
        .agg(money_total("trn_line_ttl").alias("sold"))
        .dropna()
    )
    store_window = Window.partitionBy("store_id")
    next_sale_day = lead("sold_on").over(store_window.orderBy("sold_on"))
    fill_end_day = coalesce(date_sub(next_sale_day, 1), "sold_on")
    day_total = when(col("sale_day") == col("sold_on"), col("sold")).otherwise(0)
    gap_filled = (
        daily_sales.withColumn("until", fill_end_day)
        .withColumn("sale_day", explode(sequence("sold_on", "until")))
        .select(
            "store_id",
            "sale_day",
            day_total.cast(MONEY_TOTAL_TYPE).alias("sales_total"),
        )
    )
    day_window = store_window.orderBy("sale_day")
    month_window = Window.partitionBy("store_id", month_start(col("sale_day"))).orderBy(
        "sale_day"
    )
    return gap_filled.withColumns(
        {
            "sales_7_days": F.sum("sales_total")
            .over(day_window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL_TYPE),
            "sales_week_before": lag("sales_total", 7).over(day_window),
            "sales_month_to_date": F.sum("sales_total")
            .over(month_window)
            .cast(MONEY_TOTAL_TYPE),
        }
    )


def store_tier_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by monthly sales within their country and size tier.

    Stores in one country share a currency, so their totals are comparable. Sales are net of
    returns, ties share a rank, and ``peer_count`` includes the store itself.
    """
    star = open_star(spark, source)
    peer_key = ["sale_month", "store_country", "store_tier"]
    headcount = when(col("employees") > 0, col("employees"))
    monthly_sales = checkpointed(
        star.lines("store_id", "sale_month", "trn_line_ttl")
        .groupBy("store_id", "sale_month")
        .agg(money_total("trn_line_ttl").alias("sales_total"))
        .dropna()
        .join(star.stores(), "store_id")
        .select(
            "store_id",
            *peer_key,
            "sales_total",
            (col("sales_total").cast("double") / headcount).alias("sales_per_employee"),
        )
    )
    ranked = with_rank(monthly_sales, peer_key, "sales_total", "peer_rank")
    peer_counts = monthly_sales.groupBy(*peer_key).agg(count("*").alias("peer_count"))
    return join_on_keys(ranked, peer_counts, peer_key).select(
        *monthly_sales.columns, "peer_count", "peer_rank"
    )


def unusual_store_days(
    spark: SparkSession, source: Source, mad_threshold: float = 3
) -> DataFrame:
    """Find outliers in each store's daily invoice counts and add the weather for those days.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the store's
    median. The MAD has a floor of 1 so that a stable store is not flagged over a single invoice.
    """
    star = open_star(spark, source)
    store_window = Window.partitionBy("store_id")
    abs_deviation = F.abs(col("invoices") - col("median_invoices"))
    outliers = (
        count_daily_invoices(star.lines("store_id", "sale_day", "trn_invc_id"))
        .withColumn("median_invoices", median("invoices").over(store_window))
        .withColumn("median_deviation", median(abs_deviation).over(store_window))
        .filter(abs_deviation > greatest("median_deviation", lit(1.0)) * mad_threshold)
    )
    with_location = outliers.join(star.stores(), "store_id")
    return star.with_weather(with_location).select(
        *outliers.columns, *DAILY_WEATHER_COLUMNS
    )


def employee_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's sales, lines sold at other stores and rank within their home store.

    Employees are ranked by distinct sales invoices. Those without sales are listed with zeros, and
    those without a home store get a null rank.
    """
    star = open_star(spark, source)
    employees = (
        star.current(EMPLOYEES, "emply_id", "str_id", "emply_pstn")
        .dropna(subset=["emply_id"])
        .withColumnRenamed("str_id", "home_store_id")
    )
    metrics = (
        star.sales("emply_id", "store_id", "trn_invc_id", "trn_qty")
        .join(employees, "emply_id")
        .groupBy("emply_id")
        .agg(
            count_distinct("trn_invc_id").alias("transaction_count"),
            total("trn_qty").alias("quantity_total"),
            count_if(col("store_id") != col("home_store_id")).alias("away_lines"),
        )
    )
    all_employees = checkpointed(
        employees.join(metrics, "emply_id", "left").fillna(0, metrics.columns[1:])
    )
    ranked = with_rank(
        all_employees, ["home_store_id"], "transaction_count", "store_rank"
    )
    home_store_rank = when(isnotnull("home_store_id"), col("store_rank"))
    return ranked.withColumn("store_rank", home_store_rank)
