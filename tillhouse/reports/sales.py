"""Reports on sales by fiscal period and campaign, and on returns matched to their sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.contracts.retail import DISCOUNTS
from tillhouse.functions.retail import RETURN, SALE, money_total, total
from tillhouse.operators.calendar import date_dimension, date_spine
from tillhouse.operators.joins import join_on_keys, with_match_flag
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.star import Source, Star, open_star
from tillhouse.session import checkpointed

# Category, sub-category and sale day fully determine which campaigns apply to a line.
CATEGORY_KEY = ["product_category", "product_sub_category"]
CATEGORY_DAY_KEY = [*CATEGORY_KEY, "sale_day"]

PURCHASE_KEY = ["cstmr_id", "trn_prd_id"]


def fiscal_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales per currency and fiscal month, with quarter, year and all-time subtotals.

    Lines are pre-aggregated by invoice and month because the rollup expands each row fourfold.
    """
    star = open_star(spark, source)
    periods = ["fiscal_year", "fiscal_quarter", "fiscal_month"]
    calendar = date_dimension(date_spine(spark)).withColumnRenamed(
        "full_date", "sale_day"
    )
    weekend_amount = when(col("weekday_indicator") == "Weekend", col("trn_line_ttl"))
    value_columns = ["trn_invc_id", "trn_line_ttl", "trn_qty"]
    invoices = (
        star.lines("sale_day", "currency", "store_id", "product_id", *value_columns)
        .join(star.products(), "product_id")
        .join(star.stores(), "store_id")
        .join(calendar, "sale_day")
        .groupBy("currency", *periods, "trn_invc_id")
        .agg(
            F.sum("trn_line_ttl").alias("sales"),
            F.sum(weekend_amount).alias("weekend"),
            F.sum("trn_qty").alias("units"),
        )
    )
    grouping_sets = [
        ["currency", *periods[:depth]] for depth in range(len(periods) + 1)
    ]
    level = (
        when(grouping("fiscal_month") == 0, "month")
        .when(grouping("fiscal_quarter") == 0, "quarter")
        .when(grouping("fiscal_year") == 0, "year")
        .otherwise("all")
    )
    measures = {
        "sales_total": money_total("sales"),
        "weekend_sales": money_total("weekend"),
        "quantity_total": total("units"),
        "transaction_count": count_distinct("trn_invc_id"),
    }
    return (
        invoices.groupingSets(grouping_sets, "currency", *periods)
        .agg(
            level.alias("period_level"),
            *[value.alias(name) for name, value in measures.items()]
        )
        .select("currency", "period_level", *periods, *measures)
    )


def numbered_campaigns(star: Star) -> DataFrame:
    """Add a ``campaign`` surrogate key, which is cheaper to shuffle than the natural key."""
    return checkpointed(
        star.campaigns().withColumn("campaign", monotonically_increasing_id())
    )


def join_active_campaigns(category_days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join each row to every campaign that applies to its ``CATEGORY_DAY_KEY``.

    A campaign's null category or sub-category is a wildcard, and a null end date is open-ended.
    Each row is exploded into the four scopes it can match, which makes this an equi-join.
    """
    wildcard = lit(None).cast("string")
    scopes = [
        struct(category.alias("dscnt_ctgry"), sub_category.alias("dscnt_sub_ctgry"))
        for category in (col("product_category"), wildcard)
        for sub_category in (col("product_sub_category"), wildcard)
    ]
    exploded = category_days.select("*", inline(array_distinct(array(*scopes))))
    sale_day = col("sale_day")
    return join_on_keys(exploded, campaigns, ["dscnt_ctgry", "dscnt_sub_ctgry"]).filter(
        sale_day.between(col("dscnt_start_date"), coalesce("dscnt_end_date", sale_day))
    )


def campaign_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each campaign's eligible sales and count the lines given at least its discount.

    Date ranges are evaluated once per ``CATEGORY_DAY_KEY``, so the lines only need an equi-join.
    """
    star = open_star(spark, source)
    campaigns = numbered_campaigns(star)
    lines = checkpointed(
        star.sales("sale_day", "product_id", "trn_invc_id", "trn_qty", "trn_dscnt")
        .join(star.products(), "product_id")
        .drop("product_id")
    )
    coverage = join_active_campaigns(
        lines.select(*CATEGORY_DAY_KEY).distinct(), campaigns
    )
    eligible_lines = join_on_keys(
        lines,
        coverage.select(*CATEGORY_DAY_KEY, "campaign", "dscnt_value"),
        CATEGORY_DAY_KEY,
    )
    metrics = eligible_lines.groupBy("campaign").agg(
        count("*").alias("line_count"),
        count_distinct("trn_invc_id").alias("transaction_count"),
        total("trn_qty").alias("quantity_total"),
        count_if(col("trn_dscnt") >= col("dscnt_value")).alias("honoured_lines"),
    )
    metric_columns = metrics.columns[1:]
    all_campaigns = campaigns.join(metrics, "campaign", "left").fillna(
        0, metric_columns
    )
    return all_campaigns.select(*DISCOUNTS.columns, *metric_columns)


def return_timelines(star: Star) -> DataFrame:
    """Select all returns, plus dated sales sharing a ``PURCHASE_KEY`` with any return version."""
    is_return = col("trn_type") == RETURN
    is_sale = col("trn_type") == SALE
    return_keys = (
        star.line_versions(*PURCHASE_KEY, "trn_type")
        .filter(is_return)
        .select(PURCHASE_KEY)
    )
    lines = star.lines("trn_invc_id", "trn_line", *PURCHASE_KEY, "trn_date", "trn_type")
    return (
        with_match_flag(lines, "returned", return_keys.dropna().distinct())
        .filter(is_return | (is_sale & col("returned") & isnotnull("trn_date")))
        .drop("returned")
    )


def match_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before the return.

    Sales and returns are sorted into one timeline per customer and product, so a return is paired
    only with the preceding sale, even for the walk-in customer. Only timelines containing a return
    are checkpointed and sorted.
    """
    return_columns = ["trn_invc_id", "trn_line", *PURCHASE_KEY]
    is_return = col("trn_type") == RETURN
    timeline = checkpointed(return_timelines(open_star(spark, source)))

    sale = struct(
        col("trn_invc_id").alias("sale_invc_id"),
        col("trn_line").alias("sale_line"),
        col("trn_date").alias("sale_time"),
    )
    sort_keys = ["trn_date", is_return, "trn_invc_id", "trn_line"]
    days_to_return = datediff(
        col("trn_date").cast("date"), col("sale.sale_time").cast("date")
    )
    return (
        OrderedGroups(timeline, PURCHASE_KEY)
        .with_previous(timeline, "sale", when(~is_return, sale), sort_keys)
        .filter(is_return)
        .select(*return_columns, "sale.*", days_to_return.alias("days_to_return"))
    )
