"""Reports on product changes, sales and costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    row_number,
    split,
    when,
)

from tillhouse.contracts.retail import PRODUCTS
from tillhouse.functions.dates import month_start
from tillhouse.functions.retail import RETURN, SALE, money_total, total
from tillhouse.functions.text import stripped
from tillhouse.operators.history import attribute_changes
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.versions import get_latest_versions, typed_column
from tillhouse.plans.star import Source, open_star

COST_TOTAL_TYPE = "decimal(30,2)"


def product_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List product attribute changes by batch, with the old and new values.

    Values are compared as stored, so the comparison is case-sensitive. Only the latest version per
    load timestamp is used, and a product's first version is not reported as a change.
    """
    return attribute_changes(open_star(spark, source).staged(PRODUCTS), PRODUCTS)


def top_products(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the top products by units, then revenue, for each country, category and month.

    Only sales with a known store and product are included, and returns are not deducted. Remaining
    ties go to the lower product id, so ranks are unique.
    """
    star = open_star(spark, source)
    market_key = ["store_country", "product_category", "sale_month"]
    rank_window = Window.partitionBy(*market_key).orderBy(
        desc("quantity_total"), desc("sales_total"), "product_id"
    )
    return (
        star.sales("sale_month", "store_id", "product_id", "trn_qty", "trn_line_ttl")
        .dropna(subset=["sale_month"])
        .join(star.stores(), "store_id")
        .groupBy("store_country", "sale_month", "product_id")
        .agg(
            total("trn_qty").alias("quantity_total"),
            money_total("trn_line_ttl").alias("sales_total"),
        )
        .join(star.products(), "product_id")
        # Spark applies the top-N limit within each partition before the window shuffle.
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top)
        .select(
            *market_key, "product_rank", "product_id", "quantity_total", "sales_total"
        )
    )


def cost_of_goods_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly units sold per product, valued at both point-in-time and current cost.

    A sale is uncosted if it predates its product's first load or had no parseable cost at the time.
    """
    star = open_star(spark, source)
    sales_by_timestamp = (
        star.sales("product_id", "trn_date", "trn_qty")
        .dropna()
        .groupBy("product_id", "trn_date")
        .agg(count("*").alias("lines"), F.sum("trn_qty").alias("units"))
    )
    required_columns = ["prd_id", "created_at", "prd_cost"]
    costs = get_latest_versions(
        star.staged(PRODUCTS), PRODUCTS, required_columns, per=["created_at"]
    ).select(
        col("prd_id").alias("product_id"),
        col("created_at").alias("trn_date"),
        typed_column(PRODUCTS, "prd_cost").alias("cost"),
    )
    monthly_totals = (
        as_of_join(sales_by_timestamp, costs, ["product_id"], "trn_date", "cost")
        .groupBy("product_id", month_start(col("trn_date")).alias("sale_month"))
        .agg(
            F.sum("units").alias("quantity_total"),
            total(when(isnull("cost"), col("lines"))).alias("uncosted_lines"),
            total(col("units") * col("cost")).cast(COST_TOTAL_TYPE).alias("cost_then"),
        )
    )
    current_cost = (col("quantity_total") * col("prd_cost")).cast(COST_TOTAL_TYPE)
    return monthly_totals.join(star.products("prd_cost"), "product_id").select(
        *monthly_totals.columns, current_cost.alias("cost_now")
    )


def size_sales_and_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units sold and returned for every product size that is listed or has transactions.

    This highlights listed sizes with no sales, sold sizes that are not listed, and sizes with high
    return rates. Lines without a size are grouped under a null size.
    """
    star = open_star(spark, source)
    products = star.products("prd_sizes")
    listed_sizes = (
        products.select("product_id", explode(split("prd_sizes", r"\|")).alias("piece"))
        .select("product_id", stripped(col("piece")).alias("size_label"))
        .dropna()
    )
    line_type = col("trn_type")
    sales_and_returns = (
        star.lines("product_id", "trn_size", "trn_type", "trn_qty")
        .filter(line_type.isin(SALE, RETURN))
        .select(
            "product_id",
            stripped(col("trn_size")).alias("size_label"),
            line_type,
            "trn_qty",
        )
    )
    units_sold = col("units_sold")
    return (
        sales_and_returns.unionByName(listed_sizes, allowMissingColumns=True)
        .groupBy("product_id", "size_label")
        .agg(
            bool_or(line_type.isNull()).alias("listed"),
            total(when(line_type == SALE, col("trn_qty"))).alias("units_sold"),
            total(when(line_type == RETURN, col("trn_qty"))).alias("units_returned"),
        )
        .join(products, "product_id", "left_semi")
        .withColumn(
            "return_rate", when(units_sold > 0, col("units_returned") / units_sold)
        )
    )
