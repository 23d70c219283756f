"""Market basket analysis. A basket is the set of items on one sales invoice."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, size, sort_array, try_divide

from tillhouse.operators.cooccurrence import Baskets, frequent_pairs
from tillhouse.operators.joins import join_on_keys
from tillhouse.plans.star import Source, open_star
from tillhouse.session import checkpointed


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A ``lift`` of 1 indicates independence. Quantities and duplicate lines are ignored, and all
    baskets are included regardless of size.
    """
    sales = open_star(spark, source).sales("trn_invc_id", "product_id")
    baskets = Baskets(checkpointed(sales.toDF("basket", "item").dropna()))
    basket_count = baskets.count()

    pairs = frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        counts = baskets.per_item.toDF(f"product_{side}", f"baskets_{side}")
        pairs = join_on_keys(pairs, counts, [f"product_{side}"])
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("pair_baskets") * float(basket_count) / lift_denominator
    )


def frequent_basket_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return frequent itemsets of product sub-categories using FP-growth.

    An itemset needs at least ``min_baskets`` baskets and a support of ``1 / support_denominator``
    or more. Basket size is bounded by the number of sub-categories, regardless of invoice size.
    """
    star = open_star(spark, source)
    baskets = checkpointed(
        star.sales("trn_invc_id", "product_id")
        .join(star.products(), "product_id")
        .dropna(subset=["trn_invc_id", "product_sub_category"])
        .groupBy("trn_invc_id")
        .agg(collect_set("product_sub_category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    # FP-growth rounds minSupport up to a count; subtract 0.5 to guard against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    return (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            sort_array("items").alias("sub_categories"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            try_divide("freq", lit(basket_count)).alias("support"),
        )
    )
