"""Next-product recommendations for each customer.

The model is a mixture: a customer first chooses a sub-category according to their preferences, then
a product within it according to popularity. Preferences are the customer's purchase counts smoothed
with a population prior, whose weight is estimated from how consistent customers are.

This structure yields the exact top products without scoring every customer-product pair. They are
always at the top of either the popularity ranking of a sub-category that the customer has bought
from, or the overall ranking.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    avg,
    bool_and,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    to_json,
    try_divide,
)

from tillhouse.functions.retail import total
from tillhouse.operators.joins import broadcast_if_small, join_on_keys
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.star import Source, open_star
from tillhouse.session import checkpointed, task_count

# Bounds on the estimated prior weight, in purchases. Without them, the weight would be infinite for
# customers with identical preferences, and zero if each only bought from a single sub-category.
PRIOR_BOUNDS = (0.1, 1000.0)

# Nearly every customer joins to the head of a few rankings, so those rows are broadcast if they fit.
HEAD_PLACES = 200
MAX_HEAD_ROWS = 200_000

_SUB_CATEGORY = "product_sub_category"
_OVERALL_RANKING = "overall"
_PAGE_PLACES = 1000
_CANDIDATES_PER_TASK = 1_000_000


def recommend_products(
    spark: SparkSession,
    source: Source,
    top: int = 5,
    prior_bounds: tuple[float, float] = PRIOR_BOUNDS,
) -> DataFrame:
    """Return the ``top`` known products not yet purchased by each customer with a sale."""
    star = open_star(spark, source)
    customer_products = star.sales("cstmr_id", "product_id").distinct().dropna()
    purchases = customer_products.join(
        star.products().select("product_id", _SUB_CATEGORY), "product_id"
    )
    return recommend(purchases, top, prior_bounds)


def recommend(
    purchases: DataFrame, top: int, prior_bounds: tuple[float, float] = PRIOR_BOUNDS
) -> DataFrame:
    """Rank unpurchased products, given distinct (customer, product, sub-category) rows.

    ``score`` is the modeled probability that the product is the customer's next purchase. The
    prior weight is estimated from the data and clamped to ``prior_bounds``.
    """
    purchases = checkpointed(purchases)
    preferences = checkpointed(
        purchases.groupBy("cstmr_id", _SUB_CATEGORY)
        .agg(count("*").alias("picks"))
        .withColumn("all_picks", F.sum("picks").over(Window.partitionBy("cstmr_id")))
    )
    products = checkpointed(
        purchases.groupBy("product_id", _SUB_CATEGORY).agg(count("*").alias("buyers"))
    )
    sub_category_totals = products.groupBy(_SUB_CATEGORY).agg(
        F.sum("buyers").alias("goods_buyers")
    )
    total_purchases, sum_of_squares = sub_category_totals.agg(
        total("goods_buyers"), total(F.pow("goods_buyers", 2))
    ).first()
    total_purchases = max(total_purchases, 1)
    prior_weight = prior_purchases(
        preferences, sum_of_squares / total_purchases**2, *prior_bounds
    )

    affinity = col("picks") / col("goods_buyers") + prior_weight / total_purchases
    score = affinity * col("buyers") / (col("all_picks") + prior_weight)
    rankings = checkpointed(
        _build_popularity_rankings(
            join_on_keys(products, sub_category_totals, [_SUB_CATEGORY])
        )
    )
    head_rankings = rankings.filter(col("place") < HEAD_PLACES)
    head_rankings = (
        broadcast(head_rankings) if head_rankings.count() <= MAX_HEAD_ROWS else None
    )

    needs_deep_ranks = (col("all_picks") + top > HEAD_PLACES) | isnull("cstmr_id")
    heavy_buyers = broadcast_if_small(
        checkpointed(preferences.filter(needs_deep_ranks).select("cstmr_id").distinct())
    )
    tasks = task_count(
        purchases.sparkSession, total_purchases * (top + 2), _CANDIDATES_PER_TASK
    )
    head_ranks = _explode_ranks_by_customer(
        _required_ranking_depths(preferences.filter(~needs_deep_ranks), top),
        join_on_keys(purchases, heavy_buyers, ["cstmr_id"], "left_anti"),
        tasks,
    )
    offer_keys = ["cstmr_id", "product_id", _SUB_CATEGORY]
    regular_candidates = (
        head_ranks.join(
            rankings if head_rankings is None else head_rankings, ["chart", "place"]
        )
        .filter(~array_contains("bought", col("product_id")))
        .groupBy(*offer_keys)
        .agg(F.max(score).alias("score"))
    )
    heavy_buyer_purchases = join_on_keys(
        purchases, heavy_buyers, ["cstmr_id"], "left_semi"
    )
    deep_ranks = _explode_ranks_by_page(
        _required_ranking_depths(preferences.filter(needs_deep_ranks), top)
    )
    heavy_buyer_candidates = (
        _lookup_ranked_products(deep_ranks, rankings, head_rankings)
        .select(*offer_keys, score.alias("score"))
        .unionByName(heavy_buyer_purchases, allowMissingColumns=True)
        .groupBy(*offer_keys)
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
    )
    return _select_top_offers(regular_candidates, top).union(
        _select_top_offers(heavy_buyer_candidates, top)
    )


def prior_purchases(
    preferences: DataFrame, baseline_rate: float, least: float, most: float
) -> float:
    """Estimate the weight of a Dirichlet prior on preferences by the method of moments.

    Compares how often two purchases by the same customer share a sub-category with the rate for
    any two purchases. Customers are weighted equally, so a walk-in account cannot dominate.
    """

    def pair_count(count_col: str) -> Column:
        return col(count_col) * (col(count_col) - 1.0)

    match_rate = F.sum(try_divide(pair_count("picks"), pair_count("all_picks"))).alias(
        "alike"
    )
    observed_rate = (
        preferences.groupBy("cstmr_id").agg(match_rate).agg(avg("alike")).first()[0]
    )
    if observed_rate is None or observed_rate <= baseline_rate:
        return most
    weight = round((1 - observed_rate) / (observed_rate - baseline_rate), 3)
    return min(max(weight, least), most)


def _select_top_offers(candidates: DataFrame, top: int) -> DataFrame:
    rank_window = Window.partitionBy("cstmr_id").orderBy(desc("score"), "product_id")
    return (
        candidates.withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= top)
        .select("cstmr_id", "offer_rank", "product_id", _SUB_CATEGORY, "score")
    )


def _required_ranking_depths(preferences: DataFrame, top: int) -> DataFrame:
    """Return the depth per customer and ranking needed to yield ``top`` unpurchased products."""
    purchase_count = col("picks")
    sub_category_depths = preferences.withColumns(
        {"chart": _sub_category_ranking_key(), "last": purchase_count + top - 1}
    ).drop(_SUB_CATEGORY)
    customers = preferences.select("cstmr_id", "all_picks").distinct()
    overall_depths = customers.withColumns(
        {
            "picks": lit(0),
            "chart": lit(_OVERALL_RANKING),
            "last": col("all_picks") + top - 1,
        }
    )
    return sub_category_depths.unionByName(overall_depths)


def _explode_ranks_by_customer(
    depths: DataFrame, purchases: DataFrame, tasks: int
) -> DataFrame:
    """Explode to one row per ``place``, with the customer's ``bought`` array, which must be small.

    Rows are exploded in their customer's partition, so they are scored and ranked without a shuffle.
    """
    customer_products = purchases.select("cstmr_id", "product_id").repartition(
        tasks, "cstmr_id"
    )
    purchase_history = customer_products.groupBy("cstmr_id").agg(
        collect_list("product_id").alias("bought")
    )
    joined = depths.repartition(tasks, "cstmr_id").join(
        purchase_history.hint("merge"), "cstmr_id"
    )
    return joined.withColumn("place", explode(sequence(lit(0), "last")))


def _explode_ranks_by_page(depths: DataFrame) -> DataFrame:
    """Explode ``place`` in pages to avoid skew, as walk-in accounts buy nearly every product."""
    start = col("start")
    page_ranks = sequence(start, F.least(start + _PAGE_PLACES - 1, "last"))
    return (
        depths.withColumn("start", explode(sequence(lit(0), "last", lit(_PAGE_PLACES))))
        .hint("rebalance")
        .withColumn("place", explode(page_ranks))
    )


def _lookup_ranked_products(
    ranks: DataFrame, rankings: DataFrame, head_rankings: DataFrame | None
) -> DataFrame:
    """Join on ``chart`` and ``place``; given ``head_rankings``, only tail ranks are shuffled."""
    join_keys = ["chart", "place"]
    in_head = col("place") < HEAD_PLACES
    if head_rankings is None:
        return ranks.join(rankings, join_keys)
    tail_matches = ranks.filter(~in_head).join(rankings.filter(~in_head), join_keys)
    return (
        ranks.filter(in_head).join(head_rankings, join_keys).unionByName(tail_matches)
    )


def _sub_category_ranking_key() -> Column:
    """Return a non-null sub-category ranking key that cannot collide with the overall key."""
    return to_json(array(_SUB_CATEGORY))


def _build_popularity_rankings(products: DataFrame) -> DataFrame:
    """Rank products by buyer count, per sub-category and overall, as a zero-based ``place``."""
    exploded = products.withColumn(
        "chart", explode(array(_sub_category_ranking_key(), lit(_OVERALL_RANKING)))
    )
    sort_order = [desc("buyers"), asc("product_id")]
    return OrderedGroups(exploded, ["chart"]).with_sum_before(
        exploded, "place", lit(1), sort_order
    )
