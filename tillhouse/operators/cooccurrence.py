"""Compute exact co-occurrence counts for item pairs that meet a minimum support threshold.

A self-join on the basket would do quadratic work in a single task for a very large basket.
Three optimizations avoid that without affecting the result:

* Items below the support threshold cannot be part of a frequent pair and are pruned.
* Two items that share ``t`` baskets share one that is not among either item's ``t - 1`` largest
  (the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
  Cleaning", 2006). An item's largest baskets, if classified as large, are therefore deferred: they
  generate no candidate pairs and are only checked for candidates generated by other baskets.
* The rest of each large basket is split into tiles, so no row or task holds more than two tiles.

Most pairs are infrequent. Bloom filters prune those that cannot reach the threshold before joining.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    inline_outer,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.sieve import split_by_key_size, with_bloom_flag
from tillhouse.session import checkpointed

TILE_ITEMS = 64

_PAIR = ["item_a", "item_b"]


class Baskets:
    """Distinct items per basket, checkpointed for reuse across aggregations.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns. It may contain duplicates
    and is read three times. ``small`` holds the sorted ``items`` of each basket guaranteed to fit
    in one tile. ``large`` holds the rest as one row per ``basket`` and ``item``, so none is
    collected in a single task. ``per_item`` holds the ``count`` of baskets containing each ``item``.
    """

    def __init__(self, basket_items: DataFrame, tile_size: int = TILE_ITEMS):
        small_df, large_df = split_by_key_size(basket_items, ["basket"], tile_size)
        items = sort_array(collect_set("item")).alias("items")
        self.small = checkpointed(small_df.groupBy("basket").agg(items).select("items"))
        self.large = checkpointed(large_df.distinct())
        all_items = self.small.select(explode("items").alias("item")).union(
            self.large.select("item")
        )
        self.per_item = checkpointed(all_items.groupBy("item").count())

    def count(self) -> int:
        return self.small.count() + self.large.select("basket").distinct().count()


def frequent_pairs(
    basket_items: DataFrame | Baskets, min_baskets: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    The count is in ``pair_baskets``. ``basket_items`` is a ``Baskets`` instance or a DataFrame to
    build one from.
    """
    baskets = (
        basket_items
        if isinstance(basket_items, Baskets)
        else Baskets(basket_items, tile_size)
    )
    frequent_items = baskets.per_item.filter(col("count") >= min_baskets).drop("count")
    basket_sizes = baskets.large.groupBy("basket").agg(F.count("*").alias("size"))
    large_df = checkpointed(
        join_on_keys(
            join_on_keys(baskets.large, frequent_items, ["item"]),
            basket_sizes,
            ["basket"],
        )
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_df = checkpointed(
        large_df.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .select("basket", "item", "place")
    )
    prefix_df = large_df.join(deferred_df, ["basket", "item"], "left_anti")
    candidates = (
        _prefilter_pairs(_pairs_in_small_baskets(baskets.small), frequent_items)
        .unionByName(_pairs_by_tile(prefix_df, tile_size))
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("proposed"))
        .withColumn("lacking", min_baskets - col("proposed"))
    )
    # A pair that is n baskets short can only qualify if both items have at least n deferred baskets.
    deferred_ranks = deferred_df.select(
        "item", col("place").cast("long").alias("lacking")
    )
    viable_pairs = _prefilter_pairs(
        candidates, deferred_ranks, keep=col("lacking") <= 0
    )
    return _add_deferred_counts(viable_pairs, deferred_df, large_df, min_baskets)


def _prefilter_pairs(
    pairs: DataFrame, items: DataFrame, keep: Column | bool = False
) -> DataFrame:
    """Keep pairs that satisfy ``keep`` or whose items may both be in ``items``, without a shuffle."""
    for item_col in _PAIR:
        flagged = with_bloom_flag(
            pairs, "listed", items.withColumnRenamed("item", item_col)
        )
        pairs = flagged.filter(col("listed") | keep).drop("listed")
    return pairs


def _pairs_in_small_baskets(baskets: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("at") + 2, size("items"))
    return baskets.select("items", posexplode("items").alias("at", "item_a")).select(
        "item_a", explode(later_items).alias("item_b")
    )


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    tile_count = ceil(col("size") / tile_size)
    tiles = (
        basket_items.groupBy(
            "basket", "size", pmod(xxhash64("item"), tile_count).alias("tile")
        )
        .agg(collect_list("item").alias("items"))
        .withColumn("partner", explode(sequence(lit(0), tile_count - 1)))
        .drop("size")
    )
    right_tiles = tiles.select(
        "basket",
        col("partner").alias("tile"),
        col("tile").alias("partner"),
        col("items").alias("partner_items"),
    )
    return (
        tiles.hint("merge")
        .join(right_tiles, ["basket", "tile", "partner"])
        .select(explode("items").alias("item_a"), "partner_items")
        .select("item_a", explode("partner_items").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred_df: DataFrame, large_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Add shared deferred baskets to each pair's count and keep pairs that reach ``min_baskets``.

    A basket deferred for both items is counted directly. A basket deferred for only one item needs
    a lookup to check that it contains the other.
    """
    deferred_by_item = deferred_df.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    for side in "ab":
        side_df = deferred_by_item.toDF(f"item_{side}", f"aside_{side}")
        pairs = join_on_keys(pairs, side_df, [f"item_{side}"], "left").withColumn(
            f"aside_{side}", coalesce(f"aside_{side}", array())
        )

    def build_lookup_keys(this_side: str, other_side: str) -> Column:
        return transform(
            array_except(f"aside_{this_side}", f"aside_{other_side}"),
            lambda basket: struct(
                basket.alias("basket"), col(f"item_{other_side}").alias("item")
            ),
        )

    confirmed_count = col("proposed") + size(array_intersect("aside_a", "aside_b"))
    lookup_keys = concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))
    lookups = pairs.select(
        *_PAIR, confirmed_count.alias("certain"), inline_outer(lookup_keys)
    )
    return (
        with_bloom_flag(lookups, "listed", large_df.select("basket", "item"))
        .filter(col("listed") | (col("certain") >= min_baskets))
        .join(large_df, ["basket", "item"], "left")
        .groupBy(*_PAIR)
        .agg((F.max("certain") + F.count("size")).alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )
