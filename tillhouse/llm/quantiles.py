"""Mergeable quantile sketches of non-negative numbers, stored as DataFrame rows.

Implements Masson et al., "DDSketch" (2019): values are counted in buckets whose bounds grow by a
fixed factor. Merging sums the counts, so the result is independent of partitioning and row order,
and sketches of separate crawls can be stored and merged later. Each group has at most a few
thousand rows, regardless of the number of input values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.005
# Values at or below this threshold are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-null values per group and ``bucket``."""
    log_index = log(
        greatest(col(value_col) / MIN_INDEXABLE_VALUE, lit(1.0))
    ) / math.log(_BUCKET_GROWTH_FACTOR)
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, ceil(log_index).alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sketches into one sketch per group of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per name in ``probabilities``.

    Each estimate is the smallest bucket value whose cumulative fraction reaches that probability.
    """
    window = Window.partitionBy(*keys)
    bucket = col("bucket")
    cumulative_fraction = F.sum("count").over(window.orderBy(bucket)) / F.sum(
        "count"
    ).over(window)
    bucket_value = when(
        bucket > 0,
        MIN_INDEXABLE_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, bucket)
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    quantile_cols = [
        F.min(when(col("reached") >= q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    ]
    return (
        merge_sketches(sketches, keys)
        .withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
