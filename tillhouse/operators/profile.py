"""Exact and approximate column statistics for data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tillhouse.functions.retail import total
from tillhouse.functions.text import stripped

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14

PARTITIONS_PER_MERGE = 512


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values, cast to string, in one scan and one combined shuffle.

    Every column gets a row for a null ``value``, even if ``occurrences`` is 0, so that the columns
    of an empty table still appear in the result.
    """
    double_cols = {field.name for field in df.schema if field.dataType == DoubleType()}

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they are equal but cast to different strings.
        return (col(name) + 0.0 if name in double_cols else col(name)).cast("string")

    def explode_values(
        source: DataFrame, values: Column, occurrences: int
    ) -> DataFrame:
        return source.select(posexplode(values), lit(occurrences).alias("occurrences"))

    nulls = array_repeat(lit(None).cast("string"), len(columns))
    return (
        explode_values(df, array(*map(cast_to_string, columns)), 1)
        .unionByName(explode_values(df.sparkSession.range(0, 1, 1, 1), nulls, 0))
        .groupBy("pos", col("col").alias("value"))
        .agg(F.sum("occurrences").alias("occurrences"))
        .select(
            get(lit(list(columns)), "pos").alias("column_name"), "value", "occurrences"
        )
    )


def count_occurrences_where(condition: Column) -> Column:
    """Sum ``occurrences`` over the ``value_counts`` rows that satisfy the condition."""
    return total(when(condition, col("occurrences")))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank, padded and distinct counts, maximum length and mode."""
    value = col("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("occurrences")).alias("rarity"), value))
    )
    return (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("occurrences").alias("row_count"),
            count_occurrences_where(value.isNull()).alias("null_count"),
            count_occurrences_where(value.isNotNull() & stripped(value).isNull()).alias(
                "blank_count"
            ),
            count_occurrences_where(stripped(value) != value).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def sketch_merge_key() -> Column:
    """Return a key for pre-aggregating sketches, so that no single task has to merge them all."""
    return floor(spark_partition_id() / PARTITIONS_PER_MERGE).alias("_merge_group")


def distinct_sketch(name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS)


def estimate_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count in one scan, shuffling only the sketches."""

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("values"),
            distinct_sketch(name).alias("sketch"),
        )

    non_null_count = total("values")
    distinct_count = least(hll_sketch_estimate(hll_union_agg("sketch")), non_null_count)
    # An all-null row leaves the counts unchanged but keeps an empty table's columns in the result.
    with_null_row = df.select(*columns).unionByName(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
    return (
        with_null_row.groupBy(sketch_merge_key())
        .agg(array(*map(build_column_stats, columns)).alias("columns"))
        .select(inline("columns"))
        .groupBy("column_name")
        .agg(
            non_null_count.alias("non_null_values"),
            distinct_count.alias("distinct_values"),
            (non_null_count - distinct_count).alias("surplus_values"),
        )
    )
