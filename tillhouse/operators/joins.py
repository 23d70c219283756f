"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

# About 16 MB of 8-byte values.
MAX_BROADCAST_HASHES = 2_000_000


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Join keys appear once in the result.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the join
    keys. That plan lets adaptive query execution split a hot key, so also use this function to
    join an aggregate back to its source rows.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def semi_join_any(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Return rows that match at least one key set. Key sets must not contain duplicate rows."""
    if len(key_sets) == 1:
        return join_on_keys(df, key_sets[0], key_sets[0].columns, "left_semi")
    return (
        with_match_flag(df, "_matches", *key_sets).filter("_matches").drop("_matches")
    )


def with_match_flag(df: DataFrame, name: str, *key_sets: DataFrame) -> DataFrame:
    """Add a column that is true for rows ``semi_join_any`` would return and null otherwise."""
    flag_cols = [f"_in_{i}" for i in range(len(key_sets))]
    for flag_col, keys_df in zip(flag_cols, key_sets):
        df = join_on_keys(
            df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
        )
    return df.withColumn(name, coalesce(*flag_cols)).drop(*flag_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame, such as key hashes, and add a broadcast hint if it is small.

    Spark cannot estimate the size of a checkpoint or of a narrow projection of a wide table, so
    without the hint it would start shuffling the other side first.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_HASHES else df
