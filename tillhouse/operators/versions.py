"""Deduplicate an append-only staging table to the latest row per key.

The *versions* of a key are the staged rows with that typed key; null is a valid key value.
Versions are ordered by ``created_at``, then ``batch_id``, then the other columns in table order,
compared as stored. This is a total ordering, so results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tillhouse.contracts import LINEAGE, TableContract
from tillhouse.functions.parsing import finite_or_null, try_parse
from tillhouse.functions.text import stripped
from tillhouse.operators.sieve import split_duplicate_candidates, should_prefilter

LOAD_ORDER = ["created_at", "batch_id"]


def typed_column(contract: TableContract, name: str) -> Column:
    """Cast a staged column to its declared type, returning null for unparseable values."""
    value = col(name)
    if name in LINEAGE:
        return value
    data_type = contract.field(name).type
    if contract.staged_as_text:
        return try_parse(value, data_type)
    return finite_or_null(value) if data_type == DoubleType() else value


def typed_columns(contract: TableContract, names: Sequence[str]) -> list[Column]:
    """Apply ``typed_column`` to each named column, preserving its name."""
    return [typed_column(contract, name).alias(name) for name in names]


def with_typed_key(staged_df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast only the key columns to their declared types, so that ``01`` and ``1`` match."""
    return staged_df.withColumns(
        {name: typed_column(contract, name) for name in contract.key}
    )


def typed_values(contract: TableContract, names: Sequence[str]) -> list[Column]:
    """Like ``typed_columns``, for rows whose key columns have already been cast."""
    return [
        col(name) if name in contract.key else typed_column(contract, name).alias(name)
        for name in names
    ]


def non_key_columns(contract: TableContract) -> list[str]:
    """Return the business columns that can differ between versions of a key."""
    return [
        field.name
        for field in contract.fields
        if field.name not in contract.key or field.key_decimals is not None
    ]


def version_order(
    contract: TableContract, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the sort columns that order a key's versions from oldest to latest.

    Versions that tie through the last of the requested ``columns`` are identical to the caller,
    so later tie-breakers are pruned to avoid reading and shuffling them.
    """
    order_by = [*LOAD_ORDER, *non_key_columns(contract), "run_id", "task_id"]
    if columns is None:
        return order_by
    prefix_lengths = [order_by.index(name) + 1 for name in columns if name in order_by]
    return order_by[: max(prefix_lengths, default=1)]


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorted by ``order_by`` descending with nulls last.

    Spark also applies the top-1 limit before the shuffle, so a hot key shuffles one row per input
    partition. The leading hash sorts faster than IDs with a common prefix. It also forces a
    separate shuffle for a downstream join on the keys, which AQE needs to split skewed partitions.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def get_latest_versions(
    staged_df: DataFrame,
    contract: TableContract,
    columns: Sequence[str] | None = None,
    per: Sequence[str] = (),
    rescan: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Return the latest version for each key and ``per`` combination, with values as stored.

    For large tables, only potentially duplicated keys are sorted and shuffled. Finding them takes
    two extra scans, so disable ``rescan`` when the input is expensive to recompute.
    Passing ``row_count`` avoids a count; it only affects the number of tasks.
    """
    keys = [
        (
            col(field.name)
            if field.key_decimals is None
            else F.round(field.name, field.key_decimals)
        )
        for field in map(contract.field, contract.key)
    ]
    order_by = version_order(contract, columns)
    versions_df = with_typed_key(staged_df, contract)
    keys = [*keys, *per]
    if rescan and should_prefilter(staged_df):
        unique_df, candidates_df = split_duplicate_candidates(
            versions_df, keys, row_count
        )
        latest_df = unique_df.unionByName(latest_per_key(candidates_df, keys, order_by))
    else:
        latest_df = latest_per_key(versions_df, keys, order_by)
    return latest_df if columns is None else latest_df.select(*columns)


def current_rows(
    staged_df: DataFrame,
    contract: TableContract,
    columns: Sequence[str] | None = None,
    rescan: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Return the latest version per key, typed. Pass ``columns`` to prune the scan and shuffle.

    Values are cast after deduplication, so an unparseable value never restores an older version.
    """
    latest_df = get_latest_versions(
        staged_df, contract, columns, rescan=rescan, row_count=row_count
    )
    if columns is None:
        return latest_df.select(*typed_values(contract, [*contract.columns, *LINEAGE]))
    # The generator blocks pushdown of filters and join keys, which would each re-parse the strings.
    return latest_df.select(inline(array(struct(*typed_values(contract, columns)))))


def strict_current_rows(staged_df: DataFrame, contract: TableContract) -> DataFrame:
    """Like ``current_rows``, but fail at execution time if a current row has an unparseable value.

    Invalid values that a later version has corrected are ignored.
    """

    def parse_error(name: str) -> Column:
        raw_value = col(name).cast("string")
        is_invalid = (
            typed_column(contract, name).isNull() & stripped(raw_value).isNotNull()
        )
        return when(
            is_invalid, concat(lit(f"Unreadable {contract.name}.{name}: "), raw_value)
        )

    def first_parse_error(names: Sequence[str]) -> Column:
        errors = [
            parse_error(name) for name in names if not contract.field(name).is_text
        ]
        return coalesce(*errors, lit(None).cast("string"))

    latest_df = get_latest_versions(
        staged_df.withColumn("_key_fault", first_parse_error(contract.key)), contract
    )
    error = coalesce("_key_fault", first_parse_error(non_key_columns(contract)))
    created_at_or_raise = when(error.isNull(), col("created_at")).otherwise(
        raise_error(error)
    )
    return latest_df.withColumn("created_at", created_at_or_raise).select(
        *typed_values(contract, [*contract.columns, *LINEAGE])
    )


def get_latest_by_aggregate(
    staged_df: DataFrame,
    contract: TableContract,
    columns: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``current_rows`` with a grouped max, adding ``extra_aggs`` over all versions.

    Unlike a window function, this also supports streaming DataFrames.
    """
    return (
        with_typed_key(staged_df, contract)
        .groupBy(*contract.exact_key)
        .agg(
            F.max(struct(*version_order(contract, columns))).alias("_newest"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .select(*contract.key, "_newest.*", *extra_aggs)
        .select(*typed_values(contract, columns), *extra_aggs)
    )
