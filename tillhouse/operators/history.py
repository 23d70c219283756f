"""Derive per-key change history from a staging table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.contracts import Field, TableContract
from tillhouse.functions.parsing import is_malformed
from tillhouse.operators.joins import broadcast_if_small, join_on_keys
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.sieve import split_by_key_size, should_prefilter
from tillhouse.operators.versions import (
    LOAD_ORDER,
    get_latest_versions,
    non_key_columns,
    typed_column,
    typed_columns,
    version_order,
    with_typed_key,
)
from tillhouse.session import checkpointed


def drop_unchanged_versions(staged: DataFrame, contract: TableContract) -> DataFrame:
    """Keep only versions whose stored values differ from the previous version's.

    For large tables, only keys that may have multiple versions are sorted and shuffled.
    """
    typed_key = {
        f"_typed_{name}": typed_column(contract, name) for name in contract.key
    }
    versions = staged.withColumns(typed_key)
    values = struct(*non_key_columns(contract))
    order_by = [*version_order(contract), *contract.key]

    def filter_changed(df: DataFrame) -> DataFrame:
        groups = OrderedGroups(df, list(typed_key))
        return (
            groups.with_previous(groups.thin_copies(df), "_before", values, order_by)
            .filter(~values.eqNullSafe(col("_before")))
            .select(*staged.columns)
        )

    if not should_prefilter(staged):
        return filter_changed(versions)
    unique_df, duplicate_candidates = split_by_key_size(
        versions, list(typed_key), most=1
    )
    return unique_df.select(*staged.columns).unionByName(
        filter_changed(duplicate_candidates)
    )


def validity_periods(staged: DataFrame, contract: TableContract) -> DataFrame:
    """Build an SCD Type 2 history: one row per non-null key and period of unchanged typed values."""
    key_cols = contract.key
    value_cols = non_key_columns(contract)
    groups, versions = _deduplicate_by_load_time(staged, contract)
    versions = versions.select(
        *key_cols, *typed_columns(contract, value_cols), "created_at"
    )

    values = struct(*value_cols)
    period_starts = (
        groups.with_previous(versions, "_before", values, ["created_at"])
        .filter(~values.eqNullSafe(col("_before")))
        .drop("_before")
    )
    numbered = groups.with_sum_before(period_starts, "_earlier", lit(1), ["created_at"])
    periods = groups.with_previous(
        numbered, "valid_to", col("created_at"), [desc("created_at")]
    )
    return periods.select(
        *contract.columns,
        (col("_earlier") + 1).cast("int").alias("version_no"),
        col("created_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def attribute_changes(staged: DataFrame, contract: TableContract) -> DataFrame:
    """Return one row per non-null key, load time and column whose stored string changed."""
    value_cols = non_key_columns(contract)
    groups, versions = _deduplicate_by_load_time(staged, contract)
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("_before")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in value_cols
    ]
    return (
        groups.with_previous(versions, "_before", struct(*value_cols), ["created_at"])
        .filter(col("_before") != struct(*value_cols))
        .select(
            *contract.key,
            col("created_at").alias("changed_at"),
            inline(array(*comparisons)),
            "batch_id",
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def version_conflicts(staged: DataFrame, contract: TableContract) -> DataFrame:
    """Classify the version conflict for each key that was staged more than once.

    ``conflict`` is "resend" if all versions match, "ambiguous" if the latest load has conflicting
    values, and "corrected" otherwise. Only duplicate keys are compared, using aggregations that
    are not bottlenecked by hot keys.
    """
    key_cols = contract.key
    versions = with_typed_key(staged, contract)
    duplicate_keys = (
        versions.groupBy(*key_cols)
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("batch_id").alias("batches"),
            F.min("created_at").alias("first_loaded_at"),
            F.max("created_at").alias("last_loaded_at"),
        )
        .filter(col("staged_rows") > 1)
    )
    variants_by_last_load = (
        join_on_keys(versions, duplicate_keys, key_cols)
        .groupBy(*duplicate_keys.columns, *non_key_columns(contract))
        .agg(F.max(struct(*LOAD_ORDER)).alias("last_load"))
        .groupBy(*duplicate_keys.columns, "last_load")
        .count()
    )
    conflict = (
        when(F.sum("count") == 1, "resend")
        .when(max_by("count", "last_load") > 1, "ambiguous")
        .otherwise("corrected")
    )
    return (
        variants_by_last_load.groupBy(*duplicate_keys.columns)
        .agg(F.sum("count").alias("variants"), conflict.alias("conflict"))
        .select(
            *key_cols,
            "staged_rows",
            "batches",
            "variants",
            "first_loaded_at",
            "last_loaded_at",
            "conflict",
        )
    )


def count_unparseable_values(staged: DataFrame, contract: TableContract) -> DataFrame:
    """Count each column's unparseable values in all staged rows and in each key's latest version.

    ``current_rows`` is null for key columns, because an unparseable key becomes null and its raw
    value is lost.
    """
    typed_fields = [field for field in contract.fields if not field.is_text]
    value_fields = [field for field in typed_fields if field.name not in contract.key]
    key_hash = xxhash64(*[typed_column(contract, name) for name in contract.key])
    hashed = staged.withColumn("key_hash", key_hash)
    bad_values = checkpointed(
        _find_unparseable_values(hashed, typed_fields, "key_hash", "created_at")
    )
    if value_fields:
        # Resolve the latest version only for the few keys that ever had an unparseable value.
        affected_keys = broadcast_if_small(bad_values.select("key_hash"))
        versions = hashed.join(affected_keys, "key_hash", "left_semi")
        value_cols = [field.name for field in value_fields]
        latest = get_latest_versions(versions, contract, value_cols, rescan=False)
        bad_values = bad_values.unionByName(
            _find_unparseable_values(latest, value_fields), allowMissingColumns=True
        )
    # A null created_at distinguishes latest-version values from staged ones.
    is_non_key = ~col("column_name").isin(contract.key)
    return bad_values.groupBy("column_name", "bad_value").agg(
        count("created_at").alias("staged_rows"),
        when(is_non_key, count_if(isnull("created_at"))).alias("current_rows"),
        F.min("created_at").alias("first_loaded_at"),
    )


def _find_unparseable_values(
    df: DataFrame, fields: list[Field], *passthrough_cols: str
) -> DataFrame:
    """Return ``column_name`` and ``bad_value`` for each value in ``fields`` that fails to parse."""

    def build_error_struct(field: Field) -> Column:
        raw_value = col(field.name)
        error = struct(
            lit(field.name).alias("column_name"), raw_value.alias("bad_value")
        )
        return when(is_malformed(raw_value, field.type), error)

    errors = array(*map(build_error_struct, fields)).cast(
        "array<struct<column_name string, bad_value string>>"
    )
    return df.select(inline(errors), *passthrough_cols).dropna(subset=["bad_value"])


def _deduplicate_by_load_time(
    staged: DataFrame, contract: TableContract
) -> tuple[OrderedGroups, DataFrame]:
    """Return the key groups and the latest version per non-null key and ``created_at``."""
    for name in contract.key:
        staged = staged.filter(typed_column(contract, name).isNotNull())
    groups = OrderedGroups(with_typed_key(staged, contract), contract.key)
    output_cols = [*contract.columns, *LOAD_ORDER]
    return groups, get_latest_versions(
        staged, contract, output_cols, per=["created_at"]
    )
