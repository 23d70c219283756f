"""Validate raw string data against the data quality rules in its table contract.

Rules are evaluated before normalization. Nulls violate only the required-column rule.
"""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from tillhouse.contracts import Field, TableContract
from tillhouse.contracts.documents import WIDE_DECIMAL
from tillhouse.functions.parsing import try_parse, is_malformed
from tillhouse.functions.text import stripped

_RULES = ("null", "dup", "invalid_value", "invalid_format", "min_viol", "max_viol")
_TIME_TYPES = (DateType(), TimestampNTZType())


def missing_flags(contract: TableContract) -> dict[str, Column]:
    """Flag null or empty values in each required column. Whitespace-only values pass."""
    return {
        f"{field.name}_null_count": coalesce(col(field.name), lit("")) == ""
        for field in contract.fields
        if field.required
    }


def value_flags(contract: TableContract) -> dict[str, Column]:
    """Flag values that are not in a field's allowed values or do not match its pattern."""
    flags = {}
    for field in contract.fields:
        raw_value = col(field.name)
        if field.allowed_values is not None:
            not_allowed = ~raw_value.isin(*field.allowed_values)
            flags[f"{field.name}_invalid_value_count"] = (
                raw_value.isNotNull() & not_allowed
            )
        if field.pattern is not None:
            flags[f"{field.name}_invalid_format_count"] = ~raw_value.rlike(
                field.pattern
            )
    return flags


def range_flags(contract: TableContract) -> dict[str, Column]:
    """Flag values below a field's minimum or above its maximum. Unparseable values pass.

    Numbers are parsed as wide decimals. Otherwise a discount of 12.5 would overflow its declared
    type, fail to parse and go unreported.
    """
    flags = {}
    for field in contract.fields:
        parse_type = field.type if field.type in _TIME_TYPES else WIDE_DECIMAL
        for bound, out_of_bounds in _out_of_bounds_flags(field, parse_type).items():
            flags[f"{field.name}_{bound}_viol_count"] = out_of_bounds
    return flags


def violation_flags(contract: TableContract) -> dict[str, Column]:
    """Return the violation flags for all row-level rules, keyed by metric name."""
    return missing_flags(contract) | value_flags(contract) | range_flags(contract)


def any_of(flags: Iterable[Column]) -> Column:
    """Return whether any flag is true. The result is never null."""
    return reduce(or_, flags, lit(False)).eqNullSafe(True)


def counts_by_metric(counts: Mapping[str, Column]) -> Column:
    """Combine aggregates into one array of ``(metric, violations)`` structs."""
    entries = [
        struct(lit(metric).alias("metric"), count.alias("violations"))
        for metric, count in counts.items()
    ]
    return array(*entries).cast("array<struct<metric: string, violations: bigint>>")


def count_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass over ``df``."""
    counts = {
        metric: count_if(flag) for metric, flag in violation_flags(contract).items()
    }
    for field in contract.fields:
        if field.unique:
            counts[f"{field.name}_dup_count"] = F.count(field.name) - count_distinct(
                field.name
            )
    return (
        df.agg(counts_by_metric(counts).alias("counts"))
        .select(lit(contract.name).alias("table_name"), inline("counts"))
        .withColumn("passed", col("violations") == 0)
    )


def metrics_in_order(contract: TableContract) -> list[str]:
    """List all possible metric names for the table, in declared column order and then by rule."""
    return [f"{name}_{rule}_count" for name in contract.columns for rule in _RULES]


def rejection_flags(contract: TableContract) -> dict[str, Column]:
    """Flag rows that cannot be stored in their declared types, keyed by rejection reason."""
    flags = {}
    for field in contract.fields:
        raw_value = col(field.name)
        if field.required:
            flags[f"{field.name}_missing"] = stripped(raw_value).isNull()
        if not field.is_text:
            flags[f"{field.name}_unreadable"] = is_malformed(raw_value, field.type)
        if bound_flags := _out_of_bounds_flags(
            field, WIDE_DECIMAL if field.is_text else field.type
        ):
            flags[f"{field.name}_range"] = any_of(bound_flags.values())
    return flags


def true_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the sorted names of the flags that are true for each row."""
    names = [when(flags[name], name) for name in sorted(flags)]
    return array_compact(array(*names).cast("array<string>"))


def _out_of_bounds_flags(field: Field, parse_type: DataType) -> dict[str, Column]:
    def to_literal(limit: int | float | str) -> Column:
        return (
            lit(limit).cast(parse_type)
            if parse_type in _TIME_TYPES
            else lit(Decimal(str(limit)))
        )

    flags = {}
    if field.minimum is not None:
        flags["min"] = try_parse(col(field.name), parse_type) < to_literal(
            field.minimum
        )
    if field.maximum is not None:
        flags["max"] = try_parse(col(field.name), parse_type) > to_literal(
            field.maximum
        )
    return flags
