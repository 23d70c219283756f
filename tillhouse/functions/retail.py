"""Retail business definitions and aggregations shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

SALE = "Sale"
RETURN = "Return"

# Minimum employee counts for the medium and large store tiers.
MEDIUM_STORE_EMPLOYEES = 20
LARGE_STORE_EMPLOYEES = 50

MONEY_TOTAL_TYPE = "decimal(20,2)"


def store_tier(employees: Column) -> Column:
    """Classify a store by employee count as ``Large``, ``Medium`` or ``Small`` (also if null)."""
    return (
        when(employees >= LARGE_STORE_EMPLOYEES, "Large")
        .when(employees >= MEDIUM_STORE_EMPLOYEES, "Medium")
        .otherwise("Small")
    )


def age_band(age: Column) -> Column:
    """Return the marketing age group, or ``unknown`` for a null or negative age."""
    return (
        when(age >= 65, "65+")
        .when(age >= 45, "45-64")
        .when(age >= 25, "25-44")
        .when(age >= 0, "0-24")
        .otherwise("unknown")
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def money_total(amount: Column | str) -> Column:
    """Return ``total`` cast to the decimal type used for all published amounts."""
    return total(amount).cast(MONEY_TOTAL_TYPE)
