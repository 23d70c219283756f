"""Normalize raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

# Characters to trim. Other Unicode whitespace is preserved.
WHITESPACE = " \t\r\n"

MIN_PHONE_LENGTH = 7


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITESPACE)), lit(""))


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address without validating it."""
    return lower(stripped(text))


def normalize_phone(text: Column) -> Column:
    """Keep only ASCII digits and plus signs, in any position. Return null if none remain."""
    return nullif(regexp_replace(text, "[^0-9+]", ""), lit(""))


def valid_email_or_null(text: Column) -> Column:
    """Return the normalized email address, or null for a placeholder without an ``@``."""
    return when(text.contains("@"), normalize_email(text))


def valid_phone_or_null(text: Column) -> Column:
    """Return the normalized phone number, or null for a placeholder below ``MIN_PHONE_LENGTH``."""
    phone = normalize_phone(text)
    return when(length(phone) >= MIN_PHONE_LENGTH, phone)
