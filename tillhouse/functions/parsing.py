"""Parse string columns into their declared types.

Spark's casts accept values that contracts reject (``1e3``, ``2024-1``, a time zone suffix), so
each cast is guarded by a regex for its type. Results do not depend on the session time zone or
ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_to_date, when, year
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.text import stripped

_PADDING_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = "[+-]?[0-9]++"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + "(?:[.][0-9]++)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def try_parse(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, ignoring padding. Return null if malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if type(data_type) not in _PATTERNS_BY_TYPE:
        raise ValueError(f"Text cannot be declared as {data_type.simpleString()}.")
    pattern = (
        rf"\A{_PADDING_PATTERN}{_PATTERNS_BY_TYPE[type(data_type)]}{_PADDING_PATTERN}\z"
    )
    return when(text.rlike(pattern), text.try_cast(data_type.simpleString()))


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Return whether ``try_parse`` fails on the text. Blanks count as missing, not malformed."""
    return try_parse(text, data_type).isNull() & stripped(text).isNotNull()


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse trimmed text as a date using the first matching format, or return null."""
    trimmed = stripped(text)
    parsed_date = coalesce(
        *[try_to_date(trimmed, date_format) for date_format in formats]
    )
    return when(year(parsed_date).between(1, 9999), parsed_date)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
