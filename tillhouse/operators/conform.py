"""Conform raw rows to the schema declared by their table contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from tillhouse.contracts import EMAIL, PHONE, Field, TableContract
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.text import normalize_email, normalize_phone, stripped


def conform_columns(
    df: DataFrame, contract: TableContract, *passthrough: Column | str
) -> DataFrame:
    """Rename CSV headers to column names in contract order, followed by ``passthrough``.

    Header matching is exact and case-sensitive. Extra columns are dropped; missing ones are null.
    """
    headers = df.columns

    def get_source_column(field: Field) -> Column:
        if field.header not in headers:
            return lit(None).cast("string")
        return col("`" + field.header.replace("`", "``") + "`")

    return df.select(
        *[get_source_column(field).alias(field.name) for field in contract.fields],
        *passthrough
    )


def normalize_table(df: DataFrame, contract: TableContract) -> DataFrame:
    """Normalize each business column according to the contract; other columns pass through.

    Dates are parsed. Numbers and times remain strings, valid or not, so that staging preserves the
    source values. This operation is idempotent.
    """

    def normalize_field(field: Field) -> Column:
        text = col(field.name).cast("string")
        if field.format == EMAIL:
            return normalize_email(text)
        if field.format == PHONE:
            return normalize_phone(text)
        if field.type == DateType():
            return parse_date(text, contract.date_formats)
        return stripped(text)

    return df.withColumns(
        {field.name: normalize_field(field) for field in contract.fields}
    )


def text_columns(contract: TableContract) -> list[Column]:
    """Return the business columns cast to strings, as they are stored in staging."""
    return [col(name).cast("string").alias(name) for name in contract.columns]
