"""Parse CSV strings that each include their own header.

Spark's CSV reader maps the columns of all files by position, so it misreads files with reordered
columns. These expressions resolve each input's columns by header name and run in the JVM.

Fields are comma-delimited and records end with LF or CRLF. A double-quoted field may contain
commas, line breaks and doubled quotes. A leading byte order mark and empty lines are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from tillhouse.contracts import TableContract

BLOCK_RECORDS = 2000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote starts a quoted field only at the start of the field; elsewhere it is a literal.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf"({_QUOTED_PATTERN}(?=,)|[^,]*+),"


def has_valid_quoting(content: Column) -> Column:
    """Check that every quote in ``content`` belongs to a field that is fully enclosed in quotes."""
    field_pattern = (
        rf"(?:(?<![^,\n])|(?<=\A{_BYTE_ORDER_MARK})){_QUOTED_PATTERN}(?=,|\r?\n|\z)"
    )
    return content.rlike(rf'\A(?:[^"]++|{field_pattern})*+\z')


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def record_blocks(csv_df: DataFrame, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Replace ``content`` with its ``header`` and ``records`` blocks of up to ``block_records``.

    An input with no records yields one empty block. Blocks can be repartitioned to process a large
    input in parallel.
    """
    passthrough_cols = [name for name in csv_df.columns if name != "content"]
    content, lines = col("content"), col("_lines")
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    header = coalesce(split_fields(get(lines, 0)), array())
    block_starts = sequence(lit(2), greatest(size(lines), lit(2)), lit(block_records))
    blocks = transform(block_starts, lambda start: F.slice(lines, start, block_records))
    return (
        csv_df.select(
            *passthrough_cols,
            regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("_lines"),
        )
        .withColumn("header", header)
        .select(*passthrough_cols, "header", explode(blocks).alias("records"))
    )


def declared_headers(
    contracts: Sequence[TableContract], only_required: bool = False
) -> Column:
    """Return the header names declared by the contract for each row's ``table_name``."""

    def build_headers_expr(contract: TableContract) -> Column:
        names = [
            field.header
            for field in contract.fields
            if field.required or not only_required
        ]
        return when(
            col("table_name") == contract.name, lit(names).cast("array<string>")
        )

    return coalesce(*map(build_headers_expr, contracts))


def conform_records(
    blocks_df: DataFrame, contracts: Sequence[TableContract]
) -> DataFrame:
    """Explode blocks into one row per record, with ``field_values`` in contract order.

    For duplicate header names, the first occurrence is used. Empty and missing fields become null;
    undeclared and extra fields are dropped.
    """
    passthrough_cols = [
        name for name in blocks_df.columns if name not in ("header", "records")
    ]
    positions = transform(
        declared_headers(contracts),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    values = transform("_positions", lambda idx: nullif(get("_fields", idx), lit("")))
    return (
        blocks_df.withColumn("_positions", positions)
        .withColumn("_fields", explode(transform("records", split_fields)))
        .select(*passthrough_cols, values.alias("field_values"))
    )


def named_fields(contract: TableContract) -> list[Column]:
    """Extract a table's business columns from ``field_values``."""
    return [
        col("field_values")[idx].alias(name)
        for idx, name in enumerate(contract.columns)
    ]
