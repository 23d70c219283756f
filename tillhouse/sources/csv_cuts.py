"""Find record boundaries for splitting large CSV files, using the quoting rules of ``csv_text``.

Whether a line break ends a record depends on all preceding input. Each byte range is therefore
scanned speculatively for both initial states, outside and inside quotes, and a cumulative pass
over the small result set resolves the actual state. See Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics" (2019).
"""

import re
import sys
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    some,
    when,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_SCHEMA = (
    "plain_cut long, quoted_cut long, opens boolean, stays_open boolean, closes boolean"
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_CLOSING_QUOTE_PATTERN = re.compile(rb'(?:[^"]++|"")*+"')
_FIELD_OR_LITERAL_QUOTE_PATTERN = (
    rb'(?<![^,\n])"%s|(?<=[^,\n])"' % _CLOSING_QUOTE_PATTERN.pattern
)
_UNQUOTED_PATTERN = re.compile(rb'(?:[^"]++|%s)*+' % _FIELD_OR_LITERAL_QUOTE_PATTERN)
_RECORD_END_PATTERN = re.compile(
    rb'(?:[^"\n]++|%s)*+\n' % _FIELD_OR_LITERAL_QUOTE_PATTERN
)


def scan_range(file: BinaryIO, start: int, end: int) -> dict:
    """Scan the lines that begin in ``[start, end)`` and return the ``SCAN_SCHEMA`` fields."""
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    first_line_offset, lines = file.tell(), b""
    if first_line_offset < end:
        lines = file.read(end - first_line_offset - 1) + file.readline()
    lines = lines if start else lines.removeprefix(_BYTE_ORDER_MARK)
    closing_quote = _CLOSING_QUOTE_PATTERN.match(lines)
    record_match = closing_quote and _RECORD_END_PATTERN.match(
        lines, closing_quote.end()
    )
    return {
        "plain_cut": first_line_offset if first_line_offset < end else None,
        "quoted_cut": first_line_offset + record_match.end() if record_match else None,
        "opens": not _UNQUOTED_PATTERN.fullmatch(lines),
        "stays_open": not (
            closing_quote and _UNQUOTED_PATTERN.fullmatch(lines, closing_quote.end())
        ),
        "closes": bool(closing_quote),
    }


def align_to_record_boundaries(scanned_df: DataFrame) -> DataFrame:
    """Align the ``start`` and ``end`` of each scanned range to record boundaries, per ``path``.

    A range that ends in the same quote state for both initial states determines the state; each
    later range preserves or toggles it. An unterminated quote is treated as a literal character.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    segment_window = Window.partitionBy("path", "settled").orderBy("start")
    has_closing_quote = some("closes").over(
        Window.partitionBy("path").orderBy(desc("start"))
    )
    starts_in_quotes = lag("ends_open").over(file_window) & has_closing_quote
    split_offset = when(starts_in_quotes, col("quoted_cut")).otherwise(col("plain_cut"))
    return (
        scanned_df.withColumn(
            "settled", count_if(expr("opens = stays_open")).over(file_window)
        )
        .withColumn("ends_open", count_if("opens").over(segment_window) % 2 == 1)
        .withColumn("start", split_offset)
        .dropna(subset=["start"])
        .withColumn("end", coalesce(lead("start").over(file_window), "length"))
    )


def read_header(file: BinaryIO) -> bytes:
    """Read from the start of the file through the end of its first record."""
    file.seek(0)
    header_end, in_quotes = 0, False
    for line in iter(file.readline, b""):
        line = line if header_end else line.removeprefix(_BYTE_ORDER_MARK)
        closing_quote = _CLOSING_QUOTE_PATTERN.match(line) if in_quotes else None
        if closing_quote or not in_quotes:
            header_end = file.tell()
            in_quotes = not _UNQUOTED_PATTERN.fullmatch(
                line, closing_quote.end() if closing_quote else 0
            )
            if not in_quotes and line not in (b"\n", b"\r\n"):
                break
    file.seek(0)
    return file.read(header_end)
