"""Read table contracts from JSON.

Two layouts are supported. A *rule document* lists ``tables`` whose ``fields`` define data quality
rules. A *column catalog* maps each table name to its ``columns`` with SQL types.
"""

import json
import re
from pathlib import Path

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.contracts.model import (
    DEFAULT_DATE_FORMATS,
    EMAIL,
    PHONE,
    Field,
    TableContract,
)

WIDE_DECIMAL = DecimalType(28, 10)

# Type names for both layouts. "float" columns hold money, so they map to decimal to stay exact.
_SPARK_TYPES = {
    "string": StringType(),
    "text": StringType(),
    "char": StringType(),
    "varchar": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "float": WIDE_DECIMAL,
    "numeric": WIDE_DECIMAL,
    "decimal": WIDE_DECIMAL,
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "timestamp": TimestampNTZType(),
}

# Format names in a rule document that also enable normalization.
_NORMALIZED_FORMATS = {"email": EMAIL, "phone": PHONE, "phone_global": PHONE}


def load_contracts(path: str | Path) -> tuple[TableContract, ...]:
    """Load table contracts from a JSON file in either layout."""
    return parse_contracts(json.loads(Path(path).read_text(encoding="utf-8")))


def parse_contracts(document: dict) -> tuple[TableContract, ...]:
    """Build table contracts from a parsed JSON document in either layout."""
    if isinstance(document.get("tables"), list):
        return tuple(
            _contract_from_rules(table, document) for table in document["tables"]
        )
    return tuple(
        _contract_from_catalog(name, table) for name, table in document.items()
    )


def parse_type(type_str: str) -> DataType:
    """The Spark type for a name such as ``int``, ``CHAR(1)`` or ``NUMERIC(10,2)``."""
    match = re.fullmatch(
        r"([a-z]+)(?:\((\d+)(?:,(\d+))?\))?", type_str.lower().replace(" ", "")
    )
    if not match or match[1] not in _SPARK_TYPES:
        raise ValueError(f"Unknown column type: {type_str!r}")
    name, precision, scale = match.groups()
    if precision and _SPARK_TYPES[name] == WIDE_DECIMAL:
        return DecimalType(int(precision), int(scale or 0))
    return _SPARK_TYPES[name]


def _contract_from_rules(table: dict, document: dict) -> TableContract:
    patterns = document.get("global_formats", {})
    return TableContract(
        name=table["table_name"],
        fields=tuple(
            _field_from_rules(name, rules, patterns)
            for name, rules in table["fields"].items()
        ),
        primary_key=tuple(table.get("primary_key", ())),
        file_name=table.get("file_name"),
        date_formats=tuple(document.get("date_formats", DEFAULT_DATE_FORMATS)),
    )


def _field_from_rules(name: str, rules: dict, patterns: dict[str, str]) -> Field:
    """Build a field from its rules. A ``format`` not in ``patterns`` is treated as a regex."""
    format_name = rules.get("format")
    allowed_values = rules.get("allowed_values")
    return Field(
        name=name,
        header=rules.get("column_name", name),
        type=parse_type(rules.get("type", "string")),
        required=rules.get("not_null", False),
        unique=rules.get("unique", False),
        allowed_values=(
            None if allowed_values is None else tuple(map(str, allowed_values))
        ),
        format=_NORMALIZED_FORMATS.get(format_name),
        pattern=patterns.get(format_name, format_name),
        minimum=rules.get("min"),
        maximum=rules.get("max"),
    )


def _contract_from_catalog(name: str, table: dict) -> TableContract:
    columns = table["columns"]
    return TableContract(
        name=table.get("physical_name", name),
        fields=tuple(
            Field(
                name=column["physical_name"],
                header=column["logical_name_en"],
                type=parse_type(column["type"]),
                required=column.get("mode") == "REQUIRED",
            )
            for column in columns
        ),
        primary_key=tuple(
            column["physical_name"]
            for column in columns
            if column.get("primary_key") == "Y"
        ),
    )
