"""Data contract model: a source table's schema, keys and data quality rules."""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Formats that are both validated and normalized.
EMAIL = "email"
PHONE = "phone"

DEFAULT_DATE_FORMATS = ("yyyy-MM-dd",)

LINEAGE_FIELDS = (
    StructField("created_at", TimestampNTZType()),
    StructField("batch_id", StringType()),
    StructField("run_id", StringType()),
    StructField("task_id", StringType()),
)
LINEAGE = tuple(field.name for field in LINEAGE_FIELDS)


@dataclass(frozen=True)
class Field:
    """A business column with its CSV header, declared type and data quality rules.

    ``pattern`` matches anywhere in the value, so anchor it to require a full match.
    ``key_decimals`` rounds a key column for comparison only; the row keeps its exact value.
    """

    name: str
    header: str
    type: DataType = StringType()
    required: bool = False
    unique: bool = False
    allowed_values: tuple[str, ...] | None = None
    format: str | None = None
    pattern: str | None = None
    minimum: int | float | str | None = None
    maximum: int | float | str | None = None
    key_decimals: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


@dataclass(frozen=True)
class TableContract:
    """A table's ordered columns and primary key.

    ``file_name`` overrides the table name as the prefix for its files and batch IDs.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    file_name: str | None = None
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS
    staged_as_text: bool = True

    def __post_init__(self) -> None:
        names = [*self.columns, *LINEAGE]
        if not self.fields:
            raise ValueError(f"Table {self.name} declares no columns.")
        # Validate identifiers because they are used in file paths and SQL.
        if invalid_names := [
            name for name in (self.name, *names) if not re.fullmatch(r"\w+", name)
        ]:
            raise ValueError(
                f"Names may hold only letters, digits and underscores: {invalid_names}"
            )
        if "/" in self.prefix:
            raise ValueError(
                f"The file name of table {self.name} must not contain a slash."
            )
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"Table {self.name} repeats a column or lineage name: {duplicates}"
            )
        if unknown_keys := sorted(set(self.primary_key) - set(self.columns)):
            raise ValueError(
                f"The key of table {self.name} names unknown columns: {unknown_keys}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        """The deduplication key: the primary key, or all columns if none is declared."""
        return list(self.primary_key) or self.columns

    @property
    def exact_key(self) -> list[str]:
        """The key for jobs that match on exact stored values. Raises if the key is rounded."""
        if any(field.key_decimals is not None for field in self.fields):
            raise ValueError(
                f"Table {self.name} has a rounded key, so it can only be rebuilt."
            )
        return self.key

    @property
    def prefix(self) -> str:
        return self.file_name or self.name

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def snapshot_table(self) -> str:
        return f"snapshot_{self.name}"

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def typed_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema: all columns as strings, plus the source file path."""
        return self.text_schema.add("source_path", StringType())

    @property
    def staging_schema(self) -> StructType:
        business_schema = self.text_schema if self.staged_as_text else self.typed_schema
        return StructType([*business_schema, *LINEAGE_FIELDS])

    @property
    def snapshot_schema(self) -> StructType:
        return StructType([*self.typed_schema, *LINEAGE_FIELDS])

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
