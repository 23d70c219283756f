"""The table storage interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.contracts import TableContract
from tillhouse.functions.dates import timestamp_ntz_literal

# Filters rows without changing the schema.
DataFrameFilter = Callable[[DataFrame], DataFrame]


class Store(ABC):
    """A store of named, single-writer tables. ``system`` identifies it in the load ledger."""

    system: str

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the whole table, using ``schema`` if given. Raise if the table is missing."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it is missing."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame, *, by_month: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Stores that support partitioning do so by the month of the time column ``by_month``.
        """

    @abstractmethod
    def append_batches(self, name: str, df: DataFrame) -> None:
        """Append rows with a ``batch_id`` column, replacing any earlier attempt at those batches."""

    def append_numbered(self, name: str, df: DataFrame) -> None:
        """Append rows with an ``id`` column. Stores that can generate ids use their own instead."""
        self.append(name, df)

    def keep(self, name: str, df: DataFrame, by_month: str | None = None) -> DataFrame:
        """Overwrite a table and read it back, truncating lineage and giving Spark size statistics."""
        self.replace(name, df, by_month=by_month)
        return self.read(name, df.schema)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a ledger or cache table. A missing table reads as empty; a corrupt one still fails."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else create_empty_df(self.spark, schema)
        )

    def delivered(self, contract: TableContract) -> DataFrame:
        """Read a table's raw rows, which have named columns but are not validated or normalized."""
        return self.read(contract.raw_table, contract.raw_schema)

    def staged(self, contract: TableContract) -> DataFrame:
        """Read all staged versions of a table's rows. An unpopulated cache reads as empty."""
        read_fn = self.read if contract.staged_as_text else self.read_or_empty
        return read_fn(contract.staging_table, contract.staging_schema)

    def staged_subset(
        self, contract: TableContract, filter_fn: DataFrameFilter
    ) -> DataFrame:
        """Read the staged versions matching ``filter_fn``. Stores may skip loads with no matches."""
        return filter_fn(self.staged(contract))

    def staged_since(self, contract: TableContract, since: datetime) -> DataFrame:
        """Read the staged versions loaded at or after ``since``."""
        is_recent = col("created_at") >= timestamp_ntz_literal(since)
        return self.staged_subset(contract, lambda df: df.filter(is_recent))

    def snapshot(self, contract: TableContract) -> DataFrame:
        """Read the latest stored snapshot of a table's current rows."""
        return self.read(contract.snapshot_table, contract.snapshot_schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))
