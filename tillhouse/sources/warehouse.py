"""Folder-based Parquet tables that stay readable while they are overwritten.

Each table has two copies, ``<name>/a`` and ``<name>/b``. An overwrite writes to the inactive copy
and then creates a numbered commit marker in it; readers use the copy with the highest marker. An
interrupted overwrite therefore has no visible effect. Upserts are merge-on-read: they write only
the changed rows and a marker, so their cost scales with the change rather than the table size.

Within a copy, each append has a ``part=`` folder, and an overwrite may have ``month=`` folders.
Both are ordinary Spark partitions, so reads of recent loads or a few months prune the rest.

Plain Parquet at ``<name>.parquet``, such as an external export, is read in place as the table's
initial data and is never modified.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tillhouse.contracts import TableContract
from tillhouse.functions.dates import month_start
from tillhouse.operators.changes import DELETED, apply_changes
from tillhouse.operators.joins import semi_join_any
from tillhouse.operators.stack import union_all
from tillhouse.operators.versions import latest_per_key
from tillhouse.session import force_evaluation, new_shared_path
from tillhouse.sources.folders import (
    UNLIMITED_FILE_AGE,
    Folders,
    escape_glob,
    working_folder,
)
from tillhouse.sources.store import DataFrameFilter, Store, create_empty_df

# Pending upserts are compacted into a new copy once they reach both this count and this fraction
# of the table's size in bytes. The ratio keeps the rewrite cost proportional to the changes.
FOLD_AFTER_UPSERTS = 16
COMPACTION_THRESHOLD_RATIO = 0.2

DEFAULT_BYTES_PER_TRIGGER = 8 << 30

# Month start dates, with ``None`` for rows whose time column is null.
Months = Collection[date | None]


class _Marker(NamedTuple):
    number: int
    copy: str
    token: str


class Warehouse(Store):
    """A store of Parquet tables under ``location``.

    If ``base`` is given, each table initially inherits the base warehouse's rows, which are read
    in place and never modified.
    """

    system = "warehouse"

    def __init__(
        self, spark: SparkSession, location: str, base: "Warehouse | None" = None
    ):
        super().__init__(spark)
        self.location = str(location).rstrip("/")
        self._base = base
        self._folders = Folders(spark)

    @classmethod
    def trial(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Create a warehouse that reads from ``location`` but writes to a new shared folder."""
        return cls(spark, new_shared_path(spark, "trial"), base=cls(spark, location))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new shared folder."""
        return cls(spark, new_shared_path(spark, "trial"))

    def without_base(self) -> "Warehouse":
        """Return a warehouse at the same location that excludes data inherited from the base."""
        return Warehouse(self.spark, self.location)

    def exists(self, name: str) -> bool:
        markers = self._markers(name)
        return bool(self._data_paths(name, markers)) or self._inherits(name, markers)

    def read(
        self, name: str, schema: StructType | None = None, months: Months | None = None
    ) -> DataFrame:
        """Read a table. If it is partitioned by month, ``months`` limits the partitions read."""
        return self._read(name, schema, months=months)

    def staged_subset(
        self, contract: TableContract, filter_fn: DataFrameFilter
    ) -> DataFrame:
        """Read the staged versions matching ``filter_fn``.

        In append partitions with no matches, only the columns used by the filter are scanned.
        """
        name = contract.staging_table
        schema = contract.staging_schema
        if not self.exists(name):
            return super().staged_subset(contract, filter_fn)
        return filter_fn(self._read(name, schema, parts_with=filter_fn))

    def lookup(
        self,
        name: str,
        schema: StructType,
        keys_df: DataFrame,
        months: Months | None = None,
    ) -> DataFrame:
        """Return an upserted table's rows that match ``keys_df``. A missing table reads as empty.

        The key filter is applied before pending upserts are merged, so only matches are shuffled.
        ``months`` must include every month in which any of the keys has ever been stored.
        """
        if not self.exists(name):
            return create_empty_df(self.spark, schema)
        return self._read(name, schema, lambda df: semi_join_any(df, keys_df), months)

    def read_stream(
        self,
        name: str,
        schema: StructType,
        bytes_per_trigger: int = DEFAULT_BYTES_PER_TRIGGER,
    ) -> DataFrame:
        """Read an append-only table as a stream. Use a new checkpoint after an overwrite."""
        markers = self._markers(name)
        if self._inherits(name, markers):
            return self._base.read_stream(name, schema, bytes_per_trigger)
        # Use a glob so that the paths need not exist yet and an export can be a single file.
        relative_path = self._live_copy(name, markers).removeprefix(f"{self.location}/")
        path_glob = (
            "{"
            + (relative_path if markers else f"{relative_path},{name}.parquet")
            + "}"
        )
        return (
            self.spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .option("maxBytesPerTrigger", bytes_per_trigger)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(f"{escape_glob(self.location)}/{path_glob}")
        )

    def delivered_stream(self, contract: TableContract) -> DataFrame:
        """Read a table's raw rows as a stream."""
        return self.read_stream(contract.raw_table, contract.raw_schema)

    def staged_stream(self, contract: TableContract) -> DataFrame:
        """Read a table's staged rows as a stream."""
        return self.read_stream(contract.staging_table, contract.staging_schema)

    def append(self, name: str, df: DataFrame, token: str | None = None) -> None:
        """Append rows, at most once per idempotency ``token``.

        A completed earlier attempt is kept, since another stream may already have read its files.
        The replayed rows are still evaluated so that a stateful stream can commit its state.
        """
        part_path = f"{self._live_copy(name, self._markers(name))}/part={token or uuid.uuid4().hex}"
        if token and self._folders.exists(f"{part_path}/_SUCCESS"):
            force_evaluation(df)
        else:
            df.write.parquet(part_path, mode="overwrite")

    def append_batches(self, name: str, df: DataFrame) -> None:
        (
            df.withColumn("part", col("batch_id"))
            .write.partitionBy("part")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._live_copy(name, self._markers(name)), mode="overwrite")
        )

    def replace(
        self, name: str, df: DataFrame, token: str = "", *, by_month: str | None = None
    ) -> None:
        markers = self._markers(name)
        active_path = self._live_copy(name, markers)
        inactive_path = (
            f"{self.location}/{name}/{'b' if active_path.endswith('a') else 'a'}"
        )
        if by_month:
            monthly_df = df.withColumn("month", month_start(col(by_month)))
            writer = monthly_df.write.partitionBy("month").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(inactive_path, mode="overwrite")
        # An empty DataFrame writes no partitions, so an unpartitioned file must preserve the schema.
        if not (by_month and self._folders.glob(inactive_path, "month=*")):
            (df.limit(0) if by_month else df).write.parquet(
                inactive_path, mode="overwrite"
            )
        self._commit(inactive_path, markers, token)

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        token: str = "",
        *,
        by_month: str | None = None,
    ) -> None:
        """Atomically insert or replace one row per key.

        A row whose ``DELETED`` column is true deletes its key. After the commit, ``last_token``
        returns ``token``, so a restarted writer can tell whether this upsert completed.
        """
        is_deleted = col(DELETED) if DELETED in changes_df.columns else lit(False)
        changes_df = changes_df.withColumn(DELETED, is_deleted).withMetadata(
            DELETED, {"key": list(key)}
        )
        markers = self._markers(name)
        if markers and not self._due_for_folding(markers):
            active_path = markers[-1].copy
            commit_number = markers[-1].number + 1
            if by_month:
                changes_df = changes_df.withColumn("month", month_start(col(by_month)))
            changes_df.write.parquet(
                f"{active_path}/_upserts/upsert={commit_number}", mode="overwrite"
            )
            self._commit(active_path, markers, token)
        else:
            existing_df = self.read_or_empty(name, changes_df.drop(DELETED).schema)
            self.replace(
                name,
                apply_changes(existing_df, changes_df, key),
                token,
                by_month=by_month,
            )

    def last_token(self, name: str) -> str | None:
        """Return the token of the table's latest overwrite or upsert, if any."""
        markers = self._markers(name)
        return markers[-1].token if markers else None

    def _markers(self, name: str) -> list[_Marker]:
        """List the active copy's commit markers in order: its overwrite, then its upserts."""
        markers = []
        for path in self._folders.glob(f"{self.location}/{name}", "[ab]/_commit-*"):
            _, copy_name, marker_name = path.rsplit("/", 2)
            _, commit_number, token = marker_name.split("-", 2)
            markers.append(
                _Marker(
                    int(commit_number), f"{self.location}/{name}/{copy_name}", token
                )
            )
        markers.sort()
        return [marker for marker in markers if marker.copy == markers[-1].copy]

    def _commit(self, copy_path: str, markers: list[_Marker], token: str) -> None:
        commit_number = markers[-1].number + 1 if markers else 1
        self._folders.mark(f"{copy_path}/_commit-{commit_number}-{token}")

    def _live_copy(self, name: str, markers: list[_Marker]) -> str:
        return markers[-1].copy if markers else f"{self.location}/{name}/a"

    def _data_paths(self, name: str, markers: list[_Marker]) -> list[str]:
        active_path = self._live_copy(name, markers)
        if markers:
            return [active_path]
        return list(
            filter(
                self._folders.exists, [f"{self.location}/{name}.parquet", active_path]
            )
        )

    def _inherits(self, name: str, markers: list[_Marker]) -> bool:
        return not markers and self._base is not None and self._base.exists(name)

    def _due_for_folding(self, markers: list[_Marker]) -> bool:
        active_path = markers[-1].copy
        size = self._folders.size
        enough_upserts = len(markers) > FOLD_AFTER_UPSERTS
        return (
            enough_upserts
            and size(f"{active_path}/_upserts")
            >= size(active_path) * COMPACTION_THRESHOLD_RATIO
        )

    def _read_copy(
        self,
        copy_path: str,
        schema: StructType | None,
        months: Months | None,
        parts_with: DataFrameFilter | None,
    ) -> DataFrame:
        """Read one copy of a table, using partition discovery only when it enables pruning."""

        def load(pattern: str, schema: StructType | None, **options) -> DataFrame:
            return self.spark.read.load(
                escape_glob(copy_path) + pattern, "parquet", schema, **options
            )

        def load_partitions(column: str, data_type: str) -> DataFrame:
            return load(
                f"/{column}=*",
                StructType([*schema]).add(column, data_type),
                basePath=copy_path,
            )

        partition_glob = (
            "month=*" if months is not None else "part=*" if parts_with else ""
        )
        if not (partition_glob and self._folders.any_match(copy_path, partition_glob)):
            return load("", schema, recursiveFileLookup=True)
        schema = schema or load("", None, recursiveFileLookup=True).schema
        dfs = (
            [load("/*.parquet", schema)]
            if self._folders.any_match(copy_path, "*.parquet")
            else []
        )
        if self._folders.any_match(copy_path, "month=*"):
            dfs.append(
                _filter_by_months(load_partitions("month", "date"), months).drop(
                    "month"
                )
            )
        if self._folders.any_match(copy_path, "part=*"):
            appended_df = load_partitions("part", "string")
            if parts_with:
                matching_parts = (
                    parts_with(appended_df).agg(collect_set("part")).first()[0]
                )
                appended_df = appended_df.filter(col("part").isin(matching_parts))
            dfs.append(appended_df.drop("part"))
        return union_all(dfs)

    def _read(
        self,
        name: str,
        schema: StructType | None,
        filter_fn: DataFrameFilter = lambda df: df,
        months: Months | None = None,
        parts_with: DataFrameFilter | None = None,
    ) -> DataFrame:
        markers = self._markers(name)
        dfs = []
        if self._inherits(name, markers):
            dfs.append(
                self._base._read(name, schema, months=months, parts_with=parts_with)
            )
        for path in self._data_paths(name, markers):
            if path.endswith(".parquet"):
                source_df = self.spark.read.load(escape_glob(path), "parquet", schema)
            else:
                source_df = self._read_copy(path, schema, months, parts_with)
            dfs.append(source_df.select(schema.names) if schema else source_df)
        if not dfs:
            raise FileNotFoundError(f"There is no table {name} in {self.location}")
        df = filter_fn(union_all(dfs))
        upsert_markers = markers[1:]
        if not upsert_markers:
            return df

        upserts_path = f"{upsert_markers[0].copy}/_upserts"
        changes_df = self.spark.read.option("basePath", upserts_path).parquet(
            *[
                f"{escape_glob(upserts_path)}/upsert={marker.number}"
                for marker in upsert_markers
            ]
        )
        key = changes_df.schema[DELETED].metadata["key"]
        changes_df = filter_fn(_filter_by_months(changes_df, months))
        if len(upsert_markers) > 1:
            changes_df = latest_per_key(changes_df, key, ["upsert"])
        return apply_changes(df, changes_df.select(*df.columns, DELETED), key)


def get_distinct_months(df: DataFrame, time: Column | str) -> Months:
    """Collect the distinct months of ``time``. The result is small: one value per calendar month."""
    (column,) = (times_df := df.select(time)).columns
    return {
        month
        for (month,) in times_df.select(month_start(times_df[column]))
        .distinct()
        .collect()
    }


def _filter_by_months(df: DataFrame, months: Months | None) -> DataFrame:
    if months is None or "month" not in df.columns:
        return df
    in_months = col("month").isin([month for month in months if month])
    return df.filter(in_months | col("month").isNull() if None in months else in_months)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse for intermediate results, scoped to the ``with`` block."""
    with working_folder(spark) as folder:
        yield Warehouse(spark, folder)
