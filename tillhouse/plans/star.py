"""Star schema view of the current retail data, with the column names used by facts and reports."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import (
    DISCOUNTS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    WEATHER,
)
from tillhouse.functions.dates import month_start, timestamp_ntz_literal
from tillhouse.functions.retail import SALE, store_tier, total
from tillhouse.functions.weather import round_coordinate
from tillhouse.operators.sieve import should_prefilter
from tillhouse.operators.versions import current_rows, typed_columns
from tillhouse.session import checkpointed, repartition_by_row_count
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse

LOCATION_KEY = ["latitude", "longitude"]
SALE_LOCATION_DAY_KEY = ["sale_day", *LOCATION_KEY]
DAILY_WEATHER_COLUMNS = ["temperature_avg", "precipitation"]

# Maps each renamed or derived invoice line column to its staged source column and transform.
_LINE_COLUMNS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "store_id": ("str_id", col),
    "product_id": ("trn_prd_id", col),
    "currency": ("trn_crncy", col),
    "sale_day": ("trn_date", lambda name: col(name).cast("date")),
    "sale_month": ("trn_date", lambda name: month_start(col(name))),
}


def _derive_line_columns(
    read: Callable[[list[str]], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Derive ``columns``, calling ``read`` to load the typed source columns they require."""
    derivations = {name: _LINE_COLUMNS.get(name, (name, col)) for name in columns}
    sources = dict.fromkeys(source for source, _ in derivations.values())
    return read(list(sources)).select(
        *[derive(source).alias(name) for name, (source, derive) in derivations.items()]
    )


class LineStats(NamedTuple):
    """Distinct store-days and invoice line count for a set of files, reusable across jobs."""

    store_days: DataFrame
    lines: int
    files: frozenset[str]

    def covers(self, lines: DataFrame) -> bool:
        """Return whether ``lines`` reads the same files as these stats. False for a database."""
        return bool(self.files) and self.files == frozenset(lines.inputFiles())


class Star:
    """Star schema view over the current, typed rows of a store's tables.

    Rows are computed from staging on each use, optionally limited to loads ``before`` a given time.
    If ``snapshots`` is given, it is read instead, avoiding a deduplication shuffle in every report.
    A ``tally`` must cover the staged lines, and supplies their count and store-days without a scan.
    """

    def __init__(
        self,
        store: Store,
        snapshots: Store | None = None,
        before: datetime | None = None,
        tally: LineStats | None = None,
    ):
        if snapshots and before:
            raise ValueError("Stored snapshots cannot be read as of an earlier time.")
        self.store = store
        self._snapshots = snapshots
        self._before = before
        self._tally = tally

    def current(self, contract: TableContract, *columns: str) -> DataFrame:
        """Return a table's current rows. Defaults to all columns, including lineage."""
        if self._snapshots:
            return self._snapshots.snapshot(contract).select(list(columns) or "*")
        return current_rows(self.staged(contract), contract, columns or None)

    def staged(self, contract: TableContract) -> DataFrame:
        """Return all staged versions of a table's rows."""
        df = self.store.staged(contract)
        if self._before:
            return df.filter(col("created_at") < timestamp_ntz_literal(self._before))
        return df

    def lines(self, *columns: str) -> DataFrame:
        """Return current invoice lines of any type, with staged or ``_LINE_COLUMNS`` columns."""
        return _derive_line_columns(
            lambda sources: self.current(TRANSACTIONS, *sources), columns
        )

    def line_versions(self, *columns: str) -> DataFrame:
        """Return ``lines``, possibly including superseded versions. Requires only a scan."""
        if self._snapshots:
            return self.lines(*columns)
        staged = self.staged(TRANSACTIONS)
        return _derive_line_columns(
            lambda sources: staged.select(*typed_columns(TRANSACTIONS, sources)),
            columns,
        )

    def has_many_lines(self) -> bool:
        """Return whether the lines are file-backed and large enough to justify an upfront count."""
        return should_prefilter(self._stored_lines())

    def gather_lines(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Repartition large inputs by ``keys`` into bounded partitions that later steps reuse."""
        if not self.has_many_lines():
            return lines
        max_rows = self._tally.lines if self._tally else self._stored_lines().count()
        return repartition_by_row_count(lines, max_rows, *keys)

    def sales(self, *columns: str) -> DataFrame:
        """Return ``lines`` filtered to sale transactions."""
        return (
            self.lines("trn_type", *columns)
            .filter(col("trn_type") == SALE)
            .select(*columns)
        )

    def store_days(self) -> DataFrame:
        """Return distinct ``store_id`` and ``sale_day`` pairs, possibly including stale ones.

        Superseded line versions are not filtered out, so only two columns are scanned.
        """
        if self._tally:
            return self._tally.store_days
        return self.line_versions("store_id", "sale_day").distinct()

    def tally_lines(self) -> LineStats:
        """Compute ``store_days`` and the ``line_versions`` row count in a single scan."""
        versions = self.line_versions("store_id", "sale_day")
        daily_counts = checkpointed(versions.groupBy("store_id", "sale_day").count())
        (line_count,) = daily_counts.agg(total(col("count"))).first()
        return LineStats(
            daily_counts.drop("count"), line_count, frozenset(versions.inputFiles())
        )

    def stores(self) -> DataFrame:
        """Return stores with their tier and rounded coordinates."""
        required_columns = (
            "str_id",
            "str_cntry",
            "str_city",
            "str_emply_num",
            "str_lat",
            "str_lon",
        )
        return self.current(STORES, *required_columns).select(
            col("str_id").alias("store_id"),
            col("str_city").alias("store_city"),
            col("str_cntry").alias("store_country"),
            store_tier(col("str_emply_num")).alias("store_tier"),
            col("str_emply_num").alias("employees"),
            round_coordinate(col("str_lat")).alias("latitude"),
            round_coordinate(col("str_lon")).alias("longitude"),
        )

    def products(self, *extra_columns: str) -> DataFrame:
        """Return products with their category, sub-category and any staged ``extra_columns``."""
        return self.current(
            PRODUCTS, "prd_id", "prd_ctgry", "prd_sub_ctgry", *extra_columns
        ).select(
            col("prd_id").alias("product_id"),
            col("prd_ctgry").alias("product_category"),
            col("prd_sub_ctgry").alias("product_sub_category"),
            *extra_columns,
        )

    def campaigns(self) -> DataFrame:
        """Return deduplicated discount campaigns."""
        return self.current(DISCOUNTS, *DISCOUNTS.columns)

    def weather(self) -> DataFrame:
        """Return one row of temperature and precipitation per day and rounded location."""
        return self.current(
            WEATHER, "weather_date", *LOCATION_KEY, *DAILY_WEATHER_COLUMNS
        ).select(
            col("weather_date").alias("sale_day"),
            *[round_coordinate(col(name)).alias(name) for name in LOCATION_KEY],
            *DAILY_WEATHER_COLUMNS,
        )

    def with_weather(self, df: DataFrame) -> DataFrame:
        """Left join weather on sale day and location; unmatched rows get nulls."""
        return df.join(self.weather(), SALE_LOCATION_DAY_KEY, "left")

    def _stored_lines(self) -> DataFrame:
        return (
            self.current(TRANSACTIONS) if self._snapshots else self.staged(TRANSACTIONS)
        )


Source = str | Store | Star


def open_star(spark: SparkSession, source: Source) -> Star:
    """Return ``source`` if it is a ``Star``, or build one from a store or warehouse location."""
    if isinstance(source, Star):
        return source
    return Star(source if isinstance(source, Store) else Warehouse(spark, source))


def open_store(spark: SparkSession, source: Source) -> Store:
    """Return the source's underlying store, for reports that need more than current rows."""
    return open_star(spark, source).store
