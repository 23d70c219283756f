"""Read and write relational database tables over JDBC."""

import re
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from tillhouse.session import checkpointed, is_single_process
from tillhouse.sources.store import Store

SETTINGS_PREFIX = "spark.tillhouse.jdbc."
DEFAULT_SCHEMA = "stg"
DEFAULT_CONNECTIONS = 8

# Uniformly distributed partition column for parallel reads, added to every table created here.
SHARD_COLUMN = "row_shard"
NUM_SHARDS = 1024

# SQLSTATE codes for a missing table or schema: PostgreSQL, then Derby, then MySQL and H2.
_MISSING_TABLE_STATES = {"42P01", "3F000", "42X05", "42Y07", "42S02"}

_BATCHES_PER_DELETE = 100
_CREATE_LOCK = threading.Lock()


class Database(Store):
    """A store backed by one database schema, which must be reachable from every executor.

    ``properties`` are Spark JDBC options such as ``user`` and ``password``. ``connections`` limits
    the concurrent connections per read or write. ``table_names`` maps logical table names to fully
    qualified names where they differ, such as ``{"stg_stores": "stg.stores"}``.

    Reloading a batch deletes its existing rows first. Each task commits independently, however, so
    a task that fails just after committing can leave duplicates. Snapshots ignore them, and
    compaction removes them.
    """

    system = "database"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        table_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self._schema = schema
        self._table_names = dict(table_names or {})
        self._connections = connections
        self._options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }

    def exists(self, name: str) -> bool:
        return self._columns(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table in parallel. External tables with no shard column use one connection."""
        df = self._reader(name).load()
        if SHARD_COLUMN in df.columns:
            df = self.read_ranges(name, SHARD_COLUMN, 0, NUM_SHARDS).drop(SHARD_COLUMN)
        if schema is None:
            return df
        return df.select(*[col(field.name).cast(field.dataType) for field in schema])

    def read_ranges(
        self, name: str, column: str, lower: int | str, upper: int | str
    ) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on a numeric or date/time column."""
        return self._reader(name).load(
            partitionColumn=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self._connections,
        )

    def append(self, name: str, df: DataFrame) -> None:
        columns = self._columns(name)
        self._write(
            name,
            _add_shard_column(df) if columns is None or SHARD_COLUMN in columns else df,
            "append",
        )

    def append_batches(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            batches = df.select("batch_id").distinct().toLocalIterator()
            for chunk in batched(batches, _BATCHES_PER_DELETE):
                # Some databases support LIKE but not equality on their long text type.
                predicates = [f"{self._quoted('batch_id')} LIKE ? ESCAPE '!'"] * len(
                    chunk
                )
                self._execute(
                    f"DELETE FROM {self._full_name(name)} WHERE {' OR '.join(predicates)}",
                    *[re.sub("[!%_]", r"!\g<0>", row.batch_id) for row in chunk],
                )
        self.append(name, df)

    def append_numbered(self, name: str, df: DataFrame) -> None:
        """Append with generated IDs, or input IDs if the existing ``id`` is not auto-increment."""
        table = self._full_name(name)
        id_column = self._quoted("id")
        with _CREATE_LOCK:
            if not self.exists(name):
                self.append(name, df.drop("id").limit(0))
            if "id" not in map(str.lower, self._columns(name)):
                identity_ddl = "BIGINT GENERATED BY DEFAULT AS IDENTITY"
                self._execute(
                    f"ALTER TABLE {table} ADD COLUMN {id_column} {identity_ddl}"
                )
        with self._statement(
            f"SELECT {id_column} FROM {table} WHERE 1 = 0"
        ) as statement:
            is_auto_increment = (
                statement.executeQuery().getMetaData().isAutoIncrement(1)
            )
        self.append(name, df.drop("id") if is_auto_increment else df)

    def replace(self, name: str, df: DataFrame, *, by_month: str | None = None) -> None:
        """Overwrite a table, materializing ``df`` before the old table is dropped."""
        self._write(name, _add_shard_column(checkpointed(df)), "overwrite")

    def _full_name(self, name: str) -> str:
        return self._table_names.get(name, f"{self._schema}.{name}")

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    @contextmanager
    def _statement(self, sql: str) -> Iterator:
        """Yield a prepared statement on a connection from Spark's JDBC connection factory."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            self._options | {"dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            with closing(connection.prepareStatement(sql)) as statement:
                yield statement

    def _execute(self, sql: str, *params: str) -> None:
        with self._statement(sql) as statement:
            for position, value in enumerate(params, start=1):
                statement.setString(position, value)
            statement.execute()

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        writer = df.repartition(self._connections).write.format("jdbc").mode(mode)
        writer.options(**self._options).save(dbtable=self._full_name(name))

    def _reader(self, name: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**self._options)
        return reader.option("dbtable", self._full_name(name))

    def _columns(self, name: str) -> list[str] | None:
        """Return the table's column names, or ``None`` if the database reports it as missing."""
        try:
            return self._reader(name).load().columns
        except (Py4JJavaError, PySparkException) as error:
            if _get_sql_states(error) & _MISSING_TABLE_STATES:
                return None
            raise


def configured_database(
    spark: SparkSession, schema: str | None = None
) -> Database | None:
    """Build a ``Database`` from ``spark.tillhouse.jdbc.*``, or return ``None`` if ``url`` is unset.

    ``schema``, ``connections`` and ``table.<name>`` map to the arguments of ``Database``. All other
    settings are passed through as JDBC options.
    """
    options = _get_settings_with_prefix(SETTINGS_PREFIX, spark.conf.getAll)
    url = options.pop("url", None)
    default_schema = options.pop("schema", DEFAULT_SCHEMA)
    if url is None:
        return None
    connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
    table_names = {
        name: options.pop(f"table.{name}")
        for name in _get_settings_with_prefix("table.", options)
    }
    return Database(
        spark, url, schema or default_schema, options, connections, table_names
    )


def embedded_database(spark: SparkSession) -> Database:
    """Create a process-local, in-memory Derby database for trial runs and tests."""
    if not is_single_process(spark):
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    url = f"jdbc:derby:memory:tillhouse_{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown: Spark stores strings as CLOBs, which Derby cannot compare.
    return Database(
        spark, url, DEFAULT_SCHEMA, {"pushDownPredicate": "false"}, connections=4
    )


def _get_settings_with_prefix(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key[len(prefix) :]: settings[key] for key in settings if key.startswith(prefix)
    }


def _add_shard_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        SHARD_COLUMN, pmod(F.hash(monotonically_increasing_id()), lit(NUM_SHARDS))
    )


def _get_sql_states(error: Exception) -> set[str]:
    """Return the SQLSTATE codes of all database errors in the exception's cause chain."""
    states = set()
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states
