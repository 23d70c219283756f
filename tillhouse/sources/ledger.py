"""The load ledger: an audit table with one row per attempt to load a batch into a table."""

import secrets
import threading
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    shiftleft,
    timestamp_diff,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.lineage import batch_time
from tillhouse.operators.ordered import with_row_number
from tillhouse.run import Run, utc_now
from tillhouse.session import checkpointed
from tillhouse.sources.store import Store

LEDGER_TABLE = "audit_load_history"
SUCCESS = "success"
FAIL = "fail"
SOURCE_SYSTEM = "object_store"

LEDGER_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("run_id", StringType())
    .add("source_system", StringType())
    .add("dest_system", StringType())
    .add("source_name", StringType())
    .add("dest_name", StringType())
    .add("source_created_at", TimestampNTZType())
    .add("dest_created_at", TimestampNTZType())
    .add("duration", DoubleType())
    .add("record_count", LongType())
    .add("status", StringType())
    .add("message", StringType())
    .add("load_type", StringType())
    .add("created_at", TimestampNTZType())
)

_ATTEMPT_SCHEMA = (
    "dest_name string, source_name string, record_count long,"
    " started timestamp_ntz, ended timestamp_ntz, error string"
)

# Leaves 52 bits for the microsecond timestamp, which is enough until the year 2112.
_RANDOM_BITS = 11


class _TimestampAllocator:
    """Allocates ranges of microsecond timestamps that never overlap within this process."""

    def __init__(self):
        self._lock, self._free_from = threading.Lock(), 0

    def reserve(self, count: int) -> int:
        with self._lock:
            start_micros = max(self._free_from, time.time_ns() // 1000)
            self._free_from = start_micros + count
        return start_micros


_TIMESTAMP_ALLOCATOR = _TimestampAllocator()


@dataclass(frozen=True)
class LoadAttempt:
    """The result of loading one batch. ``error`` is ``None`` on success."""

    dest_name: str
    source_name: str
    record_count: int | None
    started: datetime
    ended: datetime
    error: str | None = None


def read_ledger(store: Store) -> DataFrame:
    """Read all ledger entries, or return an empty DataFrame if the ledger does not exist yet."""
    return store.read_or_empty(LEDGER_TABLE, LEDGER_SCHEMA)


def filter_successful_loads(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger entries for successful loads."""
    return ledger_df.filter(col("status") == SUCCESS)


def create_attempts_df(store: Store, attempts: Sequence[LoadAttempt]) -> DataFrame:
    """Convert load attempts to a DataFrame for ``build_ledger_entries``."""
    arrow_table = pa.Table.from_pylist([*map(asdict, attempts)])
    return store.spark.createDataFrame(arrow_table, _ATTEMPT_SCHEMA)


def build_ledger_entries(store: Store, attempts_df: DataFrame, run: Run) -> DataFrame:
    """Build ledger entries from rows with the ``LoadAttempt`` schema, one per table and batch.

    Each id is a microsecond timestamp, incremented per row, followed by random bits generated once
    per call. Ids therefore increase over time without writers reading the ledger or coordinating.
    """
    attempts_df = checkpointed(attempts_df)
    numbered_df = with_row_number(attempts_df, "tick", ["dest_name", "source_name"])
    id_micros = col("tick") + _TIMESTAMP_ALLOCATOR.reserve(attempts_df.count())
    success_message = format_string(
        "Loaded %s to %s successfully.", "source_name", "dest_name"
    )
    return numbered_df.select(
        (shiftleft(id_micros, _RANDOM_BITS) + secrets.randbits(_RANDOM_BITS)).alias(
            "id"
        ),
        lit(run.run_id).alias("run_id"),
        lit(SOURCE_SYSTEM).alias("source_system"),
        lit(store.system).alias("dest_system"),
        "source_name",
        "dest_name",
        batch_time(col("source_name")).alias("source_created_at"),
        col("ended").alias("dest_created_at"),
        (timestamp_diff("MICROSECOND", "started", "ended") / 1e6).alias("duration"),
        "record_count",
        when(col("error").isNull(), SUCCESS).otherwise(FAIL).alias("status"),
        coalesce("error", success_message).alias("message"),
        lit("append").alias("load_type"),
        timestamp_ntz_literal(utc_now()).alias("created_at"),
    )
