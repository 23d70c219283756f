"""Spark session configuration and the shared directory for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task can aggregate this many narrow rows in memory, even if every grouping key is unique.
ROWS_PER_TASK = 400_000

# Static configs that can only be set at session startup.
START_SETTINGS = {
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead, since the jobs build wide plans and run many small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Performance tuning only; these never affect query results.
JOB_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per country, category and month in memory to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

# Streams accept arbitrarily late data, so their state must be stored off-heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = threading.Lock()


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the jobs. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map=START_SETTINGS | dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(spark, JOB_DEFAULTS)
    return spark


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STREAM_DEFAULTS`` while a stream starts and clones the session."""
    with _STREAM_START_LOCK:
        applied_keys = _apply_missing_defaults(spark, STREAM_DEFAULTS)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for any unset config keys and return those keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count for post-shuffle fan-out, which Spark would under-partition."""
    return max(spark.sparkContext.defaultParallelism, rows // rows_per_task + 1)


def repartition_by_row_count(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition up to ``max_rows`` rows by ``keys``, targeting ``ROWS_PER_TASK`` per partition.

    Intended for high-cardinality keys. By default, Spark partially aggregates a whole input split
    in memory before the shuffle, with little benefit, and uses a fixed partition count after it.
    """
    return rows.repartition(
        task_count(rows.sparkSession, max_rows, ROWS_PER_TASK), *keys
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so small tables don't wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
