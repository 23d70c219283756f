"""Batch ID parsing and the lineage columns appended to every staged row."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace
from pyspark.sql.types import TimestampNTZType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.parsing import try_parse
from tillhouse.run import Run

# Batch IDs have the format <table>_yyyy-MM-dd_HH-mm-ss.
BATCH_SUFFIX_PATTERN = "_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})"


def extract_batch_id(path: Column, prefix: str) -> Column:
    """Extract the first batch ID with ``prefix`` from a path, or an empty string if none."""
    return regexp_extract(path, rf"\Q{prefix}\E{BATCH_SUFFIX_PATTERN}", 0)


def batch_time(batch_id: Column) -> Column:
    """Parse the timestamp in a batch ID, returning null if it is missing or invalid."""
    timestamp_str = regexp_replace(
        batch_id, rf"\A.*{BATCH_SUFFIX_PATTERN}\z", "$1 $2:$3:$4"
    )
    return try_parse(timestamp_str, TimestampNTZType())


def lineage_columns(run: Run, batch_id: Column) -> list[Column]:
    """Return ``created_at``, ``batch_id``, ``run_id`` and ``task_id`` for a run's staged rows."""
    return [
        timestamp_ntz_literal(run.time).alias("created_at"),
        batch_id.alias("batch_id"),
        lit(run.run_id).alias("run_id"),
        lit(run.task_id).alias("task_id"),
    ]
