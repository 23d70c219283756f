"""List, read, copy and move files on the executors, using a DataFrame with one row per file.

All operations are idempotent, so task retries are safe.
"""

import io
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.contracts import TableContract
from tillhouse.session import checkpointed, force_evaluation
from tillhouse.sources.csv_cuts import (
    SCAN_SCHEMA,
    align_to_record_boundaries,
    read_header,
    scan_range,
)
from tillhouse.sources.filesystems import FileSystems
from tillhouse.sources.folders import Folders

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SIZE_BYTES = 4 << 20
BYTES_PER_TASK = 128 << 20

_LISTING_SCHEMA = (
    "path string, name string, length long, modified long, is_folder boolean"
)


def match_table_name(name: Column, contracts: Sequence[TableContract]) -> Column:
    """Return the first table whose prefix appears in a ``.csv`` file name, or null if unmatched."""
    matches = [
        when(name.contains(contract.prefix), contract.name) for contract in contracts
    ]
    return when(name.endswith(".csv"), coalesce(*matches))


def assign_files_to_tables(
    files_df: DataFrame, contracts: Sequence[TableContract]
) -> DataFrame:
    """Add ``table_name`` to a file listing and drop files that match no table."""
    table_name = match_table_name(substring_index("name", "/", -1), contracts)
    return files_df.withColumn("table_name", table_name).where(
        col("table_name").isNotNull()
    )


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list files with ``path``, relative ``name``, ``length`` and ``modified`` time.

    A missing directory is treated as empty. Unlike Spark's built-in file sources, this includes
    empty files and files whose names start with a dot or an underscore.
    """
    paths = [*map(Folders(spark).qualified, folders)]
    roots_df = spark.range(0, 1, 1, 1).select(explode(lit(paths)).alias("path"))
    top_level_df = _on_executors(
        roots_df, partial(_list_entries, name="", recursive=False), _LISTING_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(spark.sparkContext.defaultParallelism)
    return (
        _on_executors(repartitioned_df, _list_files_recursively, _LISTING_SCHEMA)
        .where("not is_folder")
        .drop("is_folder")
    )


class FileSet:
    """A snapshot of a file listing, so that a job archives exactly the files it read."""

    def __init__(self, files_df: DataFrame):
        self._cores = files_df.sparkSession.sparkContext.defaultParallelism
        self.files = checkpointed(files_df.repartition(self._cores))

    def copy_to(self, target: Column) -> None:
        """Copy each file to its ``target`` URI, where it becomes visible only once complete."""
        self._transfer(_copy_file, target)

    def move_to(self, target: Column) -> None:
        """Move each file to its ``target`` URI, skipping files modified since they were listed."""
        self._transfer(_move_file, target, "modified")

    def csv_pieces(self, split_bytes: int = SPLIT_SIZE_BYTES) -> DataFrame:
        """Read the files as ``table_name``, ``name`` and CSV ``content`` of about ``split_bytes``.

        Large files are split at record boundaries and the header is prepended to each split, so a
        parallel read produces the same records as reading the whole file.
        """
        last_byte = greatest(col("length") - 1, lit(0))
        ranges_df = (
            self.files.select("table_name", "name", "path", "length")
            .withColumn("start", explode(sequence(lit(0), last_byte, lit(split_bytes))))
            .withColumn("end", least(col("start") + split_bytes, "length"))
        )
        total_bytes, max_file_bytes = self.files.agg(
            F.sum("length"), F.max("length")
        ).first()
        num_partitions = max(self._cores, (total_bytes or 0) // BYTES_PER_TASK)
        if (max_file_bytes or 0) > split_bytes:
            needs_split = col("length") > split_bytes
            scan_ddl = f"{ranges_df.schema.toDDL()}, {SCAN_SCHEMA}"
            scanned_df = _on_executors(
                ranges_df.where(needs_split).repartition(num_partitions),
                _scan_byte_range,
                scan_ddl,
            )
            ranges_df = ranges_df.where(~needs_split).union(
                align_to_record_boundaries(scanned_df).select(ranges_df.columns)
            )
        output_ddl = "table_name string, name string, content string"
        ranges_df = ranges_df.drop("length").repartition(num_partitions)
        return _on_executors(ranges_df, _read_split, output_ddl, batch_rows=8)

    def _transfer(
        self, step: Callable[..., Iterator[dict]], target: Column, *extra_cols: str
    ) -> None:
        """Run ``step`` for every file whose target is not null."""
        transfers_df = self.files.select(
            "path", target.alias("target"), *extra_cols
        ).dropna(subset=["target"])
        force_evaluation(_on_executors(transfers_df, step, "target string"))


def _on_executors(
    rows: DataFrame,
    step: Callable[..., Iterator[dict]],
    columns: str,
    batch_rows: int = 1000,
) -> DataFrame:
    """Flat-map ``step`` over ``rows``, passing ``systems`` and each row's columns as kwargs."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    process_row = partial(step, systems=FileSystems(rows.sparkSession))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in process_row(**row)
        )
        for chunk in batched(results, batch_rows):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _list_entries(
    systems: FileSystems, path: str, name: str, recursive: bool
) -> Iterator[dict]:
    filesystem, base_dir = systems.locate(path)
    selector = fs.FileSelector(base_dir, allow_not_found=True, recursive=recursive)
    for entry in filesystem.get_file_info(selector):
        relative_path = entry.path.removeprefix(base_dir).lstrip("/")
        yield {
            "path": f"{path.rstrip('/')}/{relative_path}",
            "name": f"{name}/{relative_path}".lstrip("/"),
            "length": entry.size,
            "modified": entry.mtime_ns,
            "is_folder": not entry.is_file,
        }


def _list_files_recursively(systems: FileSystems, **entry) -> Iterator[dict]:
    if entry["is_folder"]:
        yield from _list_entries(systems, entry["path"], entry["name"], recursive=True)
    else:
        yield entry


def _copy_file(systems: FileSystems, path: str, target: str) -> Iterator[dict]:
    (source_fs, source_path), (target_fs, target_path) = systems.locate(
        path
    ), systems.locate(target)
    target_dir = target_path.rpartition("/")[0]
    target_fs.create_dir(target_dir)
    temp_path = f"{target_dir}/{uuid.uuid4().hex}.copying"
    fs.copy_files(source_path, temp_path, source_fs, target_fs)
    target_fs.move(temp_path, target_path)
    yield {"target": target}


def _move_file(
    systems: FileSystems, path: str, target: str, modified: int
) -> Iterator[dict]:
    (source_fs, source_path), (target_fs, target_path) = systems.locate(
        path
    ), systems.locate(target)
    if source_fs.type_name != target_fs.type_name:
        raise ValueError(
            f"Cannot move {path} to {target}, which is another kind of file system."
        )
    if source_fs.get_file_info(source_path).mtime_ns == modified:
        target_fs.create_dir(target_path.rpartition("/")[0])
        target_fs.move(source_path, target_path)
    yield {"target": target}


def _scan_byte_range(systems: FileSystems, **byte_range) -> Iterator[dict]:
    with io.BufferedReader(systems.open(byte_range["path"]), 1 << 16) as file:
        yield byte_range | scan_range(file, byte_range["start"], byte_range["end"])


def _read_split(
    systems: FileSystems, table_name: str, name: str, path: str, start: int, end: int
) -> Iterator[dict]:
    with io.BufferedReader(systems.open(path), 1 << 16) as file:
        header = read_header(file)[:start] if start else b""
        file.seek(start)
        content = (header + file.read(end - start)).decode("utf-8", errors="replace")
    yield {"table_name": table_name, "name": name, "content": content}
