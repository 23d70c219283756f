"""Helpers for building small tables and comparing results."""

import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import zip_longest
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.contracts import TableContract
from tillhouse.contracts.retail import SOURCE_TABLES
from tillhouse.operators.ordered import HOT_KEY_ROWS_SETTING

# Exercise large-data code paths on small inputs: disable auto-broadcast and lower the hot key threshold.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(schema, row_dicts), schema)


def write_table(
    output_dir: Path, name: str, schema: StructType, rows: Iterable[dict]
) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), output_dir / f"{name}.parquet")


def write_staging_table(
    output_dir: Path, contract: TableContract, rows: Iterable[dict]
) -> None:
    """Write a staging table, defaulting missing lineage columns to a load on 2024-01-01."""
    write_table(
        output_dir,
        contract.staging_table,
        contract.staging_schema,
        [make_lineage(1) | row for row in rows],
    )


def make_lineage(day: int, batch_suffix: str = "a") -> dict:
    """Return lineage column values for a load on the given day of January 2024."""
    return {
        "created_at": datetime(2024, 1, day),
        "batch_id": f"{day:02}{batch_suffix}",
        "run_id": "run",
        "task_id": "task",
    }


def run_reference_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first to tolerate floating-point noise."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance; other values must match exactly."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def write_text_file(output_dir: str | Path, name: str, content: str) -> None:
    path = Path(output_dir) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def read_file_contents(root_dir: str | Path) -> dict[str, str]:
    """Return the text of every file under ``root_dir``, keyed by relative path."""
    files = [path for path in Path(root_dir).rglob("*") if path.is_file()]
    return {
        str(path.relative_to(root_dir)): path.read_bytes().decode() for path in files
    }


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV text with Python's ``csv`` module and return its records, header first."""
    lines = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def conform_csv_records(content: str, contract: TableContract) -> list[tuple]:
    """Parse CSV text and return its records in the contract's column order."""
    header, *records = parse_csv_records(content) or [[]]
    row_dicts = [
        dict(reversed(list(zip_longest(header, record)))) for record in records
    ]
    return [
        tuple(row.get(field.header) or None for field in contract.fields)
        for row in row_dicts
    ]


def find_contract_for_file(file_name: str) -> TableContract | None:
    """Return the first source contract that matches a CSV file name, or None."""
    matches = [contract for contract in SOURCE_TABLES if contract.name in file_name]
    return matches[0] if matches and file_name.endswith(".csv") else None


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def expected_clusters(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Merge overlapping groups and map each id to the minimum id in its connected component."""
    clusters: list[set[int]] = []
    for group in map(set, groups):
        overlapping = [cluster for cluster in clusters if cluster & group]
        clusters = [cluster for cluster in clusters if not cluster & group] + [
            group.union(*overlapping)
        ]
    return {member: min(cluster) for cluster in clusters for member in cluster}


@contextmanager
def failing(
    target_class: type, name: str, should_fail: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to fail on calls matching ``should_fail``, and assert that the block raises that error."""
    original = getattr(target_class, name)

    def inject_failure(*args, **kwargs):
        if should_fail(*args):
            raise ConnectionError("made-up outage")
        return original(*args, **kwargs)

    with mock.patch.object(target_class, name, inject_failure), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield
