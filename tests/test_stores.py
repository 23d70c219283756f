"""Tests for the Parquet warehouse, the JDBC store and the shared folder."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import isnull, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    failing,
    create_df,
    write_text_file,
    create_session_with_conf,
    write_table,
)
from tillhouse import session
from tillhouse.operators.changes import DELETED
from tillhouse.sources import warehouse as warehouse_module
from tillhouse.sources.database import Database, configured_database, embedded_database
from tillhouse.sources.folders import Folders
from tillhouse.sources.warehouse import Warehouse, working_tables

SCHEMA = "k int, v string"


@pytest.fixture(params=["warehouse", "database"])
def store(request, spark, warehouse):
    return warehouse if request.param == "warehouse" else embedded_database(spark)


def test_append_and_replace(spark, store):
    schema = StructType.fromDDL("k int, v string, seen timestamp_ntz")
    assert not store.exists("t")
    assert store.read_or_empty("t", schema).collect() == []

    rows = [
        (1, "", datetime(2024, 3, 10, 2, 30, 0, 5)),
        (2, None, None),
        (3, " é'" * 20_000, None),
    ]
    store.append("t", create_df(spark, schema, rows))
    store.append("t", create_df(spark, schema, rows[:1]))
    assert_same_rows(store.read("t"), rows + rows[:1])

    store.replace("t", store.read("t").filter("k > 1"))
    store.append("t", create_df(spark, schema, rows[:1]))
    store.replace("t", store.read("t").filter("k < 3"))
    assert_same_rows(store.read("t", schema), rows[:2])


def test_unreadable_table_raises_instead_of_reading_as_empty(
    spark, warehouse, tmp_path
):
    write_text_file(tmp_path, "t.parquet", "made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read_or_empty("t", StructType.fromDDL(SCHEMA)).collect()
    with pytest.raises(Exception, match="not found"):
        Database(spark, "jdbc:derby:memory:absent", "stg").exists("t")
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")


def test_jdbc_read_uses_multiple_partitions(spark):
    database = embedded_database(spark)
    database.append("t", spark.range(200))
    partition_counts = (
        database.read("t").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 4
        and sum(row["count"] for row in partition_counts) == 200
    )


def test_configured_database_supports_externally_created_table(spark):
    embedded_database(spark)
    url = "jdbc:derby:memory:elsewhere;create=true"
    create_df(spark, SCHEMA, [(1, "theirs")]).write.jdbc(url, "old.things")
    assert configured_database(spark) is None

    conf = {
        "spark.tillhouse.jdbc.url": url,
        "spark.tillhouse.jdbc.table.t": "old.things",
    }
    database = configured_database(create_session_with_conf(spark, conf))
    database.append("t", create_df(spark, SCHEMA, [(2, "ours")]))
    assert_same_rows(database.read("t"), [(1, "theirs"), (2, "ours")])
    assert_same_rows(database.read_ranges("t", "k", 0, 8), database.read("t"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", create_df(spark, SCHEMA, [(1, "old")]))
    new_df = create_df(spark, SCHEMA, [(1, "new")])
    with failing(Folders, "mark"):
        warehouse.replace("t", new_df)
    with failing(Folders, "mark"):
        warehouse.upsert("t", new_df, ["k"])
    assert_same_rows(warehouse.read("t"), [(1, "old")])

    warehouse.upsert("t", create_df(spark, SCHEMA, [(2, "other")]), ["k"])
    assert_same_rows(warehouse.read("t"), [(1, "old"), (2, "other")])


def test_upsert_results_are_consistent_across_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_AFTER_UPSERTS", 2)
    batches = [
        {1: "a", None: "b"},
        {None: "c", 2: "d"},
        {2: None, 1: "e"},
        {2: "f"},
        {None: None},
    ]
    expected = {}
    for i, batch in enumerate(batches):
        changes = create_df(spark, SCHEMA, batch.items()).withColumn(
            DELETED, isnull("v")
        )
        warehouse.upsert("t", changes, ["k"], f"step-{i}")
        expected = {key: value for key, value in (expected | batch).items() if value}

        assert warehouse.last_token("t") == f"step-{i}"
        assert dict(warehouse.read("t").collect()) == expected
        matched_df = warehouse.lookup(
            "t", StructType.fromDDL(SCHEMA), changes.select("k")
        )
        assert dict(matched_df.collect()) == {
            key: value for key, value in batch.items() if value
        }
    assert {path.name for path in (tmp_path / "t").iterdir()} == {"a", "b"}


def test_append_is_idempotent_per_token(spark, warehouse, tmp_path):
    write_text_file(
        tmp_path, "t/a/part=x/part-0.parquet", "made-up remains of a stopped try"
    )
    for token, value in [("x", "whole"), ("y", "other"), ("x", "replayed")]:
        warehouse.append("t", create_df(spark, SCHEMA, [(1, value)]), token)
    assert_same_rows(warehouse.read("t"), [(1, "whole"), (1, "other")])


def test_batch_retry_overwrites_only_its_previous_attempt(spark, store):
    schema = "batch_id string, v string"
    store.replace("t", create_df(spark, schema, [("old", "compacted")]))
    store.append_batches(
        "t", create_df(spark, schema, [("x_", "partial"), ("xy", "other")])
    )
    store.append_batches("t", create_df(spark, schema, [("x_", "whole")]))
    assert_same_rows(
        store.read("t"), [("old", "compacted"), ("x_", "whole"), ("xy", "other")]
    )


def test_month_partitioned_table_preserves_schema_and_null_date_rows(spark, warehouse):
    schema = "k int, day date"
    march = date(2024, 3, 1)
    april = date(2024, 4, 1)
    assert (
        warehouse.keep("t", create_df(spark, schema, []), by_month="day").count() == 0
    )
    assert warehouse.read("t", months=[march]).columns == ["k", "day"]

    warehouse.keep(
        "t",
        create_df(spark, schema, [(1, march), (2, april), (3, None)]),
        by_month="day",
    )
    warehouse.upsert(
        "t", create_df(spark, schema, [(4, march), (5, april)]), ["k"], by_month="day"
    )
    assert warehouse.read("t").count() == 5
    assert_same_rows(
        warehouse.read("t", months=[march, None]), [(1, march), (3, None), (4, march)]
    )


def test_opening_store_leaves_session_conf_unchanged(spark, tmp_path):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    Warehouse(new_session, str(tmp_path))
    with session.stream_defaults(new_session):
        assert session.STREAM_DEFAULTS.items() <= new_session.conf.getAll.items()
    assert new_session.conf.getAll == original_conf


def test_partitioned_export_preserves_all_columns(spark, warehouse, tmp_path):
    create_df(spark, SCHEMA, [(1, "a")]).write.partitionBy("k").parquet(
        f"{tmp_path}/t.parquet"
    )
    assert_same_rows(warehouse.read("t", StructType.fromDDL(SCHEMA)), [(1, "a")])


def test_trial_warehouse_leaves_base_unchanged(spark, tmp_path):
    write_table(tmp_path, "t", StructType.fromDDL(SCHEMA), [{"k": 1, "v": "base"}])
    trial = Warehouse.trial(spark, str(tmp_path))
    trial.append("t", create_df(spark, SCHEMA, [(2, "trial")]))
    assert_same_rows(trial.read("t"), [(1, "base"), (2, "trial")])
    assert_same_rows(trial.without_base().read("t"), [(2, "trial")])

    trial.replace("t", trial.read("t").filter("k = 1"))
    assert_same_rows(trial.read("t"), [(1, "base")])
    assert [path.name for path in tmp_path.iterdir()] == ["t.parquet"]


def test_working_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with working_tables(spark) as temp_store:
        assert temp_store.keep("t", spark.range(3)).count() == 3
        assert temp_store.location.startswith(session.shared_folder(spark))
    assert not Path(temp_store.location.removeprefix("file:")).exists()


def test_cluster_requires_configured_shared_folder():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert session.shared_folder(cluster_session) == "hdfs:///shared"
