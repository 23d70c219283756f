"""Tests for the number of rows that the jobs shuffle."""

import re
from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_reference_sql,
    make_lineage,
    create_session_with_conf,
    write_staging_table,
    write_table,
)
from tillhouse.contracts.retail import (
    CUSTOMERS,
    PRODUCTS,
    STAGED_TABLES,
    STORES,
    TRANSACTIONS,
)
from tillhouse.crosscheck import load_reference_sql
from tillhouse.models.recommendations import recommend
from tillhouse.operators import sieve
from tillhouse.operators.similarity import Rule, find_similar_groups
from tillhouse.plans import snapshots
from tillhouse.plans.daily import run_daily
from tillhouse.plans.marts import publish_star_schema
from tillhouse.plans.refresh import refresh_fact_increment
from tillhouse.plans.weather import recorded_source
from tillhouse.reports.deliveries import delivery_drift
from tillhouse.reports.integrity import invoice_reconciliation
from tillhouse.run import Run
from tillhouse.sources.plain import PlainTables
from tillhouse.sources.warehouse import Warehouse


def count_shuffled_rows(column: str, job: Callable[[], DataFrame]) -> int:
    """Count shuffled rows containing ``column`` across all DataFrames a job writes or returns."""
    counts = []

    def sum_shuffle_records(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node_type == "ShuffleExchangeExec" and column in plan.schema().fieldNames():
            return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    def record_shuffle_count(df: DataFrame) -> None:
        fresh_df = df.select("*")
        execution = fresh_df._jdf.queryExecution()
        if f"{column}#" in execution.optimizedPlan().toString():
            fresh_df.collect()
            counts.append(sum_shuffle_records(execution.executedPlan()))

    def instrument(write_method: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            record_shuffle_count(
                next(value for value in args if isinstance(value, DataFrame))
            )
            return write_method(*args, **kwargs)

        return wrapper

    write_methods = [
        (dataframe.DataFrame, "checkpoint"),
        (Warehouse, "replace"),
        (PlainTables, "keep"),
    ]
    with ExitStack() as patches:
        for cls, name in write_methods:
            patches.enter_context(
                mock.patch.object(cls, name, instrument(getattr(cls, name)))
            )
        record_shuffle_count(job())
    return sum(counts)


def test_text_variants_are_shuffled_only_for_oversized_blocks(spark):
    def find_groups(conf: dict) -> DataFrame:
        records = (
            create_session_with_conf(spark, conf)
            .range(200)
            .selectExpr(
                "id",
                "least(id div 2, 50) as town",
                "md5(string(id div 2)) || id % 2 as text",
            )
        )
        return find_similar_groups(
            records, "id", {"typo": Rule(same=("town",), near=("text",))}
        )

    assert count_shuffled_rows("_record", lambda: find_groups({})) == 200
    baseline = find_groups({}).toArrow()
    assert len(set(baseline["block"].to_pylist())) == 100
    assert_same_rows(find_groups(LARGE_DATA_CONF), baseline)


@pytest.fixture
def large(spark):
    """Return a session that treats every table as large."""
    conf = {
        sieve.PREFILTER_MIN_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session_with_conf(spark, conf)


@pytest.fixture
def sales(tmp_path) -> str:
    """Stage 1000 synthetic single-line invoices and a later batch that corrects ten of them."""
    sale = {"trn_line": "1", "str_id": "1", "trn_prd_id": "7", "trn_qty": "1"}
    lines = [
        sale
        | {
            "trn_invc_id": f"I{i}",
            "trn_date": f"2024-01-01 {i // 60:02}:{i % 60:02}:00",
        }
        for i in range(1000)
    ]
    lines += [
        line | make_lineage(9) | {"trn_line": "01", "trn_qty": "2"}
        for line in lines[:10]
    ]
    rows_by_table = {
        TRANSACTIONS: lines,
        STORES: [{"str_id": "1"}],
        PRODUCTS: [{"prd_id": "7"}],
    }
    for table in STAGED_TABLES:
        write_staging_table(tmp_path, table, rows_by_table.get(table, []))
    return str(tmp_path)


def assert_matches_reference_sql(query: Callable, session, location: str) -> None:
    assert_same_rows(
        query(session, location),
        run_reference_sql(load_reference_sql(query.__name__), location),
    )


def test_snapshot_shuffles_only_lines_with_multiple_versions(large, sales):
    assert (
        count_shuffled_rows(
            "trn_sku", lambda: snapshots.snapshot_transactions(large, sales)
        )
        == 10
    )


def test_line_fact_is_shuffled_once_for_all_dimension_joins(large, sales, tmp_path):
    write_staging_table(tmp_path, CUSTOMERS, [{"cstmr_id": "3"}])
    assert (
        count_shuffled_rows(
            "trn_crncy", lambda: publish_star_schema(large, sales).limit(0)
        )
        == 1000 + 10
    )


def test_daily_run_shuffles_full_rows_only_for_duplicate_keys(
    large, sales, lake, locations
):
    warehouse = Warehouse(large, sales)

    def run_job() -> DataFrame:
        weather = recorded_source(Warehouse(large, locations["empty"]))
        run_daily(lake, warehouse, warehouse, weather, Run(datetime(2024, 1, 10)))
        return warehouse.read("fact_sales_weather")

    assert count_shuffled_rows("trn_sku", run_job) == 10
    assert (
        warehouse.read("fact_sales_weather").agg({"quantity_total": "sum"}).first()[0]
        == 1010
    )


def test_refresh_shuffles_only_versions_of_changed_lines(large, sales):
    def run_refresh() -> DataFrame:
        return refresh_fact_increment(large, sales, datetime(2024, 1, 9))

    assert 0 < count_shuffled_rows("line", run_refresh) < 200


def test_prefiltering_does_not_change_refresh_results(spark, large, locations):
    baseline, prefiltered = (
        refresh_fact_increment(session, locations["messy"])
        for session in (spark, large)
    )
    assert_same_rows(prefiltered, baseline)


def test_recommendations_for_typical_customers_are_ranked_without_shuffle(large):
    purchases = large.range(300).selectExpr(
        "id as cstmr_id", "id % 7 as product_id", "'hats' as product_sub_category"
    )
    recommended = recommend(purchases, top=5)
    assert recommended.count() == 1500
    assert count_shuffled_rows("score", lambda: recommended) == 0


def test_invoices_are_aggregated_in_partitions_of_bounded_size(
    large, sales, monkeypatch
):
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 100)
    invoices = invoice_reconciliation(large, sales)
    assert count_shuffled_rows("trn_invc_id", lambda: invoices) == 1000 + 10
    partition_sizes = invoices.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 130


def test_key_hashes_are_compared_in_partitions_of_bounded_size(large, monkeypatch):
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 100)
    for num_rows, num_partitions in [(500, 6), (2000, 21)]:
        _, candidates_df = sieve.split_duplicate_candidates(
            large.range(num_rows).selectExpr("greatest(id, 1) id"), ["id"]
        )
        assert [row.id for row in candidates_df.collect()] == [1, 1]
        plan = candidates_df._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"hashpartitioning\(_hash#\d+L, (\d+)\)", plan)) == {
            str(num_partitions)
        }


def test_null_keys_are_excluded_from_hash_shuffle(large):
    df = large.range(1000).selectExpr(
        "if(id < 100, greatest(id, 1), null) invoice", "1 line"
    )
    unique_df, candidates_df = sieve.split_duplicate_candidates(df, ["invoice", "line"])
    assert count_shuffled_rows("_hash", lambda: candidates_df) == 100
    assert (unique_df.count(), candidates_df.count()) == (98, 902)
