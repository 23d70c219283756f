"""Tests for the physical plan properties that the jobs rely on to scale."""

import io
import re
import threading
from contextlib import redirect_stdout
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.support import (
    create_df,
    make_lineage,
    create_session_with_conf,
    write_staging_table,
)
from tillhouse.contracts.retail import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.models.recommendations import recommend
from tillhouse.operators.components import build_star_edges, with_cluster
from tillhouse.operators.quality import count_violations
from tillhouse.plans.refresh import refresh_fact
from tillhouse.plans.serving import publish_fact, sales_fact
from tillhouse.plans.star import Star, open_star, open_store
from tillhouse.reports import baskets, deliveries, estimates, products, sales, weather
from tillhouse.session import JOB_DEFAULTS
from tillhouse.sources.warehouse import Warehouse

# Make AQE treat a few thousand rows with the same key as skew, and disable automatic broadcast joins.
EAGER_SKEW_SPLIT_CONF = JOB_DEFAULTS | {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2kb",
}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_fact_prunes_columns_not_needed_for_deduplication(spark, locations):
    plan = explain_plan(sales_fact(open_star(spark, locations["sales"])))
    (read_schema,) = re.findall(r"ReadSchema: .*trn_invc_id.*", plan)
    assert not re.search("emply_id|trn_sku|trn_invc_ttl|run_id", read_schema)
    assert "prd_desc_en" not in plan
    assert len(re.findall(r"row_number\(\), 1, Partial", plan)) == 4


def test_all_quality_rules_share_one_scan(spark, locations):
    df = open_store(spark, locations["sales"]).delivered(CUSTOMERS)
    assert explain_plan(count_violations(df, CUSTOMERS)).count("ReadSchema") == 1


def test_sampling_does_not_shuffle(spark, locations):
    assert "Exchange" not in explain_plan(
        estimates.sample_invoices(spark, locations["sales"])
    )


@pytest.mark.parametrize(
    "report",
    [
        baskets.basket_pairs,
        deliveries.drop_file_checks,
        products.cost_of_goods_as_of,
        sales.campaign_sales,
        sales.match_returns,
        weather.fill_weather_gaps,
        weather.weather_daily_rollup,
    ],
)
def test_range_lookups_and_parsing_avoid_nested_loop_joins_and_python_udfs(
    spark, locations, report
):
    plan = explain_plan(report(spark, locations["messy"]))
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)


def test_only_purchases_with_a_return_are_sorted(spark, locations):
    star = open_star(spark, locations["sales"])
    timelines = sales.return_timelines(star)
    assert "EqualTo(trn_type,Return)" in explain_plan(timelines)
    assert timelines.count() < star.sales("trn_line").count() / 4


def test_fact_is_never_shuffled_by_store_alone(spark, locations):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    plan = explain_plan(sales_fact(open_star(session, locations["sales"])))
    partition_keys = re.findall(
        r"Exchange\nInput .*sales_total.*\nArguments: hashpartitioning\((.*)", plan
    )
    assert len(partition_keys) == 2
    assert all("product_id" in key or "sale_day" in key for key in partition_keys)


def test_large_identity_cluster_triggers_skew_join(spark):
    ids = create_session_with_conf(spark, EAGER_SKEW_SPLIT_CONF).range(0, 9000, 1, 8)
    members = ids.withColumn("phone", expr("if(id % 3 = 0, 0, id div 3)"))
    roots = members.where("id > 0 and phone = 0").toDF("node", "root")
    for df in (
        build_star_edges(members, ["phone"], "id"),
        with_cluster(members, "id", roots),
    ):
        assert len(df.collect()) > 3000
        assert "skew=true" in explain_plan(df)


def test_top_ranked_products_use_broadcast_join(spark):
    purchases = (
        create_session_with_conf(spark, EAGER_SKEW_SPLIT_CONF)
        .range(3000)
        .selectExpr(
            "id as cstmr_id", "id % 7 as product_id", "'hats' as product_sub_category"
        )
    )
    recommended = recommend(purchases, top=5)
    assert len(recommended.collect()) == 15_000
    final_plan = (
        recommended._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(r"BroadcastHashJoin \[chart", final_plan)
    assert not re.search(r"SortMergeJoin.* \[chart", final_plan)


def test_refresh_prunes_unaffected_batch_and_month_partitions(
    spark, warehouse, tmp_path
):
    def load_batch(day: int, sold_at: str) -> None:
        line = {
            "trn_invc_id": sold_at,
            "str_id": "1",
            "trn_prd_id": "7",
            "trn_date": sold_at,
        }
        df = create_df(spark, TRANSACTIONS.staging_schema, [line | make_lineage(day)])
        warehouse.append_batches(TRANSACTIONS.staging_table, df)

    write_staging_table(
        tmp_path,
        STORES,
        [{"str_id": "1"}, {"str_id": "1", "str_name": "renamed"} | make_lineage(9)],
    )
    write_staging_table(tmp_path, PRODUCTS, [{"prd_id": "7"}])
    load_batch(1, "2023-12-31 10:00:00")
    publish_fact(Star(warehouse), warehouse)
    load_batch(9, "2024-01-08 10:00:00")

    plans = {}
    original_keep = Warehouse.keep
    stdout_lock = threading.Lock()

    def capture_plan(store, name, df):
        with stdout_lock:
            plans[name] = explain_plan(df)
        return original_keep(store, name, df)

    with mock.patch.object(Warehouse, "keep", capture_plan):
        assert refresh_fact(warehouse, warehouse, datetime(2024, 1, 9)).count() == 1
    assert re.search(r"PartitionFilters: \[.*month#\d+ = 2024-01-01", plans["old"])
    for name in ("lines", "members"):
        assert re.search(r"PartitionFilters: \[.*part#\d+ = 09a", plans[name])
