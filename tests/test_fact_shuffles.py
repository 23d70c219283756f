"""Test that the large-input fact build shuffles transactions once and preserves all rows."""

import pytest

from tests.support import create_session_with_conf, write_staging_table
from tests.test_shuffle_volume import count_shuffled_rows
from tillhouse.contracts.retail import PRODUCTS, STORES, TRANSACTIONS, WEATHER
from tillhouse.operators import sieve
from tillhouse.plans.serving import sales_fact
from tillhouse.plans.snapshots import rebuild_snapshots
from tillhouse.plans.star import Star
from tillhouse.sources.warehouse import Warehouse

LARGE_JOIN_CONF = {
    sieve.PREFILTER_MIN_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_sales_fact_shuffles_transactions_once(spark, tmp_path):
    sale = {"trn_line": "1", "str_id": "1", "trn_prd_id": "7"}
    timestamps = [f"2024-01-{day:02} 10:00:00" for day in range(1, 30)] + [None]
    transactions = [
        sale | {"trn_invc_id": f"I{i}", "trn_date": ts}
        for i, ts in enumerate(timestamps)
    ]
    write_staging_table(tmp_path, TRANSACTIONS, transactions)
    write_staging_table(tmp_path, STORES, [{"str_id": "1"}])
    write_staging_table(tmp_path, PRODUCTS, [{"prd_id": "7"}])
    warehouse = Warehouse(
        create_session_with_conf(spark, LARGE_JOIN_CONF), str(tmp_path)
    )
    rebuild_snapshots([TRANSACTIONS, STORES, PRODUCTS, WEATHER], warehouse, warehouse)

    fact_df = sales_fact(Star(warehouse, snapshots=warehouse))
    assert count_shuffled_rows("product_id", lambda: fact_df) == 30
    assert fact_df.count() == 30
