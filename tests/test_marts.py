"""Test the published star schema as read by external tools that do not use this library."""

from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_lineage,
    create_session_with_conf,
    write_staging_table,
    to_sorted_tuples,
)
from tillhouse import cli
from tillhouse.contracts.retail import (
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
)
from tillhouse.operators.history import validity_periods
from tillhouse.plans.marts import DIMENSIONS, LINE_FACT, publish_star_schema
from tillhouse.plans.star import open_star


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_fact_rows_reference_dimension_version_valid_at_transaction_time(
    spark, locations, tables
):
    star = open_star(spark, locations[tables])
    transactions_by_key = {row[:2]: row for row in star.current(TRANSACTIONS).collect()}
    session = create_session_with_conf(
        spark, LARGE_DATA_CONF if tables == "messy" else {}
    )
    fact_rows = publish_star_schema(session, locations[tables]).collect()
    assert (
        len(fact_rows)
        == len(transactions_by_key)
        == len({row[:2] for row in fact_rows})
    )

    for name, (contract, foreign_key) in DIMENSIONS.items():
        valid_from_by_id, key_period_pairs, (natural_key,) = (
            defaultdict(list),
            set(),
            contract.key,
        )
        for period in validity_periods(star.staged(contract), contract).collect():
            valid_from_by_id[period[natural_key]].append(period.valid_from)
        for row in fact_rows:
            transaction = transactions_by_key[row[:2]]
            starts = valid_from_by_id[transaction[foreign_key]]
            prior_starts = [
                start
                for start in starts
                if transaction.trn_date and start <= transaction.trn_date
            ]
            period = (
                (transaction[foreign_key], max(prior_starts, default=min(starts)))
                if starts
                else (None, None)
            )
            assert (row[natural_key], row[f"{name}_from"]) == period
            key_period_pairs.add((row[f"{name}_key"], period))
        assert (
            len(key_period_pairs)
            == len(dict(key_period_pairs))
            == len({period for _, period in key_period_pairs})
        )


def test_republishing_to_same_path_is_idempotent(spark, tmp_path):
    store_versions = [
        {"str_id": "1", "str_city": "Oslo"},
        {"str_id": "1", "str_city": "Bergen"} | make_lineage(9),
    ]
    sale = {
        "trn_invc_id": "A",
        "str_id": "1",
        "trn_prd_id": "7",
        "trn_date": "2024-01-09 00:00:00",
    }
    for table, rows in {
        STORES: store_versions,
        PRODUCTS: [{"prd_id": "7"}],
        TRANSACTIONS: [sale],
    }.items():
        write_staging_table(tmp_path, table, rows)
    for table in (CUSTOMERS, EMPLOYEES):
        write_staging_table(tmp_path, table, [])
    for _ in range(2):
        cli.main(
            ["publish-star", "--staging", str(tmp_path), "--output", f"{tmp_path}/mart"]
        )

    tables = {
        folder.name: pq.read_table(folder) for folder in (tmp_path / "mart").iterdir()
    }
    expected_counts = {
        "dim_customer": 1,
        "dim_employee": 1,
        "dim_product": 2,
        "dim_store": 3,
    }
    expected_counts |= {"dim_date": 10_958, "fact_sales_weather": 1, LINE_FACT: 1}
    assert {name: len(table) for name, table in tables.items()} == expected_counts
    foreign_keys = tables[LINE_FACT].select(["store_key", "customer_key", "date_key"])
    assert_same_rows(foreign_keys, [(2, 0, 20240109)])
    stores = tables["dim_store"].select(["store_key", "str_city", "valid_from"])
    assert (2, "Bergen", datetime(2024, 1, 9)) in to_sorted_tuples(stores)
