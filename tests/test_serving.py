"""Tests for snapshots, the fact table, and the jobs that update or rewrite stored tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    failing,
    make_lineage,
    create_session_with_conf,
    write_staging_table,
    to_sorted_tuples,
)
from tillhouse.contracts.retail import (
    CUSTOMERS,
    DISCOUNTS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    WEATHER,
)
from tillhouse.plans import maintenance
from tillhouse.plans.refresh import refresh_fact, refresh_fact_increment
from tillhouse.plans.serving import FACT_TABLES, FACT_TOTALS, publish_fact, sales_fact
from tillhouse.plans.snapshots import merge_into_snapshot, rebuild_snapshots
from tillhouse.plans.star import Star
from tillhouse.sources.warehouse import Warehouse


def test_fact_matches_hand_computed_values(warehouse, tmp_path):
    store = {
        "str_id": "1",
        "str_emply_num": "50",
        "str_lat": "10.1234",
        "str_lon": "116.407450",
    }
    write_staging_table(tmp_path, STORES, [store])
    write_staging_table(tmp_path, PRODUCTS, [{"prd_id": "007"}])
    base_weather = {
        "weather_date": date(2024, 3, 15),
        "longitude": Decimal("116.407450"),
    }
    older = base_weather | {"latitude": Decimal("10.12344"), "temperature_avg": 99.0}
    newer = (
        base_weather
        | {"latitude": Decimal("10.12341"), "temperature_avg": 15.0}
        | make_lineage(2)
    )
    write_staging_table(tmp_path, WEATHER, [older, newer])
    columns = [
        "trn_invc_id",
        "trn_line",
        "str_id",
        "trn_date",
        "trn_qty",
        "trn_line_ttl",
    ]
    lines = [
        ("A", "1", "1", "2024-03-15 10:00:00", "1", "10.00"),
        ("A", "01", "1", "2024-03-15 10:00:00", "1", "10.00"),
        ("A", "2", "1", "2024-03-15 10:00:00", "2", "20.00"),
        ("B", "1", "1", "2024-03-15 11:00:00", "1", "5.00"),
        ("C", "1", "1", "2024-03-16 09:00:00", "1", "-10.00"),
        ("D", "1", "99", "2024-03-15 10:00:00", "1", "99.00"),
    ]
    write_staging_table(
        tmp_path,
        TRANSACTIONS,
        [dict(zip(columns, line), trn_prd_id="7") for line in lines],
    )

    def build_fact(grain):
        df = sales_fact(Star(warehouse), grain).filter("store_tier = 'Large'")
        return df.select("weather_date", "temperature_avg", *FACT_TOTALS)

    expected_by_time = [
        (datetime(2024, 3, 15, 10), 15.0, 30, 3, 1),
        (datetime(2024, 3, 15, 11), 15.0, 5, 1, 1),
        (datetime(2024, 3, 16, 9), None, -10, 1, 1),
    ]
    assert_same_rows(build_fact("time"), expected_by_time)
    expected_by_day = [
        (date(2024, 3, 15), 15.0, 35, 4, 2),
        (date(2024, 3, 16), None, -10, 1, 1),
    ]
    assert_same_rows(build_fact("day"), expected_by_day)


@pytest.mark.parametrize(
    "fault", [{"str_id": "2", "str_emply_num": "ten"}, {"str_id": "two"}]
)
def test_strict_snapshots_fail_only_on_invalid_current_records(
    warehouse, tmp_path, fault
):
    corrected = [
        {"str_id": "1", "str_emply_num": "ten"},
        {"str_id": "1"} | make_lineage(2),
    ]
    write_staging_table(tmp_path, STORES, corrected)
    rebuild_snapshots([STORES], warehouse, warehouse, strict=True)

    write_staging_table(tmp_path, STORES, [*corrected, fault])
    with pytest.raises(
        Exception, match="Unreadable stores.str_(emply_num: ten|id: two)"
    ):
        rebuild_snapshots([STORES], warehouse, warehouse, strict=True)
    assert [row.str_id for row in warehouse.snapshot(STORES).collect()] == [1]


def test_snapshot_merge_is_order_independent_and_idempotent(spark, locations):
    warehouse = Warehouse.trial(spark, locations["messy"])
    staged = warehouse.staged(CUSTOMERS)
    for batch_filter in ["day(created_at) >= 15", "day(created_at) < 15"]:
        assert (
            merge_into_snapshot(
                staged.filter(batch_filter), CUSTOMERS, warehouse
            ).count()
            > 0
        )
    assert merge_into_snapshot(staged, CUSTOMERS, warehouse).count() == 0
    assert_same_rows(warehouse.snapshot(CUSTOMERS), Star(warehouse).current(CUSTOMERS))


@pytest.mark.parametrize("tables", ["sales", "messy", "empty"])
def test_incremental_refresh_matches_diff_of_full_rebuilds(spark, locations, tables):
    def rebuild_fact(before: datetime | None) -> dict:
        rows = to_sorted_tuples(
            sales_fact(Star(Warehouse(spark, locations[tables]), before=before))
        )
        return {(row[0], row[1], row[5]): row for row in rows}

    old = rebuild_fact(datetime(2024, 3, 15))
    new = rebuild_fact(None)
    expected = [(*row, "delete") for key, row in old.items() if key not in new] + [
        (*row, "update" if key in old else "insert")
        for key, row in new.items()
        if old.get(key) != row
    ]
    assert_same_rows(refresh_fact_increment(spark, locations[tables]), expected)


def test_refresh_recovers_from_failure_and_matches_full_rebuild(spark, locations):
    warehouse = Warehouse.trial(
        create_session_with_conf(spark, LARGE_DATA_CONF), locations["messy"]
    )
    since = datetime(2024, 1, 1)
    publish_fact(Star(warehouse, before=since), warehouse)
    with failing(Warehouse, "upsert"):
        refresh_fact(warehouse, warehouse, since)
    assert refresh_fact(warehouse, warehouse, since).count() > 0
    assert refresh_fact(warehouse, warehouse, since).count() == 0
    assert_same_rows(warehouse.read(FACT_TABLES["time"]), sales_fact(Star(warehouse)))


@pytest.mark.parametrize(
    "table", [TRANSACTIONS, DISCOUNTS], ids=lambda table: table.name
)
def test_compaction_preserves_current_values_and_is_idempotent(spark, locations, table):
    warehouse = Warehouse.trial(spark, locations["messy"])
    before = to_sorted_tuples(Star(warehouse).current(table, *table.columns))
    states = [set(to_sorted_tuples(warehouse.staged(table)))]
    for _ in range(2):
        maintenance.compact(table, warehouse)
        states.append(set(to_sorted_tuples(warehouse.staged(table))))
    assert states[0] > states[1] == states[2]
    assert_same_rows(Star(warehouse).current(table, *table.columns), before)


def test_merge_rejects_table_with_rounded_key(warehouse):
    with pytest.raises(ValueError, match="rounded key"):
        merge_into_snapshot(warehouse.staged(WEATHER), WEATHER, warehouse)


def test_purge_retry_does_not_lose_or_duplicate_rows(spark, locations):
    warehouse = Warehouse.trial(spark, locations["messy"])
    before = to_sorted_tuples(warehouse.staged(TRANSACTIONS))
    with failing(
        Warehouse, "replace", lambda _, table, df: table == TRANSACTIONS.staging_table
    ):
        maintenance.purge_unconfirmed(TRANSACTIONS, warehouse)
    for _ in range(2):
        maintenance.purge_unconfirmed(TRANSACTIONS, warehouse)
        purged = maintenance.read_purged(TRANSACTIONS, warehouse)
        assert 0 < purged.count() < len(before)
        assert_same_rows(warehouse.staged(TRANSACTIONS).union(purged), before)
