"""Tests that computing exact product pair counts keeps shuffle volume low."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pytest

from tests.support import create_session_with_conf, write_staging_table
from tests.test_shuffle_volume import count_shuffled_rows
from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.reports.baskets import basket_pairs


@pytest.fixture
def session(spark):
    return create_session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def stage_sales(
    output_dir: Path, invoices: Mapping[str | None, Sequence[object]]
) -> str:
    line_items = [
        {
            "trn_invc_id": invoice_id,
            "trn_line": str(line_number),
            "trn_prd_id": None if product_id is None else str(product_id),
            "trn_type": "Sale",
        }
        for invoice_id, product_ids in invoices.items()
        for line_number, product_id in enumerate(product_ids)
    ]
    write_staging_table(output_dir, TRANSACTIONS, line_items)
    return str(output_dir)


def test_baskets_and_rare_pairs_are_shuffled_once(session, tmp_path):
    # Each product appears in three small baskets, and each of the 3000 pairs appears in only one.
    invoices = {
        f"I{i}": [(i + offset) % 1000 for offset in (0, 1, 3)] for i in range(1000)
    }
    data_dir = stage_sales(tmp_path, invoices | {"large": range(70)})
    assert (
        count_shuffled_rows("item_b", lambda: basket_pairs(session, data_dir)) <= 3000
    )
    assert (
        1000
        <= count_shuffled_rows("basket", lambda: basket_pairs(session, data_dir))
        < 2000
    )
