"""Test that sketch estimates and samples stay within their stated error bounds."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_data_dir,
    run_reference_sql,
    write_staging_table,
    read_table_rows,
    to_sorted_tuples,
)
from tillhouse.contracts.retail import STAGED_TABLES, TRANSACTIONS, WATCHED_TABLES
from tillhouse.operators import profile
from tillhouse.reports import estimates


@pytest.fixture(params=["sales", "messy", "empty"])
def location(request, locations, many_files) -> str:
    return many_files if request.param == "sales" else locations[request.param]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    """Partition the largest generated dataset, chosen because sketches are exact at low cardinality."""
    output_dir = tmp_path_factory.mktemp("many_files")
    for table in STAGED_TABLES:
        file_name = f"{table.staging_table}.parquet"
        arrow_table = pq.read_table(f"{get_data_dir('sf0.1')}/{file_name}")
        pq.write_to_dataset(
            arrow_table,
            output_dir / file_name,
            max_rows_per_file=50_000,
            row_group_size=50_000,
        )
    return str(output_dir)


@pytest.fixture(autouse=True)
def merge_in_two_steps(monkeypatch):
    monkeypatch.setattr(profile, "PARTITIONS_PER_MERGE", 1)


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_distinct_counts_are_within_tolerance(spark, location):
    report = estimates.approx_uniqueness_check(spark, location).collect()
    assert len(report) == sum(len(table.columns) for table in WATCHED_TABLES)
    for table, column, non_null_count, distinct_count, duplicate_count in report:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM stg_{table}"
        ((exact_non_null, exact_distinct),) = to_sorted_tuples(
            run_reference_sql(sql, location)
        )
        assert non_null_count == exact_non_null and close(
            distinct_count, exact_distinct
        )
        assert duplicate_count == non_null_count - distinct_count >= 0


def test_sample_keeps_whole_invoices_and_is_uniform_across_strata(spark, locations):
    rows = read_table_rows(locations["sales"], "stg_transactions")
    sampled_rows = (
        estimates.sample_invoices(spark, locations["sales"]).toArrow().to_pylist()
    )
    sampled_ids = {row["trn_invc_id"] for row in sampled_rows}
    assert None not in sampled_ids
    assert sampled_rows == [row for row in rows if row["trn_invc_id"] in sampled_ids]

    strata = defaultdict(set)
    for row in rows:
        for stratum in (
            "all",
            ("store", row["str_id"]),
            ("month", row["created_at"].month),
        ):
            strata[stratum].add(row["trn_invc_id"])
    for invoice_ids in strata.values():
        assert abs(
            len(invoice_ids & sampled_ids) - 0.05 * len(invoice_ids)
        ) <= 3 + math.sqrt(len(invoice_ids))


def test_sample_depends_only_on_invoice_id_and_seed(spark, tmp_path):
    def get_sampled_ids(invoice_ids: range, seed: int) -> set[int]:
        write_staging_table(
            tmp_path,
            TRANSACTIONS,
            [{"trn_invc_id": str(number)} for number in invoice_ids] + [{}],
        )
        sample_df = estimates.sample_invoices(
            spark, str(tmp_path), share=0.5, seed=seed
        )
        return {int(row.trn_invc_id) for row in sample_df.collect()}

    baseline_ids = get_sampled_ids(range(100), seed=1)
    assert get_sampled_ids(range(199, -1, -1), seed=1) & set(range(100)) == baseline_ids
    assert get_sampled_ids(range(100), seed=2) != baseline_ids


def test_rejects_min_share_below_sketch_error(spark, locations):
    with pytest.raises(ValueError, match="lost in the sketch's error"):
        estimates.approx_dominant_ids(spark, locations["empty"], min_share=0.00001)
