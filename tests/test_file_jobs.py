"""Test landing, cleaning and loading, including failure recovery. All personal data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import (
    assert_same_rows,
    parse_csv_records,
    failing,
    read_file_contents,
    create_df,
    find_contract_for_file,
    write_text_file,
    create_session_with_conf,
    read_table_rows,
)
from tillhouse.contracts.retail import (
    CUSTOMERS,
    SOURCE_TABLES,
    EMPLOYEES,
    STORES,
    TRANSACTIONS,
)
from tillhouse.plans.cleaning import (
    QUALITY_REPORT,
    clean_raw_files,
    quarantine,
    read_cleaned_batch,
)
from tillhouse.plans.file_loads import load_batch_outcomes, load_files
from tillhouse.plans.landing import land_files
from tillhouse.plans.loading import LoadFailed, load_batches
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.database import embedded_database
from tillhouse.sources.files import FileSet, list_files
from tillhouse.sources.folders import Folders
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import (
    LEDGER_TABLE,
    LoadAttempt,
    create_attempts_df,
    build_ledger_entries,
    read_ledger,
)
from tillhouse.sources.warehouse import Warehouse

RUN = Run(datetime(2024, 5, 15), "nightly", "step")
NEXT_RUN = Run(datetime(2024, 5, 16))
EMPLOYEE_BATCHES = ["employees_2024-05-01_00-00-00", "employees_2024-05-02_03-04-05"]
STORE_BATCH = "stores_2024-05-01_00-00-00"


def read_landed_files(lake: Lake) -> list[tuple[str, str]]:
    return sorted(
        (name.split("/")[1], text)
        for name, text in read_file_contents(lake.raw).items()
    )


def write_cleaned_batches(lake: Lake) -> None:
    header = ",".join(EMPLOYEES.columns)
    write_text_file(
        lake.cleaned, f"{EMPLOYEE_BATCHES[0]}/1.csv", f"{header}\n1,1,Ann,\n1,1,Ann,\n"
    )
    write_text_file(
        lake.cleaned, f"{EMPLOYEE_BATCHES[1]}/1.csv", f'{header}\n02,1,"Bo\nBo",Clerk\n'
    )
    write_text_file(
        lake.cleaned, f"{STORE_BATCH}/1.csv", ",".join(STORES.columns) + "\n1,,,,,,,\n"
    )


def test_landing_routes_and_archives_only_matching_files(spark, lake):
    assert land_files(spark, SOURCE_TABLES, lake, RUN).count() == 0

    matched_files = {"a/stores.csv": "\N{BYTE ORDER MARK}x\r\n", "b/stores.csv": ""}
    matched_files["_stores_and_employees [1].csv"] = "y"
    unmatched_files = {
        "STORES.CSV": "1",
        "stores.csv.tmp": "2",
        "stores/footfall.csv": "3",
    }
    for name, content in (matched_files | unmatched_files).items():
        write_text_file(lake.drop, name, content)

    assert land_files(spark, SOURCE_TABLES, lake, RUN).count() == 3
    assert land_files(spark, SOURCE_TABLES, lake, NEXT_RUN).count() == 0
    assert read_landed_files(lake) == [
        ("employees_20240515T000000", "y"),
        ("stores_20240515T000000", ""),
        ("stores_20240515T000000", matched_files["a/stores.csv"]),
    ]
    assert read_file_contents(lake.drop) == unmatched_files
    assert sorted(read_file_contents(lake.archive).values()) == sorted(
        matched_files.values()
    )


def test_landing_restart_is_idempotent_and_allows_file_name_reuse(spark, lake):
    write_text_file(lake.drop, "stores.csv", "first")
    with failing(FileSet, "move_to"):
        land_files(spark, SOURCE_TABLES, lake, RUN)
    land_files(spark, SOURCE_TABLES, lake, NEXT_RUN)
    write_text_file(lake.drop, "stores.csv", "second")
    land_files(spark, SOURCE_TABLES, lake, NEXT_RUN)

    assert [text for _, text in read_landed_files(lake)] == ["first", "second"]
    assert sorted(read_file_contents(lake.archive).values()) == ["first", "second"]


def test_file_move_is_idempotent(spark, tmp_path):
    write_text_file(tmp_path, "from/a.csv", "a")
    file_set = FileSet(list_files(spark, f"{tmp_path}/from"))
    target_path = f"file:{tmp_path}/to/a.csv"
    for _ in range(2):
        file_set.move_to(lit(target_path))
    assert read_file_contents(tmp_path) == {"to/a.csv": "a"}

    write_text_file(tmp_path, "from/a.csv", "newer")
    file_set.move_to(lit(target_path))
    assert read_file_contents(tmp_path) == {"to/a.csv": "a", "from/a.csv": "newer"}


def test_executors_use_session_s3a_config(spark):
    # The endpoint and credentials are fake, and no connection is opened.
    s3a_conf = {"endpoint": "http://store.test:9000", "endpoint.region": "here"}
    s3a_conf |= {
        "path.style.access": "true",
        "access.key": "anyone",
        "secret.key": "made-up",
    }
    s3a_conf |= {"bucket.sales.access.key": "clerk"}
    session = create_session_with_conf(
        spark, {f"fs.s3a.{name}": value for name, value in s3a_conf.items()}
    )
    schema = (
        "endpoint_override string, scheme string, access_key string, secret_key string"
    )
    schema += ", force_virtual_addressing boolean"

    def get_filesystem_options(systems, id):
        filesystem, _ = systems.locate("s3a://sales/drop")
        yield filesystem.__reduce__()[1][0]

    options_df = files._on_executors(session.range(1), get_filesystem_options, schema)
    assert_same_rows(
        options_df, [("store.test:9000", "http", "clerk", "made-up", False)]
    )


def test_drop_folder_can_be_external_but_cannot_contain_lake(spark, tmp_path):
    write_text_file(tmp_path, "inbox/stores.csv", "x")
    land_files(
        spark, SOURCE_TABLES, Lake.under(tmp_path / "lake", f"{tmp_path}/inbox"), RUN
    )
    folders = sorted(name.partition("/")[0] for name in read_file_contents(tmp_path))
    assert folders == ["inbox_archive", "lake"]

    with pytest.raises(ValueError, match="must lie outside"):
        Lake.under(tmp_path / "lake", drop=str(tmp_path))


def test_cleaning_reports_raw_data_quality_and_rerun_preserves_rows(
    spark, lake, caplog
):
    def run_cleaning() -> list[tuple]:
        results = clean_raw_files(spark, SOURCE_TABLES, lake, RUN)
        assert [result.verdict for result in results] == ["issues"] + ["skipped"] * 5
        batch_df = read_cleaned_batch(spark, CUSTOMERS, lake.cleaned, RUN)
        return sorted(
            batch_df.select("cstmr_id", "cstmr_email", "cstmr_birthdate").collect()
        )

    first_csv = "Email,Date of Birth,Customer ID\n A@B.test,02/01/1990,1\n"
    write_text_file(lake.raw, "customers/x/1.csv", first_csv)
    write_text_file(lake.raw, "stores/x/1.csv", "Store ID\n")
    assert run_cleaning() == [("1", "a@b.test", "1990-01-02")]
    assert read_file_contents(lake.raw) == {}
    failed_checks_df = spark.read.parquet(f"{lake.cleaned}/{QUALITY_REPORT}").filter(
        "not passed"
    )
    failed_metrics = {row.metric for row in failed_checks_df.collect()}
    assert failed_metrics == {
        "cstmr_name_null_count",
        "cstmr_email_invalid_format_count",
    }
    assert (
        "customers: 1 files, 1 records, issues. cstmr_name_null_count: 1 error(s)"
        in caplog.text
    )

    write_text_file(lake.raw, "customers/x/1.csv", first_csv)
    write_text_file(lake.raw, "customers/x/2.csv", "Customer ID,email\n2,c@d.test\n")
    assert run_cleaning() == [("1", "a@b.test", "1990-01-02"), ("2", None, None)]


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, locations):
    warehouse = Warehouse.trial(spark, locations["messy"])
    input_df = warehouse.delivered(TRANSACTIONS)
    quarantine(input_df, TRANSACTIONS, warehouse)

    accepted_df = warehouse.read("accepted_transactions")
    assert accepted_df.drop("source_path").schema == TRANSACTIONS.typed_schema
    required_columns = [field.name for field in TRANSACTIONS.fields if field.required]
    valid_count = (
        accepted_df.dropna(subset=required_columns)
        .filter("trn_dscnt between 0 and 1")
        .count()
    )
    assert 0 < valid_count == accepted_df.count()
    assert (
        valid_count + warehouse.read("quarantined_transactions").count()
        == input_df.count()
    )


@pytest.mark.parametrize("kind", ["warehouse", "database"])
def test_loading_stages_each_batch_once(spark, lake, warehouse, kind):
    staging = warehouse if kind == "warehouse" else embedded_database(spark)
    assert load_batches(SOURCE_TABLES, lake, staging, RUN) == []
    for expected_loads in (3, 0):
        write_cleaned_batches(lake)
        assert len(load_batches(SOURCE_TABLES, lake, staging, RUN)) == expected_loads
        assert read_file_contents(lake.cleaned) == {}

    ann_row = ("1", "1", "Ann", None, RUN.time, EMPLOYEE_BATCHES[0], "nightly", "step")
    bo_row = (
        "02",
        "1",
        "Bo\nBo",
        "Clerk",
        RUN.time,
        EMPLOYEE_BATCHES[1],
        "nightly",
        "step",
    )
    assert_same_rows(staging.staged(EMPLOYEES), [ann_row, ann_row, bo_row])
    entries = {entry.source_name: entry for entry in read_ledger(staging).collect()}
    ids = {entry.id for entry in entries.values()}
    assert len(ids) == 3 and (kind == "warehouse" or ids == {1, 2, 3})
    assert [entries[batch].record_count for batch in EMPLOYEE_BATCHES] == [2, 1]
    entry = entries[EMPLOYEE_BATCHES[1]]
    assert entry.source_created_at == datetime(2024, 5, 2, 3, 4, 5)
    assert (entry.status, entry.dest_system, entry.run_id) == (
        "success",
        kind,
        "nightly",
    )
    assert entry.message == f"Loaded {EMPLOYEE_BATCHES[1]} to employees successfully."


def test_loading_records_failure_and_retries_only_failed_batch(lake, warehouse):
    write_cleaned_batches(lake)
    with failing(
        Warehouse, "append_batches", lambda _, table, df: table == "stg_stores"
    ):
        load_batches(SOURCE_TABLES, lake, warehouse, RUN)
    (failure,) = read_ledger(warehouse).filter("status = 'fail'").collect()
    assert failure.source_name == STORE_BATCH and "made-up outage" in failure.message

    (retry,) = load_batches(SOURCE_TABLES, lake, warehouse, NEXT_RUN)
    assert retry.source_name == STORE_BATCH
    assert read_ledger(warehouse).orderBy(desc("id")).first().status == "success"


def test_failure_before_ledger_write_or_archiving_creates_no_duplicates(
    lake, warehouse
):
    write_cleaned_batches(lake)
    with failing(Warehouse, "append", lambda _, table, df: table == LEDGER_TABLE):
        load_batches(SOURCE_TABLES, lake, warehouse, RUN)
    with failing(Folders, "move"):
        load_batches(SOURCE_TABLES, lake, warehouse, NEXT_RUN)
    assert load_batches(SOURCE_TABLES, lake, warehouse, NEXT_RUN) == []
    assert [row.created_at for row in warehouse.staged(EMPLOYEES).collect()] == [
        NEXT_RUN.time
    ] * 3


def test_loading_skips_incomplete_and_misnamed_batches(lake, warehouse):
    write_text_file(lake.cleaned, "stores_latest/1.csv", "str_id\n1\n")
    Path(lake.cleaned, STORE_BATCH, "_temporary").mkdir(parents=True)
    assert load_batches(SOURCE_TABLES, lake, warehouse, RUN) == []
    assert len(list(Path(lake.cleaned).iterdir())) == 2


def test_invalid_batch_does_not_block_other_batches(lake, warehouse):
    write_cleaned_batches(lake)
    invalid_batch = "employees_2024-05-03_00-00-00"
    write_text_file(
        lake.cleaned, f"{invalid_batch}/1.csv", "a,made,up,header\n1,2,3,4\n"
    )
    for _ in range(2):
        with pytest.raises(LoadFailed, match=invalid_batch):
            load_batches(SOURCE_TABLES, lake, warehouse, RUN)

    expected = [(batch, "success") for batch in (*EMPLOYEE_BATCHES, STORE_BATCH)] + [
        (invalid_batch, "fail")
    ] * 2
    assert_same_rows(read_ledger(warehouse).select("source_name", "status"), expected)
    assert warehouse.staged(EMPLOYEES).count() == 3
    assert list(read_file_contents(lake.cleaned)) == [f"{invalid_batch}/1.csv"]


def test_rerun_with_same_timestamp_defers_new_files_to_next_run(spark, lake, warehouse):
    def ingest_store(run: Run, store_id: int) -> list[str]:
        write_text_file(lake.drop, "stores.csv", f"Store ID\n{store_id}\n")
        land_files(spark, [STORES], lake, run)
        clean_raw_files(spark, [STORES], lake, run)
        load_batches([STORES], lake, warehouse, run)
        return sorted(row.str_id for row in warehouse.staged(STORES).collect())

    assert ingest_store(RUN, 1) == ingest_store(RUN, 2) == ["1"]
    assert ingest_store(NEXT_RUN, 3) == ["1", "2", "3"]


def test_concurrent_writers_get_unique_ledger_ids(spark, warehouse):
    def write_ledger_entries(table) -> None:
        attempts = [
            LoadAttempt(table.name, str(n), 1, RUN.time, RUN.time) for n in range(50)
        ]
        entries_df = build_ledger_entries(
            warehouse, create_attempts_df(warehouse, attempts), RUN
        )
        warehouse.append(LEDGER_TABLE, entries_df)

    run_concurrently(spark, write_ledger_entries, SOURCE_TABLES)
    assert read_ledger(warehouse).select("id").distinct().count() == 300


@pytest.mark.parametrize("kind", ["warehouse", "database"])
def test_load_files_records_status_per_file_and_retries_only_failures(
    spark, warehouse, kind
):
    staging = warehouse if kind == "warehouse" else embedded_database(spark)
    contents = [
        '\N{BYTE ORDER MARK}"Name",Employee ID\r\n"Bo ""B""\nBo",1\r\n,"1"',
        'Employee ID,Name\n2,12" heel\n',
        'Employee ID,Name\n3,"Al"x\n',
        '"Employee ID',
        "employee id,Name\n5,Al\n",
        "Name\n",
        "",
    ]
    rows = [
        (file_id, "employees.csv", content)
        for file_id, content in enumerate(contents, start=1)
    ]
    files_df = create_df(spark, "file_id long, file_name string, content string", rows)
    for _ in range(2):
        with pytest.raises(LoadFailed, match="4 files"):
            load_files(files_df, [EMPLOYEES], staging, RUN)

    error_messages = ["A quote is out of place or never closed."] * 3 + [
        "The header lacks Employee ID."
    ]
    failures = [(name, None, message) for name, message in zip("2345", error_messages)]
    entries_df = read_ledger(staging).filter("duration between 0 and 600")
    assert_same_rows(
        entries_df.select("source_name", "record_count", "message"),
        [("1", 2, "Loaded 1 to employees successfully."), *failures, *failures],
    )
    staged_df = staging.staged(EMPLOYEES).select("emply_name", "batch_id")
    assert_same_rows(staged_df, [('Bo "B"\nBo', "1"), (None, "1")])


@pytest.mark.parametrize("tables", ["sales", "messy", "empty"])
def test_load_batch_outcomes(spark, locations, tables):
    expected = []
    for file in read_table_rows(locations[tables], "drop_files"):
        header, *records = parse_csv_records(file["content"]) or [[]]
        if records and (table := find_contract_for_file(file["file_name"])):
            has_required_columns = all(
                field.header in header for field in table.fields if field.required
            )
            outcome = (
                ("success", len(records), len(records))
                if has_required_columns
                else ("fail", None, 0)
            )
            expected.append((table.name, str(file["file_id"]), *outcome))
    outcomes_df = load_batch_outcomes(spark, locations[tables])
    assert_same_rows(outcomes_df.select(outcomes_df.columns[1:6]), expected)
