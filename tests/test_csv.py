"""Tests for reading and writing CSV. File contents are synthetic and deliberately cover edge cases."""

import random
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    conform_csv_records,
    parse_csv_records,
    create_df,
    find_contract_for_file,
    write_text_file,
    read_table_rows,
)
from tillhouse.contracts import Field, TableContract
from tillhouse.contracts.retail import SOURCE_TABLES, TRANSACTIONS
from tillhouse.plans.exports import read_day_folders, split_by_day
from tillhouse.reports.deliveries import drop_file_checks
from tillhouse.sources.csv_folders import csv_writer, read_written_csv, scan_csv
from tillhouse.sources.csv_text import conform_records, record_blocks
from tillhouse.sources.files import FileSet, list_files, assign_files_to_tables

PAIRS_CONTRACT = TableContract("pairs", (Field("a", "A"), Field("b", "B")))


def parse_with_spark(spark, content: str) -> list[list]:
    content_df = create_df(
        spark, "table_name string, content string", [("pairs", content)]
    )
    return [
        row.field_values
        for row in conform_records(
            record_blocks(content_df), [PAIRS_CONTRACT]
        ).collect()
    ]


@pytest.mark.parametrize("piece_bytes", [3, 97, 1 << 20])
def test_parsed_records_are_independent_of_chunk_size(
    spark, locations, tmp_path, piece_bytes
):
    expected = []
    for file in read_table_rows(locations["messy"], "drop_files"):
        relative_path = f"{file['file_id']}/{file['file_name']}"
        write_text_file(tmp_path, relative_path, file["content"])
        if contract := find_contract_for_file(file["file_name"]):
            expected += [
                (contract.name, relative_path, list(row))
                for row in conform_csv_records(file["content"], contract)
            ]

    files = FileSet(
        assign_files_to_tables(list_files(spark, str(tmp_path)), SOURCE_TABLES)
    )
    blocks_df = record_blocks(files.csv_pieces(piece_bytes), block_records=4)
    assert_same_rows(conform_records(blocks_df, SOURCE_TABLES), expected)


@pytest.mark.parametrize("tables", ["sales", "messy", "empty"])
def test_drop_file_checks(spark, locations, tables):
    expected = []
    for file in read_table_rows(locations[tables], "drop_files"):
        if contract := find_contract_for_file(file["file_name"]):
            header, *records = parse_csv_records(file["content"]) or [[]]
            expected_header = [field.header for field in contract.fields]
            positions = [
                header.index(name) for name in expected_header if name in header
            ]
            missing = [name for name in expected_header if name not in header]
            extra = [name for name in header if name not in expected_header]
            ragged_count = sum(len(record) != len(header) for record in records)
            metrics = (positions != sorted(positions), len(records), ragged_count)
            expected.append((file["file_id"], contract.name, missing, extra, *metrics))
    assert_same_rows(drop_file_checks(spark, locations[tables]), expected)


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    assert parse_with_spark(spark, 'A,B\n12" heel,1\n3" heel,2\n') == [
        ['12" heel', "1"],
        ['3" heel', "2"],
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 40])
def test_malformed_quoting_parses_consistently_across_chunk_sizes(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)
    headers = [
        "A,B\n",
        '\N{BYTE ORDER MARK}"A",B\r\n',
        '\n\n"x\ny",B,A\n',
        'A,B,"open\n',
    ]
    fragments = [
        '12" heel',
        '"',
        '""',
        '"a\nb"',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "x",
        "é",
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=n % 60))
        for n in range(150)
    ]
    for i, content in enumerate(texts):
        write_text_file(tmp_path, f"pairs_{i}.csv", content)

    files = FileSet(
        assign_files_to_tables(list_files(spark, str(tmp_path)), [PAIRS_CONTRACT])
    )
    whole_file_rows = [
        ("pairs", f"pairs_{i}.csv", content) for i, content in enumerate(texts)
    ]
    chunks_df = files.csv_pieces(piece_bytes)
    assert chunks_df.count() > len(whole_file_rows)
    assert_same_rows(
        conform_records(record_blocks(chunks_df), [PAIRS_CONTRACT]),
        conform_records(
            record_blocks(create_df(spark, chunks_df.schema, whole_file_rows)),
            [PAIRS_CONTRACT],
        ),
    )


def test_chunk_size_stays_bounded_with_unclosed_quote(spark, tmp_path):
    write_text_file(tmp_path, "pairs.csv", 'A,B\n"open,1\n' + "plain,2\n" * 500)
    files = FileSet(
        assign_files_to_tables(list_files(spark, str(tmp_path)), [PAIRS_CONTRACT])
    )
    assert max(len(chunk.content) for chunk in files.csv_pieces(100).collect()) < 120


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a "b",\n' * 100_000
    assert parse_with_spark(spark, 'B,A\n"' + value.replace('"', '""') + '",1') == [
        ["1", value]
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*' \t\r\n",\\#aé\0\N{BYTE ORDER MARK}', "\r\n", '""']
    values = [None, "a", "b"] + [
        "".join(rng.choices(fragments, k=n % 5 + 1)) for n in range(300)
    ]
    data = [(None, None), ("a", "b")] + [
        tuple(rng.choices(values, k=2)) for _ in range(2000)
    ]
    csv_writer(create_df(spark, PAIRS_CONTRACT.text_schema, data)).save(
        f"{tmp_path}/out"
    )
    assert_same_rows(
        read_written_csv(spark, PAIRS_CONTRACT.text_schema, f"{tmp_path}/out"), data
    )


def test_scans_bulk_exports(spark, tmp_path):
    assert scan_csv(spark, str(tmp_path), PAIRS_CONTRACT).collect() == []

    write_text_file(tmp_path, "pairs_1.csv", 'B,Note,A\n1,x,"a, ""b"""\n')
    write_text_file(tmp_path, "pairs_2.csv", "B,Note,A\r\n 2,y,\r\n")
    write_text_file(tmp_path, "other_1.csv", "B,Note,A\n3,z,z\n")
    assert_same_rows(
        scan_csv(spark, str(tmp_path), PAIRS_CONTRACT), [('a, "b"', "1"), (None, " 2")]
    )

    write_text_file(tmp_path, "pairs_3.csv", "A,Note,B\n4,5,6\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), PAIRS_CONTRACT).collect()


def test_split_by_day_overwrites_only_incoming_partitions(spark, tmp_path):
    def write_partitions(*line_items):
        rows = [
            {"trn_invc_id": invoice_id, "trn_date": timestamp}
            for invoice_id, timestamp in line_items
        ]
        return split_by_day(
            create_df(spark, TRANSACTIONS.text_schema, rows), str(tmp_path)
        )

    march_1 = date(2024, 3, 1)
    march_3 = date(2024, 3, 3)
    date_range = write_partitions(
        ("A", f"{march_1} 10:00:00"), ("B", f"{march_3} 10:00:00"), ("C", "never")
    )
    assert date_range == (march_1, march_3)
    assert write_partitions(("D", f"{march_3} 11:00:00")) == (march_3, march_3)

    result_df = read_day_folders(spark, str(tmp_path)).select("sale_day", "trn_invc_id")
    assert_same_rows(result_df, [(march_1, "A"), (march_3, "D")])
    assert len(list(tmp_path.glob("sale_day=*"))) == 2
