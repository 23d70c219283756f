"""Tests for contract loading and contract-driven validation and normalization."""

import json
from datetime import date

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tests.support import assert_same_rows, create_df
from tillhouse.contracts import Field, TableContract, load_contracts, parse_contracts
from tillhouse.operators.conform import conform_columns, normalize_table
from tillhouse.operators.quality import count_violations

RULE_DOCUMENT = {
    "global_formats": {"email": "@", "phone_global": "[0-9]{3}"},
    "date_formats": ["yyyy-MM-dd", "dd.MM.yyyy"],
    "tables": [
        {
            "table_name": "members",
            "file_name": "club",
            "primary_key": ["id"],
            "fields": {
                "id": {
                    "column_name": "No.",
                    "type": "int",
                    "not_null": True,
                    "unique": True,
                },
                "mail": {"column_name": "Mail", "type": "string", "format": "email"},
                "tel": {"column_name": "Tel", "format": "phone_global"},
                "joined": {
                    "column_name": "Joined",
                    "type": "date",
                    "min": "2020-01-01",
                },
                "fee": {"column_name": "Fee", "type": "float", "max": 9.5},
            },
        }
    ],
}


def violations(spark, field: Field, values: list) -> dict[str, int]:
    df = create_df(spark, "v string", [(value,) for value in values])
    report = count_violations(df, TableContract("t", (field,))).collect()
    assert all(row.passed == (row.violations == 0) for row in report)
    return {row.metric: row.violations for row in report}


def test_conforms_validates_and_normalizes_using_rule_document(spark, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps(RULE_DOCUMENT))
    (contract,) = load_contracts(tmp_path / "rules.json")
    assert (contract.prefix, contract.key) == ("club", ["id"])

    # Synthetic member record.
    raw_df = create_df(
        spark,
        "Tel string, Extra string, `No.` string, Joined string, Mail string, fee string",
        [("(555) 0100", "x", " 7", "02.03.2021", "Ann@Club.TEST ", "99")],
    )
    conformed_df = conform_columns(raw_df, contract)
    assert (
        sum(
            row.violations for row in count_violations(conformed_df, contract).collect()
        )
        == 0
    )
    normalized_df = normalize_table(conformed_df, contract)
    assert_same_rows(
        normalized_df, [("7", "ann@club.test", "5550100", date(2021, 3, 2), None)]
    )
    assert_same_rows(normalize_table(normalized_df, contract), normalized_df)


def test_parses_headers_types_and_keys_from_column_catalog():
    columns = [
        {"physical_name": "id", "logical_name_en": "ID", "type": "INTEGER"},
        {
            "physical_name": "price",
            "logical_name_en": "Price",
            "type": "NUMERIC(10, 2)",
        },
        {"physical_name": "flag", "logical_name_en": "Flag", "type": "CHAR(1)"},
    ]
    columns[0] |= {"mode": "REQUIRED", "primary_key": "Y"}
    fields = (
        Field("id", "ID", IntegerType(), required=True),
        Field("price", "Price", DecimalType(10, 2)),
        Field("flag", "Flag"),
    )
    assert parse_contracts({"t": {"columns": columns}}) == (
        TableContract("t", fields, ("id",)),
    )


def test_rejects_invalid_contracts():
    with pytest.raises(ValueError, match="unknown columns"):
        TableContract("t", (Field("a", "A"),), primary_key=("b",))
    with pytest.raises(ValueError, match="only letters"):
        TableContract("../t", (Field("a", "A"),))
    with pytest.raises(ValueError, match="lineage"):
        TableContract("t", (Field("batch_id", "Batch"),))
    with pytest.raises(ValueError, match="Unknown column type"):
        parse_contracts(
            {"tables": [{"table_name": "t", "fields": {"a": {"type": "blob"}}}]}
        )


@pytest.mark.parametrize(
    ("rules", "values", "expected"),
    [
        ({"required": True}, ["a", "", " ", None], {"v_null_count": 2}),
        ({"required": True}, [], {"v_null_count": 0}),
        ({"unique": True}, ["1", "1", "1", "2", None, None], {"v_dup_count": 2}),
        (
            {"allowed_values": ("M", "F")},
            ["M", "F", "m", "X", None],
            {"v_invalid_value_count": 2},
        ),
        (
            {"pattern": "[0-9]+"},
            ["12", "x12y", "x", None],
            {"v_invalid_format_count": 1},
        ),
        (
            {"minimum": 0, "maximum": 1, "type": DecimalType(3, 2)},
            ["-0.1", "0", "1", "1.5", "12.5", "abc", None],
            {"v_min_viol_count": 1, "v_max_viol_count": 2},
        ),
        (
            {"minimum": "2020-01-01", "type": DateType()},
            ["2019-12-31", "2020-01-01", "soon"],
            {"v_min_viol_count": 1},
        ),
        ({}, ["a"], {}),
    ],
)
def test_counts_violations_for_each_rule_type(spark, rules, values, expected):
    assert violations(spark, Field("v", "V", **rules), values) == expected
