"""Generate small tables of edge-case data. All values are synthetic, and many are deliberately malformed.

Values are sampled from short lists, so duplicate keys, tied load times and missing ids are common.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from tests.support import write_table
from tillhouse.contracts import TableContract
from tillhouse.contracts import retail as tables
from tillhouse.sources.deliveries import DROP_FILES, DROP_FILES_SCHEMA
from tillhouse.sources.ledger import LEDGER_TABLE, LEDGER_SCHEMA
from tillhouse.sources.weather import (
    RECORDED_RESPONSES_TABLE,
    RECORDED_RESPONSES_SCHEMA,
)

DAYS = [date(2023, 11, 20), date(2024, 1, 6), date(2024, 2, 28), date(2024, 2, 29)] + [
    date(2024, 3, 1) + timedelta(days) for days in (0, 1, 5, 9, 16)
]
LOAD_TIMES = [datetime(2023, 12, 1), datetime(2024, 2, 29, 2, 30)] + [
    datetime(2024, 3, day) for day in (1, 14, 15, 20)
]
LATITUDES = ["10.123450", "10.12354", "10.123449", "-0.49995", "0"]
LONGITUDES = ["116.407450", "116.40750"]

_IDS = ["1", "1", "01", "+2", " 3\t", "4", "5", "6", "7", "5000000000"]
_AMOUNTS = ["10.00", "10", "9.995", "-10.00", "0", "20.01", "99999999.99"]
_WORDS = [
    "a",
    "A",
    "é",
    "\N{REPLACEMENT CHARACTER}",
    "😀",
    'say "hi", \\',
    "two\r\nlines",
    "#x",
]
_DATES = [*map(str, DAYS), "2000-02-29", "1999-03-01", "1950-01-01", "31/12/1980"]
_CATEGORIES = ["Coats", "coats", "Hats"]
_SUB_CATEGORIES = ["Long", "Short", "Wool", "Écru"]
_VALUES_BY_COLUMN = {
    "trn_invc_id": [f"I{number}" for number in range(60)] + ["I0"] * 12 + ["i0", "I0 "],
    "trn_line": ["1", "01", "2", "3", "4", "5", "6", "9", "0", "-1"],
    "trn_qty": ["1", "1", "2", "0", "-3", "2147483647"],
    "trn_date": [
        f"{day} {time}" for day in DAYS for time in ("00:00:00", "02:30:00", "23:59:59")
    ],
    "trn_type": ["Sale"] * 6 + ["Return", "Return", "sale"],
    "trn_crncy": ["EUR", "EUR", "eur", " EUR"],
    "trn_size": ["S", " S", "m", "XL"],
    "trn_dscnt": ["0", "0.2", "0.20", "1.004", "1.005", "-0.001", "-0.5", "12.5"],
    "dscnt_value": ["0.2", "0.20", "0", "1.5"],
    "dscnt_ctgry": [*_CATEGORIES, None],
    "dscnt_sub_ctgry": [*_SUB_CATEGORIES, None, None],
    "prd_ctgry": _CATEGORIES,
    "prd_sub_ctgry": _SUB_CATEGORIES,
    "prd_sizes": ["S|M|L", "S| S ||M", "|"],
    "str_cntry": ["North", "South"],
    "str_emply_num": ["0", "19", "20", "49", "50", "-1"],
    "str_lat": LATITUDES,
    "str_lon": LONGITUDES,
    "cstmr_id": _IDS + [str(number) for number in range(10, 30)],
    "cstmr_email": [f"P{number}É@x.test" for number in range(25)]
    + [" p1é@X.test", "unknown"],
    "cstmr_tel": [f"+1 (555) 01{number}" for number in range(10, 40)]
    + ["+15550110", "0", "１２"],
    "cstmr_gender": ["M", "F", "m", "X"],
}
_MALFORMED_VALUES = [
    None,
    None,
    "",
    " \t",
    "12,50",
    "1e3",
    "1.",
    ".5",
    "\N{NO-BREAK SPACE}1",
    "1\x0b",
] + [
    "99999999999999999999",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "a@b.c\n",
]
_RESPONSE_BODIES = [
    None,
    "",
    "[]",
    "null",
    '{"hourly":null}',
    '{"hourly":[]}',
    '{"Hourly":{}}',
    '{"hourly":{}}',
    ' {"hourly":{"rain":[],"showers":null,"time":[null,"x"]}}\n',
    '{"hourly":{"rain":[1,null]}}',
    '{"hourly":{"rain":["1"]}}',
    '{"hourly":{"rain":["NaN"]}}',
    '{"hourly":{"rain":[true]}}',
    '{"hourly":{"rain":[[1]]}}',
    '{"hourly":{"rain":1}}',
    '{"hourly":{"rain":""}}',
    '{"hourly":{"rain":{}}}',
    "{'hourly':{'rain':[1]}}",
    '{"hourly":{"rain":[1]}} and more',
    '{"hourly":{"rain":[1]}}}',
    '{"hourly":{"rain":[1]}},"more":1',
    '{"hourly":{"rain":[1]}},{}',
    '{"hourly":{"rain":[1]}',
    '[{"hourly":{"rain":[1]}}]',
]


def write_tables(output_dir: Path, size: int = 1, seed: int = 7) -> None:
    """Write all test tables, with row counts scaled by ``size``."""
    rng = random.Random(seed)
    base_row_counts = {tables.TRANSACTIONS: 900, tables.CUSTOMERS: 120}

    def write_generated_table(
        name: str, schema: StructType, count: int, make_row
    ) -> None:
        write_table(
            output_dir, name, schema, [make_row(index) for index in range(count * size)]
        )

    for contract in tables.SOURCE_TABLES:
        count = base_row_counts.get(contract, 30) * size
        staging_rows = _generate_rows_with_duplicates(
            rng, contract, count, lambda: _random_lineage(rng, contract)
        )
        write_table(
            output_dir, contract.staging_table, contract.staging_schema, staging_rows
        )
    for contract in tables.WATCHED_TABLES:
        raw_rows = _generate_rows_with_duplicates(
            rng, contract, 200 * size, lambda: _random_source_path(rng, contract)
        )
        write_table(output_dir, contract.raw_table, contract.raw_schema, raw_rows)
    write_generated_table(
        "stg_weather",
        tables.WEATHER.staging_schema,
        40,
        lambda _: _random_cached_weather(rng),
    )
    write_generated_table(
        RECORDED_RESPONSES_TABLE,
        RECORDED_RESPONSES_SCHEMA,
        90,
        lambda index: _random_weather_response(rng, index),
    )
    write_generated_table(
        LEDGER_TABLE, LEDGER_SCHEMA, 80, lambda index: _random_ledger_entry(rng, index)
    )
    write_generated_table(
        DROP_FILES, DROP_FILES_SCHEMA, 36, lambda index: _random_drop_file(rng, index)
    )


def _random_value(rng: random.Random, contract: TableContract, name: str) -> str | None:
    if rng.random() < 0.07:
        return rng.choice(_MALFORMED_VALUES)
    values_by_type = {
        tables.ID: _IDS,
        tables.MONEY_TYPE: _AMOUNTS,
        tables.DATE_TYPE: _DATES,
    }
    return rng.choice(
        _VALUES_BY_COLUMN.get(name)
        or values_by_type.get(contract.field(name).type, _WORDS)
    )


def _generate_rows_with_duplicates(
    rng: random.Random, contract: TableContract, count: int, make_metadata
) -> list[dict]:
    """Generate new rows mixed with exact duplicates, redeliveries and single-column corrections."""
    rows = []
    for _ in range(count):
        row = {
            name: _random_value(rng, contract, name) for name in contract.columns
        } | make_metadata()
        if rows and rng.random() < 0.4:
            column = rng.choice(contract.columns)
            correction = {column: row[column]}
            overrides = rng.choice(
                [{}, make_metadata(), correction, correction | make_metadata()]
            )
            row = rng.choice(rows) | overrides
        rows.append(row)
    return rows


def _random_batch_id(rng: random.Random, contract: TableContract) -> str:
    timestamp = rng.choice(
        ["2024-03-10_02-30-00", "2024-03-11_00-00-00", "2024-04-31_00-00-00"]
    )
    return f"{contract.name}_{timestamp}"


def _random_lineage(rng: random.Random, contract: TableContract) -> dict:
    return {
        "created_at": rng.choice(LOAD_TIMES),
        "batch_id": _random_batch_id(rng, contract),
        "run_id": rng.choice(["first", "second", "third"]),
        "task_id": rng.choice(["load", "reload"]),
    }


def _random_source_path(rng: random.Random, contract: TableContract) -> dict:
    other_batch_ids = [f"{contract.name}_2024-05-0{day}_00-00-00" for day in (1, 2)] + [
        f"{contract.name}_latest"
    ]
    batch_dir = rng.choice(
        [_random_batch_id(rng, contract), rng.choice(other_batch_ids)]
    )
    return {"source_path": f"batches/{batch_dir}/rows-{rng.randrange(2)}.csv"}


def _random_cached_weather(rng: random.Random) -> dict:
    measurements = [
        -5.5,
        -0.0,
        0.0,
        0.99,
        1.0,
        10.0,
        20.0,
        None,
        float("nan"),
        float("-inf"),
    ]
    return {
        **{name: rng.choice(measurements) for name in tables.WEATHER.columns},
        **_random_lineage(rng, tables.WEATHER),
        "weather_date": rng.choice(DAYS),
        "city": rng.choice([*_WORDS[:2], None]),
        "country": "North",
        "latitude": Decimal(rng.choice(LATITUDES)),
        "longitude": Decimal(rng.choice(LONGITUDES)),
    }


def _random_weather_response(rng: random.Random, index: int) -> dict:
    hourly = {
        "temperature_2m": [rng.randrange(30), 1.5e1],
        "rain": [0.25, rng.randrange(3)],
    }
    is_edge_case = index < 2 * len(_RESPONSE_BODIES)
    return {
        "response_id": index * 7919 % 10007,
        "weather_date": rng.choice(DAYS),
        "latitude": Decimal(rng.choice(["10.1235", "10.1234", "-0.5000", "0"])),
        "longitude": Decimal("116.4075"),
        "http_status": 200 if is_edge_case else rng.choice([200, 200, 200, 429, None]),
        "body": (
            _RESPONSE_BODIES[index // 2]
            if is_edge_case
            else json.dumps({"hourly": hourly})
        ),
    }


def _random_ledger_entry(rng: random.Random, index: int) -> dict:
    contract = rng.choice([*tables.WATCHED_TABLES * 3, *tables.SOURCE_TABLES])
    return {
        "id": index * 7919 % 10007,
        "run_id": rng.choice(["first", "second", None]),
        "source_system": "files",
        "dest_system": "warehouse",
        "source_name": rng.choice(
            [_random_batch_id(rng, contract)] * 9 + ["", "elsewhere"]
        ),
        "dest_name": rng.choice([contract.name] * 9 + ["stores"]),
        "duration": rng.choice(
            [0.5, 1.0, 1.0, 2.0, 3.5, 9.0, None, float("nan"), float("inf")]
        ),
        "record_count": rng.choice([0, 5, 10, None]),
        "status": rng.choice(
            ["success", "success", "fail", "running", "Success", None]
        ),
        "created_at": rng.choice([*LOAD_TIMES[:2], None]),
    }


def _random_drop_file(rng: random.Random, index: int) -> dict:
    contract = tables.SOURCE_TABLES[index % 6] if index % 4 else tables.TRANSACTIONS
    fields = rng.sample(contract.fields, len(contract.fields) - rng.randrange(2))
    fields = rng.choice([list(contract.fields), fields, [*fields, fields[0]]])
    header = [field.header for field in fields] + rng.choice(
        [[], ["Note", "", "Note", "size"]]
    )
    records = [
        ([_random_value(rng, contract, field.name) for field in fields] + ["x"] * 5)[
            :width
        ]
        for width in rng.choices(
            [len(header)] * 6 + [1, 2, len(header) + 1], k=index % 7 * 3
        )
    ]
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r\n\n"]))
    for record in [header, *records]:
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(record)
    name_templates = ["{}.csv"] * 4 + [
        "_{} [1] 50%é.csv",
        "{}_of_stores.csv",
        "{}.CSV",
        "notes.csv",
    ]
    content = buffer.getvalue()
    return {
        "file_id": index,
        "file_name": rng.choice(name_templates).format(contract.name),
        "arrived_at": LOAD_TIMES[0],
        "content": (
            "" if index % 14 == 7 else rng.choice([content, content.rstrip("\r\n")])
        ),
    }
