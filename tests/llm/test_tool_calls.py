"""Tests for tool call validation and linking. All messages, calls and results are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tests.support import LARGE_DATA_CONF, create_df, create_session_with_conf
from tillhouse.llm.json_values import to_canonical_json, schema_errors
from tillhouse.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls

TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, {"b": 1, "a": 2}]},
        "legs": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["to"], "additionalProperties": {"const": True}},
        },
    },
}
VALIDATION_CASES = {
    '{"city": "Oslo", "days": 2.0, "unit": {"a": 2, "b": 1}, "legs": [{"to": true}]}': [],
    '{"city": "${a}", "days": null, "legs": "${b}"}': [],
    '{"city": null, "days": "2"}': ["$.city: type", "$.days: type"],
    '{"city": "é", "days": 7.5}': [
        "$.city: minLength",
        "$.days: maximum",
        "$.days: type",
    ],
    '{"city": "Oslo ${a}", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
    '{"unit": "1", "x": 1}': ["$.city: required", "$.unit: enum", "$.x: not allowed"],
    '{"city": "Oslo", "legs": []}': ["$.legs: minItems"],
    '{"city": "Oslo", "legs": [{"to": 1}, {}, 3]}': [
        "$.legs: maxItems",
        "$.legs[0].to: const",
        "$.legs[1].to: required",
    ],
    "[1]": ["$: type"],
    "null": ["$: type"],
}

RECURSIVE_SCHEMA = {
    "$defs": {"a/b": {"type": "integer"}},
    "type": "object",
    "properties": {"n": {"$ref": "#/$defs/a~1b"}, "kids": {"items": {"$ref": "#"}}},
}
NULLABLE_ITEMS_SCHEMA = {
    "items": {"anyOf": [{"type": "null"}, {"type": "string", "minLength": 2}]}
}
ONE_OF_SCHEMA = {
    "oneOf": [{"type": "integer"}, {"not": {"anyOf": [{"maximum": 2}, {"const": 9.5}]}}]
}
PAIR_SCHEMA = {
    "prefixItems": [{"type": "string"}, {"$ref": "#/prefixItems/0"}],
    "items": False,
}
COMPOSED_SCHEMA_CASES = [
    (RECURSIVE_SCHEMA, {"n": 1, "kids": [{"kids": [{"n": 2}]}]}, []),
    (
        RECURSIVE_SCHEMA,
        {"kids": [{"kids": [{"kids": [{"n": "x"}]}]}]},
        ["$.kids[0].kids[0].kids[0].n: type"],
    ),
    (
        NULLABLE_ITEMS_SCHEMA,
        [None, "ab", "a", 3, "${a}"],
        ["$[2]: anyOf", "$[3]: anyOf"],
    ),
    *[(ONE_OF_SCHEMA, value, []) for value in (1, 2.5)],
    *[(ONE_OF_SCHEMA, value, ["$: oneOf"]) for value in (3, 1.5, 9.5)],
    (PAIR_SCHEMA, ["a", 1, 2], ["$[1]: type", "$[2]: not allowed"]),
    (
        {"allOf": [{"minimum": 2}, {"type": "string"}, True]},
        1,
        ["$: minimum", "$: type"],
    ),
    ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "null"}, [[1]], ["$: type"]),
    ({"not": {}, "anyOf": [False, True]}, 1, ["$: not"]),
    *[({"$ref": target}, 1, ["$: $ref"]) for target in ("#/gone", "other.json", 5)],
    ({"exclusiveMinimum": 1, "exclusiveMaximum": 2}, 1, ["$: exclusiveMinimum"]),
    ({"maximum": 0, "exclusiveMaximum": True}, 0, ["$: exclusiveMaximum"]),
    ({"minimum": 0, "exclusiveMinimum": False}, 0, []),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}], ["$: uniqueItems"]),
    ({"uniqueItems": True, "minProperties": 3}, [1, "1"], []),
    (
        {"minProperties": 2, "maxProperties": 0},
        {"a": 1},
        ["$: maxProperties", "$: minProperties"],
    ),
]


@pytest.fixture
def link(spark):
    session = create_session_with_conf(spark, LARGE_DATA_CONF)
    tool_rows = [
        ("weather", json.dumps(TOOL_SCHEMA)),
        ("free", None),
        ("free", None),
        (None, "{}"),
    ]
    tools_df = create_df(
        session, "name string, parameters string, schema string", tool_rows
    )

    def link_and_collect(rows: list[tuple]) -> list:
        conflicting_columns = {
            name: lit(1) for name in ("place", "tie", "json", "call_id", "name")
        }
        entries_df = link_tool_calls(
            create_df(session, MESSAGES_SCHEMA, rows).withColumns(conflicting_columns),
            tools_df,
        )
        return sorted(
            entries_df.collect(), key=lambda row: (row.conv_id or 0, row.position)
        )

    return link_and_collect


def make_tool_call(
    call_id: str | None, *dependencies: str, name: str | None = "free", **overrides
) -> dict:
    arguments = json.dumps({"uses": [f"${{{dep}}}" for dep in dependencies]})
    return {"id": call_id, "name": name, "arguments": arguments} | overrides


def test_validates_schema_rules_at_any_depth(spark):
    errors = schema_errors(
        parse_json("text"), lit(json.dumps(TOOL_SCHEMA)), r"\$\{\w+\}"
    )
    result_df = create_df(
        spark, "text string", [(text,) for text in VALIDATION_CASES]
    ).select("text", errors)
    assert dict(result_df.collect()) == VALIDATION_CASES


def test_validates_refs_and_composed_schemas(spark):
    rows = [
        (json.dumps(schema), json.dumps(value))
        for schema, value, _ in COMPOSED_SCHEMA_CASES
    ]
    errors = schema_errors(parse_json("text"), col("schema"), r"\$\{\w+\}")
    actual = (
        create_df(spark, "schema string, text string", rows)
        .select("*", errors)
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        (*row, case[2]) for row, case in zip(rows, COMPOSED_SCHEMA_CASES)
    )


def test_equal_values_have_same_canonical_json(spark):
    json_texts = ['{"b": [1.50, {"z": null, "é": "\\u00e9\\n"}], "a": 10}']
    json_texts += ['{ "a":10.0,"b":[1.5,{"\\u00e9":"é\\u000a","z":null}]}']
    df = create_df(spark, "text string", [(text,) for text in json_texts])
    canonical_df = df.select(
        to_canonical_json(value=parse_json("text"), id=lit("x"))
    ).distinct()
    assert [row[0] for row in canonical_df.collect()] == [
        '{"id":"x","value":{"a":10,"b":[1.5,{"z":null,"é":"é\\n"}]}}'
    ]


def test_linking_reports_all_errors_and_keeps_invalid_entries(link):
    weather_call = make_tool_call(
        "w", name="weather", arguments='{"days": 9,  "city": "Oslo"}'
    )
    invalid_calls = [
        make_tool_call("w"),
        make_tool_call(None),
        make_tool_call("m", name="nope", arguments="{oops"),
        make_tool_call("u", "gone"),
    ]
    rows = [
        *[(1, 0, "user", "Rain?", None, None)] * 2,
        (1, 1, "assistant", "", [weather_call, *invalid_calls], None),
        (1, 3, "tool", "again", None, "w"),
        (1, 2, "tool", '{"mm": 3, "at": "noon"}', None, "w"),
        (1, 4, "tool", None, None, None),
        (1, 5, "tool", "plain text", None, "u"),
        (2, 0, "tool", "other conversation", None, "w"),
        (None, None, None, None, None, None),
        (None, 1, "assistant", "x" * 500_000, [None, make_tool_call("w")], None),
        (None, 2, "tool", "", None, "w"),
    ]
    entries = link(rows)
    assert [
        (row.conv_id, row.position, row.kind, row.call_id, row.errors)
        for row in entries
    ] == [
        (None, 0, "message", None, []),
        (None, 1, "message", None, []),
        (None, 2, "call", None, ["no result", "unknown tool", "malformed arguments"]),
        (None, 3, "call", "w", []),
        (1, 0, "message", None, []),
        (1, 1, "call", "w", ["$.days: maximum"]),
        (1, 2, "call", "w", ["repeated id"]),
        (1, 3, "call", None, ["no result"]),
        (1, 4, "call", "m", ["no result", "unknown tool", "malformed arguments"]),
        (1, 5, "call", "u", ["unknown reference"]),
        (1, 6, "result", "w", ["repeated id"]),
        (1, 7, "result", None, ["no call"]),
        (2, 0, "result", "w", ["no call"]),
    ]
    assert len(json.loads(entries[1].json)["content"]) == 500_000
    assert [row.json for row in entries[4:6]] == [
        '{"content":"Rain?","role":"user"}',
        '{"arguments":{"city":"Oslo","days":9},"id":"w","name":"weather",'
        '"result":{"at":"noon","mm":3}}',
    ]


def test_sorts_calls_topologically_and_flags_cycles(link):
    rng = Random(3)
    dependencies = {
        f"c{n}": [f"c{m}" for m in rng.sample(range(n), min(n, 2))] for n in range(14)
    }
    ordered_calls = [make_tool_call(name, *dependencies[name]) for name in dependencies]
    shuffled_calls = rng.sample(ordered_calls, len(ordered_calls))
    rows = [
        (1, i // 3, "assistant", None, [call], None)
        for i, call in enumerate(shuffled_calls)
    ]
    calls_with_cycles = [
        make_tool_call("held", "a"),
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("own", "own"),
        make_tool_call("fine"),
    ]
    rows += [
        (2, 0, "assistant", None, ordered_calls, None),
        (3, 0, "assistant", None, calls_with_cycles, None),
    ]
    entries = link(rows)

    positions = {row.call_id: row.position for row in entries if row.conv_id == 1}
    assert sorted(positions.values()) == list(range(len(dependencies)))
    assert all(
        positions[dep] < positions[name]
        for name in dependencies
        for dep in dependencies[name]
    )
    assert [row.call_id for row in entries if row.conv_id == 2] == list(dependencies)
    assert {row.call_id for row in entries if "cycle" in row.errors} == {
        "held",
        "a",
        "b",
        "own",
    }


def test_no_messages(link):
    assert link([]) == []
