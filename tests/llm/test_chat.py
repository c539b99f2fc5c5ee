"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimloom.llm import tool_json
from claimloom.llm.chat import format_chats
from claimloom.sources.literals import create_literal_df

TOOLS = {
    "weather": {
        "type": "object",
        "properties": {
            "city": {"type": "string"},
            "days": {"type": "integer", "minimum": 1},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "merge": {"type": "array"},
}


def make_message(role: str | None, text: str | None) -> tuple:
    return role, text, None, None


def make_tool_call(
    call_id: str | None, arguments: str | None, tool_name: str | None = "weather"
) -> tuple:
    return "tool_call", arguments, call_id, tool_name


def merge(call_id: str, *dependencies: str) -> tuple:
    return make_tool_call(
        call_id, json.dumps([{"$ref": dep_id} for dep_id in dependencies]), "merge"
    )


def result(call_id: str | None, text: str = "done") -> tuple:
    return "tool", text, call_id, None


def collect_formatted_chats(spark, rows: list[tuple], **options) -> list:
    schema = "conv_id long, turn long, role string, text string, call_id string, tool_name string"
    messages_df = create_literal_df(spark, rows, schema).withColumns(
        {name: F.lit("x") for name in ("part", "call", "json")}
    )
    return (
        format_chats(messages_df, TOOLS, **options).orderBy("conv_id", "part").collect()
    )


def numbered(*conversations: list[tuple]) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(conversations)
        for turn, message in enumerate(chat)
    ]


def test_formats_conversation_as_canonical_json(spark):
    chat = [
        make_message("user", "Köln?"),
        result("w", "12°"),
        make_tool_call("w", '{ "days": 2.0, "city": "K\\u00f6ln" }'),
    ]
    (record,) = collect_formatted_chats(
        spark, numbered([*chat, make_message("assistant", "Mild.")])
    )
    assert (record.n_messages, record.n_calls, record.valid) == (4, 1, True)
    assert record.json == (
        '{"messages":[{"content":"Köln?","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"city":"Köln","days":2},"id":"w","name":"weather"}]},'
        '{"content":"12°","role":"tool","tool_call_id":"w"},{"content":"Mild.","role":"assistant"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        ([merge("a")], ["call a: no result"]),
        ([result("a"), result(None)], ["result None: no id", "result a: no such call"]),
        ([merge("a"), result("a"), result("a", "again")], ["result a: id used again"]),
        ([merge("a"), merge("a"), result("a")], ["call a: id used again"]),
        (
            [make_tool_call(None, None, None)],
            [
                f"call None: {error}"
                for error in ("arguments are not JSON", "no id", "unknown tool")
            ],
        ),
        (
            [make_tool_call("a", '{"city": "x", "city": "y"}'), result("a")],
            ["call a: arguments are not JSON"],
        ),
        (
            [make_tool_call("a", '{"days": 0, "when": 1}'), result("a")],
            [
                "call a: $.city: required",
                "call a: $.days: minimum",
                "call a: $.when: not allowed",
            ],
        ),
        ([merge("a", "gone"), result("a")], ["call a: unknown reference gone"]),
        (
            [merge("z", "b"), merge("a", "b"), merge("b", "a"), *map(result, "abz")],
            ["call a: depends on itself"],
        ),
        (
            [make_message(None, None), make_message("robot", "")],
            ["turn 0: unknown role", "turn 1: unknown role"],
        ),
    ]
    records = collect_formatted_chats(spark, numbered(*(chat for chat, _ in cases)))
    assert [(record.n_messages, record.problems) for record in records] == [
        (len(chat), errors) for chat, errors in cases
    ]
    assert not any(record.valid for record in records)


def test_orders_calls_after_their_dependencies_across_parts(spark):
    rng = random.Random(10)
    dependencies = {
        f"c{i}": [f"c{rng.randrange(i // 4)}"] if i > 3 else [] for i in range(150)
    }
    chat = [
        *(merge(call_id, *dep_ids) for call_id, dep_ids in dependencies.items()),
        *map(result, dependencies),
    ]
    chat += [make_message("user", str(i)) for i in range(100)]
    records = collect_formatted_chats(
        spark, numbered(rng.sample(chat, len(chat))), part_messages=50
    )
    assert [(record.part, record.valid) for record in records] == [
        (part, True) for part in range(8)
    ]

    messages = [
        message for record in records for message in json.loads(record.json)["messages"]
    ]
    positions = {
        message["tool_calls"][0]["id"]: i
        for i, message in enumerate(messages)
        if "tool_calls" in message
    }
    assert len(messages) == len(chat)
    assert all(
        messages[position + 1]["tool_call_id"] == call_id
        for call_id, position in positions.items()
    )
    assert all(
        positions[dep_id] < positions[call_id]
        for call_id, dep_ids in dependencies.items()
        for dep_id in dep_ids
    )


def test_splitting_into_parts_preserves_messages_and_validation_errors(spark):
    rng = random.Random(11)

    def generate_message() -> tuple:
        call_number = rng.randrange(1, 9)
        merge_call = merge(f"c{call_number}", f"c{rng.randrange(call_number)}")
        return rng.choice(
            [
                merge_call,
                result(f"c{call_number}"),
                make_message("user", str(call_number)),
            ]
        )

    rows = numbered(
        *([generate_message() for _ in range(rng.randrange(1, 16))] for _ in range(40))
    )
    rows += rng.sample(rows, 30)

    def collect_by_conversation(part_messages: int) -> dict:
        conversations = defaultdict(lambda: (Counter(), set()))
        for record in collect_formatted_chats(spark, rows, part_messages=part_messages):
            message_counts, errors = conversations[record.conv_id]
            message_counts.update(
                map(tool_json.canonical, json.loads(record.json)["messages"])
            )
            errors.update(record.problems)
        return conversations

    assert collect_by_conversation(4) == collect_by_conversation(100)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    turns = [
        (None, make_message("user", "last")),
        (5, make_message("assistant", long_text)),
        (5, make_message("user", None)),
    ]
    rows = [
        (None, turn, *message)
        for turn, message in [*turns, *turns, (-1, make_message("system", "first"))]
    ]
    (record,) = collect_formatted_chats(spark, rows)
    assert [message["content"] for message in json.loads(record.json)["messages"]] == [
        "first",
        "",
        long_text,
        "last",
    ]


def test_splits_conversation_skewed_to_one_turn_and_call_id(spark):
    texts = list(map(str, range(125)))
    chat = [
        message
        for text in texts
        for message in (
            make_message("user", text),
            make_tool_call("a", text),
            result("a", text),
        )
    ]
    records = collect_formatted_chats(
        spark, [(1, 0, *message) for message in chat], part_messages=100
    )
    # Only the first result moves to the part that contains the first call.
    assert [record.n_messages for record in records] == [100, 101, 99, 75]


def test_empty_input_without_tool_columns_returns_no_rows(spark):
    messages_df = create_literal_df(
        spark, [], "conv_id string, turn int, role string, text string"
    )
    assert format_chats(messages_df, {}).collect() == []


@pytest.mark.parametrize(
    "text",
    ["", "NaN", "1e999", '"\\ud800"', "[" * 100 + "]" * 100, "[" * 100_000],
    ids=len,
)
def test_parse_rejects_text_without_canonical_form(text):
    with pytest.raises(ValueError):
        tool_json.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        (None, {"type": ["string", "null"], "minLength": 3}, []),
        (
            ["ab", 1],
            {"items": {"pattern": "^b"}, "maxItems": 1},
            ["$: maxItems", "$[0]: pattern"],
        ),
        (
            2.5,
            {"anyOf": [{"type": "integer"}, {"exclusiveMaximum": 2.5}]},
            ["$: anyOf"],
        ),
        (
            2,
            {"oneOf": [{"type": "integer"}, {"minimum": 0}], "not": {"const": 2}},
            ["$: oneOf", "$: not"],
        ),
        (
            {},
            {"allOf": [{"required": ["a"]}, {"minProperties": 1}]},
            ["$.a: required", "$: minProperties"],
        ),
        (
            [1, "a", 2],
            {"prefixItems": [True, {"type": "string"}], "items": False},
            ["$[2]: not allowed"],
        ),
        ([1, True], {"uniqueItems": True}, []),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        (
            [0],
            {"items": {"$ref": "#/$defs/a~1b"}, "$defs": {"a/b": {"minimum": 1}}},
            ["$[0]: minimum"],
        ),
        ([[], [[0]]], {"type": "array", "items": {"$ref": "#"}}, ["$[1][0][0]: type"]),
    ],
)
def test_validates_schema_keywords(value, schema, expected):
    tool_json.require_supported(schema)
    assert list(tool_json.violations(value, schema)) == expected


def test_validates_recursive_one_of_at_max_depth():
    schema = {
        "oneOf": [
            {"properties": {"inner": {"$ref": "#"}, "op": {"const": op}}}
            for op in ("and", "or")
        ]
    }
    value = {"op": "or"}
    for _ in range(tool_json.MAX_DEPTH - 1):
        value = {"inner": value, "op": "or"}
    assert (
        list(tool_json.violations(tool_json.parse(tool_json.canonical(value)), schema))
        == []
    )


@pytest.mark.parametrize(
    "reference", ["#", "#/anyOf/0", "#/$defs/absent", "#/anyOf", "other.json#/a"]
)
def test_rejects_circular_or_unresolvable_schema_reference(reference):
    with pytest.raises(ValueError):
        tool_json.require_supported({"anyOf": [{"$ref": reference}]})


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        tool_json.require_supported({"properties": {"n": {"multipleOf": 2}}})
