"""Format conversations with tool calls as canonical JSON.

Logs record calls and results as they happen: results may be late or missing, and a call may be logged
before a call it depends on. This module hash-joins results to their calls, sorts the calls topologically,
and validates their arguments against the tool's schema.

The join is partitioned: one shuffle sends each part of a conversation to a task, which builds a hash table
of its calls and probes it with its results. Conversations longer than ``part_messages`` are first split into
parts, so no task holds an entire long conversation. References are then resolved across parts, and each call
is reassigned, together with its result, to the latest part it depends on.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm import tool_json
from claimloom.llm.frames import salted_join, add_salt
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.scratch import materialize

CALL, RESULT = "tool_call", "tool"
TEXT_ROLES = ("system", "user", "assistant")

# An argument of the form {"$ref": "<call id>"} references the result of that call.
REFERENCE_KEY = "$ref"

# A message's position packs its turn, 3 role bits and 29 hash bits, so even a single turn spans many blocks.
_MAX_TURN = 2**31 - 1
_BLOCK_BITS = (22, 20)

_BATCH_SIZE = 256

_COLUMNS = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "call_id": "string",
    "tool_name": "string",
}
_RECORD_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "n_messages": pa.int64(),
        "n_calls": pa.int64(),
        "problems": pa.list_(pa.string()),
        "json": pa.string(),
    }
)

_INVALID_JSON = object()


class Message(NamedTuple):
    """A log row with cross-part metadata: whether its id is a duplicate, and which of its references exist."""

    conv_id: Any
    part: int
    turn: int | None
    role: str | None
    text: str
    call_id: str | None
    tool_name: str | None
    superseded: bool | None
    known: list[str] | None


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, tool_json.Schema],
    part_messages: int = 1024,
) -> DataFrame:
    """Return one JSON record per conversation part; most conversations have only part 0.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows with role ``tool_call`` also have
    ``call_id`` and ``tool_name``, with the arguments in ``text``; rows with role ``tool`` have the ``call_id``
    they respond to. ``tools`` maps each tool to the JSON schema of its arguments. Returns ``conv_id``,
    ``part``, ``n_messages``, ``n_calls``, sorted ``problems``, ``json``, and ``valid`` (no problems found).

    Validation errors are reported without dropping messages: unknown roles or tools, invalid arguments, missing
    results or references, orphaned results, duplicate ids, and cycles, which are broken at their earliest call.
    Duplicate rows count once. Null turns sort last, and ties are broken deterministically by role and content.
    Null text is treated as empty, and text is never truncated. Rows with a null ``conv_id`` form one conversation.
    Empty input produces empty output.
    """
    if part_messages < 1:
        raise ValueError("A part must hold at least one message.")
    for schema in tools.values():
        tool_json.require_supported(schema)
    df = _prepare_messages(messages)
    sizes = df.groupBy("conversation").agg(
        F.count("*").alias("size"), F.collect_set("salt").alias("salts")
    )
    oversized = sizes.where(F.col("size") > part_messages).select(
        "conversation", F.explode("salts").alias("salt")
    )
    oversized = materialize(oversized, "long-conversations")
    unsplit = df.join(oversized, oversized.columns, "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    split = _split_into_parts(
        df.join(oversized, oversized.columns, "left_semi").drop(*oversized.columns),
        part_messages,
    )
    assigned = unsplit.unionByName(split, allowMissingColumns=True).select(
        *Message._fields
    )

    def serialize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def iter_messages() -> Iterator[Message]:
            nonlocal id_type
            for batch in record_batches:
                id_type = batch["conv_id"].type
                for start in range(0, len(batch), _BATCH_SIZE):
                    columns = batch.slice(start, _BATCH_SIZE).columns
                    yield from map(Message, *(column.to_pylist() for column in columns))

        deduped = (message for message, _ in groupby(iter_messages()))
        parts = (
            _format_record(list(part), tools)
            for _, part in groupby(deduped, attrgetter("conv_id", "part"))
        )
        for chunk in batched(parts, _BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(
                list(chunk), _RECORD_SCHEMA.insert(0, pa.field("conv_id", id_type))
            )

    ordered = assigned.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", _position(), *_COLUMNS
    )
    record_ddl = (
        "part long, n_messages long, n_calls long, problems array<string>, json string"
    )
    records = ordered.mapInArrow(
        serialize,
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {record_ddl}",
    )
    return records.withColumn("valid", F.size("problems") == 0)


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Conform the log to the expected schema, and add a non-null ``conversation`` join key and a ``salt``."""
    columns = (
        (messages[name] if name in messages.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in _COLUMNS.items()
    )
    df = messages.select(
        "conv_id", *columns, F.struct("conv_id").alias("conversation")
    ).fillna({"text": ""})
    return add_salt(df.withColumn("position", _position()), "position")


def _position() -> Column:
    role_rank = F.coalesce(
        F.array_position(F.lit([*TEXT_ROLES, CALL, RESULT]), F.col("role")), F.lit(0)
    )
    tie_break = F.shiftleft(role_rank, 29) + F.pmod(
        F.xxhash64(*_COLUMNS), F.lit(1 << 29)
    )
    turn = F.greatest(F.least("turn", F.lit(_MAX_TURN)), F.lit(-_MAX_TURN))
    return F.shiftleft(turn, 32) + tie_break


def _split_into_parts(df: DataFrame, part_messages: int) -> DataFrame:
    """Deduplicate messages and assign each a ``part``, co-locating linked calls and results."""
    numbered = with_running_totals(
        df.distinct(), {"number": "1"}, ["position"], ["conv_id"], _BLOCK_BITS
    )
    refs = F.arrow_udf(_extract_references_batch, "array<string>")(
        F.when(F.col("role") == CALL, F.col("text"))
    )
    numbered = numbered.withColumns(
        {"part": F.expr(f"(number - 1) div {part_messages}"), "uses": refs}
    )
    numbered = materialize(numbered.drop("position"), "messages")
    has_link = F.col("role").isin(CALL, RESULT) & F.col("call_id").isNotNull()
    linked = _link_calls_and_results(
        numbered.where(has_link).withColumn("call", F.struct("conv_id", "call_id"))
    )
    return linked.unionByName(
        numbered.where(~F.coalesce(has_link, F.lit(False))), allowMissingColumns=True
    )


def _extract_references_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _extract_references(text and _parse_arguments(text))
            for text in texts.to_pylist()
        ],
        pa.list_(pa.string()),
    )


def _parse_arguments(text: str) -> Any:
    try:
        return tool_json.parse(text)
    except ValueError:
        return _INVALID_JSON


def _extract_references(arguments: Any) -> list[str]:
    values = (value for _, value in tool_json.walk(arguments))
    refs = (
        value.get(REFERENCE_KEY)
        for value in values
        if isinstance(value, dict) and len(value) == 1
    )
    return sorted({ref for ref in refs if isinstance(ref, str)})


def _link_calls_and_results(df: DataFrame) -> DataFrame:
    """Assign the first call and first result for each ``call`` key to the same part.

    ``known`` lists the call's resolved references. Later duplicates are marked ``superseded`` and keep their part.
    """
    call_filter = f"FILTER (WHERE role = '{CALL}')"
    call_index = df.groupBy("call").agg(
        F.expr(
            f"array(min(number) {call_filter}, min(number) FILTER (WHERE role = '{RESULT}')) AS firsts"
        ),
        F.expr(f"min(part) {call_filter} AS home"),
        F.expr(f"min_by(uses, number) {call_filter} AS uses"),
    )
    call_index = materialize(call_index, "calls")
    calls = call_index.where("home IS NOT NULL")
    refs = calls.select(F.col("call").alias("user"), F.explode("uses").alias("call_id"))
    refs = refs.select("user", F.struct("user.conv_id", "call_id").alias("call"))

    # Part numbers only increase, so this converges even with cycles.
    # One iteration is enough unless a reference points to a later part.
    call_parts = calls
    while True:
        deps = salted_join(
            refs, call_parts.select("call", "home"), "call", "user"
        ).groupBy(F.col("user").alias("call"))
        deps = deps.agg(
            F.max("home").alias("needed"), F.collect_list("call.call_id").alias("known")
        )
        joined = call_parts.select("call", "home").join(deps, "call", "left")
        call_parts = joined.selectExpr(
            "call",
            "greatest(home, needed) AS home",
            "needed > home AS has_moved",
            "known",
        )
        call_parts = materialize(call_parts, "calls")
        if call_parts.where("has_moved").isEmpty():
            break

    links = call_index.select("call", "firsts").join(
        call_parts.drop("has_moved"), "call", "left"
    )
    is_duplicate = F.array_position("firsts", F.col("number")) == 0
    linked = salted_join(df, links, "call", "number").withColumn(
        "superseded", is_duplicate
    )
    part = F.expr("if(superseded OR home IS NULL, part, home)")
    return linked.withColumn("part", part).drop("call", "firsts", "home")


def _format_record(
    messages: list[Message], tools: Mapping[str, tool_json.Schema]
) -> dict[str, Any]:
    """Build the output record for one part. ``messages`` must be in log order."""
    calls = _index_by_call_id(messages, CALL)
    results = _index_by_call_id(messages, RESULT)
    call_results = {
        calls[call_id]: idx for call_id, idx in results.items() if call_id in calls
    }
    arguments = {
        idx: _parse_arguments(message.text)
        for idx, message in enumerate(messages)
        if message.role == CALL
    }
    refs = {idx: _extract_references(value) for idx, value in arguments.items()}
    deps = {
        idx: {calls[ref] for ref in refs.get(idx, ()) if ref in calls}
        for idx in range(len(messages))
    }
    for idx in call_results.values():
        del deps[idx]

    def validate_links(idx: int, breaks_cycle: bool) -> list[str]:
        if error := _check_call_id(messages[idx], idx, calls):
            return [error]
        checks = {
            "no result": idx not in call_results,
            "depends on itself": breaks_cycle,
        }
        known_refs = messages[idx].known or ()
        checks |= {
            f"unknown reference {ref}": ref not in calls and ref not in known_refs
            for ref in refs[idx]
        }
        return [error for error, failed in checks.items() if failed]

    formatted, problems = [], set()
    for idx, breaks_cycle in _topological_sort(deps):
        message = messages[idx]
        if message.role == CALL:
            call, errors = _format_call(message, arguments[idx], tools)
            errors += validate_links(idx, breaks_cycle)
            problems.update(f"call {message.call_id}: {error}" for error in errors)
            formatted += (
                [call, _format_text(messages[call_results[idx]])]
                if idx in call_results
                else [call]
            )
            continue
        if message.role == RESULT:
            problems.add(
                f"result {message.call_id}: {_check_call_id(message, idx, results) or 'no such call'}"
            )
        elif message.role not in TEXT_ROLES:
            problems.add(f"turn {message.turn}: unknown role")
        formatted.append(_format_text(message))
    return {
        "conv_id": messages[0].conv_id,
        "part": messages[0].part,
        "n_messages": len(formatted),
        "n_calls": len(arguments),
        "problems": sorted(problems),
        "json": tool_json.canonical({"messages": formatted}),
    }


def _index_by_call_id(messages: list[Message], role: str) -> dict[str, int]:
    """Map each call id to the index of its first message with the given role, skipping superseded messages."""
    first_index: dict[str, int] = {}
    for idx, message in enumerate(messages):
        if (
            message.role == role
            and message.call_id is not None
            and not message.superseded
        ):
            first_index.setdefault(message.call_id, idx)
    return first_index


def _topological_sort(deps: dict[int, set[int]]) -> Iterator[tuple[int, bool]]:
    """Yield ``(node, breaks_cycle)`` using Kahn's algorithm, always taking the earliest ready node."""
    dependents = defaultdict(list)
    for node, parents in deps.items():
        for parent in parents:
            dependents[parent].append(node)
    ready = [node for node, parents in deps.items() if not parents]
    while deps:
        breaks_cycle = not ready
        node = _find_earliest_in_cycle(deps) if breaks_cycle else heapq.heappop(ready)
        del deps[node]
        yield node, breaks_cycle
        for dependent in dependents[node]:
            if dependent in deps:
                deps[dependent].remove(node)
                if not deps[dependent]:
                    heapq.heappush(ready, dependent)


def _find_earliest_in_cycle(deps: dict[int, set[int]]) -> int:
    """Return the earliest node of a cycle. Every node must have a dependency, which guarantees a cycle exists."""
    path, node = {}, next(iter(deps))
    while node not in path:
        path[node], node = len(path), min(deps[node])
    return min(list(path)[path[node] :])


def _format_text(message: Message) -> dict[str, Any]:
    result_fields = {"tool_call_id": message.call_id} if message.role == RESULT else {}
    return {"role": message.role, "content": message.text} | result_fields


def _format_call(
    message: Message, arguments: Any, tools: Mapping[str, tool_json.Schema]
) -> tuple[dict[str, Any], list[str]]:
    """Return the call as an assistant message, with its validation errors. Invalid JSON is kept as raw text."""
    problems = [] if message.tool_name in tools else ["unknown tool"]
    if arguments is _INVALID_JSON:
        arguments = message.text
        problems.append("arguments are not JSON")
    else:
        problems.extend(
            tool_json.violations(arguments, tools.get(message.tool_name, True))
        )
    call = {"id": message.call_id, "name": message.tool_name, "arguments": arguments}
    return {"role": "assistant", "tool_calls": [call]}, problems


def _check_call_id(
    message: Message, idx: int, first_index: dict[str, int]
) -> str | None:
    if message.call_id is None:
        return "no id"
    return None if first_index.get(message.call_id) == idx else "id used again"
