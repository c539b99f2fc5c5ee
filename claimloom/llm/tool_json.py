"""Strict JSON parsing, schema validation and canonical serialization for tool calls."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import unquote

Schema = Mapping[str, Any]

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Range and length keywords, mapped to the type they apply to and the comparison that must pass.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}

_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *("type", "enum", "const", "pattern", "required", "uniqueItems"),
    *("items", "prefixItems", "properties", "additionalProperties"),
    *("allOf", "anyOf", "oneOf", "not", "$ref", "$defs", "definitions"),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "discriminator",
}

MAX_DEPTH = 64


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ``ValueError`` for malformed JSON, and also for duplicate keys, non-finite numbers, lone
    surrogates and nesting beyond ``MAX_DEPTH``, none of which has a portable canonical form.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError:
        raise ValueError("The value is nested too deeply.") from None
    for depth, _ in walk(value):
        if depth > MAX_DEPTH:
            raise ValueError("The value is nested too deeply.")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping, so equal values produce identical strings."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def walk(value: Any) -> Iterator[tuple[int, Any]]:
    """Yield ``(depth, value)`` for the root and every nested value, depth first."""
    stack = [(0, value)]
    while stack:
        depth, value = stack.pop()
        yield depth, value
        if isinstance(value, dict | list):
            stack.extend(
                (depth + 1, child)
                for child in (value.values() if isinstance(value, dict) else value)
            )


def require_supported(schema: Schema | bool) -> None:
    """Raise ``ValueError`` if ``violations`` cannot fully enforce the schema.

    This rejects unknown keywords, external or unresolvable references, and circular references
    that never descend into a nested value.
    """
    stack, visited = [schema], set()

    def check_subschema(subschema: Schema | bool, ancestors: frozenset[int]) -> None:
        if id(subschema) in ancestors:
            raise ValueError("The schema's references lead in a circle.")
        if isinstance(subschema, bool) or id(subschema) in visited:
            return
        if not isinstance(subschema, Mapping):
            raise ValueError(f"Not a schema: {subschema!r}")
        if (
            unknown_keywords := subschema.keys()
            - _SUPPORTED_KEYWORDS
            - _ANNOTATION_KEYWORDS
        ):
            raise ValueError(
                f"Unsupported schema keywords: {', '.join(sorted(unknown_keywords))}"
            )
        visited.add(id(subschema))
        for child in (
            *_get_conjuncts(subschema, schema),
            *subschema.get("anyOf", ()),
            *subschema.get("oneOf", ()),
            subschema.get("not", True),
        ):
            check_subschema(child, ancestors | {id(subschema)})
        stack.extend(
            [
                *subschema.get("properties", {}).values(),
                subschema.get("additionalProperties", True),
            ]
        )
        stack.extend([*subschema.get("prefixItems", ()), subschema.get("items", True)])

    while stack:
        check_subschema(stack.pop(), frozenset())


def violations(value: Any, schema: Schema | bool) -> Iterator[str]:
    """Validate a parsed value against a JSON schema, yielding the path and keyword of each violation."""
    return _SchemaValidator(schema).violations(value, schema, "$")


class _SchemaValidator:
    """Validator for a single value. Results are memoized to avoid exponential time on recursive alternatives."""

    def __init__(self, root: Schema | bool) -> None:
        self._root = root
        self._verdicts: dict[tuple[int, int], bool] = {}

    def violations(self, value: Any, schema: Schema | bool, path: str) -> Iterator[str]:
        if isinstance(schema, bool):
            if not schema:
                yield f"{path}: not allowed"
            return
        yield from (
            f"{path}: {keyword}"
            for keyword, constraint in schema.items()
            if not self._holds(value, keyword, constraint)
        )
        for subschema in _get_conjuncts(schema, self._root):
            yield from self.violations(value, subschema, path)
        if isinstance(value, list):
            prefix_schemas = schema.get("prefixItems", ())
            for index, item in enumerate(value):
                item_schema = (
                    prefix_schemas[index]
                    if index < len(prefix_schemas)
                    else schema.get("items", True)
                )
                yield from self.violations(item, item_schema, f"{path}[{index}]")
        elif isinstance(value, dict):
            yield from (
                f"{path}.{name}: required"
                for name in schema.get("required", ())
                if name not in value
            )
            for name, item in value.items():
                item_schema = schema.get("properties", {}).get(
                    name, schema.get("additionalProperties", True)
                )
                yield from self.violations(item, item_schema, f"{path}.{name}")

    def _accepts(self, value: Any, schema: Schema | bool) -> bool:
        if (cache_key := (id(value), id(schema))) not in self._verdicts:
            self._verdicts[cache_key] = not any(self.violations(value, schema, "$"))
        return self._verdicts[cache_key]

    def _holds(self, value: Any, keyword: str, constraint: Any) -> bool:
        match keyword:
            case "type":
                return any(
                    type(value) in _TYPES[name]
                    for name in (
                        [constraint] if isinstance(constraint, str) else constraint
                    )
                )
            case "enum":
                return any(self._holds(value, "const", option) for option in constraint)
            case "const":
                return value == constraint and isinstance(value, bool) == isinstance(
                    constraint, bool
                )
            case "pattern":
                return (
                    not isinstance(value, str)
                    or re.search(constraint, value) is not None
                )
            case "uniqueItems":
                return not (constraint and isinstance(value, list)) or len(
                    set(map(canonical, value))
                ) == len(value)
            case "anyOf":
                return any(self._accepts(value, subschema) for subschema in constraint)
            case "oneOf":
                return (
                    sum(self._accepts(value, subschema) for subschema in constraint)
                    == 1
                )
            case "not":
                return not self._accepts(value, constraint)
        if keyword in _BOUNDS:
            json_type, compare = _BOUNDS[keyword]
            return type(value) not in _TYPES[json_type] or compare(
                value if json_type == "number" else len(value), constraint
            )
        return True


def _get_conjuncts(schema: Schema, root: Schema) -> list[Schema | bool]:
    """Return the ``allOf`` subschemas and ``$ref`` target that a value must also satisfy."""
    return [
        *schema.get("allOf", ()),
        *([_resolve_ref(schema["$ref"], root)] if "$ref" in schema else ()),
    ]


def _resolve_ref(reference: str, root: Schema) -> Schema | bool:
    """Resolve a JSON pointer such as ``#/$defs/place`` against the root schema."""
    document, *segments = unquote(reference).split("/")
    try:
        node = {"#": root}[document]
        for segment in segments:
            node = node[
                (
                    int(segment)
                    if isinstance(node, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"The schema has no part {reference}") from None
    return node


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated.")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number.")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
