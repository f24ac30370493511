"""Canonical JSON serialisation and validation for the JSON Schema subset common in tool definitions."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from operator import ge, gt, le, lt
from typing import Any

JSON_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Comparison operator for each limit keyword, by JSON type. Numbers are compared by value, other types by length.
BOUNDS = {
    "number": {
        "minimum": ge,
        "maximum": le,
        "exclusiveMinimum": gt,
        "exclusiveMaximum": lt,
    },
    "string": {"minLength": ge, "maxLength": le},
    "array": {"minItems": ge, "maxItems": le},
    "object": {"minProperties": ge, "maxProperties": le},
}
# Keywords whose value is a single subschema, a list of subschemas, or a map of named subschemas.
SINGLE_SCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
SCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
ANNOTATIONS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "deprecated",
    "format",
)
SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "multipleOf",
    "uniqueItems",
    "required",
    "$ref",
}.union(
    *BOUNDS.values(),
    SINGLE_SCHEMA_KEYWORDS,
    SCHEMA_LIST_KEYWORDS,
    SCHEMA_MAP_KEYWORDS,
    ANNOTATIONS,
)

Schema = Mapping | bool


def _parse_number(digits: str) -> int | float:
    value = float(digits)
    if not math.isfinite(value):
        raise ValueError(f"{digits} is no JSON number.")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def canonical(value: Any) -> str:
    """Serialise to compact JSON with sorted keys and minimal escaping, so equal values produce identical text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_object(text: str) -> dict | None:
    """Parse a JSON object, converting whole numbers to ints. Return None unless it is an object that round-trips."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _resolve_ref(reference: str, root: Schema) -> Schema:
    base, *segments = reference.split("/")
    target = root if base == "#" else None
    for segment in segments:
        target = (
            target.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(target, Mapping)
            else None
        )
    if not isinstance(target, Schema):
        raise ValueError(f"{reference} names no part of its own schema.")
    return target


def check_supported(root: Schema) -> None:
    """Raise ValueError for unresolvable references or keywords that ``find_violations`` would silently ignore."""
    stack = [root]
    while stack:
        if isinstance(schema := stack.pop(), bool):
            continue
        if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
            raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
        _resolve_ref(schema.get("$ref", "#"), root)
        stack += [
            schema[keyword] for keyword in SINGLE_SCHEMA_KEYWORDS if keyword in schema
        ]
        stack += [
            subschema
            for keyword in SCHEMA_LIST_KEYWORDS
            for subschema in schema.get(keyword, [])
        ]
        stack += [
            subschema
            for keyword in SCHEMA_MAP_KEYWORDS
            for subschema in schema.get(keyword, {}).values()
        ]


def _iter_failed_keywords(value: Any, schema: Mapping) -> Iterator[str]:
    """Yield the keywords a value violates, checking only whole-value constraints that have no subschema."""
    json_types = JSON_TYPES[type(value)]
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "const"
    if "string" in json_types and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if (
        "number" in json_types
        and "multipleOf" in schema
        and Fraction(str(value)) % Fraction(str(schema["multipleOf"]))
    ):
        yield "multipleOf"
    if (
        "array" in json_types
        and schema.get("uniqueItems")
        and len(set(map(canonical, value))) < len(value)
    ):
        yield "uniqueItems"
    for json_type in json_types & BOUNDS.keys():
        actual = value if json_type == "number" else len(value)
        yield from (
            name
            for name, op in BOUNDS[json_type].items()
            if name in schema and not op(actual, schema[name])
        )


def _iter_violations(
    value: Any, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    def matches_schema(candidate: Schema) -> bool:
        return not any(_iter_violations(value, candidate, root, path))

    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: unexpected"]
        return
    allowed = schema.get("type")
    if allowed and JSON_TYPES[type(value)].isdisjoint(
        [allowed] if isinstance(allowed, str) else allowed
    ):
        yield f"{path}: type"
        return
    yield from (
        f"{path}: {keyword}" for keyword in _iter_failed_keywords(value, schema)
    )

    if "$ref" in schema:
        yield from _iter_violations(
            value, _resolve_ref(schema["$ref"], root), root, path
        )
    for subschema in schema.get("allOf", []):
        yield from _iter_violations(value, subschema, root, path)
    if "anyOf" in schema and not any(map(matches_schema, schema["anyOf"])):
        yield f"{path}: anyOf"
    if "oneOf" in schema and sum(map(matches_schema, schema["oneOf"])) != 1:
        yield f"{path}: oneOf"
    if "not" in schema and matches_schema(schema["not"]):
        yield f"{path}: not"

    if isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", [])))
        for i, item in enumerate(value):
            yield from _iter_violations(
                item,
                prefix_schemas.get(i, schema.get("items", True)),
                root,
                f"{path}[{i}]",
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(
                value[name], property_schema, root, f"{path}.{name}"
            )


def find_violations(value: Any, schema: Schema) -> list[str]:
    """Validate a value against a schema and return each violation as ``<path>: <keyword>``.

    Per the specification, ``format`` is an annotation and is not validated. A value that exceeds the recursion limit
    is reported as ``too deep``.
    """
    try:
        return list(_iter_violations(value, schema, schema, "$"))
    except RecursionError:
        return ["$: too deep"]
