"""Strict JSON parsing that preserves number formatting, using Spark's built-in functions.

Spark's parsers stop after the first value, so they would accept ``{"a": 1} junk`` as an object. To
detect trailing content, the input is wrapped in an array with a random sentinel as the second element.
The sentinel is only parsed at that index if the input is exactly one value.

The parsers also convert numbers through a double when reading them as strings. To avoid this, numbers
are encoded as sentinel-prefixed strings before parsing and restored afterwards.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticketmill.functions.lambdas import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps variant types to JSON types. Any type not listed is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

_SENTINEL = f"~{secrets.token_hex(8)}~"
# Group 1 captures everything before the next number outside a string literal; group 2 captures the number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])'
_MARKED_NUMBER_PATTERN = f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"'


def parse_record(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of string ``fields``. Return null unless it is exactly one JSON object.

    Numbers, booleans and nested values are returned as compact JSON, with number formatting preserved.
    """
    schema = ArrayType(StructType([StructField(name, StringType()) for name in fields]))
    wrapped_json = _wrap_with_sentinel(
        _mark_numbers(text), f'{{"{fields[0]}":"{_SENTINEL}"}}'
    )

    def extract_single_record(parsed: Column) -> Column:
        record = parsed[0]
        unmarked_record = F.struct(
            *(_unmark_numbers(record[name]).alias(name) for name in fields)
        )
        return F.when(
            F.get(parsed, 1)[fields[0]] == _SENTINEL,
            F.when(record.isNotNull(), unmarked_record),
        )

    return bind(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_single_record
    )


def split_array(text: Column | str) -> Column:
    """Split a JSON array into compact JSON strings, preserving number formatting. Return null for non-arrays."""
    return F.transform(
        F.from_json(_mark_numbers(text), "array<string>"), _unmark_numbers
    )


def parse_variant(text: Column | str) -> Column:
    """Parse ``text`` into a variant. Return null unless it is exactly one JSON value."""
    elements = F.try_parse_json(_wrap_with_sentinel(text, f'"{_SENTINEL}"')).cast(
        "array<variant>"
    )
    return bind(
        elements,
        lambda parsed: F.when(F.get(parsed, 1).cast("string") == _SENTINEL, parsed[0]),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_TYPES.items() for name in entry)
    )
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def extract_json_number(value: Column | str) -> Column:
    """Convert a variant holding a JSON number to a double. Return null for numeric strings and booleans."""
    return F.to_json(value).try_cast("double")


def _wrap_with_sentinel(text: Column | str, sentinel_json: str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]"))


def _mark_numbers(text: Column | str) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')


def _unmark_numbers(text: Column) -> Column:
    return F.when(
        text.contains(_SENTINEL), F.regexp_replace(text, _MARKED_NUMBER_PATTERN, "$1")
    ).otherwise(text)
