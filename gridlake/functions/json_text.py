"""Strict parsing and lossless serialization of JSON records."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process so that it cannot collide with file content.
_SENTINEL = f"mark{uuid4().hex}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Spark parses unquoted numbers via a double. Only these formats round-trip unchanged.
_CANONICAL_NUMBER_PATTERN = (
    r"(?:-?[1-9]\d*+|0|-?(?:[1-9]\d{0,6}+|0(?!\.000))\.(?:\d{1,8}+(?<!0)|0))(?![\d.eE])"
)
_NEXT_NONCANONICAL_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"|{_CANONICAL_NUMBER_PATTERN})*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)

# Non-numeric JSON types by first character, after strings are prefixed with an apostrophe.
_JSON_TYPES = {
    "'": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_object_array(content: Column, element_type: StructType | MapType) -> Column:
    """Parse `content` as exactly one JSON array of objects, returning null for anything else.

    Each element is read as a struct or map of strings. On its own, `from_json` accepts a single
    object as an array and ignores trailing content. Parsing `[content,sentinel]` catches both
    cases: the sentinel is the second element only if the content was one complete value.
    """
    sentinel_field = (
        element_type.names[0] if isinstance(element_type, StructType) else "end"
    )

    def unwrap_if_valid(pair: Column) -> Column:
        is_complete = (F.size(pair) == 2) & (
            get(get(pair, 1), 0)[sentinel_field] == _SENTINEL
        )
        elements = get(pair, 0)
        return when(
            is_complete & forall(elements, lambda item: item.isNotNull()), elements
        )

    wrapped = concat(
        lit("["), content, lit(f',[{{"{sentinel_field}":"{_SENTINEL}"}}]]')
    )
    parsed = from_json(
        wrapped, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema that reads the named fields as strings, regardless of their JSON type.

    Typed fields would lose quoted numbers and the raw text of values that fail to cast.
    """
    return StructType([StructField(name, StringType()) for name in names])


@cache
def text_objects(content: str, *names: str) -> Column:
    """Read the named fields with `parse_object_array`, preserving the raw text of every number.

    Numbers such as `2.50` or `1e999` are parsed as sentinel-wrapped strings and then restored.
    """

    def restore_numbers(record: Column) -> Column:
        pattern = f'"?{_SENTINEL}(.*?){_SENTINEL}"?'
        return struct(
            *(regexp_replace(record[n], pattern, "$1").alias(n) for n in names)
        )

    def parse_records(escaped_json: Column) -> Column:
        records = parse_object_array(escaped_json, build_string_schema(names))
        is_unchanged = octet_length(escaped_json) == octet_length(content)
        return when(is_unchanged, records).otherwise(
            transform(records, restore_numbers)
        )

    escaped_json = regexp_replace(
        content, _NEXT_NONCANONICAL_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    return transform(array(escaped_json), parse_records)[0]


def infer_field_types(content: Column | str) -> Column:
    """Return each top-level `field` and its `json_type` for every object in a JSON array.

    For duplicate keys the last value is used, consistent with how records are read.
    """

    def infer_entry_type(entry: Column) -> Column:
        type_cases = (
            when(entry.value.startswith(prefix), name)
            for prefix, name in _JSON_TYPES.items()
        )
        json_type = coalesce(
            when(entry.value.isNull(), "null"), *type_cases, lit("number")
        )
        return struct(
            substr(entry.key, lit(2)).alias("field"), json_type.alias("json_type")
        )

    def infer_record_types(record: Column) -> Column:
        keys = map_keys(record)
        entries = map_entries(record)
        size = F.size(record)
        last_per_key = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, size), entry.key),
        )
        deduplicated = when(F.size(array_distinct(keys)) == size, entries).otherwise(
            last_per_key
        )
        return transform(deduplicated, infer_entry_type)

    tagged_json = regexp_replace(content, f'"({_STRING_BODY_PATTERN})"', '"\'$1"')
    return transform(
        parse_object_array(tagged_json, MapType(StringType(), StringType())),
        infer_record_types,
    )


def record_to_json(record: Column | str) -> Column:
    """Serialize a struct to a JSON string, including null fields."""
    return to_json(record, {"ignoreNullFields": "false", "timeZone": "UTC"})
