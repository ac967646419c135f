"""Parse, serialize and inspect JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    exists,
    from_json,
    instr,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from swipelake.schemas import EVENT, TEXT, columns

_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"?'
_STRING_MARKER = "s"


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities; Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_event(raw: Column) -> Column:
    """Parse `raw` into an event struct whose `unparsed` field holds `raw` on a schema mismatch.

    A field of the wrong type becomes null without affecting the others. A payload that is null,
    blank, truncated or followed by trailing content yields a null struct.
    """
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"}
    return from_json(
        _null_if_trailing_content(raw), columns(EVENT, unparsed=TEXT), options
    )


def has_quoted_amount(raw: Column, event: Column) -> Column:
    """Detect a quoted NaN or infinite amount, the only quoted numbers that Spark accepts."""
    return when(
        ~is_finite(event["amount"]), get_string_field(raw, "amount")
    ).isNotNull()


def is_malformed(raw: Column) -> Column:
    """Return true if a payload is not exactly one JSON object or has a field of the wrong type."""

    def violates_schema(event: Column) -> Column:
        return (
            event.isNull()
            | event["unparsed"].isNotNull()
            | has_quoted_amount(raw, event)
        )

    return exists(array(parse_event(raw)), violates_schema)


def _null_if_trailing_content(raw: Column) -> Column:
    """Return `raw`, or null if anything other than whitespace follows its first JSON value.

    Spark stops parsing after the first value. An object whose first closing brace is the last
    character has no trailing content. Any other payload must parse as exactly one array element,
    both at the end of an array and when followed by another element.
    """

    def count_elements(suffix: str) -> Column:
        wrapped = concat(lit("["), raw, lit(suffix))
        return array_size(from_json(wrapped, "array<string>", _JSON_OPTIONS))

    is_flat = instr(raw, "}") == length(raw)
    return when(
        is_flat | (count_elements("]") == 1) & (count_elements(",0]") == 2), raw
    )


def _parse_with_string_markers(raw: Column, schema: str) -> Column:
    """Parse `raw` after prefixing every key and string value with a marker.

    Spark parses `12` and `"12"` identically into a string field. With the marker, the first
    character of a value identifies its JSON type.
    """
    marked = regexp_replace(
        _null_if_trailing_content(raw), _STRING_LITERAL, f'"{_STRING_MARKER}$1"'
    )
    return from_json(marked, schema, _JSON_OPTIONS)


def get_string_field(raw: Column, key: str) -> Column:
    """Return the value of top-level `key` if it is a JSON string, otherwise null."""
    value = _parse_with_string_markers(raw, f"`{_STRING_MARKER}{key}` string")[
        _STRING_MARKER + key
    ]
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def get_field_types(raw: Column) -> Column:
    """Return top-level `(field_name, json_kind)` pairs, or null if `raw` is not a JSON object."""

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == _STRING_MARKER, "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_kind"))

    entries = map_entries(_parse_with_string_markers(raw, "map<string, string>"))
    return array_distinct(transform(entries, describe_field))


def event_json(**overrides: Column) -> Column:
    """Serialize the event fields as JSON, omitting nulls. `overrides` replace or add fields."""
    fields = {name: col(name) for name in EVENT.names} | overrides
    record = struct(*(value.alias(name) for name, value in fields.items()))
    json_str = to_json(record, {"ignoreNullFields": "true"})
    # Spark quotes NaN and the infinities, and a quoted amount would be read back as missing.
    unquoted = regexp_replace(json_str, '"amount":"([^"]+)"', '"amount":$1')
    return when(is_finite(fields["amount"]), json_str).otherwise(unquoted)
