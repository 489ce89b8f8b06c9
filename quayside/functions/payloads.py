"""Encode and parse message payloads: UTF-8 text and JSON objects.

``from_json`` alone is too permissive for a loader: it ignores trailing content after the first value, and reading a
field as a string loses the distinction between ``7`` and ``"7"``. One preprocessing step fixes both problems. Every
string in the payload, including keys, is prefixed with `_STRING_TAG`, so strings remain distinguishable from other
types after parsing. The payload is then parsed as the first element of an array, followed by a sentinel with an
untagged key that no payload can forge. The parser reaches the sentinel only if the payload was exactly one value.

The parser also rejects valid numbers of over 1,000 digits, over 1,000 levels of nesting, and keys of over 50,000
characters. The rare payloads that could exceed these limits are first rewritten to fit. A field with an oversized
key is split into two entries with untagged keys: the first holds the field name and the second holds its value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    from_json,
    get,
    instr,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from quayside.functions.numbers import INTEGER_PATTERN, parse_float, parse_integer

_STRING_TAG = "s"
_END_KEY = "end"
_NAME_KEY = "name"
_VALUE_KEY = "value"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Require an opening brace and no unterminated or badly escaped strings. ``from_json`` would only skip the bad field.
_VALID_STRINGS_PATTERN = r'\A[ \t\r\n]*\{(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'

_PARSER_LIMIT = 900
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# An array or object whose members are scalars or empty containers.
_WHITESPACE = r"[ \t\r\n]*+"
_ELEMENT = (
    rf"{_WHITESPACE}(?>{_STRING}|{_NUMBER}|true|false|null|\[]|\{{}}){_WHITESPACE}"
)
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_ELEMENT}"
_FLAT_CONTAINER_PATTERN = rf"\A(?:\[(?:{_ELEMENT}(?:,{_ELEMENT})*+|{_WHITESPACE})]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})}})\z"

# Capture everything from the previous match up to the next oversized key, then the key itself.
_MAX_KEY_LENGTH = 10_000
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"|{_STRING}(?!{_WHITESPACE}:))*+)({_STRING})'

# Marks the start of each unclosed container. Valid JSON cannot contain this character unescaped.
_OPEN_MARKER = "\x00"


def encode_text(value: Column) -> Column:
    """Cast a value to a string and encode it as UTF-8, preserving nulls."""
    return value.cast("string").cast("binary")


def decode_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(payload.cast("string"))


def json_text(record: Column) -> Column:
    """Serialize a struct as single-line JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse the given top-level fields, or all by default. Compute this once and read it with `json_object`."""
    if field_names is None:
        schema = MapType(StringType(), StringType())
    else:
        schema = StructType(
            [
                StructField(key, StringType())
                for key in [*(_STRING_TAG + name for name in field_names), _END_KEY]
            ]
        )
    tagged = when(
        octet_length(text) > _PARSER_LIMIT, _tag_strings_within_limits(text)
    ).otherwise(_tag_strings(text))
    wrapped = concat(lit("["), tagged, lit(f',{{"{_END_KEY}":""}}]'))
    return from_json(
        when(text.rlike(_VALID_STRINGS_PATTERN), wrapped),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )


def shorten_long_numbers(text: Column) -> Column:
    """Shorten oversized numeric literals, preserving their JSON type and their value as a double."""

    def shorten_token(token: Column) -> Column:
        as_double = replace(
            token.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
        )
        shortened = when(
            token.rlike(INTEGER_PATTERN), left(token, lit(_PARSER_LIMIT))
        ).otherwise(as_double)
        is_long_number = (octet_length(token) > _PARSER_LIMIT) & token.rlike(
            rf"\A{_NUMBER}\z"
        )
        return when(is_long_number, shortened).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(rf'(?s){_STRING}|[-+.0-9eE]++|[^-+.0-9eE"]++|".*'), 0
    )
    rewritten = array_join(transform(tokens, shorten_token), "")
    return when(octet_length(text) > _PARSER_LIMIT, rewritten).otherwise(text)


def json_object(parsed: Column) -> Column:
    """Return the fields parsed by `parse_json`, or null if the input was not exactly one JSON object."""
    return when(get(parsed, 1)[_END_KEY].isNotNull(), get(parsed, 0))


def json_field(fields: Column, name: str) -> Column:
    """Get a field from `json_object`, for use with `json_type`, `json_string`, `json_integer` or `json_number`."""
    return fields[_STRING_TAG + name]


def json_field_types(fields: Column) -> Column:
    """Return ``(field, kind)`` for each field of a `json_object` parsed without field names, including duplicates."""

    def entries_excluding(key: str) -> Column:
        return F.filter(map_entries(fields), lambda entry: entry["key"] != key)

    def describe_field(name_entry: Column, value_entry: Column) -> Column:
        name = when(name_entry["key"] == _NAME_KEY, name_entry["value"]).otherwise(
            name_entry["key"]
        )
        return struct(
            json_string(name).alias("field"),
            json_type(value_entry["value"]).alias("kind"),
        )

    return zip_with(
        entries_excluding(_VALUE_KEY), entries_excluding(_NAME_KEY), describe_field
    )


def json_outline(text: Column) -> Column:
    """Normalize a JSON object by replacing the contents of its leading string and number values with 0.

    Field names, types and syntax errors are preserved, so payloads with the same outline only need parsing once.
    """
    # \G anchors each match to the end of the previous one, so a match never starts inside a string.
    key_pattern = r'\G([{,] ?"[^"\\]*+": ?)'
    string_pattern = r'(")[^"\\\x00-\x1f]*+(")'
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:(\.[0-9])[0-9]*+)?"
    return regexp_replace(
        text, f"{key_pattern}(?:{string_pattern}|{number_pattern})", r"$1$2\0$3$4"
    )


def json_type(value: Column) -> Column:
    """Return the value's type: ``null``, ``string``, ``object``, ``array``, ``boolean``, ``integer`` or ``float``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(INTEGER_PATTERN), "integer")
        .otherwise("float")
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return parse_integer(value, "bigint")


def json_number(value: Column) -> Column:
    """Return the value if it is a JSON number within the range of a double, otherwise null."""
    return parse_float(value, "double")


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', f'"{_STRING_TAG}$1')


def _tag_strings_within_limits(text: Column) -> Column:
    sanitized = transform(
        array(shorten_long_numbers(text)), _collapse_nested_containers
    )[0]
    return regexp_replace(
        _tag_strings(sanitized),
        _NEXT_LONG_KEY_PATTERN,
        f'$1"{_NAME_KEY}":$2,"{_VALUE_KEY}"',
    )


def _collapse_nested_containers(text: Column) -> Column:
    """Empty the nested containers of an object that may exceed the nesting limit. Malformed ones become ``?``."""

    def consume_token(acc: Column, token: Column) -> Column:
        innermost = substring_index(acc, _OPEN_MARKER, -1)
        outer = left(acc, length(acc) - length(innermost) - 1)
        collapsed = when(
            concat(innermost, token).rlike(_FLAT_CONTAINER_PATTERN),
            concat(innermost.substr(1, 1), token),
        )
        return (
            when(token.isin("[", "{"), concat(acc, lit(_OPEN_MARKER), token))
            .when(
                token.isin("]", "}") & acc.contains(_OPEN_MARKER),
                concat(outer, collapsed.otherwise("?")),
            )
            .otherwise(concat(acc, token))
        )

    body = substr(text, instr(text, "{") + 1)
    tokens = regexp_extract_all(body, lit(rf'(?s)(?:[^"\[\]{{}}]++|{_STRING})++|.'), 0)
    may_exceed_depth = (
        regexp_count(text, lit(r"[\[{]")) > _PARSER_LIMIT
    ) & ~text.contains(_OPEN_MARKER)
    return when(may_exceed_depth, aggregate(tokens, lit("{"), consume_token)).otherwise(
        text
    )
