"""Strict JSON parsing with Spark's built-in parsers.

This module works around three parser behaviors that would otherwise produce incorrect results.

Trailing content: parsing stops after the first value, so ``{"id": 1} junk`` would be accepted. The input
is therefore wrapped in an array and followed by a random end marker. It contains exactly one value
only if the marker is parsed as the second and last element.

Ambiguous types: when read as a string (a *raw value*), an object or array is indistinguishable from a
string containing JSON. Strings that start with a bracket are therefore escaped with an extra ``{`` before
parsing. No object starts with ``{{`` or ``{[``, so the first two characters always resolve the ambiguity.

Precision and length limits: numbers are converted through doubles, and very long keys are rejected.
Affected tokens are encoded using strings that start with ``{#`` and restored after parsing.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from civiclake.session import assumed_settings

# JSON key of a request's free-text description, which is not mapped by any catalog.
DESCRIPTION = "description"

END_MARKER = f"end{uuid.uuid4().hex}"
PARSE_ERROR = f"error{uuid.uuid4().hex}"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": PARSE_ERROR,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Numbers that may not round-trip through a double: negative zero, exponent notation, or more than 15 digits.
MINUS_ZERO = r"-0(?=\s*+[,\]}])"
LOSSY_NUMBER_PREFIX = rf"{MINUS_ZERO}|-?[\d.]++[eE]|-?[\d.]{{17}}"
LOSSY_NUMBER = rf"(?={LOSSY_NUMBER_PREFIX})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}}])"

# Keys that may exceed the parser's length limit. A single character can count as two.
MAX_KEY_LENGTH = 50_000
LONG_KEY = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{MAX_KEY_LENGTH // 2},}}+"(?=\s*+:)'

# Start of a string with a leading bracket (literal or Unicode escape), before and after adding the "{" prefix.
BRACKETED_STRING = r'"(?<!\\")(?=[{\[]|\\u00[57][bB])'
ESCAPED_STRING = r'"(?<!\\")\{(?=[{\[])'

# SQL IN lists of raw value prefixes: one for anything but a plain scalar, and one for escaped strings.
BRACKETS = "('{', '[')"
ESCAPED_BRACKETS = "('{{', '{[')"


def _escape_bracketed_strings(text: Column) -> Column:
    """Prefix strings that start with a bracket with ``{``. Substring checks skip the regex for most rows."""
    has_escaped_bracket = text.contains("\\") & (
        text.contains("\\u005") | text.contains("\\u007")
    )
    may_need_escaping = (
        text.contains('"{')
        | (text.contains("[") & text.contains('"['))
        | has_escaped_bracket
    )
    return when(
        may_need_escaping, regexp_replace(text, BRACKETED_STRING, '"{')
    ).otherwise(text)


def _replace_tokens(text: Column, token_regex: str, replacement: str) -> Column:
    """Replace each complete JSON token that matches, captured as ``$2``. Never matches inside a string."""
    any_token_regex = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|[^"\w.+-]++'
    return regexp_replace(
        text,
        rf"\G((?:(?!{token_regex})(?:{any_token_regex}))*+)({token_regex})",
        f"$1{replacement}",
    )


def _quote_unsafe_tokens(
    text: Column, may_have_number: Column, number_regex: str, number_replacement: str
) -> Column:
    """Encode matching numbers and oversized keys as string values. A cheap pre-check skips this for most rows."""
    quoted = _replace_tokens(
        _replace_tokens(
            _escape_bracketed_strings(text), number_regex, number_replacement
        ),
        LONG_KEY,
        '"{#":$2,"{#"',
    )
    return when(
        may_have_number | (octet_length(text) > MAX_KEY_LENGTH), quoted
    ).otherwise(_escape_bracketed_strings(text))


def _parse_with_end_marker(
    escaped_json: Column, value_type: DataType, marker: str
) -> Column:
    wrapped = concat(lit(f'{{"{END_MARKER}":['), escaped_json, lit(f",{marker}]}}"))
    schema = (
        StructType()
        .add(END_MARKER, ArrayType(value_type))
        .add(PARSE_ERROR, StringType())
    )
    return from_json(wrapped, schema, STRICT_JSON_OPTIONS)


def _has_two_values(parsed: Column) -> Column:
    return parsed[PARSE_ERROR].isNull() & (array_size(parsed[END_MARKER]) == 2)


def _build_raw_schema(keys: Sequence[str]) -> StructType:
    escaped_keys = ("{" + key if key.startswith(("{", "[")) else key for key in keys)
    return StructType([StructField(key, StringType()) for key in escaped_keys])


def _rename_fields_by_position(members: Column, n_fields: int) -> Column:
    """Rename struct fields to ``k0, k1, ...``, since JSON keys are case-sensitive and Spark field names are not."""
    return members.cast(
        f"struct<{','.join(f'k{index}:string' for index in range(n_fields))}>"
    )


def parse_document(text: Column, keys: Sequence[str]) -> Column:
    """Parse only the given top-level keys from ``text``. Unwrap the result with ``get_document_members``."""
    escaped_json = _quote_unsafe_tokens(
        text, text.rlike(MINUS_ZERO), MINUS_ZERO, '"$2"'
    )
    return _parse_with_end_marker(
        escaped_json, _build_raw_schema([*keys, END_MARKER]), f'{{"{END_MARKER}":""}}'
    )


def get_document_members(parsed: Column, n_keys: int) -> Column:
    """Return the keys' raw values as ``struct<k0, k1, ...>``, or null unless the input was exactly one object."""
    values = parsed[END_MARKER]
    is_single_value = _has_two_values(parsed) & get(values, 1)[END_MARKER].isNotNull()
    return _rename_fields_by_position(when(is_single_value, get(values, 0)), n_keys + 1)


def get_object_members(raw: Column, keys: Sequence[str]) -> Column:
    """Return the raw values of ``keys`` as ``struct<k0, k1, ...>``, or null unless ``raw`` is a non-empty object."""
    return _rename_fields_by_position(
        from_json(
            when(raw.startswith('{"'), raw),
            _build_raw_schema(keys),
            STRICT_JSON_OPTIONS,
        ),
        len(keys),
    )


def is_bracketed_sql(raw: str) -> str:
    """Build a SQL predicate matching objects, arrays and escaped strings. Other raw values need no decoding."""
    return f"left({raw}, 1) IN {BRACKETS}"


def scalar_sql(raw: str) -> str:
    """Build SQL that returns a raw string, number or boolean as text, and null for objects and arrays."""
    return f"if({is_bracketed_sql(raw)}, if(left({raw}, 2) IN {ESCAPED_BRACKETS}, substr({raw}, 2), NULL), {raw})"


def parse_array(text: Column) -> Column:
    """Parse ``text`` as a JSON array. Unwrap the result with ``get_array_elements``."""
    escaped_json = _quote_unsafe_tokens(
        text,
        text.rlike(rf"[:,\[]\s*+(?:{LOSSY_NUMBER_PREFIX})"),
        LOSSY_NUMBER,
        '"{#$2"',
    )
    return _parse_with_end_marker(
        escaped_json, ArrayType(StringType()), f'["{END_MARKER}"]'
    )


def get_array_elements(parsed: Column) -> Column:
    """Return the elements as raw values for ``element_to_json``, or null unless the input was exactly one array."""
    values = parsed[END_MARKER]
    is_single_value = _has_two_values(parsed) & (get(get(values, 1), 0) == END_MARKER)
    return when(is_single_value, get(values, 0))


def element_to_json(column: str) -> Column:
    """Serialize a column of raw values back to JSON. Top-level numbers and booleans are returned quoted."""
    raw = col(column)
    scalar = when(raw.startswith("{#"), substr(raw, lit(3))).otherwise(
        expr(scalar_sql(column))
    )
    quoted_token_regex = r'"(?<!\\")\{#(?:":("(?:[^"\\]++|\\.)*+"),"\{#|([^"]++))"'
    return (
        when(
            raw.isNull() | scalar.isNotNull(), btrim(to_json(array(scalar)), lit("[]"))
        )
        .when(
            raw.contains('"{'),
            regexp_replace(
                regexp_replace(raw, quoted_token_regex, "$1$2"), ESCAPED_STRING, '"'
            ),
        )
        .otherwise(raw)
    )


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which the variant parser accepts duplicate keys and keeps the last value."""
    return assumed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, preserving all keys and types. Unwrap the result with ``get_variant_members``."""
    return try_parse_json(concat(lit("["), text, lit(f',{{"{END_MARKER}":0}}]')))


def get_variant_members(parsed: Column) -> Column:
    """Return the top-level members as ``map<string, variant>``, or null unless the input was exactly one object."""
    marker, extra_element = (
        try_variant_get(parsed, path, "variant")
        for path in (f"$[1]['{END_MARKER}']", "$[2]")
    )
    is_single_value = marker.isNotNull() & extra_element.isNull()
    return when(is_single_value, try_variant_get(parsed, "$[0]", "map<string,variant>"))


def null_if_not_string(document: Column, key: str, scalar: Column) -> Column:
    """Return the ``scalar`` extracted from a top-level key, or null if it was a JSON number or boolean.

    The document is only re-parsed to check the type when the value is ambiguous.
    """
    variant = try_variant_get(try_parse_json(document), f"$['{key}']", "variant")
    is_ambiguous = scalar.rlike(r'\A(?:true|false|"?-?Infinity"?|-?\d[\d.eE+-]*)\z')
    return when(~is_ambiguous | (schema_of_variant(variant) == "STRING"), scalar)
