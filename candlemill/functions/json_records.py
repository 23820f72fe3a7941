"""Strict parsing and serialization of flat JSON records, entirely in the JVM.

A record format maps column names to ``(field name, type)``; see :mod:`candlemill.schemas`. Field names are
case-sensitive, unknown fields are ignored, and a missing, mistyped or non-finite field becomes null without affecting
other fields. Unquoted ``NaN`` and ``Infinity`` are accepted as JSON because Python producers emit them.

Plain ``from_json`` is too lenient for this. It coerces any value to text for a string field, so those fields are
parsed as variants and validated. It also ignores trailing content after the first value, and continues after a syntax
error within a field, so the syntax is validated in a separate step first.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from candlemill.functions.numbers import finite_or_null

RecordFormat = Mapping[str, tuple[str, str]]

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# The subset of JSON grammar a regex can express. Possessive quantifiers avoid backtracking and stack overflows.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null|NaN|-?Infinity){_WHITESPACE}"
_MEMBER = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_SCALAR}|\\[{_WHITESPACE}{_SCALAR}(?:,{_WHITESPACE}{_SCALAR})*+\\]{_WHITESPACE})"
_FLAT_OBJECT = rf"{_WHITESPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WHITESPACE}"
_FLAT_JSON = rf"\A(?:{_FLAT_OBJECT}|{_WHITESPACE}\[{_FLAT_OBJECT}(?:,{_FLAT_OBJECT})*+\]{_WHITESPACE})\z"
_VALID_TOKENS = rf"\A(?:[ \t\r\n,:\[\]{{}}]++|{_SCALAR}(?![^,:\]}}]))++\z"

# Maps Spark variant type names to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def only(record_format: RecordFormat, *columns: str) -> RecordFormat:
    """Project a record format onto the given columns. The parser skips the other fields, which is faster."""
    return {column: record_format[column] for column in columns}


def to_record(record_format: RecordFormat) -> Column:
    """Build a struct of the format's columns, aliased to their field names, for ``to_json``."""
    return struct(
        *(col(column).alias(field) for column, (field, _) in record_format.items())
    )


def extract_record_values(
    record: Column, record_format: RecordFormat
) -> dict[str, Column]:
    """Return the validated values of a parsed record, keyed by column name."""
    return {
        column: _validate_value(record[field], data_type)
        for column, (field, data_type) in record_format.items()
    }


def json_string(variant: Column) -> Column:
    """Return the text of a JSON string. Other values give null, since only strings can be cast to binary."""
    return variant.try_cast("binary").cast("string")


def json_type(variant_schema: Column) -> Column:
    """Map a variant schema to its JSON type: string, number, boolean, null, array or object."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(type_map[substring_index(variant_schema, "<", 1)], lit("number"))


def with_all_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add ``fields``, a map from field name to variant; null unless the text is one complete JSON object."""
    return _with_columns_evaluated_once(
        df, {"fields": _parse_single_value(text, "map<string, variant>")}
    )


def with_object_fields(
    df: DataFrame, text: Column, record_format: RecordFormat
) -> DataFrame:
    """Add the format's columns and a ``readable`` flag that is true if the text is one complete JSON object."""
    parsed = _with_columns_evaluated_once(
        df,
        {
            "_envelope": _parse_as_array_element(
                text, _build_parse_schema(record_format)
            )
        },
    )
    record = col("_record")
    unwrapped = parsed.withColumn("_record", _unwrap_single_value(col("_envelope")))
    columns = {
        "readable": record.isNotNull(),
        **extract_record_values(record, record_format),
    }
    return _with_columns_evaluated_once(unwrapped, columns).drop("_envelope", "_record")


def with_array_records(
    df: DataFrame, text: Column, record_format: RecordFormat
) -> DataFrame:
    """Add ``records``: the parsed elements if the text is one complete JSON array, otherwise null.

    Non-object elements become null, preserving positions. Use :func:`extract_record_values` on the others.
    """
    record_schema = _build_parse_schema(record_format)
    parsed_as_array = _parse_single_value(text, f"array<{record_schema}>")
    elements = _parse_single_value(text, "array<variant>")
    parsed_per_element = transform(
        elements, lambda element: _parse_single_value(to_json(element), record_schema)
    )
    return _with_columns_evaluated_once(
        df, {"records": coalesce(parsed_as_array, parsed_per_element)}
    )


def _build_parse_schema(record_format: RecordFormat) -> str:
    fields = (
        f"`{field}`: {'variant' if data_type == 'string' else data_type}"
        for field, data_type in record_format.values()
    )
    return f"struct<{', '.join(fields)}>"


def _validate_value(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return json_string(value)
    return finite_or_null(value) if data_type == "double" else value


def _parse_single_value(text: Column, value_type: str) -> Column:
    """Parse exactly one JSON value. Passing the envelope to a lambda avoids reparsing it on each reference."""
    return transform(
        array(_parse_as_array_element(text, value_type)), _unwrap_single_value
    )[0]


def _is_member_value(text: Column) -> Column:
    """Check whether the text is well formed as the value of a JSON object member.

    A regex is sufficient for flat records. For other input, a regex validates the tokens and the parser validates
    their nesting as it skips ahead to a sentinel member.
    """
    with_sentinel = concat(lit('{"value":'), text, lit(',"closed":true}'))
    has_valid_nesting = from_json(with_sentinel, "closed boolean", _PARSER_OPTIONS)[
        "closed"
    ]
    return text.rlike(_FLAT_JSON) | (text.rlike(_VALID_TOKENS) & has_valid_nesting)


def _parse_as_array_element(text: Column, value_type: str) -> Column:
    """Parse the text as an array element. Only a single value is valid as both an element and a member value."""
    envelope_json = concat(
        lit('{"items":['),
        when(_is_member_value(text), text),
        lit(',null],"closed":true}'),
    )
    return from_json(
        envelope_json, f"items array<{value_type}>, closed boolean", _PARSER_OPTIONS
    )


def _unwrap_single_value(envelope: Column) -> Column:
    return when(
        envelope["closed"] & (size(envelope["items"]) == 2), get(envelope["items"], 0)
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown doesn't duplicate them in later filters."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
