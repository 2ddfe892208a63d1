"""Strict JSON parsing on top of Spark's lenient parser.

``from_json`` ignores trailing content after the first value and coerces between strings and
numbers. These helpers guard against both without leaving the JVM. All regex quantifiers are
possessive, so matching takes linear time and constant stack space for any input length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from txnrisk.schema import ColumnTypes, to_ddl

# Tokens of the JSON grammar (RFC 8259), as Java regular expressions.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

STRING_MARKER = "'"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tuple_pattern(items: Sequence[str]) -> str:
    """Build a regex for a JSON array containing exactly the given item patterns, in order."""
    return (
        r"\["
        + ",".join(
            f"{WHITESPACE_PATTERN}(?:{item}){WHITESPACE_PATTERN}" for item in items
        )
        + r"\]"
    )


def list_pattern(item: str) -> str:
    """Build a regex for a JSON array of zero or more elements matching ``item``."""
    return rf"\[{WHITESPACE_PATTERN}(?:(?:{item}){WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?:{item}){WHITESPACE_PATTERN})*+)?+\]"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{WHITESPACE_PATTERN}{pattern}{WHITESPACE_PATTERN}\z")


def replace_nan_literals(text: Column) -> Column:
    """Replace unquoted ``NaN`` literals with ``null``, leaving JSON strings unchanged."""
    next_nan_pattern = rf'\G((?:[^"N]++|{STRING_PATTERN})*+)NaN'
    replaced = regexp_replace(text, next_nan_pattern, "$1null")
    return when(text.contains("NaN"), replaced).otherwise(text)


def parse_with_type_markers(text: Column, schema: str) -> Column:
    """Parse valid JSON into an all-string schema while preserving type information.

    String values are prefixed with ``STRING_MARKER``; other values keep their JSON text.
    """
    next_string_pattern = (
        rf'\G((?:[^"]++|{STRING_PATTERN}{WHITESPACE_PATTERN}:)*+")((?:[^"\\]++|\\.)*+")'
    )
    return from_json(
        regexp_replace(text, next_string_pattern, f"$1{STRING_MARKER}$2"),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _seal(text: Column) -> Column:
    """Return a sentinel to append to the text to verify that it was fully parsed.

    If the sentinel is the next value parsed, there was no trailing content. It is a hash of the
    text, so it cannot be forged from within the text.
    """
    return xxhash64(text).cast("string")


def is_complete(text: Column, open_bracket: str) -> Column:
    """Check whether the text is exactly one complete JSON array (``[``) or object (``{``)."""
    wrapped = concat(lit("["), text, lit(","), _seal(text), lit("]"))
    trailing_items = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_items.eqNullSafe(array(_seal(text))) & text.rlike(
        rf"\A{WHITESPACE_PATTERN}\{open_bracket}"
    )


def with_parsed_object(
    df: DataFrame, input_col: str, output_col: str, column_types: ColumnTypes
) -> DataFrame:
    """Parse the JSON in ``input_col`` into a struct column with the fields in ``column_types``.

    The struct is null if the input is not exactly one complete JSON object, or if a numeric
    field has a non-numeric value.
    """
    text, parsed = col(input_col), col(output_col)
    wrapped = concat(
        lit('{"_items":['), text, lit(',{"_seal":"'), _seal(text), lit('"}]}')
    )
    schema = (
        f"_items array<struct<{to_ddl(column_types)}, _seal string>>, _faulty string"
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_faulty"}
    is_valid = parsed["_faulty"].isNull() & (
        get(parsed["_items"], 1)["_seal"] == _seal(text)
    )
    return df.withColumn(output_col, from_json(wrapped, schema, options)).withColumn(
        output_col, when(is_valid, get(parsed["_items"], 0))
    )


def json_array_text(items: Column) -> Column:
    """Join an array of serialized JSON values into a JSON array string."""
    return concat(lit("["), array_join(items, ","), lit("]"))
