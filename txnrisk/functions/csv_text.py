"""Column expressions for splitting CSV lines and casting their fields.

Spark's CSV reader maps columns by position and silently repairs malformed quoting. Column order
varies between input files and malformed lines must be reported, so lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from txnrisk.functions.numbers import finite_or_null

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_NULL_VALUES = ("", "NaN")


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def missing_to_null(field: Column) -> Column:
    """Replace missing-value markers (an empty string or ``NaN``) with null."""
    return when(~field.isin(*_NULL_VALUES), field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``bigint``, ``double`` or ``string``, returning null for invalid values."""
    if data_type == "bigint":
        return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if data_type == "double":
        return finite_or_null(
            when(field.rlike(_DECIMAL_PATTERN), field.try_cast(data_type))
        )
    return field
