"""Parsing of scoring requests, each a JSON object with the features as top-level keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    json_object_keys,
    lit,
    size,
    substr,
    when,
)

from txnrisk.functions import json_text
from txnrisk.functions.numbers import finite_or_null, is_finite
from txnrisk.operators.frames import prevent_pushdown
from txnrisk.schema import FEATURES, TRANSACTION_TYPES, to_ddl

_FEATURE_TYPES = {name: "string" if name == "type" else "double" for name in FEATURES}


def is_well_formed() -> Column:
    """Return whether a parsed request can be scored."""
    return col("status") == "ok"


def _is_unambiguous_parse(parsed: Column) -> Column:
    """Return whether the typed parse produced a known transaction type and only finite numbers."""
    numeric_fields = (
        parsed[name] for name, dtype in _FEATURE_TYPES.items() if dtype == "double"
    )
    return parsed["type"].isin(*TRANSACTION_TYPES) & is_finite(
        reduce(operator.add, numeric_fields)
    )


def _parse_marked_value(text: Column, dtype: str) -> Column:
    """Parse type-marked text as a string or finite number; null if it does not match ``dtype``."""
    if dtype == "string":
        return when(text.startswith(json_text.STRING_MARKER), substr(text, lit(2)))
    return finite_or_null(text.try_cast(dtype))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's ``body`` into ``status`` and feature columns. Supports streaming.

    The status is the first of ``bad_json``, ``absent_field`` and ``bad_value`` that applies, or
    ``ok``. Features are populated only for ``ok``. Keys match exactly and extra keys are ignored.
    Null and unquoted NaN are accepted as missing values; a quoted number is invalid.

    The fast path needs a single typed parse. Only ambiguous requests are parsed again.
    """
    parsed = col("_typed")
    ambiguous_body = col("_doubtful")
    marked_fields = col("_marked")
    is_unambiguous = col("_ordinary")
    feature_values = {
        name: when(is_unambiguous, parsed[name]).otherwise(
            _parse_marked_value(marked_fields[name], dtype)
        )
        for name, dtype in _FEATURE_TYPES.items()
    }
    missing_fields = array_except(lit(list(FEATURES)), json_object_keys(ambiguous_body))
    invalid_value_flags = (
        marked_fields[name].isNotNull() & col(name).isNull() for name in FEATURES
    )
    status = (
        when(is_unambiguous, "ok")
        .when(~json_text.is_complete(ambiguous_body, "{"), "bad_json")
        .when(size(missing_fields) > 0, "absent_field")
        .when(reduce(operator.or_, invalid_value_flags), "bad_value")
        .otherwise("ok")
    )
    string_schema = to_ddl(dict.fromkeys(FEATURES, "string"))
    validated_df = (
        json_text.with_parsed_object(requests, "body", "_typed", _FEATURE_TYPES)
        .withColumn("_ordinary", _is_unambiguous_parse(parsed).eqNullSafe(True))
        .withColumn(
            "_doubtful",
            when(~is_unambiguous, json_text.replace_nan_literals(col("body"))),
        )
        .withColumn(
            "_marked", json_text.parse_with_type_markers(ambiguous_body, string_schema)
        )
        .withColumns(feature_values)
        .withColumn("status", status)
        .drop("_typed", "_ordinary", "_doubtful", "_marked")
    )
    is_valid = is_well_formed()
    return prevent_pushdown(validated_df, "status").withColumns(
        {name: when(is_valid, col(name)) for name in _FEATURE_TYPES}
    )
