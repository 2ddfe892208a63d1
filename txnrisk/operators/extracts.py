"""Column normalization, validation and summary statistics for the raw extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from txnrisk.functions.numbers import finite_sum, is_finite, nan_to_null
from txnrisk.functions.transactions import (
    DESTINATION_BALANCES,
    ORIGIN_BALANCES,
    is_modelled_type,
    is_balance_untracked,
)
from txnrisk.operators.frames import nans_to_nulls
from txnrisk.operators.ordering import with_row_number
from txnrisk.schema import (
    EXTRACT_SCHEMA,
    LABEL,
    RAW_COLUMN_NAMES,
    RAW_TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
    require_columns,
)


def to_canonical(extract: DataFrame) -> DataFrame:
    """Rename columns to their canonical names and replace NaN with null."""
    return nans_to_nulls(
        extract.withColumnsRenamed(
            {raw: name for name, raw in RAW_COLUMN_NAMES.items()}
        )
    )


def filter_modelled_transactions(extract: DataFrame) -> DataFrame:
    """Return the transfers and cash-outs in canonical form."""
    return to_canonical(extract.filter(is_modelled_type()))


def with_ids(transactions: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``id`` in file order."""
    return with_row_number(transactions, "line_no", "id")


def _validation_rules() -> dict[str, Column]:
    """Return a predicate per raw column: true if valid, false if invalid, null if missing."""
    rules = {
        "step": col("step") >= 1,
        "type": col("type").isin(*TRANSACTION_TYPES),
        "nameOrig": col("nameOrig") != "",
        "nameDest": col("nameDest") != "",
        "isFraud": col("isFraud").isin(0, 1),
        "isFlaggedFraud": col("isFlaggedFraud").isin(0, 1),
    }
    for name in RAW_TRANSACTION_SCHEMA.keys() - rules.keys():
        amount = nan_to_null(name)
        rules[name] = is_finite(amount) & (amount >= 0)
    return {name: rules[name] for name in RAW_TRANSACTION_SCHEMA}


def get_invalid_rows(extract: DataFrame) -> DataFrame:
    """Return the rows with a missing or invalid value, each with its ``failing_columns``."""
    require_columns(extract, EXTRACT_SCHEMA, "validation")
    failures = [
        when(~rule.eqNullSafe(True), name) for name, rule in _validation_rules().items()
    ]
    return extract.filter(coalesce(*failures).isNotNull()).withColumn(
        "failing_columns", array_compact(array(*failures))
    )


def validation_report(invalid_df: DataFrame, n_rows: int) -> DataFrame:
    """Count missing and invalid values per column. ``n_rows`` is the full extract's row count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(n_rows).cast("bigint").alias("n_rows"),
            count_if(rule.isNull()).alias("n_missing"),
            count_if(~rule).alias("n_invalid"),
            F.min(when(~rule.eqNullSafe(True), col("line_no"))).alias("first_line"),
        )
        for name, rule in _validation_rules().items()
    ]
    return (
        invalid_df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("passed", col("n_missing") + col("n_invalid") == 0)
    )


def balance_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate row count, total amount and untracked balance counts by type and label."""
    return transactions.groupBy("type", LABEL).agg(
        count("*").alias("n_rows"),
        finite_sum(col("amount")).alias("total_amount"),
        count_if(is_balance_untracked(*ORIGIN_BALANCES)).alias("orig_masked"),
        count_if(is_balance_untracked(*DESTINATION_BALANCES)).alias("dest_masked"),
    )
