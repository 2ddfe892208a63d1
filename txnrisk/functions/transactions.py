"""Predicates and derived values over a transaction's canonical columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from txnrisk.functions.numbers import integer_divide
from txnrisk.schema import LABEL, MODELLED_TYPES

ORIGIN_BALANCES = ("oldBalanceOrig", "newBalanceOrig")
DESTINATION_BALANCES = ("oldBalanceDest", "newBalanceDest")
STEPS_PER_DAY = 24


def is_fraud() -> Column:
    """Check whether the transaction is labelled as fraud; null if the label is null."""
    return col(LABEL) == 1


def is_labelled() -> Column:
    """Check whether the label is valid for training (0 or 1)."""
    return col(LABEL).isin(0, 1)


def is_modelled_type() -> Column:
    """Check whether the transaction type is an exact match for transfer or cash-out."""
    return col("type").isin(*MODELLED_TYPES)


def is_balance_untracked(old_balance_col: str, new_balance_col: str) -> Column:
    """Check whether the amount is non-zero while the old and new balances are both 0.

    These zeros indicate that the balance was not recorded. A null amount counts as non-zero.
    """
    both_zero = col(old_balance_col).eqNullSafe(0) & col(new_balance_col).eqNullSafe(0)
    return both_zero & ~col("amount").eqNullSafe(0)


def day_number() -> Column:
    """Convert the hourly step to a 1-based day number; 0 if the step is null or below 1."""
    step = col("step")
    return when(step >= 1, integer_divide(step - 1, STEPS_PER_DAY) + 1).otherwise(0)


def row_and_fraud_counts() -> list[Column]:
    """Return the ``n_rows`` and ``n_frauds`` aggregates."""
    return [count("*").alias("n_rows"), count_if(is_fraud()).alias("n_frauds")]


def class_weight(pos_weight: Column) -> Column:
    """Return each row's training weight: ``pos_weight`` for fraud, otherwise 1."""
    return when(is_fraud(), pos_weight.cast("double")).otherwise(1.0)
