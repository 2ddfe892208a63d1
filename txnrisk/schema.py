"""Column names and table schemas. A schema is an ordered mapping of column names to SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

LABEL = "isFraud"
# The model's input features, in order.
FEATURES = (
    "step",
    "type",
    "amount",
    "oldBalanceOrig",
    "newBalanceOrig",
    "oldBalanceDest",
    "newBalanceDest",
)
# Monetary columns used in data profiling, and string columns that can be dictionary-encoded.
MONEY_COLUMNS = (
    "amount",
    "oldBalanceOrig",
    "newBalanceOrig",
    "oldBalanceDest",
    "newBalanceDest",
)
TEXT_COLUMNS = ("type", "nameOrig", "nameDest")

TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
# Fraud only occurs in these transaction types, so training is restricted to them.
MODELLED_TYPES = ("CASH_OUT", "TRANSFER")

SPLIT_NAMES = ("train", "test", "stream")

# Maps canonical column names to their names in raw extracts, where the two differ.
RAW_COLUMN_NAMES = {
    "oldBalanceOrig": "oldbalanceOrg",
    "newBalanceOrig": "newbalanceOrig",
    "oldBalanceDest": "oldbalanceDest",
    "newBalanceDest": "newbalanceDest",
}

TRANSACTION_SCHEMA = {
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldBalanceOrig": "double",
    "newBalanceOrig": "double",
    "nameDest": "string",
    "oldBalanceDest": "double",
    "newBalanceDest": "double",
    "isFraud": "bigint",
    "isFlaggedFraud": "bigint",
}
TRANSACTION_WITH_ID_SCHEMA = {"id": "bigint", **TRANSACTION_SCHEMA}
RAW_TRANSACTION_SCHEMA = {
    RAW_COLUMN_NAMES.get(name, name): dtype
    for name, dtype in TRANSACTION_SCHEMA.items()
}
EXTRACT_SCHEMA = {"line_no": "bigint", **RAW_TRANSACTION_SCHEMA}

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "key": "string",
    "value": "string",
}
# Positional fields of a row in a message payload. Labels are sent in a separate array.
MESSAGE_ROW_SCHEMA = {
    name: dtype for name, dtype in TRANSACTION_WITH_ID_SCHEMA.items() if name != LABEL
}
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``. Names are case-sensitive."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{operation} needs the absent column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: ColumnTypes, operation: str) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    require_columns(df, schema, operation)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )
