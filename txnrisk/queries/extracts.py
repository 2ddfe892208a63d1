"""Queries for CSV ingestion, extract validation and dataset splitting."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import csv_lines, extracts
from txnrisk.plans import prepare
from txnrisk.plans.load_csv import CsvIngestStore
from txnrisk.queries import shared_sql as sql
from txnrisk.queries.scratch import create_empty_workspace
from txnrisk.schema import RAW_TRANSACTION_SCHEMA, TRANSACTION_SCHEMA, TRANSACTION_TYPES
from txnrisk.session import checkpoint, new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.sources.tables import overwrite_table

_RAW = list(RAW_TRANSACTION_SCHEMA)
_CSV_FIELD = """("(?:[^"]|"")*"|[^",][^,]*|),"""
_CSV_LINES = rf"""
    split AS (
        SELECT *, regexp_replace(line, '\r$', '') AS text,
               line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
               if(regexp_full_match(text || ',', '(?:{_CSV_FIELD})*'),
                  [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(text || ',', '{_CSV_FIELD}', 1)], NULL) AS fields
        FROM csv_lines
    ), headers AS (
        SELECT file_id, fields AS names, [n FOR n IN names IF n IN {_RAW}] AS known,
               list_sort(known) = list_sort({_RAW}) AS usable
        FROM split WHERE is_header
    )"""


def _csv_text(name: str) -> str:
    return f"nullif(nullif(fields[list_position(names, '{name}')], ''), 'NaN')"


def _csv_value(name: str) -> str:
    text = _csv_text(name)
    data_type = RAW_TRANSACTION_SCHEMA[name]
    if data_type == "string":
        return text
    number_pattern = (
        r"\d+" if data_type == "bigint" else r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    number = f"try_cast(trim({text}) AS {data_type})"
    is_valid = (
        f"regexp_full_match({text}, ' *[+-]?{number_pattern} *') AND isfinite({number})"
    )
    return f"if({is_valid}, {number}, NULL)"


_CSV_VALUES = ", ".join(f"{_csv_value(name)} AS {name}" for name in _RAW)
_CSV_TYPE_MISMATCH = " OR ".join(
    f"{_csv_text(name)} IS NOT NULL AND {name} IS NULL" for name in _RAW
)
_CSV_ROWS = f"""{_CSV_LINES}, parsed AS (
        SELECT file_id, line_no, line, {_CSV_VALUES},
               CASE WHEN NOT usable THEN 'bad_header'
                    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
                    WHEN {_CSV_TYPE_MISMATCH} THEN 'bad_number' END AS reason
        FROM split JOIN headers USING (file_id) WHERE NOT is_header AND text <> ''
    )"""

CSV_HEADER_CHECK_SQL = f"""
    WITH {_CSV_LINES}
    SELECT file_id, len(names)::INT AS n_columns,
           coalesce(array_to_string([n FOR n IN {_RAW} IF n NOT IN names], ','), '') AS absent,
           (len(names) - len(known))::INT AS n_extra, usable, known = {_RAW} AS in_order, data_lines
    FROM headers
    JOIN (SELECT file_id, count(*) - 1 AS data_lines FROM csv_lines GROUP BY 1) USING (file_id)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file's header for the required columns."""
    headers = csv_lines.read_headers(Snapshot(spark, data_dir).table("csv_lines"))
    return headers.select(*csv_lines.HEADER_REPORT)


CSV_INGEST_SQL = f"""
    WITH {_CSV_ROWS} SELECT * EXCLUDE (line, reason) FROM parsed WHERE reason IS NULL"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a typed table, quarantining lines that fail to parse."""
    csv_store = CsvIngestStore(
        spark, new_scratch_path(spark, "deliveries"), file_id_type="bigint"
    )
    csv_store.load(Snapshot(spark, data_dir).table("csv_lines"))
    return csv_store.transactions()


CSV_REJECTS_SQL = f"""
    WITH {_CSV_ROWS} SELECT file_id, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"""


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that cannot be loaded, each with its rejection reason."""
    lines = Snapshot(spark, data_dir).table("csv_lines")
    headers = checkpoint(csv_lines.read_headers(lines))
    parsed = csv_lines.parse_lines(lines, headers)
    return overwrite_table(
        csv_lines.rejected_lines(parsed), new_scratch_path(spark, "quarantine")
    )


_VALIDATION_RULES = {
    **{name: f"isfinite({name}) AND {name} >= 0" for name in _RAW},
    "step": "step >= 1",
    "type": f"type IN {TRANSACTION_TYPES}",
    **{name: f"{name} <> ''" for name in ("nameOrig", "nameDest")},
    **{name: f"{name} IN (0, 1)" for name in ("isFraud", "isFlaggedFraud")},
}
_CHECKED_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, line_no, {_VALIDATION_RULES[name]} AS fits,
               {sql.nan_to_null(name) if data_type == "double" else name} IS NULL AS missing
        FROM raw_txns""" for name, data_type in RAW_TRANSACTION_SCHEMA.items()
)
VALIDATE_TXNS_SQL = f"""
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (NOT missing AND NOT fits) AS n_invalid,
           min(line_no) FILTER (missing OR NOT fits) AS first_line, first_line IS NULL AS passed
    FROM ({_CHECKED_VALUES}) GROUP BY column_name"""


def validate_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column of the extract against its validation rule and quarantine invalid rows."""
    extract = Snapshot(spark, data_dir).table("raw_txns")
    return prepare.validate_extract(create_empty_workspace(spark), extract)


CANONICAL_TXNS_SQL = f"""
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS id, *
    FROM {sql.EXTRACT} WHERE {sql.MODELLED}"""


def canonical_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers and cash-outs with canonical column names and ids assigned in file order."""
    transactions = extracts.filter_modelled_transactions(
        Snapshot(spark, data_dir).table("raw_txns")
    )
    return extracts.with_ids(transactions).select("id", "line_no", *TRANSACTION_SCHEMA)


BALANCE_SUMMARY_SQL = f"""
    SELECT type, isFraud, count(*) AS n_rows,
           coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
           count(*) FILTER ({sql.is_untracked("Orig")}) AS orig_masked,
           count(*) FILTER ({sql.is_untracked("Dest")}) AS dest_masked
    FROM {sql.EXTRACT} WHERE {sql.MODELLED} GROUP BY type, isFraud"""


def balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, total amount and untracked balance counts by modelled type and label."""
    extract = Snapshot(spark, data_dir).table("raw_txns")
    return extracts.balance_summary(extracts.filter_modelled_transactions(extract))


def prepare_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into stored train, test and stream sets, and read them back."""
    workspace = create_empty_workspace(spark)
    extract = prepare.read_extract(
        workspace, Snapshot(spark, data_dir).path("raw_txns")
    )
    prepare.prepare_sets(workspace, extract)
    return workspace.sets.read_all().select("id", "split", *TRANSACTION_SCHEMA)


SPLIT_READ_SQL = f"SELECT {sql.NUMBERED_COLUMNS} FROM {sql.SETS} WHERE split = 'test'"


def split_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three splits separately and read back the test set without scanning the others."""
    split_store = create_empty_workspace(spark).sets
    split_store.replace(Snapshot(spark, data_dir).table("stored_sets"))
    return split_store.read("test")
