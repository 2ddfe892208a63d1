"""Read, validate and split a raw extract into the stored train, test and stream sets."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from txnrisk.operators.extracts import (
    get_invalid_rows,
    filter_modelled_transactions,
    validation_report,
    with_ids,
)
from txnrisk.operators.sampling import three_way_split
from txnrisk.operators.training_sets import group_sizes
from txnrisk.plans.load_csv import CsvIngestStore
from txnrisk.schema import (
    EXTRACT_SCHEMA,
    SPLIT_NAMES,
    MissingColumnsError,
    conform_to_schema,
)
from txnrisk.session import new_scratch_path
from txnrisk.settings import Settings
from txnrisk.sources.csv_files import scan_files
from txnrisk.sources.tables import overwrite_table
from txnrisk.sources.workspace import Workspace

log = logging.getLogger(__name__)

EXTRACT_FORMATS = ("parquet", "csv")


def get_csv_store(workspace: Workspace) -> CsvIngestStore:
    """Return the workspace's CSV store, where files are ingested once and shared by all jobs."""
    return CsvIngestStore(workspace.spark, workspace.path("deliveries"))


def _read_csv_extract(workspace: Workspace, path: str) -> DataFrame:
    files = scan_files(workspace.spark, path)
    bad_header = files.headers.filter(~col("usable")).orderBy("file_id").first()
    if bad_header is not None:
        reason = (
            f"lacks {bad_header.absent}"
            if bad_header.absent
            else "repeats a required column"
        )
        raise MissingColumnsError(f"the header of {bad_header.file_id} {reason}")
    csv_store = CsvIngestStore(
        workspace.spark, new_scratch_path(workspace.spark, "extract")
    )
    csv_store.load(*files)
    overwrite_table(csv_store.rejects(), workspace.path("quarantine/csv_lines"))
    return csv_store.as_extract()


def read_extract(
    workspace: Workspace, path: str | None = None, extract_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet table or CSV files with headers as an extract with ``EXTRACT_SCHEMA``.

    Raises an error naming any missing column. Malformed CSV lines are quarantined. If no path is
    given, reads from the workspace's CSV store without parsing the files again.
    """
    if path is None:
        if get_csv_store(workspace).files.read().isEmpty():
            raise FileNotFoundError(f"no CSV files were loaded into {workspace.root}")
        return get_csv_store(workspace).as_extract()
    if extract_format not in EXTRACT_FORMATS:
        raise ValueError(
            f"the format must be one of {EXTRACT_FORMATS}, not {extract_format!r}"
        )
    if extract_format == "csv":
        return _read_csv_extract(workspace, path)
    return conform_to_schema(
        workspace.spark.read.parquet(path), EXTRACT_SCHEMA, "an extract"
    )


def validate_extract(workspace: Workspace, extract: DataFrame) -> DataFrame:
    """Quarantine rows that fail a validation rule and return a per-column report.

    The report is built from the quarantined rows, so the extract's values are read only once.
    """
    invalid_rows = overwrite_table(
        get_invalid_rows(extract), workspace.path("quarantine/invalid_rows")
    )
    return validation_report(invalid_rows, extract.count())


def prepare_sets(
    workspace: Workspace, extract: DataFrame, settings: Settings = Settings()
) -> dict[str, Row]:
    """Overwrite the stored sets with a stratified split of the extract's transfers and cash-outs.

    Rows without a 0/1 label are also assigned ids before being quarantined. Returns ``n_rows``,
    ``n_frauds`` and ``fraud_rate`` for each split as stored.
    """
    transactions = filter_modelled_transactions(
        conform_to_schema(extract, EXTRACT_SCHEMA, "preparing the sets")
    )
    splits = three_way_split(
        transactions,
        ["line_no"],
        settings.test_share,
        settings.stream_share,
        settings.seed,
    )
    workspace.sets.replace(with_ids(splits))
    split_sizes = group_sizes(
        workspace.sets.read_all(), {"split": SPLIT_NAMES}
    ).collect()
    for row in split_sizes:
        log.info(
            "The %s set has %d rows with %d frauds", row.split, row.n_rows, row.n_frauds
        )
    return {row.split: row for row in split_sizes}
