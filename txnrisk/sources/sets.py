"""Storage for the train, test and stream splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.operators.frames import nans_to_nulls
from txnrisk.schema import TRANSACTION_WITH_ID_SCHEMA, SPLIT_NAMES
from txnrisk.sources.tables import PartitionedTable

_QUARANTINE = "quarantine"


class SplitStore:
    """A table partitioned by ``split``, so each split can be read independently."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, TRANSACTION_WITH_ID_SCHEMA, "split", "string"
        )

    def exists(self) -> bool:
        """Return whether the splits have been fully written."""
        return self._table.whole.is_complete()

    def replace(self, df: DataFrame) -> None:
        """Overwrite all splits in one pass. Rows with a null ``split`` are quarantined."""
        assigned_df = nans_to_nulls(df).fillna({"split": _QUARANTINE})
        self._table.whole.replace(assigned_df, partition_by=["split"])

    def read(self, split: str) -> DataFrame:
        """Read a single split."""
        if split not in SPLIT_NAMES:
            raise ValueError(
                f"there is no set {split!r}; choose from {', '.join(SPLIT_NAMES)}"
            )
        return self._complete().part(split).read()

    def read_all(self) -> DataFrame:
        """Read all three splits, including the ``split`` column."""
        return self._complete().read().filter(col("split").isin(*SPLIT_NAMES))

    def quarantined(self) -> DataFrame:
        """Read the rows that were not assigned to a split."""
        return self._complete().part(_QUARANTINE).read()

    def _complete(self) -> PartitionedTable:
        if not self.exists():
            raise FileNotFoundError(
                f"no complete sets at {self._table.path}; prepare them first"
            )
        return self._table
