"""Feature steps. Training, batch scoring and stream scoring share one fitted pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, length, lit, when

from txnrisk.functions.numbers import nan_to_null
from txnrisk.functions.transactions import (
    DESTINATION_BALANCES,
    ORIGIN_BALANCES,
    is_balance_untracked,
)
from txnrisk.operators.encoding import apply_dictionary, build_dictionary
from txnrisk.schema import FEATURES, LABEL, require_columns
from txnrisk.session import checkpoint

# Columns with this prefix hold a scored row's original values. Steps must pass them through.
PASSTHROUGH_PREFIX = "_input_"
# Non-feature columns retained during training.
NON_FEATURES = ("id", LABEL)
# Categories within these count and length limits are inlined in the query plan.
# Columns that exceed either limit use a dictionary table.
MAX_LISTED_CATEGORIES = 100
_MAX_LISTED_LENGTH = 1000


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages, providing a ``features`` param and Spark ML persistence."""

    features = Param(
        Params._dummy(),
        "features",
        "the columns to work on",
        TypeConverters.toListString,
    )

    def __init__(self, features: Sequence[str] = ()):
        super().__init__()
        self._set(features=list(features))

    def get_features(self) -> list[str]:
        """Return the names of this stage's input columns."""
        return self.getOrDefault(self.features)


class FeatureStep(Stage, Transformer):
    """Base class for steps that need no fitting. Defaults to the identity transform.

    To add a step, subclass this in an importable module and override ``_transform``. Numeric
    columns that it adds become features. It is saved and loaded with its pipeline, provided that
    it can be constructed without arguments and stores its settings in params.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


class SelectFeatures(FeatureStep):
    """Select passthrough and ``carry`` columns, then the features in order, with NaN as null."""

    carry = Param(
        Params._dummy(),
        "carry",
        "other columns to keep if present",
        TypeConverters.toListString,
    )

    def __init__(
        self, features: Sequence[str] = FEATURES, carry: Sequence[str] = NON_FEATURES
    ):
        super().__init__(features)
        self._set(carry=list(carry))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.get_features(), "the model")
        dtypes = dict(dataset.dtypes)
        passthrough = [name for name in dtypes if name.startswith(PASSTHROUGH_PREFIX)]
        passthrough += [
            name for name in self.getOrDefault(self.carry) if name in dtypes
        ]
        feature_exprs = (
            (
                f"nanvl(`{name}`, NULL) `{name}`"
                if dtypes[name] in ("double", "float")
                else f"`{name}`"
            )
            for name in self.get_features()
        )
        return dataset.selectExpr(
            *(f"`{name}`" for name in passthrough), *feature_exprs
        )


class _CategoryCodesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.dictionary is not None:
            self.instance.dictionary.write.parquet(f"{path}/dictionary")


class _CategoryCodesReader(DefaultParamsReader):
    def load(self, path: str) -> "CategoryCodes":
        model = super().load(path)
        if len(model.get_categories()) < len(model.get_features()):
            model.dictionary = self.sparkSession.read.parquet(f"{path}/dictionary")
        return model


class CategoryCodes(FeatureStep, Model):
    """Ordinal-encode categories using a fixed order; unknown values become null.

    ``categories`` holds the values of the inlined columns. The ``dictionary_columns`` may have any
    cardinality; their values are in a ``dictionary`` table that is saved with the model.
    """

    categories = Param(
        Params._dummy(), "categories", "the known values of each column, in order"
    )

    def __init__(
        self,
        categories: Mapping[str, Sequence[str]] | None = None,
        dictionary_columns: Sequence[str] = (),
        dictionary: DataFrame | None = None,
    ):
        categories = {name: list(values) for name, values in (categories or {}).items()}
        super().__init__([*categories, *dictionary_columns])
        self._set(categories=categories)
        self.dictionary = dictionary

    def get_categories(self) -> dict[str, list[str]]:
        """Return the known values of each inlined column, ordered by code."""
        return self.getOrDefault(self.categories)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that also saves the dictionary table."""
        return _CategoryCodesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that also loads the dictionary table."""
        return _CategoryCodesReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dataset = _cast_to_string(dataset, self.get_features())
        inlined = self.get_categories()
        for name in self.get_features():
            if name in inlined:
                position = array_position(
                    lit(inlined[name]).cast("array<string>"), col(name)
                )
                code = when(position > 0, position - 1)
            else:
                dataset = apply_dictionary(dataset, self.dictionary, {name: "_code"})
                code = col("_code")
            dataset = dataset.withColumn(name, code.cast("double")).drop("_code")
        return dataset


class CategoryEncoder(Stage, Estimator):
    """Fit alphabetical category codes once, so that encoding is consistent across batches."""

    def _fit(self, dataset: DataFrame) -> CategoryCodes:
        dataset = _cast_to_string(dataset, self.get_features())
        inlined = {}
        for name in self.get_features():
            short_value = when(length(name) <= _MAX_LISTED_LENGTH, col(name))
            distinct_df = (
                dataset.filter(col(name).isNotNull()).select(short_value).distinct()
            )
            values = [value for (value,) in distinct_df.take(MAX_LISTED_CATEGORIES + 1)]
            if len(values) <= MAX_LISTED_CATEGORIES and None not in values:
                inlined[name] = sorted(values)
        dictionary_columns = [
            name for name in self.get_features() if name not in inlined
        ]
        dictionary = (
            checkpoint(build_dictionary(dataset, dictionary_columns))
            if dictionary_columns
            else None
        )
        return CategoryCodes(inlined, dictionary_columns, dictionary)


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns, "category encoding")
    return df.withColumns({name: col(name).cast("string") for name in columns})


def _mask_untracked(
    df: DataFrame, balances: tuple[str, str], fill_value: float | None
) -> DataFrame:
    """Mask both untracked balances in one projection, so the condition uses the original values."""
    input_columns = ("amount", *balances)
    require_columns(df, input_columns, "the balance features")
    is_untracked = is_balance_untracked(*balances)
    return df.withColumns(
        {name: nan_to_null(name) for name in input_columns}
    ).withColumns(
        {name: when(is_untracked, fill_value).otherwise(col(name)) for name in balances}
    )


class OriginBalances(FeatureStep):
    """Set untracked origin balances to null and add ``errorBalanceOrig`` (0 if they reconcile)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        old, new = map(col, ORIGIN_BALANCES)
        masked_df = _mask_untracked(dataset, ORIGIN_BALANCES, None)
        return masked_df.withColumn(
            "errorBalanceOrig", nan_to_null(new + col("amount") - old)
        )


class DestinationBalances(FeatureStep):
    """Set untracked destination balances to -1 and add ``errorBalanceDest``.

    An untracked destination is a fraud signal, so it gets a sentinel that a tree can split on.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        old, new = map(col, DESTINATION_BALANCES)
        masked_df = _mask_untracked(dataset, DESTINATION_BALANCES, -1.0)
        return masked_df.withColumn(
            "errorBalanceDest", nan_to_null(old + col("amount") - new)
        )
