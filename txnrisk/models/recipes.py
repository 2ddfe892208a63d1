"""Model pipelines: feature steps followed by boosted trees, as a Spark ML ``PipelineModel``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from txnrisk.functions.decisions import THRESHOLD, is_flagged
from txnrisk.functions.transactions import is_labelled
from txnrisk.models.boosting import N_BINS, BoostedTrees, BinnedDataset
from txnrisk.models.steps import (
    PASSTHROUGH_PREFIX,
    CategoryCodes,
    CategoryEncoder,
    DestinationBalances,
    OriginBalances,
    SelectFeatures,
)
from txnrisk.models.trees import Tree, TreeEnsemble
from txnrisk.operators.evaluation import classification_report
from txnrisk.schema import FEATURES, MODELLED_TYPES

# A fit runs hundreds of short jobs, so concurrent fits are needed to keep the executors busy. Each
# caches its training data, so large fits wait for capacity (``boosting.CACHED_ROWS_PER_CORE``).
PARALLEL_FITS = 12
# Recipes that differ only in these settings can share their prepared training data.
BOOSTING_SETTINGS = ("n_trees", "max_depth", "learning_rate", "pos_weight")


class PreparedTrainingData(NamedTuple):
    """Fitted feature steps and the binned training examples built from their output."""

    steps: Sequence[Transformer]
    examples: BinnedDataset


@dataclass(frozen=True)
class Recipe:
    """Feature configuration and hyperparameters for one model."""

    max_depth: int = 3
    pos_weight: float = 1
    n_trees: int = 100
    learning_rate: float = 0.3
    n_bins: int = N_BINS
    features: Sequence[str] = FEATURES
    categorical: Sequence[str] = ("type",)
    balance_features: bool = False
    extra_steps: Sequence[Estimator | Transformer] = ()

    def feature_steps(self) -> list[Estimator | Transformer]:
        """Return the unfitted pipeline stages that turn transactions into numeric features."""
        categorical = [name for name in self.features if name in self.categorical]
        steps = [SelectFeatures(self.features), CategoryEncoder(categorical)]
        if self.balance_features:
            steps += [OriginBalances(), DestinationBalances()]
        return [*steps, *self.extra_steps]

    def with_settings(self, settings: Mapping[str, object]) -> "Recipe":
        """Return a copy with overrides, keyed by field or by an extra step's ``ClassName.param``."""
        updated = replace(
            self, **{name: settings[name] for name in settings if name in vars(self)}
        )
        steps = list(updated.extra_steps)
        for name in settings.keys() - vars(self).keys():
            class_name, _, param = name.partition(".")
            indices = [
                i for i, step in enumerate(steps) if type(step).__name__ == class_name
            ]
            if not indices or not steps[indices[0]].hasParam(param):
                raise ValueError(
                    f"unknown setting {name!r}; a recipe has {', '.join(vars(self))}"
                )
            for index in indices:
                steps[index] = steps[index].copy(
                    {steps[index].getParam(param): settings[name]}
                )
        return replace(updated, extra_steps=tuple(steps))

    def prepare(self, df: DataFrame, parallel_fits: int = 1) -> PreparedTrainingData:
        """Fit the feature steps and bin the data, independently of the ``BOOSTING_SETTINGS``.

        ``parallel_fits`` is the number of concurrent fits that will share the cores.
        """
        labelled_df = df.filter(is_labelled())
        pipeline = Pipeline(stages=self.feature_steps()).fit(labelled_df)
        examples = BoostedTrees(n_bins=self.n_bins).prepare(
            pipeline.transform(labelled_df), parallel_fits
        )
        return PreparedTrainingData(pipeline.stages, examples)

    def fit_prepared(self, prepared: PreparedTrainingData) -> PipelineModel:
        """Fit the trees on prepared data. The recipe's settings are persisted with the model."""
        settings = {
            name: value for name, value in vars(self).items() if name != "extra_steps"
        }
        booster = BoostedTrees(
            n_bins=self.n_bins, **{k: settings[k] for k in BOOSTING_SETTINGS}
        )
        ensemble = TreeEnsemble(booster.fit_trees(prepared.examples), settings)
        return PipelineModel([*prepared.steps, ensemble])

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit the feature steps and the trees from scratch on the rows labelled 0 or 1."""
        return self.fit_prepared(self.prepare(df))


def model_from_trees(trees: Sequence[Tree]) -> PipelineModel:
    """Build a model from externally trained trees that use the standard features and type codes."""
    encoder = CategoryCodes({"type": MODELLED_TYPES})
    return PipelineModel([SelectFeatures(), encoder, TreeEnsemble(trees)])


def transform_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model's feature steps without the final tree ensemble."""
    return PipelineModel(model.stages[:-1]).transform(df)


def with_pipeline_outputs(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Add ``outputs`` computed from the result of ``transform``, preserving the other columns."""
    passthrough = {
        f"{PASSTHROUGH_PREFIX}{index}": name
        for index, name in enumerate(df.columns)
        if name not in outputs
    }
    alias_exprs = (f"`{name}` AS {alias}" for alias, name in passthrough.items())
    result_df = transform(df.selectExpr("*", *alias_exprs)).select(
        *passthrough, *outputs.values()
    )
    return result_df.toDF(*passthrough.values(), *outputs)


def score(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add each row's fraud probability, leaving the other columns unchanged."""
    return with_pipeline_outputs(df, model.transform, {output_col: col("probability")})


def predict(
    model: PipelineModel, df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``probability``, the 0/1 decision ``predicted`` and ``unseen_type``.

    A type is unseen if it is missing or new to the model, which then treats it as missing.
    """
    encoders = (stage for stage in model.stages if isinstance(stage, CategoryCodes))
    encodes_type = any("type" in encoder.get_features() for encoder in encoders)
    outputs = {
        "probability": col("probability"),
        "predicted": is_flagged(threshold=threshold).cast("int"),
        "unseen_type": col("type").isNull() if encodes_type else lit(False),
    }
    return with_pipeline_outputs(df, model.transform, outputs)


def evaluate(model: PipelineModel, df: DataFrame, threshold: float = THRESHOLD) -> Row:
    """Compute confusion counts, precision, recall and F1 on the rows labelled 0 or 1."""
    scored_df = score(model, df.filter(is_labelled()))
    return classification_report(scored_df, threshold=threshold).first()
