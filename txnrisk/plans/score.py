"""Batch scoring with registered models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from txnrisk.functions.decisions import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    confusion_counts,
    is_flagged,
    classification_metrics,
)
from txnrisk.functions.transactions import is_labelled
from txnrisk.models.explain import explain
from txnrisk.models.recipes import predict, score
from txnrisk.operators.extracts import filter_modelled_transactions, to_canonical
from txnrisk.operators.frames import union_all
from txnrisk.schema import TRANSACTION_SCHEMA
from txnrisk.sources.registry import ModelRegistry
from txnrisk.sources.tables import overwrite_table

# Each model adds its trees to the query plan, so limit the number of models per scan.
VERSIONS_PER_SCAN = 8


def predict_with_current(registry: ModelRegistry, rows: DataFrame) -> DataFrame:
    """Run ``predict`` with the currently deployed model and add its ``version``."""
    current = registry.current()
    version = lit(current.version).cast("bigint")
    return predict(registry.load(current), rows).withColumn("version", version)


def score_extract(
    registry: ModelRegistry, extract: DataFrame, output_dir: str
) -> DataFrame:
    """Score every transaction in an extract, of any type, and write to ``output_dir/scores``."""
    scored = predict_with_current(registry, to_canonical(extract))
    columns = ("line_no", "version", "probability", "predicted", "unseen_type")
    return overwrite_table(scored.select(*columns), f"{output_dir}/scores")


def explain_extract(
    registry: ModelRegistry, extract: DataFrame, output_dir: str
) -> DataFrame:
    """Explain the score of each transfer and cash-out, and write to ``output_dir/explanations``."""
    explanations = explain(
        registry.load_current(), filter_modelled_transactions(extract)
    )
    return overwrite_table(
        explanations.drop(*TRANSACTION_SCHEMA), f"{output_dir}/explanations"
    )


def backtest(registry: ModelRegistry, test: DataFrame) -> DataFrame:
    """Evaluate every model version on the test set to check whether a rollback would help.

    ``n_changed`` counts the rows where a version's prediction differs from the current model's.
    """
    current = registry.current()
    baseline = score(
        registry.load(current), test.filter(is_labelled()), f"p{current.version}"
    )

    def summarize_version(version: int) -> Column:
        prediction_differs = is_flagged(f"p{version}") != is_flagged(
            f"p{current.version}"
        )
        return struct(
            lit(version).cast("bigint").alias("version"),
            *confusion_counts(f"p{version}"),
            count_if(prediction_differs).alias("n_changed"),
        )

    history, scan_results = registry.history(), []
    for start in range(0, len(history), VERSIONS_PER_SCAN):
        version_batch, scored = history[start : start + VERSIONS_PER_SCAN], baseline
        for entry in version_batch:
            if entry.version != current.version:
                scored = score(registry.load(entry), scored, f"p{entry.version}")
        summaries = array(*(summarize_version(row.version) for row in version_batch))
        scan_results.append(
            scored.agg(summaries.alias("versions")).select(inline("versions"))
        )

    f1_if_current = when(col("version") == current.version, col("f1"))
    return (
        union_all(scan_results)
        .withColumns(classification_metrics())
        .withColumn(
            "beats_current", col("f1") > F.max(f1_if_current).over(Window.partitionBy())
        )
        .select(
            "version", *CONFUSION_COLUMNS, *METRIC_COLUMNS, "n_changed", "beats_current"
        )
    )
