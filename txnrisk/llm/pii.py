"""Finding and redacting personal data: boosted trees judge what loose generators propose.

MLlib fits the trees, and they are applied as a SQL expression to each text's candidates. Finding
is therefore a single projection of built-in functions: no Python, no join and no shuffle.
"""

import itertools
import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    create_map,
    expr,
    floor,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from txnrisk.llm.corpus import unique_column_name, text_or_empty, with_text
from txnrisk.llm.pii_candidates import KINDS, find_base_spans, candidates
from txnrisk.llm.spans import PLACEHOLDER, redact, span, drop_contained_spans
from txnrisk.models.mllib import IndexedTree, boost
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.sampling import bounded_sample
from txnrisk.session import checkpoint

MIN_PRECISION = 0.98

_THRESHOLD_STEPS = 100
_UNREACHABLE_THRESHOLD = 2.0
# Never redact below this probability, even if cumulative precision would still meet the target.
_MIN_THRESHOLD = 0.3
_MODEL_SCHEMA = {"trees": "string", "thresholds": "string"}


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted trees and the redaction probability threshold for each kind of PII."""

    trees: list[IndexedTree]
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        serialized = json.dumps(self.trees), json.dumps(self.thresholds)
        create_literal_df(spark, [serialized], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiModel":
        """Load a model written by ``save``."""
        return cls(
            *map(json.loads, spark.read.parquet(path).select(*_MODEL_SCHEMA).first())
        )


def _probability_sql(trees: Iterable[IndexedTree], features: str) -> str:
    def to_sql(node: IndexedTree) -> str:
        if not isinstance(node, list):
            return f"{float(node)!r}D"
        feature_index, threshold, left, right = node
        return f"if({features}[{feature_index:d}] <= {float(threshold)!r}D, {to_sql(left)}, {to_sql(right)})"

    return f"1 / (1 + exp(-({' + '.join(map(to_sql, trees))})))"


def _select_threshold(bucket_counts: Iterable[Row], min_precision: float) -> float:
    """Return the lowest threshold that meets ``min_precision`` on the validation candidates."""
    by_bucket = {row.step: row for row in bucket_counts}
    threshold = _UNREACHABLE_THRESHOLD
    n_correct = 0
    n_total = 0
    for bucket in range(
        _THRESHOLD_STEPS, round(_MIN_THRESHOLD * _THRESHOLD_STEPS) - 1, -1
    ):
        if bucket in by_bucket:
            n_correct = n_correct + by_bucket[bucket].n_right
            n_total = n_total + by_bucket[bucket].n_all
        if n_total and n_correct >= min_precision * n_total:
            threshold = bucket / _THRESHOLD_STEPS
    return threshold


def fit_pii(
    examples: DataFrame,
    min_precision: float = MIN_PRECISION,
    sample_size: int = 200_000,
    n_trees: int = 12,
    max_depth: int = 6,
) -> PiiModel:
    """Train a PII model on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it exactly matches a true span; null ``spans`` are treated
    as empty. Up to ``sample_size`` candidates are sampled and split by text: 75% to train the
    trees and 25% to select the lowest threshold per kind that meets ``min_precision``. Kinds that
    never meet it, or have no examples, fall back to the base rules.
    """
    true_spans = transform("spans", lambda s: struct(s["kind"], s["start"], s["end"]))
    candidate_rows = examples.select(
        xxhash64(text_or_empty()).alias("example"),
        true_spans.cast("array<struct<kind string, start int, end int>>").alias(
            "truth"
        ),
        inline(candidates(text_or_empty())),
    )
    is_positive = array_contains("truth", struct("kind", "start", "end")).eqNullSafe(
        True
    )
    labelled = candidate_rows.withColumn("label", is_positive.cast("int")).drop("truth")
    sample = checkpoint(
        bounded_sample(labelled, sample_size)
        .repartition(1)
        .sortWithinPartitions("example", "kind", "start")
    )
    is_validation = pmod("example", lit(4)) == 0
    training = sample.filter(~is_validation).withColumn(
        "features", array_to_vector("features")
    )
    if training.isEmpty():
        return PiiModel([0.0], dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD))

    trees = boost(training, maxIter=n_trees, maxDepth=max_depth, stepSize=0.5)
    bucket = floor(expr(_probability_sql(trees, "features")) * _THRESHOLD_STEPS).alias(
        "step"
    )
    bucket_counts = (
        sample.filter(is_validation)
        .groupBy("kind", bucket)
        .agg(F.sum("label").alias("n_right"), count("*").alias("n_all"))
    )
    by_kind = itertools.groupby(sorted(bucket_counts.collect()), lambda row: row.kind)
    thresholds = {
        kind: _select_threshold(rows, min_precision) for kind, rows in by_kind
    }
    return PiiModel(trees, dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD) | thresholds)


def find_personal_data(
    docs: DataFrame, model: PiiModel, output: str = "spans"
) -> DataFrame:
    """Add or replace ``output``: the personal data in each whole text, as spans in order of start.

    All base spans are there. A candidate joins them, scored with its probability, if that reaches
    its kind's threshold and it does not lie inside another span; of two with the same extent the
    likelier stays. A null or empty text has no spans, repeated rows get the same, and an empty
    table stays empty.
    """
    candidates_col = unique_column_name(docs, "candidates")
    scores = expr(
        f"transform({candidates_col}.features, f -> {_probability_sql(model.trees, 'f')})"
    )
    scored = zip_with(
        candidates_col,
        scores,
        lambda candidate, score: span(candidate["kind"], candidate, score),
    )
    thresholds = create_map(*map(lit, itertools.chain(*model.thresholds.items())))

    def meets_threshold(candidate: Column) -> Column:
        return candidate["score"] >= thresholds[candidate["kind"]]

    spans = drop_contained_spans(
        concat(find_base_spans(text_or_empty()), F.filter(scored, meets_threshold))
    )
    with_candidates = docs.withColumn(candidates_col, candidates(text_or_empty()))
    return with_candidates.withColumn(output, spans).drop(candidates_col)


def redact_personal_data(
    docs: DataFrame, model: PiiModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the personal data in ``text``. All rows stay, and a text without any is unchanged."""
    spans_col = unique_column_name(docs, "spans")
    with_spans = find_personal_data(docs, model, spans_col)
    return with_text(
        with_spans, redact(text_or_empty(), col(spans_col), placeholder)
    ).drop(spans_col)
