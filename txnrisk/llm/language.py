"""Identify the language of a text by finding the zstandard dictionary that compresses it best."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    greatest,
    length,
    lit,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from txnrisk.llm.compression import CompressedSizeCalculator, split_normalized_words
from txnrisk.llm.corpus import text_or_empty, with_struct_fields
from txnrisk.llm.workers import TransientCacheMixin, make_broadcast_udf
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.sampling import bounded_sample

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress in windows; otherwise a long text matches itself more than it matches the dictionary.
_WINDOW_BYTES = 1024
_EXCERPT_CHARS = 256
_MODEL_SCHEMA = {"lang": "string", "dictionary": "binary"}


@dataclass
class LanguageModel(TransientCacheMixin):
    """Language classifier with one raw-content compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @cached_property
    def _meters(self) -> dict[str, CompressedSizeCalculator]:
        return {
            lang: CompressedSizeCalculator(content)
            for lang, content in self.dictionaries.items()
        }

    def __call__(self, text: str) -> tuple[str, float, float]:
        """Return the predicted language, its confidence score and its margin over the runner-up."""
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        normalized = b" %b " % b" ".join(split_normalized_words(text))
        windows = [
            normalized[i : i + _WINDOW_BYTES]
            for i in range(0, len(normalized), _WINDOW_BYTES)
        ]
        (best_size, lang), *others = sorted(
            (sum(map(calculator.length, windows)), lang)
            for lang, calculator in self._meters.items()
        )
        temperature = math.sqrt(best_size) / 4
        score = 1 / (
            1 + sum(math.exp((best_size - size) / temperature) for size, _ in others)
        )
        return lang, score, 1 - best_size / others[0][0] if others else 1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        create_literal_df(
            spark, list(self.dictionaries.items()), _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        return cls(dict(spark.read.parquet(path).select(*_MODEL_SCHEMA).collect()))


def fit_languages(
    docs: DataFrame, dictionary_bytes: int = 64 << 10, model_bytes: int = 32 << 20
) -> LanguageModel:
    """Build a compression dictionary for each ``lang`` from sampled document excerpts.

    The sample is sized to fill ``dictionary_bytes``. If there are many languages, all dictionaries
    shrink to keep their total size within ``model_bytes``. Rows with a null ``lang`` or no letters
    are ignored, and duplicates count once.
    """
    labelled = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull())
    max_bytes = min(
        dictionary_bytes,
        model_bytes // max(labelled.select("lang").distinct().count(), 1),
    )
    # Take the longest line near the middle: it is least likely to be language-neutral boilerplate.
    start = greatest(length("text") / 2 - _EXCERPT_CHARS, lit(1)).cast("int")
    lines = split(substring("text", start, 2 * _EXCERPT_CHARS), "\n")
    lines_with_length = transform(
        lines, lambda line: struct(length(line), line.alias("line"))
    )
    excerpts = labelled.filter(col("text").rlike(r"\p{L}")).select(
        "lang",
        substring(array_max(lines_with_length)["line"], 1, _EXCERPT_CHARS).alias(
            "excerpt"
        ),
    )
    samples = (
        bounded_sample(excerpts, max_bytes // _EXCERPT_CHARS + 1, by=["lang"])
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), " "))
    )
    return LanguageModel(
        {
            lang: b" ".join(split_normalized_words(text))[:max_bytes]
            for lang, text in samples.collect()
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected`` columns.

    The margin is the relative reduction in the full text's compressed size compared with the
    runner-up language. Predictions below ``min_margin`` are returned but flagged as rejected, and
    ties are broken by language name. If the text is null, empty or has no letters, or the model
    has no languages, the row is labelled ``und`` and rejected with score 0. Rows are scored
    independently, so duplicates are preserved and empty input yields empty output.
    """
    predict_udf = make_broadcast_udf(
        docs.sparkSession, model, "lang_pred string, score double, margin double"
    )
    is_rejected = (col("score") == 0) | (col("margin") < min_margin)
    return with_struct_fields(docs, predict_udf(text_or_empty())).withColumn(
        "rejected", is_rejected
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, leaving the input columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        identify_languages(wrapped, model, min_margin)
        .filter("NOT rejected")
        .select("row.*")
    )
