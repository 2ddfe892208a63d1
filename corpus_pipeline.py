"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes full texts of any length. Every stage
except the last preserves its input columns, including extra ones, regardless of their names or
null values. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.corpus import is_held_out, repartition_if_small
from txnrisk.llm.language import drop_rejected, fit_languages
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.queries import build_packed_chunks
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.session import new_scratch_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a low-confidence language prediction.

    The model is trained on documents that have a ``lang`` label and are not held out. If there
    are none, no language can be identified and all rows are dropped. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_rejected(
        repartition_if_small(docs), fit_languages(docs.filter(~is_held_out()))
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Rows are kept even if left empty."""
    return drop_repeated_lines(repartition_if_small(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical, near-duplicate and empty texts, keeping the lowest ID per group."""
    return drop_near_duplicates(repartition_if_small(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text stays null."""
    return redact_secrets(repartition_if_small(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Null or empty text produces a single end-of-sequence token.
    """
    return build_packed_chunks(repartition_if_small(docs))


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
