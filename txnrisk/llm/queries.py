"""Queries that run each text operator on a full ``documents`` table, as ``f(spark, data_dir)``.

Reports contain digests instead of long texts and id lists, so runs are cheap to compare. Tokenizer
files are loaded from ``$TOKENIZER_DIR``; the underlying operators accept any path.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from txnrisk.llm import pii_candidates, secret_scan
from txnrisk.llm.bpe import encode_texts
from txnrisk.llm.corpus import is_held_out, read_documents, text_or_empty
from txnrisk.llm.language import fit_languages, identify_languages
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.packing import tokenize_and_chunk, pack_chunks
from txnrisk.llm.pii import find_personal_data, fit_pii
from txnrisk.llm.pii_examples import generate_synthetic_examples
from txnrisk.llm.quality import METRIC_COLUMNS, judge_quality
from txnrisk.llm.simhash import near_duplicate_groups
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding held-out labels from training."""
    docs = read_documents(spark, data_dir)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out()
    )
    scored = score_toxicity(docs, fit_toxicity(docs, train_labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "margin", "rejected"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and report line counts and cleaned-text digests."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir), with_counts=True)
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    path = get_tokenizer_path(WORD_TOKENIZER)
    return encode_texts(read_documents(spark, data_dir), path, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    findings: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Report base span counts and digest, and all spans as ``kind:start:end`` in ``sort_by`` order."""
    base_spans = F.filter("spans", lambda s: s["base"])

    def with_sort_key(s: Column) -> Column:
        sort_keys = {
            "kind": array_position(lit(list(kinds)), s["kind"]),
            "start": s["start"],
        }
        label = concat_ws(":", s["kind"], s["start"], s["end"])
        return struct(
            *(sort_keys[name].alias(name) for name in sort_by), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, with_sort_key))["label"], ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda s: s["kind"] == kind)).cast("bigint")

    return findings.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials found in each document by rule-based and entropy-based detection."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        findings, secret_scan.BASE_KINDS, secret_scan.KINDS, ("start", "kind")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and host filters."""
    results = judge_quality(read_documents(spark, data_dir))
    result_columns = "base_failed", "kept", "host_failure_rate", "host_kept"
    return results.select("doc_id", *METRIC_COLUMNS, *result_columns)


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack ``docs``, returning each chunk's sequence position and token id checksum."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 1,024-token training sequences."""
    return build_packed_chunks(read_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, by rule and by a model of the built-in examples."""
    findings = find_personal_data(
        read_documents(spark, data_dir), fit_pii(generate_synthetic_examples(spark))
    )
    return _build_span_report(
        findings, pii_candidates.BASE_KINDS, pii_candidates.KINDS, ("kind", "start")
    )
