import pytest
from pyspark.sql.functions import col, lit, when

from txnrisk.llm.bpe import encode_texts
from txnrisk.llm.language import fit_languages, identify_languages
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.multiset_hash import with_fingerprints
from txnrisk.llm.pii import PiiModel, redact_personal_data
from txnrisk.llm.quality import judge_quality
from txnrisk.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.llm.simhash import near_duplicate_groups

# Synthetic data: a password, an email address, a Latin-1 byte and a truncated UTF-8 sequence.
INVALID_UTF8 = b"menu\ncaf\xe9 \xf0 x password=hunter22 jo@example.org and the end"
OPERATORS = {
    "language": lambda docs: identify_languages(docs, fit_languages(docs)).drop("text"),
    "lines": lambda docs: drop_repeated_lines(docs, 2),
    "simhash": near_duplicate_groups,
    "tokens": lambda docs: encode_texts(docs, get_tokenizer_path(BYTE_TOKENIZER)).drop(
        "text"
    ),
    "secrets": redact_secrets,
    "quality": judge_quality,
    "fingerprints": lambda docs: with_fingerprints(docs).drop("text"),
    "personal data": lambda docs: redact_personal_data(
        docs, PiiModel([0.0], {"email": 1.0})
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, name):
    sanitized = INVALID_UTF8.decode(errors="replace").encode()
    docs = spark.range(2, numPartitions=1).select(
        col("id").alias("doc_id"),
        when(col("id") == 0, INVALID_UTF8)
        .otherwise(sanitized)
        .cast("string")
        .alias("text"),
        lit("north").alias("lang"),
        lit("site").alias("source"),
    )
    invalid_row, sanitized_row = OPERATORS[name](docs).drop("doc_id").collect()
    assert invalid_row == sanitized_row
