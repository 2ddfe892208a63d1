"""CLI for the text operators. Each command reads one Parquet table and writes another.

The output path must not already exist, so a command never overwrites earlier results and an
interrupted pipeline can be resumed from its last complete table.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import (
    bpe,
    language,
    line_dedup,
    multiset_hash,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from txnrisk.llm.corpus import repartition_if_small
from txnrisk.llm.pii_examples import generate_synthetic_examples
from txnrisk.session import build_session

Options = argparse.Namespace


def _fit_languages(docs: DataFrame, options: Options) -> language.LanguageModel:
    """Train a language identification model on the text and lang columns."""
    return language.fit_languages(docs)


def _fit_toxicity(docs: DataFrame, options: Options) -> toxicity.ToxicityModel:
    """Train a toxicity model on documents and their labels."""
    return toxicity.fit_toxicity(docs, docs.sparkSession.read.parquet(options.labels))


def _fit_pii(examples: DataFrame, options: Options) -> pii.PiiModel:
    """Train a PII detection model on texts with annotated spans."""
    return pii.fit_pii(examples, options.min_precision)


def _identify_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Identify each text's language, or drop texts without a confident prediction."""
    model = language.LanguageModel.load(docs.sparkSession, options.model)
    transform = language.drop_rejected if options.drop else language.identify_languages
    return transform(docs, model, options.min_margin)


def _score_toxicity(docs: DataFrame, options: Options) -> DataFrame:
    """Score each text for toxicity."""
    model = toxicity.ToxicityModel.load(docs.sparkSession, options.model)
    return toxicity.score_toxicity(docs, model, options.threshold)


def _scan_pii(docs: DataFrame, options: Options) -> DataFrame:
    """Add the spans of personal data, or redact them."""
    spark = docs.sparkSession
    model_path = options.model
    model = (
        pii.PiiModel.load(spark, model_path)
        if model_path
        else pii.fit_pii(generate_synthetic_examples(spark))
    )
    return (pii.redact_personal_data if options.redact else pii.find_personal_data)(
        docs, model
    )


def _scan_secrets(docs: DataFrame, options: Options) -> DataFrame:
    """Detect or redact spans containing credentials."""
    transform = (
        secret_scan.redact_secrets if options.redact else secret_scan.find_secrets
    )
    return transform(docs, allow_list=[*secret_scan.ALLOW_LIST, *options.allow])


def _deduplicate_lines(docs: DataFrame, options: Options) -> DataFrame:
    """Remove lines duplicated across many documents."""
    return line_dedup.drop_repeated_lines(
        docs, options.min_documents, options.keep_first
    )


def _find_near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """List each document's near-duplicate group, or keep one document per group."""
    transform = (
        simhash.drop_near_duplicates if options.drop else simhash.near_duplicate_groups
    )
    return transform(docs, options.shingle_words, options.max_distance)


def _check_quality(docs: DataFrame, options: Options) -> DataFrame:
    """Report quality check results for each document and its host, or drop failing documents."""
    transform = quality.drop_low_quality if options.drop else quality.judge_quality
    return transform(docs, options.origin, max_failure_rate=options.max_failure_rate)


def _add_fingerprints(docs: DataFrame, options: Options) -> DataFrame:
    """Add a multiset hash of each text's paragraphs."""
    return multiset_hash.with_fingerprints(docs, options.paragraph_break)


def _encode(docs: DataFrame, options: Options) -> DataFrame:
    """Encode each text as token ids."""
    return bpe.encode_texts(docs, options.tokenizer)


def _decode(rows: DataFrame, options: Options) -> DataFrame:
    """Decode each row's token ids to text."""
    return bpe.decode_ids(rows, options.tokenizer)


def _pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    chunks = packing.tokenize_and_chunk(
        docs, options.tokenizer, options.end_id, options.capacity
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks, options.capacity))


_OPTIONS = {
    "labels": {"required": True, "help": "a Parquet table of doc_id and toxic"},
    "model": {"required": True, "help": "what the matching fit command stored"},
    "tokenizer": {"required": True, "help": "a tokenizer.json on this machine"},
    "end-id": {
        "required": True,
        "type": int,
        "help": "the token that ends every document",
    },
    "drop": {
        "action": "store_true",
        "help": "write the documents that stay, not a report",
    },
    "redact": {
        "action": "store_true",
        "help": "write the redacted texts, not their spans",
    },
    "keep-first": {
        "action": "store_true",
        "help": "let each line's first occurrence stay",
    },
    "allow": {
        "action": "append",
        "default": [],
        "help": "a pattern of harmless random strings",
    },
    "origin": {"default": "source", "help": "the column of URLs or host names"},
    "paragraph-break": {"default": multiset_hash.PARAGRAPH_BREAK, "help": "a pattern"},
    "min-precision": {"type": float, "default": pii.MIN_PRECISION},
    "min-margin": {"type": float, "default": language.MIN_MARGIN},
    "threshold": {"type": float, "default": toxicity.THRESHOLD},
    "max-failure-rate": {"type": float, "default": quality.MAX_HOST_FAILURE_RATE},
    "min-documents": {"type": int, "default": line_dedup.MIN_DOCUMENTS},
    "shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
    "max-distance": {"type": int, "default": simhash.MAX_DISTANCE},
    "capacity": {"type": int, "default": packing.CAPACITY},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="txnrisk.llm", description="Text corpora on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input", help="a Parquet table")
        command.add_argument("output", help="a path that does not exist yet")
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        command.set_defaults(run=handler)
        return command

    add_command("fit-languages", _fit_languages)
    add_command("fit-toxicity", _fit_toxicity, "labels")
    add_command("fit-pii", _fit_pii, "min-precision")
    add_command("languages", _identify_languages, "model", "min-margin", "drop")
    add_command("toxicity", _score_toxicity, "model", "threshold")
    add_command("pii", _scan_pii, "redact").add_argument(
        "--model", help="by default, one of made-up examples"
    )
    add_command("secrets", _scan_secrets, "redact", "allow")
    add_command("shared-lines", _deduplicate_lines, "min-documents", "keep-first")
    add_command(
        "near-duplicates",
        _find_near_duplicates,
        "shingle-words",
        "max-distance",
        "drop",
    )
    add_command("quality", _check_quality, "origin", "max-failure-rate", "drop")
    add_command("fingerprints", _add_fingerprints, "paragraph-break")
    add_command("encode", _encode, "tokenizer")
    add_command("decode", _decode, "tokenizer")
    add_command("pack", _pack, "tokenizer", "end-id", "capacity")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. By default, parse ``sys.argv`` and build a Spark session."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    result = options.run(
        repartition_if_small(spark.read.parquet(options.input)), options
    )
    if isinstance(result, DataFrame):
        result.write.parquet(options.output)
    else:
        result.save(spark, options.output)
