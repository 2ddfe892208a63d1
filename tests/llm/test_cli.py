import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import prose, write_documents
from txnrisk.llm.cli import main
from txnrisk.llm.pii_examples import generate_synthetic_examples
from txnrisk.llm.queries import BYTE_TOKENIZER, get_tokenizer_path

DOCS = "documents.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command on a table in ``tmp_path`` and reads its output."""

    def run_command(command, source, *options):
        main(
            list(map(str, [command, tmp_path / source, tmp_path / command, *options])),
            spark,
        )
        rows = pq.read_table(tmp_path / command).to_pylist()
        return sorted(rows, key=lambda row: row.get("doc_id", 0))

    return run_command


def test_commands_chain_from_raw_texts_to_sequences(run, tmp_path):
    north = prose(1)
    south = prose(2, language="south")
    # The password is synthetic test data.
    texts = [f"{north}\nmenu", f"menu\n{south} token=hunter2hunter2", "123"]
    write_documents(tmp_path, texts, lang=["north", "south", None])
    tokenizer_args = "--tokenizer", get_tokenizer_path(BYTE_TOKENIZER)

    run("fit-languages", DOCS)
    run("languages", DOCS, "--model", tmp_path / "fit-languages", "--drop")
    run("shared-lines", "languages", "--min-documents", 2)
    run("secrets", "shared-lines", "--redact")
    encoded = run("encode", "secrets", *tokenizer_args)
    decoded = run("decode", "encode", *tokenizer_args)
    assert [row["decoded"] for row in decoded] == [north, f"{south} [REDACTED]"]

    (sequence,) = run("pack", "secrets", *tokenizer_args, "--end-id", 50256)
    chunks = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
    assert sorted(map(list, chunks)) == sorted([*row["ids"], 50256] for row in encoded)


def test_reports_return_one_row_per_document(run, tmp_path):
    write_documents(tmp_path, [prose(1), prose(1), "too short"])
    pq.write_table(pa.table({"doc_id": [0, 2], "toxic": [0, 0]}), tmp_path / "labels")
    run("fit-toxicity", DOCS, "--labels", tmp_path / "labels")
    scored = run("toxicity", DOCS, "--model", tmp_path / "fit-toxicity")
    assert [row["predicted"] for row in scored] == [0, 0, 0]
    assert [row["component_id"] for row in run("near-duplicates", DOCS)] == [0, 0, 2]
    assert [row["kept"] for row in run("quality", DOCS)] == [True, True, False]


def test_fitted_model_redacts_pii(spark, run, tmp_path):
    # The email address and numbers are synthetic test data.
    order_text = "Your order 4155550132 has shipped."
    write_documents(
        tmp_path,
        ["Write to ann@example.org or call (415) 555-0132 today.", order_text, None],
    )
    generate_synthetic_examples(spark).write.parquet(str(tmp_path / "annotated"))
    run("fit-pii", "annotated")
    rows = run("pii", DOCS, "--model", tmp_path / "fit-pii", "--redact")
    redacted = "Write to [REDACTED] or call [REDACTED] today."
    assert [row["text"] for row in rows] == [redacted, order_text, None]


def test_does_not_overwrite_existing_output(run, tmp_path):
    write_documents(tmp_path, ["a\nb", "b\na"])
    first, second = run("fingerprints", DOCS)
    assert first["fingerprint"] == second["fingerprint"]
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprints", DOCS)
