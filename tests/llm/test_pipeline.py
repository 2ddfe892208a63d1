from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import prose, write_documents
from txnrisk.llm.queries import BYTE_TOKENIZER, get_tokenizer_path


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    langs = ["north", "south"] * 15
    clean = [prose(seed, 200, lang) for seed, lang in enumerate(langs)]
    footer = prose(99, 100)
    texts = [
        f"{text}\n{footer}" if lang == "north" else text
        for text, lang in zip(clean, langs)
    ]
    # Add a duplicate that is only detectable after footer removal, two texts with no
    # identifiable language, and a synthetic password.
    texts += [clean[0].upper(), None, "12345", f"{prose(50)} password=hunter2hunter2"]
    sf_dir = write_documents(tmp_path, texts, lang=[*langs, *["north"] * 4])

    reference = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    expected = dict(enumerate(clean)) | {33: f"{prose(50)} [REDACTED]"}
    token_counts_df = corpus_pipeline.run(spark, sf_dir).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(reference.encode(text).ids) + 1 for doc_id, text in expected.items()
    }


def test_stages_preserve_columns_for_edge_case_rows(spark, awkward):
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), n_rows in zip(filters, [9, 14, 10, 14], strict=True):
        result_df = stage(spark, awkward, "unused")
        rows = result_df.collect()
        assert result_df.dtypes == awkward.dtypes and len(rows) == n_rows
        assert {value for row in rows for value in row[5:]} == {"mine"}
    assert pack(spark, awkward, "unused").filter("piece = 0").count() == 14


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
