import pytest

from tests.llm.support import collect_sorted_by_id, create_documents_df, prose
from txnrisk.llm.language import (
    LanguageModel,
    drop_rejected,
    fit_languages,
    identify_languages,
)
from txnrisk.llm.queries import language_guesses


@pytest.fixture(scope="module")
def two_languages(spark):
    langs = ["north", "south"] * 50
    return create_documents_df(
        spark, [prose(seed, 60, lang) for seed, lang in enumerate(langs)], lang=langs
    )


@pytest.fixture(scope="module")
def model(two_languages):
    return fit_languages(two_languages)


def test_held_out_accuracy(spark, small_dir):
    labeled_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = (
        language_guesses(spark, small_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) >= 0.98 * len(rows)


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(model):
    assert model(prose(1, 300) + " " + prose(2, 3000, "south"))[0] == "south"
    assert model(prose(500, 30, "south").upper().replace(" ", "!! "))[0] == "south"


def test_model_save_load_round_trip(spark, model, tmp_path):
    for name, fitted in {"full": model, "empty": LanguageModel({})}.items():
        fitted.save(spark, str(tmp_path / name))
        assert LanguageModel.load(spark, str(tmp_path / name)) == fitted


def test_tie_predicts_first_language_alphabetically_and_is_rejected(spark):
    tied_model = LanguageModel(dict.fromkeys(["west", "east"], prose(1, 500).encode()))
    docs = create_documents_df(spark, [prose(2)])
    (row,) = identify_languages(docs, tied_model).collect()
    assert (row.lang_pred, row.score, row.margin, row.rejected) == (
        "east",
        0.5,
        0,
        True,
    )
    assert drop_rejected(docs, tied_model).collect() == []


def test_dictionaries_are_bounded_and_independent_of_partitioning(two_languages, model):
    assert (
        fit_languages(two_languages.repartition(5)).dictionaries == model.dictionaries
    )
    capped = fit_languages(two_languages, model_bytes=1000).dictionaries
    assert (
        capped.keys() == {"north", "south"} and sum(map(len, capped.values())) <= 1000
    )


def test_handles_edge_case_rows(awkward, model):
    rows = collect_sorted_by_id(identify_languages(awkward, model))
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 4, None]
    assert all(
        row.rejected and row.score == 0 for row in rows if row.lang_pred == "und"
    )
    assert len(rows) == awkward.count() and all(0 <= row.score <= 1 for row in rows)
    assert identify_languages(awkward.limit(0), model).collect() == []
    assert fit_languages(awkward).dictionaries.keys() == {"north"}
    assert fit_languages(awkward.limit(0))("words") == ("und", 0, 0)
