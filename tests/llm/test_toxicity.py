import random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import collect_sorted_by_id, create_documents_df, prose
from txnrisk.llm.corpus import is_held_out
from txnrisk.llm.queries import toxicity_scores
from txnrisk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Made-up insults.
INSULTS = ["grobnik", "vuzzlop", "skwimpy", "mugwozzle"]


def make_toxic_text(seed, n_words=80):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_mixed_texts(seeds):
    return [prose(seed, 80) if seed % 5 else make_toxic_text(seed) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (9999, 1)]
    labels_df = spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, toxic int"
    )
    return fit_toxicity(
        create_documents_df(spark, make_mixed_texts(range(400))), labels_df
    )


def test_classifies_unseen_texts(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(
            create_documents_df(spark, make_mixed_texts(range(1000, 1200))), model
        )
    )
    assert [row.predicted for row in rows] == [
        int(seed % 5 == 0) for seed in range(200)
    ]


def test_detects_mixed_case_insults_at_end_of_long_text(model):
    clean_text = prose(7, 20_000)
    assert (
        model(clean_text)
        < 0.3
        <= model(f"{clean_text} GROBNIK!! Vuzzlop, skwimpy mugwozzle.")
    )


def test_detects_unseen_inflections_of_insults(spark):
    def make_inflected_text(seed):
        inflections = (f"grobn{suffix}" for suffix in prose(seed, 3, "south").split())
        return " ".join([prose(seed, 80), *inflections])

    texts = [
        prose(seed, 80) if seed % 10 else make_inflected_text(seed)
        for seed in range(150)
    ]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(150)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(create_documents_df(spark, texts), labels_df)
    unseen_texts = [prose(seed, 80) for seed in range(1000, 1020)]
    assert max(map(model, unseen_texts)) < 0.3
    assert (
        min(model(f"{text} grobnyx grobnwuk grobnfip") for text in unseen_texts) >= 0.3
    )


def test_training_uses_long_texts_up_to_sample_byte_limit(spark):
    texts = [
        prose(n, 1000) if n % 4 else f"{prose(n, 3000)} grobnik" for n in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    docs_df = create_documents_df(spark, texts)
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert b"grobnik" in fit_toxicity(docs_df, labels_df).lexicon.of_words.toxic
    non_toxic_bytes = sum(len(text) for n, text in enumerate(texts) if n % 4)
    limited_model = fit_toxicity(docs_df, labels_df, sample_bytes=non_toxic_bytes)
    assert b"grobnik" not in limited_model.lexicon.of_words.toxic


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    texts = make_mixed_texts(range(1000, 1010))
    assert list(map(loaded, texts)) == list(map(model, texts))


def test_score_toxicity_handles_edge_cases(awkward, model):
    rows = collect_sorted_by_id(score_toxicity(awkward, model))
    assert len(rows) == awkward.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert {row.margin for row in rows} == {"mine"}
    assert score_toxicity(awkward.limit(0), model).collect() == []


def test_fit_handles_empty_and_single_class_labels(spark, awkward):
    labels_df = awkward.select("doc_id", lit(0).alias("toxic"))
    assert fit_toxicity(awkward, labels_df.limit(0))(make_toxic_text(1)) == 0
    assert fit_toxicity(awkward, labels_df)(make_toxic_text(1)) < 0.3


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.9 * len(rows)
    assert sum(row.predicted & row.toxic for row in rows) >= 0.5 * sum(
        row.toxic for row in rows
    )
