"""Small corpora for the text operators. All texts, credentials and personal data are made up."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es ou ing".split(),
    "south": "ción ado ez ra ñ os mi ja ll ue bo ga co rr í".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "12 345 ...",
    "\x00﻿zero\x1c width line ΟΔΟΣ İß é 😀 日本語",
    "a" * 50_000,
    "word other\n" * 20_000,
]
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred margin rejected n_lines n_dropped fingerprint component_id ids "
    "decoded spans kept host piece length offset row line_no first count stays _row _record "
    "_line_nos _spans _candidates odd.name"
).split()


def prose(seed, n_words=60, language="north"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(texts, **columns):
    """Build an Arrow table of documents, with IDs starting at 0 unless ``doc_id`` is given."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["north"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {name: list(values) for name, values in (defaults | columns).items()}, DOCUMENTS
    )


def create_documents_df(spark, texts, **columns):
    return spark.createDataFrame(documents(texts, **columns))


def write_documents(output_dir, texts, **columns):
    pq.write_table(documents(texts, **columns), output_dir / "documents.parquet")
    return str(output_dir)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))


def assert_no_udf_or_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
