import random
from collections import defaultdict

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    write_documents,
)
from txnrisk.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from txnrisk.llm.queries import REPEATED_LINES_SQL, repeated_lines
from txnrisk.operators import lookup


def shared_lines(n_texts=120):
    rng = random.Random(0)
    pool = [f"Line {number} É" for number in range(50)] + [
        "",
        " ",
        "line 1 é",
        "\xa0Line 2 É",
    ]
    formatters = (str, lambda line: f"\t{line.replace('Line', 'LINE')} \r")
    return [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [*rng.choices(pool, k=4), prose(seed, 5)]
        )
        for seed in range(n_texts)
    ]


def test_report_matches_reference_sql(spark, tmp_path):
    sf_dir = write_documents(
        tmp_path,
        [*EDGE_CASE_TEXTS, *shared_lines(), *["only line"] * 10, *["nine"] * 9],
    )
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    expected = sorted(conn.sql(REPEATED_LINES_SQL).fetchall())
    assert sorted(map(tuple, repeated_lines(spark, sf_dir).collect())) == expected
    assert [row[2] for row in expected[-19:]] == [1] * 10 + [0] * 9


def test_keeps_first_occurrence_with_saturated_filter_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    texts = [text.split("\n") for text in shared_lines(40)]
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(texts):
        for line_no, line in enumerate(lines):
            occurrences[line.encode().strip().lower()].append((doc_id, line_no))
    dropped = {
        pos
        for key, positions in occurrences.items()
        if key and len(dict(positions)) > 1
        for pos in positions[1:]
    }
    expected = [
        "\n".join(
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in dropped
        )
        for doc_id, lines in enumerate(texts)
    ]
    docs = create_documents_df(spark, shared_lines(40))
    rows = collect_sorted_by_id(
        drop_repeated_lines(docs, 2, keep_first=True, max_filter_bytes=8)
    )
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_filters_find_all_duplicates_with_few_false_positives(spark):
    texts = [
        "\n".join([f"pair {doc_id % 100}", *(f"own {doc_id} {n}" for n in range(50))])
        for doc_id in range(200)
    ]
    line_nos = [
        row.line_no
        for row in find_candidate_lines(create_documents_df(spark, texts)).collect()
    ]
    assert line_nos.count(0) == 200
    assert len(line_nos) - 200 < 0.02 * 200 * 50


def test_handles_edge_case_rows(awkward):
    rows = collect_sorted_by_id(drop_repeated_lines(awkward, 2, with_counts=True))
    assert [row.text for row in rows] == [
        row.text for row in collect_sorted_by_id(awkward)
    ]
    assert [row.n_lines for row in rows[:3]] == [1, 1, 3]
    assert {(row.n_dropped, row._row, row.line_no) for row in rows} == {
        (0, "mine", "mine")
    }
    assert drop_repeated_lines(awkward.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 2"):
        drop_repeated_lines(awkward, 1)


def test_null_id_rows_count_as_one_document_and_keep_their_own_lines(spark):
    docs = create_documents_df(
        spark, ["menu\na", "b\nmenu\na", "menu"], doc_id=[None, None, 1]
    )
    assert sorted(row.text for row in drop_repeated_lines(docs, 2).collect()) == [
        "",
        "a",
        "b\na",
    ]
