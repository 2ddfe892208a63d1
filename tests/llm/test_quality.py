import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    write_documents,
    split_words,
)
from txnrisk.llm.quality import BetaPrior, drop_low_quality, judge_quality
from txnrisk.llm.queries import quality_verdicts
from txnrisk.operators.frames import create_literal_df


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        sum(n - 1 for n in Counter(lines).values()),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    parts = ["a ", "é ", "#\n", "\r\n", "b\xa0| "]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        *("".join(rng.choices(parts, k=n)) for n in range(120)),
    ]
    rows = collect_sorted_by_id(
        quality_verdicts(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        assert row[1:7] == reference_metrics(text or "")
        assert not (row.base_failed and row.kept)


def test_rejects_high_failure_rate_hosts_unless_sample_is_small(spark):
    hosts = {f"good{n}.example": (n % 4, 30) for n in range(30)}
    hosts |= {"https://WWW.spam.example/a": (40, 45), "spam.example": (40, 45)}
    hosts |= {"unlucky.example": (2, 3), None: (9, 10)}
    texts = [
        "bad" if n < n_failed else prose(n)
        for n_failed, total in hosts.values()
        for n in range(total)
    ]
    sources = [host for host, (_, total) in hosts.items() for _ in range(total)]
    rows = judge_quality(create_documents_df(spark, texts, source=sources)).collect()
    assert {row.host for row in rows if not row.failed_rules and not row.kept} == {
        "spam.example"
    }
    rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        rates["good0.example"] > 0
        and rates["unlucky.example"] < 0.5
        and rates[None] is None
    )


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(0)
    rates = [(rng.betavariate(2, 8), rng.randint(1, 60)) for _ in range(3000)]
    hosts = [
        (sum(rng.random() < rate for _ in range(size)), size) for rate, size in rates
    ]
    hosts_df = create_literal_df(
        spark, hosts, {"n_failed": "bigint", "n_documents": "bigint"}
    )
    assert tuple(BetaPrior.fit(hosts_df)) == pytest.approx((2, 8), rel=0.2)


def test_handles_edge_case_rows(awkward):
    rows = collect_sorted_by_id(judge_quality(awkward))
    assert len(rows) == awkward.count()
    assert (rows[0].n_words, rows[0].failed_rules, rows[0].kept) == (
        0,
        ["too_short"],
        False,
    )
    assert [(row.doc_id, row.host) for row in rows if row.kept] == [(None, None)]
    assert judge_quality(awkward.limit(0)).collect() == []


def test_filter_preserves_schema_and_evaluates_duplicate_ids_independently(awkward):
    filtered_df = drop_low_quality(awkward, max_failure_rate=1)
    assert filtered_df.dtypes == awkward.dtypes
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        map(prose, [1, 1, 2, 3, 4])
    )
    assert [row.text for row in drop_low_quality(awkward).collect()] == [prose(4)]
    assert drop_low_quality(awkward.limit(0)).collect() == []


def test_valid_text_is_dropped_only_for_low_quality_hosts(spark):
    texts = [*["junk"] * 30, *map(prose, range(30)), *[prose(99)] * 3]
    sources = [*["spam"] * 30, *["news"] * 30, "spam", "news", None]
    filtered_df = drop_low_quality(
        create_documents_df(
            spark, texts, doc_id=[*range(60), 99, 99, 99], source=sources
        )
    )
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        "news": 31,
        None: 1,
    }


def test_extracts_hosts_from_malformed_urls(spark):
    hosts = {
        "https://www.Example.org/a page?q=100%|x": "example.org",
        " HTTP://guest@example.org.:8080#top\n": "example.org",
        "//cdn_1.example.org/x@y": "cdn_1.example.org",
        "https://bücher.example/": "bücher.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "crawl/2024": "crawl/2024",
        "file:///home/page.html": None,
    }
    docs = create_documents_df(spark, [""] * len(hosts), source=hosts)
    assert [row.host for row in collect_sorted_by_id(judge_quality(docs))] == list(
        hosts.values()
    )
