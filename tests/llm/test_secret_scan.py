import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_udf_or_shuffle,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    sha256,
    write_documents,
)
from txnrisk.llm.queries import secret_findings
from txnrisk.llm.secret_scan import (
    CHARACTER_CLASSES,
    CharacterClass,
    find_secrets,
    peak_entropy,
    redact_secrets,
)

# All keys and passwords in this module are synthetic test data.
RANDOM_KEY = "q7Zr2LmX9vKp4TbW8nYc3HsJ6dFg1AeU"
HEX_KEY = "9f3c1be07d52a8463e1fb7c05d"
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "x.y-z/9",
    ),
    *("AKIA", "QWERTYUI", "0123456789ab", HEX_KEY, "😀", "é", "\n", "token="),
]
RULES = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    "([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def reference_spans(text):
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    spans = [
        (kind, *match.span())
        for kind, pattern in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2 if kind == "assign" else 0]) >= min_lengths[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, f"é {HEX_KEY} " * 5000]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    rows = collect_sorted_by_id(
        secret_findings(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text)
        expected = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            *(counts[kind] for kind in RULES),
            sha256(",".join(expected)),
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in RULES
        ] == expected
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in RULES)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=["hex", "upper", "base64"]
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    alphabet, window, _ = characters
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet + "_", k=rng.randint(15, 70))) for _ in range(60)
    ]

    def entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    rows = collect_sorted_by_id(
        create_documents_df(spark, texts).withColumn(
            "peak", peak_entropy(col("text"), characters)
        )
    )
    for row in rows:
        substrings = (
            row.text[i : i + window] for i in range(len(row.text) - window + 1)
        )
        entropies = [
            entropy(substring)
            for substring in substrings
            if set(substring) <= set(alphabet)
        ]
        assert row.peak == pytest.approx(max(entropies, default=None))


def test_peak_entropy_scans_every_offset_in_long_runs(spark):
    characters = CHARACTER_CLASSES[-1]
    unique_chars = string.ascii_letters[: characters.window]
    # Only the window aligned exactly with unique_chars has no repeated characters.
    texts = [
        unique_chars[0] * offset + unique_chars + unique_chars[-1] * 30
        for offset in [*range(995, 1030), 50_000]
    ]
    peaks_df = create_documents_df(spark, texts).select(
        peak_entropy(col("text"), characters).alias("peak")
    )
    assert [row.peak for row in peaks_df.collect()] == pytest.approx(
        [math.log2(len(unique_chars))] * 36
    )


def test_large_encoded_blob_is_detected_as_single_span(spark):
    encoded = "".join(
        random.Random(3).choices(CHARACTER_CLASSES[-1].alphabet, k=2_000_000)
    )
    (row,) = (
        find_secrets(create_documents_df(spark, [f"é {encoded}."]))
        .select("spans")
        .collect()
    )
    assert [span[:3] for span in row.spans] == [("entropy", 2, 2_000_002)]


def test_supports_custom_character_class(spark):
    docs = create_documents_df(spark, ["code 7305918264, not 1000000001"])
    digits = CharacterClass(string.digits, 10, 3.0)
    (row,) = redact_secrets(docs, "#", allow_list=[], classes=[digits]).collect()
    assert row.text == "code #, not 1000000001"
    with pytest.raises(ValueError, match="from 1 to 255"):
        find_secrets(docs, classes=[digits._replace(window=256)])


def test_detects_random_keys_without_false_positives(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(100)
    ]
    non_secrets = [
        prose(1, 500),
        "Donaudampfschifffahrtsgesellschaftskapitaen QUICKBROWNFXJMPSVETHLAZYDG",
        "getUserAccountByIdentifierQuickly src/main/java/org/project/Widget_v2",
        "3f2b8c1e-9d47-4a6b-b0c5-7e1f2a9d8c34",
        f"sha256-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE {string.ascii_letters}",
    ]
    rows = collect_sorted_by_id(
        find_secrets(
            create_documents_df(spark, [*non_secrets, *(f"é {key}." for key in keys)])
        )
    )
    assert [row.spans for row in rows[: len(non_secrets)]] == [[]] * len(non_secrets)
    assert (
        sum([span[:3] for span in row.spans] == [("entropy", 2, 42)] for row in rows)
        >= 95
    )


def test_allow_list_does_not_suppress_base_spans(spark):
    (row,) = find_secrets(
        create_documents_df(spark, [f"{RANDOM_KEY} {HEX_KEY}"]), allow_list=["."]
    ).collect()
    assert [span.kind for span in row.spans] == ["hex"]


def test_overlapping_spans_merge_into_one_placeholder(spark):
    text = f'﻿😀 token = "{HEX_KEY}"﻿ and {RANDOM_KEY}'
    (row,) = redact_secrets(create_documents_df(spark, [text]), "#").collect()
    assert (row.text, row.n_chars) == ('﻿😀 #"﻿ and #', 12)


def test_handles_edge_case_rows(awkward):
    findings_df = find_secrets(awkward)
    assert_no_udf_or_shuffle(findings_df)
    assert [row.doc_id for row in collect_sorted_by_id(findings_df) if row.spans] == [6]
    redacted = redact_secrets(awkward).collect()
    assert [row.text for row in set(redacted) - set(awkward.collect())] == [
        "[REDACTED]"
    ]
    assert (
        len(redacted) == awkward.count()
        and redact_secrets(awkward.limit(0)).collect() == []
    )
