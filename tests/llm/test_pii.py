import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_udf_or_shuffle,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    sha256,
    write_documents,
)
from txnrisk.llm.pii import PiiModel, find_personal_data, fit_pii, redact_personal_data
from txnrisk.llm.pii_examples import generate_synthetic_examples
from txnrisk.llm.queries import personal_data_findings

# All addresses and numbers in this module are synthetic test data.
FRAGMENTS = [
    *(
        "ann",
        "_",
        "@",
        "mail.example",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "é😀",
        "\n",
        "a@b.c",
    ),
    *(
        "1.2.",
        "255",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
        "+49 30",
        "5550123",
    ),
]
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": "[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[:6], "a@b.c_d@e.f", "é 10.0.0.1 " * 3000]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)]
    rows = collect_sorted_by_id(
        personal_data_findings(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        matches = [
            (kind, m) for kind in RULES for m in re.finditer(RULES[kind], text or "")
        ]
        expected = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, m in matches
            if is_valid(kind, m[0])
        ]
        counts = (sum(span.startswith(kind) for span in expected) for kind in RULES)
        assert row[1:6] == (*counts, sha256(",".join(expected)))
        assert set(expected) <= set(row.spans.split(","))
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in RULES)


def test_held_out_recall_and_false_positive_rate(spark, model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=1), model, "found"
    ).collect()
    detected = [
        any(span[1:3] == row.spans[0][1:] for span in row.found)
        for row in rows
        if row.spans
    ]
    false_positives = [
        any(not span.base for span in row.found) for row in rows if not row.spans
    ]
    assert sum(detected) >= 0.97 * len(detected) and sum(false_positives) <= 0.03 * len(
        false_positives
    )


def test_redaction_depends_on_context_and_format(spark, model):
    redactions = {
        "please call 2025550143 today": "please call # today",
        "see order 2025550143 today": "see order 2025550143 today",
        "é (202) 555-0143, or jo [at] example [dot] org": "é #, or #",
        "SSN 912-34-5678 and IBAN DE00 1234 5678 9012 3456 78.": "SSN # and IBAN #.",
        "on 2024-05-17 it had 1 234 567 views": "on 2024-05-17 it had 1 234 567 views",
        "+1 (202) 555-0143 jo@example.org": "# #",
        prose(1, 2000): prose(1, 2000),
    }
    rows = collect_sorted_by_id(
        redact_personal_data(create_documents_df(spark, list(redactions)), model, "#")
    )
    assert [row.text for row in rows] == list(redactions.values())


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, model):
    texts = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "a@" + "b." * 100_000]
    rows = collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, texts), model)
    )
    assert [[span.kind for span in row.spans if span.base] for row in rows] == [
        [],
        [],
        [],
        ["email"],
    ]


def test_only_base_rules_apply_without_training_examples(spark):
    untrained_model = fit_pii(generate_synthetic_examples(spark, 0))
    (row,) = redact_personal_data(
        create_documents_df(spark, ["call 202-555-0143 a@b.c"]), untrained_model
    ).collect()
    assert row.text == "call 202-555-0143 [REDACTED]"


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert PiiModel.load(spark, str(tmp_path / "model")) == model


def test_handles_edge_case_rows(awkward, model):
    findings_df = find_personal_data(awkward, model)
    assert_no_udf_or_shuffle(findings_df)
    assert [row.spans for row in findings_df.collect()] == [[]] * awkward.count()
    assert redact_personal_data(awkward, model).collect() == awkward.collect()
    assert find_personal_data(awkward.limit(0), model).collect() == []
