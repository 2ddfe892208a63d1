import functools
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    sha256,
    write_documents,
)
from txnrisk.llm.bpe import BytePairCodec, WordEncoder, decode_ids, encode_texts
from txnrisk.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_round_trip,
    get_tokenizer_path,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "</w>",
    "́",
    "aaa",
]
PARTS = st.sampled_from(FRAGMENTS) | st.text(max_size=4) | st.text("theran.0Σ")
TEXTS = st.lists(PARTS).map("".join)


@functools.cache
def both_tokenizers(name):
    return BytePairCodec(get_tokenizer_path(name)), Tokenizer.from_file(
        str(get_tokenizer_path(name))
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=TEXTS, extra_ids=st.lists(st.integers(0, 51_000)))
def test_codec_matches_reference_tokenizer(name, text, extra_ids):
    codec, reference = both_tokenizers(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode(text).tolist() == ids
    assert codec.decode(ids + extra_ids) == reference.decode(
        ids + extra_ids, skip_special_tokens=False
    )


def test_merge_rank_takes_precedence_over_longest_match():
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc", "aa"])
    }
    encoder = WordEncoder(vocab, [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a")])
    assert encoder.encode("abc") == [vocab["a"], vocab["bc"]]
    assert encoder.encode("aaa") == [vocab["aa"], vocab["a"]]
    with pytest.raises(ValueError, match="cannot spell"):
        encoder.encode("abz")


def test_round_trip_report_matches_reference_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|startoftext|> B",
        *(prose(seed, 200, "south") for seed in range(9)),
    ]
    _, reference = both_tokenizers(WORD_TOKENIZER)
    rows = collect_sorted_by_id(
        token_round_trip(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_edge_case_rows_round_trip(spark, awkward):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = decode_ids(encode_texts(awkward, path), path).collect()
    assert [row.decoded for row in rows] == [
        row.text or "" for row in awkward.collect()
    ]
    assert encode_texts(awkward.limit(0), path, decoded=True).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, 64, -1],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids_df, path).collect()] == [
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(get_tokenizer_path(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        BytePairCodec(tmp_path / "random.json")
