import itertools
import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_documents
from txnrisk.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from txnrisk.llm.packing_plan import plan_layouts
from txnrisk.llm.queries import BYTE_TOKENIZER, packed_sequences, get_tokenizer_path


def count_sequences(counts, capacity):
    return sum(layout.times for layout in plan_layouts(counts, capacity))


def assert_contiguous_packing(rows, capacity):
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)), st.integers(1, 40))
def test_plan_assigns_every_chunk_exactly_once(counts, n_groups):
    assigned = Counter()
    for lengths, n_sequences in plan_layouts(counts, 64, n_groups):
        assert 0 < sum(lengths) <= 64 and n_sequences > 0
        assigned += Counter(
            {length: lengths.count(length) * n_sequences for length in lengths}
        )
    assert assigned == counts


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert count_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


def test_padding_is_under_one_percent_for_lognormal_lengths():
    rng = random.Random(0)
    counts = Counter(int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(50_000))
    assert 1024 * count_sequences(counts, 1024) < 1.01 * sum(
        length * count for length, count in counts.items()
    )


def test_chunk_token_ids_match_reference_tokenizer(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "'LL",
        "the",
        "É",
        "7",
        "…",
        "語",
        "я",
    ]
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|>", " a" * 1023, " a" * 1024, " a" * 2047]
    texts += [prose(seed, 20 * seed, "south") for seed in range(40)]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(200)]
    reference = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    rows = sorted(packed_sequences(spark, write_documents(tmp_path, texts)).collect())
    assert_contiguous_packing(rows, 1024)
    grouped = [
        list(chunks) for _, chunks in itertools.groupby(rows, lambda row: row.doc_id)
    ]
    for text, chunks in zip(texts, grouped, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        ends = sorted(range(len(ids), 0, -1024))
        assert [row[1:5] for row in chunks] == [
            (
                i,
                start,
                end - start,
                zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end])),
            )
            for i, (start, end) in enumerate(zip([0, *ends], ends))
        ]


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 16 + 1) length", "0 offset"
    )
    first, second = (
        sorted(pack_chunks(chunks_df.repartition(n), 16).collect()) for n in (1, 5)
    )
    assert first == second and len(first) == 600
    assert_contiguous_packing(first, 16)
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(chunks_df, 8)


def test_packing_preserves_extra_columns_of_any_type(spark):
    extra_columns = (
        "map('page', id) tags",
        "parse_json(string(id)) piece",
        "id rank",
        "id draw",
    )
    rows = pack_chunks(
        spark.range(1, 9).selectExpr("id length", *extra_columns), 9
    ).collect()
    assert_contiguous_packing(rows, 9)
    actual = sorted(
        (row.tags["page"], row.piece.toPython(), row.rank, row.draw) for row in rows
    )
    assert actual == [(length,) * 4 for length in range(1, 9)]


def test_assembles_edge_case_rows_into_sequences(awkward):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack_chunks(tokenize_and_chunk(awkward, path, 2))
    rows = packed_df.collect()
    assert_contiguous_packing(rows, 1024)
    assert sum(row.piece == 0 for row in rows) == awkward.count()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert pack_chunks(tokenize_and_chunk(awkward.limit(0), path, 2)).collect() == []
