"""Pack tokenized documents into training sequences with minimal padding.

A single packing plan is computed for the whole corpus from the histogram of chunk lengths. Chunks
of the same length are then ranked, and each chunk's rank determines its sequence and offset.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.packing_plan import N_GROUPS, Layout, plan_layouts
from txnrisk.llm.pretokenize import (
    BYTE_LEVEL_WORD_PATTERN,
    is_unicode_stable,
    token_to_bytes,
)
from txnrisk.llm.workers import TransientCacheMixin, make_broadcast_udf
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.lookup import join_lookup
from txnrisk.operators.ordering import with_row_number
from txnrisk.session import new_scratch_path

CAPACITY = 1024

_CHUNKS_SCHEMA = "array<struct<piece int, start bigint, length bigint, ids binary>>"
_SLOT_FIELDS = ("first_offset", "first_rank", "first_sequence", "per_sequence")
_LONG_RUN = 500


class _TokenChunker(TransientCacheMixin):
    """Encodes text to the same ids as the ``tokenizers`` library and splits them into chunks.

    For plain byte-level BPE, tiktoken produces the same ids several times faster. It is used
    unless the text contains special tokens, very long runs, or characters whose handling may vary
    between Unicode versions.
    """

    def __init__(self, path: str | Path, end_id: int, capacity: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._capacity = capacity

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> tiktoken.Encoding | None:
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or not required.items() <= pre_tokenizer.items()
        ):
            return None
        merged_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""))
            for pair in model["merges"]
        ]
        if merged_ids != list(range(256, len(model["vocab"]))):
            return None
        return tiktoken.Encoding(
            "pieces",
            pat_str=BYTE_LEVEL_WORD_PATTERN,
            mergeable_ranks={
                token_to_bytes(token): rank for token, rank in model["vocab"].items()
            },
            special_tokens={
                token["content"]: token["id"] for token in config["added_tokens"]
            },
        )

    def _ids(self, text: str) -> Sequence[int]:
        starts = range(0, len(text) - _LONG_RUN, _LONG_RUN)
        if (
            self._ranks is None
            or not is_unicode_stable(text)
            or any(token in text for token in self._ranks.special_tokens_set)
            or any(
                len(text[start : start + _LONG_RUN].split(None, 1)) < 2
                for start in starts
            )
        ):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._ranks.encode_to_numpy(text, disallowed_special=())

    def __call__(self, text: str) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(self._ids(text), self._end_id).astype("<u4")
        ends = range((len(ids) - 1) % self._capacity + 1, len(ids) + 1, self._capacity)
        return [
            (chunk_index, start, end - start, ids[start:end].tobytes())
            for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
        ]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start``,
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter
    than ``capacity``. Null or empty text yields one chunk containing only ``end_id``. Duplicate
    rows each produce their own chunks, and other input columns are ignored.
    """
    chunk_udf = make_broadcast_udf(
        docs.sparkSession,
        _TokenChunker(tokenizer_path, end_id, capacity),
        _CHUNKS_SCHEMA,
    )
    chunks = docs.select("doc_id", chunk_udf(text_or_empty()).alias("pieces"))
    return chunks.select("doc_id", inline("pieces"))


def _slots_by_length(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build a lookup table of ``slots`` by ``length``; each covers ranks from ``first_rank`` on."""
    slots = defaultdict(list)
    next_rank = Counter()
    sequence_id = 0
    for lengths, n_sequences in layouts:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots[length].append(
                dict(
                    zip(
                        _SLOT_FIELDS,
                        (offset, next_rank[length], sequence_id, per_sequence),
                    )
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    slot_type = f"array<struct<{', '.join(f'{name} bigint' for name in _SLOT_FIELDS)}>>"
    return create_literal_df(
        spark, list(slots.items()), {"length": "bigint", "slots": slot_type}
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, n_groups: int = N_GROUPS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The only
    required column is ``length``, which must be between 1 and ``capacity``. Chunks of equal length
    are ordered by row hash, so the result does not depend on partitioning. Duplicate rows each get
    their own position, and empty input yields empty output. The chunks are materialized once and
    shuffled once.
    """
    spark = chunks.sparkSession
    scratch_path = new_scratch_path(spark, "pieces")
    length = col("length").cast("bigint")
    row_struct = struct("*")
    # Cast the row to a string first because Spark cannot hash map or variant columns.
    row_hash = xxhash64(row_struct.cast("string")).alias("draw")
    chunks.select(length, row_struct.alias("piece"), row_hash).write.parquet(
        scratch_path
    )
    staged = spark.read.parquet(scratch_path)
    counts = dict(
        staged.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    slots = _slots_by_length(spark, plan_layouts(counts, capacity, n_groups))
    ranked = join_lookup(
        with_row_number(staged, "draw", "rank", by=["length"]), slots, ["length"]
    )
    eligible_slots = F.filter("slots", lambda slot: slot["first_rank"] <= col("rank"))
    with_slot = ranked.select(
        "piece", "length", "rank", element_at(eligible_slots, -1).alias("slot")
    )
    packed = with_slot.select(
        col("piece").dropFields("sequence_id", "offset"),
        expr("slot.first_sequence + (rank - slot.first_rank) DIV slot.per_sequence"),
        expr(
            "slot.first_offset + (rank - slot.first_rank) % slot.per_sequence * length"
        ),
    )
    return packed.toDF("piece", "sequence_id", "offset").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and chunk start ``offsets`` for each ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
