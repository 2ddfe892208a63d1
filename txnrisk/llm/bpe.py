"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own produces the same two tokens. No merges therefore need to be
applied. The encoder tries the longest matching token, falls back to shorter ones until one is
compatible with the previous token, and backtracks if none is. Only one compatible sequence ends
at each position, so no position is visited twice and the runtime is linear in the word length.
"""

import json
import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from txnrisk.llm.corpus import text_or_empty, with_struct_fields
from txnrisk.llm.pretokenize import to_symbols, token_to_bytes, build_pretokenizer
from txnrisk.llm.workers import TransientCacheMixin, BoundedCache, make_broadcast_udf

# Code point offset that distinguishes an end-of-word symbol from the same symbol elsewhere.
_WORD_END_OFFSET = 0x1000
_WORD_CACHE_SIZE = 690_000
_PAIR_CACHE_SIZE = 340_000


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


class WordEncoder:
    """Backtracking BPE encoder built from a vocabulary and its merges in rank order."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str = "",
    ):
        self._suffix = suffix
        id_to_text = {token: text for text, token in vocab.items() if len(text) == 1}
        if suffix:
            id_to_text |= {
                vocab[text + suffix]: _mark_word_end(text)
                for text in id_to_text.values()
            }
        self._rank = dict.fromkeys(id_to_text, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            # A merge is unreachable if an earlier merge always prevents its pair from forming.
            if (
                pair[0] in id_to_text
                and pair[1] in id_to_text
                and self._stay_apart(pair)
            ):
                id_to_text[token] = id_to_text[pair[0]] + id_to_text[pair[1]]
                self._rank[token], self._parts[token], self._merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )

        # A full compatibility table would have billions of entries, so cache pairs lazily.
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)
        self._length = {token: len(text) for token, text in id_to_text.items()}
        self._matcher = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        text_to_id = {text: token for token, text in id_to_text.items()}
        for text, token in text_to_id.items():
            self._matcher.add_word(text, (token, len(text) - 1))
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (text_to_id[p] for p in prefixes if p in text_to_id), None
            )
        self._matcher.make_automaton()

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether two tokens are compatible, i.e. no merge crosses their boundary.

        Their merges are undone in reverse rank order. At each step, the two tokens at the boundary
        must not form an earlier merge. Ties go to the leftmost merge.
        """
        left, right = pair
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word, already mapped to the vocabulary's symbols, as token ids."""
        longest_match: list[int | None] = [None] * len(word)
        for end, (token, offset) in self._matcher.iter(
            _mark_word_end(word) if self._suffix else word
        ):
            longest_match[end - offset] = token

        length = self._length
        shorter = self._shorter
        compatible = self._compatible
        tokens: list[int] = []
        pos, token = 0, longest_match[0]
        while True:
            if token is None:
                if not tokens:
                    raise ValueError(f"the vocabulary cannot spell {word[:50]!r}")
                prev_token = tokens.pop()
                pos = pos - length[prev_token]
                token = shorter[prev_token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                pos += length[token]
                if pos == len(word):
                    return tokens
                token = longest_match[pos]
            else:
                token = shorter[token]


class BytePairCodec(TransientCacheMixin):
    """Byte-level BPE tokenizer loaded from a ``tokenizer.json`` file.

    Special tokens are recognized in the input but never added, and truncation and padding settings
    are ignored. The file's contents are serialized with the codec, so executors do not need the file.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, unsupported_options))
            or any(
                added[flag]
                for added in config["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._specials = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        self._joins_with_spaces = decoder is None

    @cached_property
    def _words(self) -> BoundedCache:
        model = json.loads(self._definition)["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        encoder = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        return BoundedCache(
            lambda word: array("i", encoder.encode(to_symbols(word))).tobytes(),
            _WORD_CACHE_SIZE,
        )

    @cached_property
    def _cut(self) -> Callable[[str], list[str]]:
        return build_pretokenizer(json.loads(self._definition))

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        return re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    @cached_property
    def _offset_table(self) -> pa.Array:
        """The bytes of all tokens in one contiguous buffer, with offsets indexed by token id."""
        vocab = json.loads(self._definition)["model"]["vocab"]
        if self._joins_with_spaces:
            id_to_bytes = {
                token: f" {text}".encode()
                for text, token in (vocab | self._specials).items()
            }
        else:
            id_to_bytes = {token: token_to_bytes(text) for text, token in vocab.items()}
            id_to_bytes |= {
                token: text.encode() for text, token in self._specials.items()
            }
        token_bytes = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        return pa.Array.from_buffers(pa.large_binary(), len(token_bytes), buffers)

    def _packed_ids(self, text: str) -> Iterator[bytes]:
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                yield array("i", [self._specials[part]]).tobytes()
            else:
                yield b"".join(map(self._words.__getitem__, self._cut(part)))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        return np.frombuffer(b"".join(self._packed_ids(text)), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = np.asarray(ids, np.int64)
        token_bytes = self._offset_table.take(
            ids[(ids >= 0) & (ids < len(self._offset_table))]
        )
        joined = token_bytes.buffers()[2].to_pybytes()[
            : token_bytes.total_values_length
        ]
        return (joined[1:] if self._joins_with_spaces else joined).decode(
            errors="replace"
        )

    def round_trip(self, text: str) -> tuple[np.ndarray, str]:
        """Encode text and return both the token ids and their decoded text."""
        ids = self.encode(text)
        return ids, self.decode(ids)


def encode_texts(
    docs: DataFrame, tokenizer_path: str | Path, decoded: bool = False
) -> DataFrame:
    """Add each text's untruncated token ``ids`` and, optionally, their ``decoded`` text.

    Null or empty text produces no ids and decodes to an empty string. Rows are encoded
    independently, so duplicates are preserved and an empty input produces an empty result.
    Existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    codec = BytePairCodec(tokenizer_path)
    if not decoded:
        return docs.withColumn(
            "ids",
            make_broadcast_udf(spark, codec.encode, "array<int>")(text_or_empty()),
        )
    round_trip_udf = make_broadcast_udf(
        spark, codec.round_trip, "ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty()))


def decode_ids(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``ids`` into the ``decoded`` column, overwriting it if present.

    Null arrays are treated as empty, and null ids are skipped.
    """
    decode_udf = make_broadcast_udf(
        df.sparkSession, BytePairCodec(tokenizer_path).decode, "string"
    )
    return df.withColumn(
        "decoded", decode_udf(coalesce(array_compact("ids"), F.array()))
    )
