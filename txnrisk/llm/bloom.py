"""Distributed duplicate detection using a pair of Bloom filters, *once* and *twice*.

Inserting a hash sets its bits in *once*; any that were already set are also set in *twice*. The
*twice* filter therefore contains every duplicate, with few false positives. Both are blocked
Bloom filters: a hash maps to a single 64-bit word and sets one bit in each 16-bit lane. Tasks
shuffle only the words they update and each word is merged in a single shard, so no machine has
to hold the entire *once* filter.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, least, shiftright

from txnrisk.llm.workers import prepare_workers
from txnrisk.session import checkpoint

_HASHES_PER_WORD = 2
_WORDS_PER_SHARD = 1 << 18
_QUARTERS = range(4)
_WORDS_SCHEMA = "word bigint, once bigint, twice bigint"


def _place(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its high bits) and bitmask (from its low 16 bits)."""
    masks = sum(
        np.uint64(1) << (16 * lane + (hashes >> 4 * lane & 15)) for lane in _QUARTERS
    )
    return ((hashes >> 16) % n_words).view(np.int64), masks.view(np.int64)


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _merge_words(
    indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge partial filters into one row per word index.

    A bit is set in *twice* if it is set in any *twice* value or in at least two *once* values.
    """
    order = np.argsort(indices)
    indices, once, twice = indices[order], once[order], twice[order]
    while (matches_next := indices[1:] == indices[:-1]).any():
        offset_in_run = np.arange(len(indices)) - np.searchsorted(indices, indices)
        left = np.flatnonzero(matches_next & (offset_in_run[:-1] % 2 == 0))
        twice[left] |= twice[left + 1] | once[left] & once[left + 1]
        once[left] |= once[left + 1]
        indices, once, twice = (
            np.delete(values, left + 1) for values in (indices, once, twice)
        )
    return pa.record_batch({"word": indices, "once": once, "twice": twice})


def _merge_shard(shard: pa.Table) -> pa.Table:
    return pa.table(
        _merge_words(*(shard[name].to_numpy() for name in ("word", "once", "twice")))
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over unsigned 64-bit hashes."""

    words: np.ndarray

    def may_hold(self, hashes: Sequence[int]) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        indices, masks = _place(np.array(hashes, np.uint64), len(self.words))
        return self.words[indices] & masks == masks


def _fold_filter(twice_df: DataFrame, max_words: int) -> BloomFilter:
    words = np.zeros(min(_next_power_of_two(twice_df.count()), max_words), np.int64)
    folded_df = twice_df.groupBy(col("word") % len(words)).agg(bit_or("twice"))
    indices, masks = folded_df.toArrow().columns
    words[indices.to_numpy()] = masks.to_numpy()
    return BloomFilter(words)


def build_duplicate_filter(
    df: DataFrame,
    hash_func: Callable[[object], Sequence[int]],
    n_hashes: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter of the duplicate hashes generated from a single-column DataFrame.

    ``n_hashes`` is the estimated total number of hashes. The filter is folded down to fit its
    contents, capped at ``max_bytes``. Folding adds false positives but never false negatives.
    """
    prepare_workers(df.sparkSession)
    n_words = _next_power_of_two(n_hashes // _HASHES_PER_WORD)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                h for value in batch.column(0).to_pylist() for h in hash_func(value)
            ]
            indices, masks = _place(np.array(hashes, np.uint64), n_words)
            yield _merge_words(indices, masks, np.zeros_like(masks))

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_words // _WORDS_PER_SHARD, 4 * n_partitions)
    # Drop words with an empty 16-bit lane, since they cannot match any hash.
    lanes = (shiftright("twice", 16 * lane).bitwiseAND(0xFFFF) for lane in _QUARTERS)
    twice_df = (
        df.mapInArrow(build_partial_filters, _WORDS_SCHEMA)
        .withColumn("shard", col("word") % n_shards)
        .groupBy("shard")
        .applyInArrow(_merge_shard, _WORDS_SCHEMA)
        .filter(least(*lanes) > 0)
    )
    return _fold_filter(
        checkpoint(twice_df), min(n_words, _next_power_of_two(max_bytes // 16 + 1))
    )
