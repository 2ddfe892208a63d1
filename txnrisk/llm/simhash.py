"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search."""

import functools
import itertools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from txnrisk.llm.components import connected_components
from txnrisk.llm.corpus import unique_column_name, row_key, text_or_empty
from txnrisk.llm.vantage import SHARD_SIZE, find_near_pairs
from txnrisk.llm.workers import make_broadcast_udf
from txnrisk.operators.lookup import broadcast_if_small, join_lookup
from txnrisk.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, offset, None) for offset in offsets))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's key (``row``), ``fingerprint`` and its group's canonical key (``first``).

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    simhash_udf = make_broadcast_udf(
        docs.sparkSession,
        functools.partial(simhash, shingle_words=shingle_words),
        "bigint",
    )
    fingerprints = checkpoint(
        docs.select(
            row_key().alias("row"), simhash_udf(text_or_empty()).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(fingerprints.select("fingerprint").distinct())
    edges = find_near_pairs(
        distinct_fingerprints, max_distance, shard_size, spanning=True
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = join_lookup(
        fingerprints, components, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    min_row_key = F.min(struct(col("row.doc_id").isNull(), "row"))["row"]
    groups = with_root.groupBy("root").agg(
        min_row_key.alias("first"), count("*").alias("size")
    )
    canonical_keys = checkpoint(groups.filter("size > 1").drop("size"))
    with_canonical = join_lookup(with_root, canonical_keys, ["root"], "left")
    return with_canonical.select(
        "row", "fingerprint", coalesce("first", "row").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row; other columns are ignored.

    Full-text fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id``
    is the minimum id in each connected component. Null, empty and blank texts all have fingerprint
    0, which is matched like any other. Duplicate rows are preserved, and empty input returns an
    empty result. ``component_id`` is null only if every id in the component is null.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, shard_size
    )
    return assignments.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    Keeps the row with the minimum id, nulls last. Ties are broken by text hash, then arbitrarily
    among rows with the same id and text. All texts without words belong to one group.
    """
    join_key = unique_column_name(docs, "row")
    duplicate_keys = checkpoint(
        _assign_duplicate_groups(docs, shingle_words, max_distance, shard_size)
        .groupBy("row", (col("row") == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .select(col("row").alias(join_key), "stays")
    )
    keyed_docs = docs.withColumn(join_key, row_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays").select(join_key)
    if repeated_canonical_keys.count():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(repeated_canonical_keys), join_key, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([join_key]))
    return deduplicated.drop(join_key)
