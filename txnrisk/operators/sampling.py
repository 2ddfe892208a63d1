"""Stratified splits, samples and folds of exact sizes, without shuffling the rows.

Each row gets a seeded 64-bit hash of its key (``ticket``). A sample of k rows from a class is
the k rows with the lowest hashes. The k-th lowest is found by radix selection: count hashes per
bucket (``cell``) of leading bits, then refine the bucket that contains it. This takes two scans of
the key and label columns for millions of rows, three for trillions. Membership is then a comparison
with a constant, so it is deterministic across runs, input partitionings and task retries.

Rows that share a key stay together, so sizes are exact only where keys are unique.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.transactions import is_labelled
from txnrisk.operators.ordering import with_row_number
from txnrisk.schema import LABEL
from txnrisk.session import checkpoint

SEED = 0
TEST_FRACTION = 0.3
# Fraction of the non-test rows that is held out to be published as a stream.
STREAM_FRACTION = 0.97

# The first scan counts 2**10 buckets per class; later scans count at most 2**16 per target rank.
_FIRST_BITS = 10
_ZOOM_BITS = 16
# Added to each quota before oversampling, so even small quotas rarely get too few candidates.
_OVERSAMPLE_MARGIN = 16


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share to its exact decimal fraction: 0.3 becomes 3/10, not the nearest double."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by label."""

    others: int
    frauds: int

    @property
    def total(self) -> int:
        """Total row count across both classes."""
        return self.others + self.frauds

    def take(self, size: int) -> "ClassCounts":
        """Allocate up to ``size`` rows proportionally, rounding the fraud count half down."""
        if size >= self.total:
            return self
        frauds = math.ceil(Fraction(size * self.frauds, self.total) - Fraction(1, 2))
        return ClassCounts(size - frauds, frauds)

    def take_share(self, share: Fraction) -> "ClassCounts":
        """Allocate ``share`` of the rows proportionally, rounding the total down."""
        return self.take(math.floor(share * self.total))


class _RankSearch(NamedTuple):
    """Search state: the ``rank``-th of a stratum's ``size`` hashes with ``hash >> shift == cell``."""

    stratum: int
    shift: int
    cell: int
    size: int
    rank: int


def _locate_rank(
    stratum: int, shift: int, buckets: list[tuple[int, int]], rank: int
) -> _RankSearch:
    """Find which of the sorted (bucket, size) pairs contains ``rank``, and the rank within it."""
    cumulative_sizes = list(itertools.accumulate(size for _, size in buckets))
    index = bisect.bisect_left(cumulative_sizes, rank)
    bucket, size = buckets[index]
    return _RankSearch(
        stratum, shift, bucket, size, rank - (cumulative_sizes[index] - size)
    )


class _StratifiedSampler:
    """Selects the rows with the lowest hashes in each of a few numbered strata."""

    def __init__(self, df: DataFrame, stratum: Column, key_hash: Column):
        self._stratum, self._ticket = stratum, key_hash
        self._tickets = df.select(stratum.alias("stratum"), key_hash.alias("ticket"))
        self._first_shift = 64 - _FIRST_BITS
        self._cells = self._count(
            col("stratum"), shiftright("ticket", self._first_shift)
        )

    def size(self, stratum: int) -> int:
        """Return the number of rows in a stratum."""
        return sum(size for _, size in self._cells[stratum])

    def lowest(self, quotas: Sequence[Sequence[int]]) -> list[Column]:
        """Return a predicate per quota that selects each stratum's ``quota[stratum]`` lowest hashes."""
        thresholds = self._tickets_at(
            {pair for quota in quotas for pair in enumerate(quota)}
        )
        predicates = []
        for quota in quotas:
            stratum_thresholds = lit(
                [thresholds.get(pair) for pair in enumerate(quota)]
            )
            threshold = get(stratum_thresholds.cast("array<bigint>"), self._stratum)
            predicates.append(coalesce(self._ticket <= threshold, lit(False)))
        return predicates

    def _count(self, *group_and_bucket: Column) -> dict[int, list[tuple[int, int]]]:
        """Return sorted (bucket, size) pairs per group, skipping null groups and buckets."""
        bucketed_df = (
            self._tickets.select(*group_and_bucket).toDF("group", "cell").dropna()
        )
        buckets = defaultdict(list)
        for group, bucket, size in sorted(
            bucketed_df.groupBy("group", "cell").count().collect()
        ):
            buckets[group].append((bucket, size))
        return buckets

    def _tickets_at(self, targets: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Return the hash at each (stratum, rank). Ranks are one-based; rank 0 is omitted."""
        searches = {
            (stratum, rank): _locate_rank(
                stratum, self._first_shift, self._cells[stratum], rank
            )
            for stratum, rank in sorted(targets)
            if rank > 0
        }
        while pending := {
            target: search for target, search in searches.items() if search.shift > 0
        }:
            searches.update(zip(pending, self._zoom(list(pending.values()))))
        return {target: search.cell for target, search in searches.items()}

    def _zoom(self, searches: list[_RankSearch]) -> list[_RankSearch]:
        """Refine all searches in one scan, resolving small buckets to individual hashes."""
        shifts = [
            max(search.shift - _ZOOM_BITS, 0) if search.size > 1 << _ZOOM_BITS else 0
            for search in searches
        ]
        sub_buckets = [
            when(
                (col("stratum") == search.stratum)
                & (shiftright("ticket", search.shift) == search.cell),
                shiftright("ticket", shift),
            )
            for search, shift in zip(searches, shifts)
        ]
        in_any_bucket = coalesce(*sub_buckets).isNotNull()
        buckets = self._count(posexplode(when(in_any_bucket, array(*sub_buckets))))
        return [
            _locate_rank(search.stratum, shift, buckets[index], search.rank)
            for index, (search, shift) in enumerate(zip(searches, shifts))
        ]


def _ticket(keys: Sequence[str], salt: str, seed: int | str) -> Column:
    """Hash the key columns. Different salts or seeds give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def _label_to_stratum() -> Column:
    return when(is_labelled(), col(LABEL).cast("int"))


def _first_sample_index(
    df: DataFrame,
    key_hash: Column,
    sizes: Callable[[ClassCounts], Sequence[ClassCounts]],
) -> Column:
    """Return the index of the first nested sample that contains each row, or null if none does.

    ``sizes`` maps the class counts of ``df`` to those of the samples, smallest first.
    """
    sampler = _StratifiedSampler(df, _label_to_stratum(), key_hash)
    predicates = sampler.lowest(sizes(ClassCounts(sampler.size(0), sampler.size(1))))
    return coalesce(
        *(when(in_sample, index) for index, in_sample in enumerate(predicates))
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int | str = SEED,
) -> DataFrame:
    """Add ``side``: ``test`` for at least ``test_share`` of the rows, ``train`` for the rest.

    Both splits preserve the fraud rate. Rows without a 0/1 label get null.
    """
    in_train = _first_sample_index(
        df,
        _ticket(keys, "sides", seed),
        lambda counts: [counts.take_share(1 - to_exact_fraction(test_share))],
    ).isNotNull()
    return df.withColumn("side", when(in_train, "train").when(is_labelled(), "test"))


def three_way_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    stream_share: float = STREAM_FRACTION,
    seed: int | str = SEED,
) -> DataFrame:
    """Add ``split``: ``test``, then ``stream`` for ``stream_share`` of the rest, else ``train``.

    Every split preserves the fraud rate. Rows without a 0/1 label get null.
    """

    def get_sample_sizes(counts: ClassCounts) -> list[ClassCounts]:
        non_test_counts = counts.take_share(1 - to_exact_fraction(test_share))
        return [
            non_test_counts.take_share(1 - to_exact_fraction(stream_share)),
            non_test_counts,
        ]

    index = _first_sample_index(df, _ticket(keys, "sets", seed), get_sample_sizes)
    non_test_split = get(lit(["train", "stream"]), index)
    return df.withColumn("split", coalesce(non_test_split, when(is_labelled(), "test")))


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    stream_share: float = STREAM_FRACTION,
    seed: int | str = SEED,
) -> DataFrame:
    """Add ``split`` from the key hash alone: shares are approximate, but assignments are stable."""
    normalized_hash = _ticket(keys, "stable sets", seed) / 2.0**64 + 0.5
    train_share = float(
        (1 - to_exact_fraction(test_share)) * (1 - to_exact_fraction(stream_share))
    )
    split = when(normalized_hash < train_share, "train").when(
        normalized_hash < 1 - test_share, "stream"
    )
    return df.withColumn("split", split.otherwise("test"))


def nested_samples(
    df: DataFrame, keys: Sequence[str], shares: Sequence[float], seed: int | str = SEED
) -> DataFrame:
    """Add ``sample_no``: the zero-based index of the smallest stratified sample containing the row.

    Each sample contains the smaller ones. Rows outside the largest get null.
    """
    if list(shares) != sorted(shares):
        raise ValueError(f"shares must be in ascending order, not {list(shares)}")
    index = _first_sample_index(
        df,
        _ticket(keys, "sample", seed),
        lambda counts: [
            counts.take_share(to_exact_fraction(share)) for share in shares
        ],
    )
    return df.withColumn("sample_no", index)


def stratified_sample(
    df: DataFrame, keys: Sequence[str], share: float, seed: int | str = SEED
) -> DataFrame:
    """Add ``in_sample``, true for ``share`` of the labelled rows, preserving the fraud rate."""
    indexed_df = nested_samples(df, keys, [share], seed)
    return indexed_df.withColumn("in_sample", col("sample_no").isNotNull()).drop(
        "sample_no"
    )


def stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = 3,
    share: float = 1.0,
    seed: int | str = SEED,
) -> DataFrame:
    """Add ``fold`` for the rows selected by ``stratified_sample``; other rows get null.

    Fold sizes differ by at most one, both within each class and in total.
    """

    def get_cumulative_fold_sizes(counts: ClassCounts) -> list[ClassCounts]:
        sample_counts = counts.take_share(to_exact_fraction(share))
        others_per_fold, extra_others = divmod(sample_counts.others, n_folds)
        frauds_per_fold, extra_frauds = divmod(sample_counts.frauds, n_folds)
        # Assign leftover non-frauds to the first folds and frauds to the last to balance fold sizes.
        return [
            ClassCounts(
                n * others_per_fold + min(n, extra_others),
                n * frauds_per_fold + max(n + extra_frauds - n_folds, 0),
            )
            for n in range(1, n_folds + 1)
        ]

    return df.withColumn(
        "fold",
        _first_sample_index(
            df, _ticket(keys, "sample", seed), get_cumulative_fold_sizes
        ),
    )


def _prefilter_candidates(
    df: DataFrame,
    stratum: Column,
    key_hash: Column,
    quotas: Sequence[int],
    sizes: Sequence[int],
) -> tuple[DataFrame, _StratifiedSampler]:
    """Checkpoint a small superset of the rows to be sampled, and return it with its sampler.

    ``quotas`` and ``sizes`` give each stratum's sample size and row count. Hashes are uniformly
    distributed, so one scan with a loose upper bound almost always finds enough candidates. If it
    does not, as when many rows share a key, the bounds are raised until it does.
    """
    oversample_factor = 2
    while True:
        shares = (
            Fraction(oversample_factor * (q + _OVERSAMPLE_MARGIN), n or 1)
            for q, n in zip(quotas, sizes)
        )
        bounds = [math.ceil(min(share, 1) * 2**64) - 2**63 - 1 for share in shares]
        candidates_df = checkpoint(df.filter(key_hash <= get(lit(bounds), stratum)))
        sampler = _StratifiedSampler(candidates_df, stratum, key_hash)
        if all(sampler.size(index) >= quota for index, quota in enumerate(quotas)):
            return candidates_df, sampler
        if oversample_factor >= max(sizes):
            raise RuntimeError("the rows changed while they were being drawn from")
        oversample_factor *= 8


def stratified_batches(
    df: DataFrame, keys: Sequence[str], sizes: Sequence[int], seed: int | str = SEED
) -> DataFrame:
    """Draw independent stratified samples, with a one-based ``batch_no`` and a randomized ``pos``.

    Every batch samples the full input, so a row may repeat across batches but not within one.
    After the labels are counted, all batches share one scan. Only sampled rows are shuffled.
    """
    if not sizes or min(sizes) < 1:
        raise ValueError(f"batch sizes must be positive, not {list(sizes)}")
    exploded_df = df.withColumn("batch_no", explode(sequence(lit(1), lit(len(sizes)))))
    batch_keys = ["batch_no", *keys]
    stratum = 2 * (col("batch_no") - 1) + _label_to_stratum()
    class_counts = ClassCounts(
        *df.agg(*(count_if(_label_to_stratum() == label) for label in (0, 1))).first()
    )
    quotas = [quota for size in sizes for quota in class_counts.take(size)]
    key_hash = _ticket(batch_keys, "batch", seed)
    candidates_df, sampler = _prefilter_candidates(
        exploded_df, stratum, key_hash, quotas, [*class_counts] * len(sizes)
    )
    (in_sample,) = sampler.lowest([quotas])

    sampled_df = candidates_df.filter(in_sample).withColumn(
        "_ticket", _ticket(batch_keys, "position", seed)
    )
    return with_row_number(sampled_df, "_ticket", "pos", ["batch_no"]).drop("_ticket")


def bounded_sample(df: DataFrame, max_rows: int, by: Sequence[str] = ()) -> DataFrame:
    """Randomly sample up to ``max_rows`` distinct rows per group, in one pass without a count.

    Rows are hashed into ``max_rows`` buckets, each of which keeps the row with the lowest hash. The
    sample therefore depends only on row content, and no task shuffles more than the sample size.
    """
    row_hash = xxhash64(struct("*"))
    agg_exprs = (
        min_by(f"`{name}`", "_draw").alias(name)
        for name in df.columns
        if name not in by
    )
    bucket = pmod("_draw", lit(max_rows)).alias("_bucket")
    return (
        df.withColumn("_draw", row_hash)
        .groupBy(*by, bucket)
        .agg(*agg_exprs)
        .drop("_bucket")
    )
