import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, udf

from tests.support import get_physical_plan
from txnrisk.operators import sampling
from txnrisk.operators.sampling import ClassCounts
from txnrisk.queries import samples


def population(spark, n_rows, n_frauds):
    return spark.range(n_rows).withColumn(
        "isFraud", (col("id") < n_frauds).cast("bigint")
    )


def sizes(df, column):
    """Return (row count, fraud count) for each distinct value of the column."""
    counts_df = df.groupBy(column).agg(count("*"), F.sum("isFraud"))
    return {
        value: (n_rows, n_frauds) for value, n_rows, n_frauds in counts_df.collect()
    }


@settings(database=None, deadline=None)
@given(st.integers(0, 10**15), st.integers(0, 10**15), st.integers(0, 3 * 10**15))
def test_quota_rounds_to_nearest_fraud_count_within_class_sizes(
    n_non_frauds, n_frauds, sample_size
):
    counts = ClassCounts(n_non_frauds, n_frauds)
    quota = counts.take(sample_size)
    assert quota.total == min(sample_size, counts.total)
    assert 0 <= quota.others <= n_non_frauds and 0 <= quota.frauds <= n_frauds
    assert (
        -counts.total
        <= 2 * (quota.frauds * counts.total - quota.total * n_frauds)
        <= counts.total
    )


def test_fraud_count_rounds_half_down_and_fractions_are_exact():
    assert ClassCounts(5, 5).take(3) == (2, 1)
    assert ClassCounts(100, 0).take_share(sampling.to_exact_fraction(0.29)).total == 29
    assert sampling.to_exact_fraction(0.97) == Fraction(97, 100)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.to_exact_fraction(30)


@pytest.mark.parametrize(
    ("n_rows", "n_frauds", "expected"),
    [
        (1000, 100, {"train": (21, 2), "test": (300, 30), "stream": (679, 68)}),
        (
            39_947,
            4030,
            {"train": (838, 85), "test": (11_985, 1209), "stream": (27_124, 2736)},
        ),
        (10, 0, {"test": (3, 0), "stream": (7, 0)}),
        (1, 1, {"test": (1, 1)}),
        (0, 0, {}),
    ],
)
def test_three_way_split_has_exact_sizes(spark, n_rows, n_frauds, expected):
    split_df = sampling.three_way_split(population(spark, n_rows, n_frauds), ["id"])
    assert sizes(split_df, "split") == expected


def test_rows_with_invalid_labels_are_retained_with_null_split(spark):
    df = spark.range(40).selectExpr(
        "id", "get(array(0, 1, 2, null), int(id % 4)) AS isFraud"
    )
    assert sizes(sampling.stratified_split(df, ["id"]), "side") == {
        "train": (14, 7),
        "test": (6, 3),
        None: (20, 20),
    }


def test_split_is_random_reproducible_and_independent_of_partitioning(spark):
    input_df = population(spark, 4000, 400)

    def get_test_ids(df, seed=0):
        split_df = sampling.stratified_split(df, ["id"], seed=seed)
        return {row.id for row in split_df.filter("side = 'test'").collect()}

    test_ids = get_test_ids(input_df)
    assert test_ids == get_test_ids(
        input_df.repartition(7).sortWithinPartitions(desc("id"))
    )
    assert len(test_ids & get_test_ids(input_df, seed=1)) == pytest.approx(360, abs=80)
    assert sum(id_ < 2000 for id_ in test_ids) == pytest.approx(600, abs=80)


def test_sample_is_independent_of_refinement_pass_count(spark, monkeypatch):
    def get_sample_ids():
        flagged_df = sampling.stratified_sample(
            population(spark, 3000, 700), ["id"], 0.2
        )
        return {row.id for row in flagged_df.filter("in_sample").collect()}

    two_pass_ids = get_sample_ids()
    monkeypatch.setattr(sampling, "_FIRST_BITS", 1)
    monkeypatch.setattr(sampling, "_ZOOM_BITS", 3)
    assert len(two_pass_ids) == 600 and get_sample_ids() == two_pass_ids


def test_split_avoids_shuffle(spark, capsys):
    split_df = sampling.three_way_split(population(spark, 100, 10), ["id"])
    assert "Exchange" not in get_physical_plan(split_df, capsys)


@pytest.mark.parametrize(
    ("n_rows", "n_frauds"), [(100, 11), (101, 10), (99, 10), (4, 2), (2, 1)]
)
def test_fold_sizes_are_balanced_per_class_and_overall(spark, n_rows, n_frauds):
    counts_by_fold = sizes(
        sampling.stratified_folds(population(spark, n_rows, n_frauds), ["id"]), "fold"
    )
    folds = [counts_by_fold.pop(fold, (0, 0)) for fold in range(3)]
    assert not counts_by_fold
    for counts in zip(*((total, frauds, total - frauds) for total, frauds in folds)):
        assert max(counts) - min(counts) <= 1


def test_each_nested_sample_extends_previous_sample(spark):
    df = population(spark, 1000, 100)
    nested_df = sampling.nested_samples(df, ["id"], [0.1, 0.325, 0.9])
    assert sizes(nested_df, "sample_no") == {
        0: (100, 10),
        1: (225, 22),
        2: (575, 58),
        None: (100, 10),
    }
    with pytest.raises(ValueError, match="ascending"):
        sampling.nested_samples(df, ["id"], [0.5, 0.1])


def test_batches_are_independent_shuffled_and_capped_at_population_size(spark):
    batches_df = sampling.stratified_batches(
        population(spark, 1000, 100), ["id"], [200, 200, 5000]
    )
    assert sizes(batches_df, "batch_no") == {1: (200, 20), 2: (200, 20), 3: (1000, 100)}

    rows = batches_df.orderBy("pos").collect()
    first, second, full_batch = (
        [row for row in rows if row.batch_no == n] for n in (1, 2, 3)
    )
    assert [row.pos for row in first] == list(range(200))
    assert len({row.id for row in first} & {row.id for row in second}) == pytest.approx(
        40, abs=25
    )
    assert (
        [row.id for row in full_batch]
        != sorted(row.id for row in full_batch)
        == list(range(1000))
    )


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    small_df, large_df = (
        sampling.hash_split(population(spark, n, 0), ["id"]) for n in (500, 20_000)
    )
    assert small_df.exceptAll(large_df).isEmpty()
    split_counts = sizes(large_df, "split")
    for name, fraction in {"train": 0.021, "test": 0.3, "stream": 0.679}.items():
        stddev = math.sqrt(20_000 * fraction * (1 - fraction))
        assert split_counts[name][0] == pytest.approx(20_000 * fraction, abs=5 * stddev)


def test_sample_reports_cover_every_training_row_once(spark, odd_dir):
    fold_rows = samples.stratified_folds(spark, odd_dir).collect()
    tuning_rows = (
        samples.tuning_sample(spark, odd_dir).filter("stage = 'update'").collect()
    )

    key_counts = Counter((row.source, row.row_key) for row in fold_rows)
    assert key_counts == Counter((row.source, row.row_key) for row in tuning_rows)
    assert set(key_counts.values()) == {1} and {row.fold for row in fold_rows} == {
        0,
        1,
        2,
    }
    assert sum(row.in_sample for row in tuning_rows) == len(tuning_rows) * 3 // 10


def test_split_reports_assign_every_labelled_row(spark, odd_dir):
    split_counts = Counter(
        row.side for row in samples.stratified_split(spark, odd_dir).collect()
    )
    assert (
        split_counts.keys() == {"train", "test"}
        and split_counts["train"] == split_counts.total() * 7 // 10
    )
    assert (
        samples.split_approx(spark, odd_dir)
        .filter("split IS NULL OR isFraud > 1")
        .isEmpty()
    )
    assert (
        len(set(sizes(samples.stratified_batches(spark, odd_dir), "batch_no").values()))
        == 1
    )


def test_batch_sampling_reads_source_keys_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_reads(key):
        read_count.add(1)
        return key

    label_col = expr("int(id % 10 = 0) AS isFraud")
    source_df = spark.range(5_000).select(count_reads("id").alias("key"), label_col)
    batches_df = sampling.stratified_batches(source_df, ["key"], [20, 50])
    batch_counts = (
        batches_df.groupBy("batch_no").agg(count("*"), F.sum("isFraud")).collect()
    )
    assert sorted(batch_counts) == [(1, 20, 2), (2, 50, 5)]
    assert read_count.value == 5_000


@pytest.mark.parametrize("n_keys", [5_000, 10], ids=["unique keys", "shared keys"])
def test_batch_contains_rows_with_globally_lowest_hashes(spark, n_keys):
    source_df = spark.range(5_000).selectExpr(
        "id", f"nullif(id % {n_keys}, 0) AS key", "0 AS isFraud"
    )
    row_hashes = source_df.selectExpr("id", "xxhash64('batch:0', 1, key)").collect()
    cutoff = sorted(row_hash for _, row_hash in row_hashes)[6]
    batch_rows = sampling.stratified_batches(source_df, ["key"], [7]).collect()
    assert sorted(row.id for row in batch_rows) == [
        id_ for id_, row_hash in row_hashes if row_hash <= cutoff
    ]
