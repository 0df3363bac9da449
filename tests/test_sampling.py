from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadgrade.errors import MissingColumnsError
from roadgrade.operators import sampling
from roadgrade.plans import sampling as jobs
from roadgrade.plans.cleaning_sql import CLEAN_REPORTS
from roadgrade.sources.store import Table, VersionedPath
from tests.support import (
    assert_stratified,
    physical_plan,
    query,
    rows,
    expected_train_counts,
)


def make_labelled_df(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        [(f"k{index}", label) for index, label in enumerate(labels)],
        "key string, label int",
    )


def test_stratified_split_uses_largest_remainder_allocation(spark):
    split_df = sampling.split(
        make_labelled_df(spark, {1: 7, 2: 71, 3: 16, 4: 9}),
        "key",
        1,
        stratify_by="label",
    )
    train, test = sampling.get_train_and_test(split_df)
    assert Counter(row.label for row in train.collect()) == {1: 6, 2: 56, 3: 13, 4: 7}
    assert test.count() == 21


@pytest.mark.parametrize(
    "sizes", [{}, {1: 1}, {1: 1, 2: 1, 3: 1}, {5: 3, 4: 3, 3: 3}, {1: 2000, 2: 1}]
)
def test_stratified_split_meets_quotas_for_any_class_size(spark, sizes):
    split_rows = sampling.split(
        make_labelled_df(spark, sizes), "key", 1, stratify_by="label"
    ).collect()
    assert len(split_rows) == sum(sizes.values())
    assert Counter(
        row.label for row in split_rows if row.split == "train"
    ) == expected_train_counts(sizes)


@pytest.mark.parametrize(
    ("test_size", "n_test"), [(0.07, 7), (0.333, 34), (12, 12), (500, 100)]
)
def test_split_treats_test_size_as_rounded_up_fraction_or_row_count(
    spark, test_size, n_test
):
    assert (
        sampling.split(spark.range(100), "id", 1, test_size)
        .where("split = 'test'")
        .count()
        == n_test
    )


@pytest.mark.parametrize("test_size", [0, 1.0, -0.1])
def test_split_rejects_invalid_test_size(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        sampling.split(spark.range(10), "id", 1, test_size)


@pytest.mark.parametrize(
    ("job", "options", "is_drawn"),
    [
        (jobs.random_split, {}, "split = 'test'"),
        (jobs.stratified_split, {}, "split = 'test'"),
        (jobs.cap_training_rows, {"cap": 2000}, "in_cap"),
    ],
)
def test_sampling_is_uniform_across_key_time_and_state(
    spark, medium_dir, job, options, is_drawn
):
    sample_flags = (
        job(spark, medium_dir, **options)
        .selectExpr("accident_id", f"{is_drawn} AS drawn")
        .toPandas()
    )
    reports = (
        query("SELECT accident_id, start_time, state FROM accidents", medium_dir)
        .to_pandas()
        .merge(sample_flags)
    )
    for column in ("accident_id", "start_time", "state"):
        sorted_flags = reports.sort_values(column, ignore_index=True).drawn
        quintile_rates = sorted_flags.groupby(
            sorted_flags.index * 5 // len(sorted_flags)
        ).mean()
        assert list(quintile_rates) == pytest.approx([0.2] * 5, abs=0.035)


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, {1: 300, 2: 100})
    baseline = rows(sampling.split(df, "key", 1, stratify_by="label"))
    assert (
        rows(
            sampling.split(
                df.orderBy(F.desc("key")).repartition(3), "key", 1, stratify_by="label"
            )
        )
        == baseline
    )
    assert rows(sampling.split(df, "key", 2, stratify_by="label")) != baseline


def test_split_plan_has_no_shuffle_exchange(spark):
    plan = physical_plan(
        sampling.split(
            make_labelled_df(spark, {1: 30, 2: 10}), "key", 1, stratify_by="label"
        )
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


@pytest.mark.parametrize("size", [0, 1, 777, 5000])
def test_sample_is_prefix_of_shuffled_order(spark, size):
    df = spark.range(3000)
    prefix_df = (
        sampling.shuffle(df, "id", 9).where(F.col("position") <= size).drop("position")
    )
    sampled_rows = rows(sampling.sample(df, "id", size, 9))
    assert sampled_rows == rows(prefix_df)
    assert len(sampled_rows) == min(size, 3000)


def test_sampling_and_splitting_are_independent(spark):
    flagged_df = sampling.split(
        sampling.mark_sample(spark.range(10_000), "id", 5000, 3, "drawn"), "id", 3
    )
    assert flagged_df.where("drawn AND split = 'test'").count() == pytest.approx(
        1000, abs=100
    )


@pytest.mark.parametrize("seed", [None, 4])
def test_fold_sizes_differ_by_at_most_one(spark, many_partitions, seed):
    folds_pdf = sampling.with_folds(
        make_labelled_df(spark, {1: 13, 2: 504, 3: 2}), "key", "label", 5, seed
    ).toPandas()
    for folds in (
        folds_pdf.fold,
        *(group.fold for _, group in folds_pdf.groupby("label")),
    ):
        sizes = [(folds == fold).sum() for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_shuffled_order_is_permutation_uncorrelated_with_key(
    spark, medium_dir, many_partitions
):
    shuffled = jobs.shuffle_rows(spark, medium_dir).toPandas()
    assert sorted(shuffled.shuffle_position) == list(range(1, len(shuffled) + 1))
    assert (
        abs(shuffled.shuffle_position.corr(shuffled.accident_id.rank()))
        <= 5 / len(shuffled) ** 0.5
    )


def test_samples_are_nested_and_numbered_without_gaps(spark, awkward_dir):
    samples = (
        jobs.sample_exact(spark, awkward_dir, sizes=(50, 700))
        .toPandas()
        .sort_values("draw_no")
    )
    small, large = (samples[samples.sample_size == size] for size in (50, 700))
    assert list(large.draw_no) == list(range(1, 701))
    assert large.accident_id.is_unique
    assert list(small.accident_id) == list(large.accident_id[:50])


def test_random_split_keeps_unlabelled_reports(spark, awkward_dir):
    split_pdf = jobs.random_split(spark, awkward_dir).toPandas()
    assert len(split_pdf) == len(query("FROM accidents", awkward_dir))
    assert (split_pdf.split == "test").sum() == -(-len(split_pdf) // 5)


def test_stratified_split_reports_singleton_classes(spark, awkward_dir, tmp_path):
    assert_stratified(
        jobs.stratified_split(spark, awkward_dir, str(tmp_path)).toPandas()
    )
    assert rows(Table(spark, f"{tmp_path}/single_row_classes").read()) == [(9,)]


def test_row_cap_selects_only_training_rows(spark, awkward_dir):
    capped = jobs.cap_training_rows(spark, awkward_dir, cap=300).toPandas()
    assert_stratified(capped)
    assert list(capped.split[capped.in_cap]) == ["train"] * 300


def test_sample_and_split_stratifies_and_writes_labels_separately(
    spark, awkward_dir, tmp_path
):
    split_pdf = jobs.sample_and_split(
        spark, awkward_dir, str(tmp_path), sample_size=403
    ).toPandas()
    assert sorted(split_pdf.accident_id) == sorted(
        query(CLEAN_REPORTS, awkward_dir)["accident_id"].to_pylist()
    )
    assert_stratified(split_pdf[split_pdf.split != "unused"])

    version_dir = VersionedPath(spark, f"{tmp_path}/sample").current()[-1].folder
    inputs, labels = (
        spark.read.parquet(f"{version_dir}/{subdir}") for subdir in ("inputs", "labels")
    )
    assert "severity" not in inputs.columns
    assert (
        inputs.join(labels, ["accident_id", "split"]).count()
        == (split_pdf.split != "unused").sum()
        == 403
    )


def test_sample_and_split_raises_on_missing_label_column(spark, small_dir):
    with pytest.raises(MissingColumnsError, match="grade"):
        jobs.sample_and_split(spark, small_dir, label="grade")
