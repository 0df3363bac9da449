"""Tests that results can be recomputed after executor loss."""

import pytest
from pyspark.sql import functions as F

from roadgrade.plans import cleaning, insights, sampling
from tests.support import simulate_executor_loss, rows

JOBS = [
    cleaning.cleaning_outcomes,
    sampling.shuffle_rows,
    sampling.stratified_split,
    sampling.assign_folds,
    insights.hotspot_regions,
]


def test_executor_loss_recomputes_completed_stages(spark):
    n_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: n_calls.add(1) or value % 2, "long")
    counts_df = spark.range(10).groupBy(counting_udf("id")).count()
    counts_df.collect()
    counts_df.collect()
    assert n_calls.value == 10
    simulate_executor_loss(spark)
    counts_df.collect()
    assert n_calls.value == 20


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_executor_loss(
    spark, small_dir, many_partitions, job
):
    result = job(spark, small_dir)
    expected = rows(result)
    simulate_executor_loss(spark)
    assert rows(result) == expected != []
