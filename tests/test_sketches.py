import numpy as np
import pytest

from roadgrade.accidents import NUMERIC_COLUMNS
from roadgrade.operators import sketches
from roadgrade.plans.cleaning_sql import DURATION, build_parse_times_sql
from roadgrade.plans.insights import approx_duration_percentiles
from roadgrade.plans.profiling import (
    TEXT_COLUMNS,
    approx_column_cardinality,
    approx_feature_quantiles,
)
from tests.support import query


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_is_close(sorted_values, value, quantile, rank_error):
    min_rank = np.searchsorted(sorted_values, value - 1e-9) + 1
    max_rank = np.searchsorted(sorted_values, value + 1e-9, side="right")
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    states = query("FROM accidents", data_dir).to_pandas().groupby("state")
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == states.ngroups * len(TEXT_COLUMNS)
    for state, column, n_non_null, approx_distinct in estimates:
        values = states.get_group(state)[column]
        assert n_non_null == values.count()
        assert approx_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_percentiles_are_within_rank_error_with_exact_min_and_max(spark, data_dir):
    reports = query("FROM accidents", data_dir).to_pandas()
    quantiles = (
        approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("percentile_no")
    )
    for feature in NUMERIC_COLUMNS:
        sorted_values = np.sort(reports[feature][np.isfinite(reports[feature])])
        feature_quantiles = quantiles[quantiles.feature == feature]
        assert set(feature_quantiles.n_values) == {len(sorted_values)}
        assert feature_quantiles.quantile_value.is_monotonic_increasing
        assert list(feature_quantiles.quantile_value.iloc[[0, 100]]) == [
            sorted_values[0],
            sorted_values[-1],
        ]
        for percentile, value in enumerate(feature_quantiles.quantile_value):
            assert_rank_is_close(sorted_values, value, percentile / 100, 0.001)


def test_duration_percentiles_are_within_rank_error(spark, data_dir):
    durations = query(
        f"SELECT state, city, severity, {DURATION} AS minutes FROM {build_parse_times_sql('accidents')}",
        data_dir,
    )
    groups = (
        durations.to_pandas()
        .dropna()
        .groupby(["state", "city", "severity"])
        .minutes.agg(sorted)
        .to_dict()
    )
    estimates = approx_duration_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for state, city, severity, n_reports, *values in estimates:
        assert n_reports == len(groups[state, city, severity])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert_rank_is_close(groups[state, city, severity], value, quantile, 0.005)


def test_error_bounds_hold_when_merging_many_partitions(spark):
    n_rows = 1_000_000
    df = spark.range(0, n_rows, 1, 100).selectExpr(f"id * 7919 % {n_rows} AS x")
    for row in sketches.build_percentile_table(df, ["x"], 0.001).collect():
        assert row.quantile_value == pytest.approx(
            row.percentile_no * n_rows / 100, abs=0.001 * n_rows
        )
    assert sketches.estimate_distinct_counts(
        df, ["x"], []
    ).first().approx_distinct == pytest.approx(n_rows, rel=0.05)
