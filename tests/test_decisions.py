"""Tests for probability recalibration and cost-sensitive decisions, using synthetic prediction logs."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadgrade.operators.decisions import rising_shares
from roadgrade.plans import risks
from tests.support import rows


@pytest.fixture
def logged(spark, tmp_path):
    def write_predictions(records):
        schema = "run_id bigint, model_name string, severity int, probabilities array<double>"
        spark.createDataFrame(records, schema).write.parquet(
            str(tmp_path / "holdout_probabilities.parquet")
        )
        return str(tmp_path)

    return write_predictions


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 9)), max_size=8))
def test_pooled_rates_match_isotonic_regression(bins):
    observed = [positives for positives, _ in bins]
    sizes = [size for _, size in bins]

    def min_pooled_rate(start, index):
        return min(
            sum(observed[start:end]) / sum(sizes[start:end])
            for end in range(index + 1, len(bins) + 1)
        )

    expected = [
        max(min_pooled_rate(start, index) for start in range(index + 1))
        for index in range(len(bins))
    ]
    assert rising_shares(observed, sizes) == pytest.approx(expected)


def test_prefers_lowest_expected_cost_over_most_likely_class(spark, logged):
    # For the uncertain rows, the expected costs of the four decisions are 3.6, 3.0, 2.4 and 1.8.
    uncertain = [0.6, 0.0, 0.0, 0.4]
    confident = [0.0, 1.0, 0.0, 0.0]
    data_dir = logged(
        [
            (1, "m", 1, uncertain),
            (1, "m", 4, uncertain),
            (1, "m", 2, confident),
            (1, "m", None, confident),
        ]
    )
    assert rows(risks.cost_sensitive_decisions(spark, data_dir)) == [
        (1, "m", 3, 2, 3.0, 1.0)
    ]


def test_uniform_costs_leave_decisions_unchanged(spark, awkward_dir):
    costs = [
        [int(actual != predicted) for predicted in range(4)] for actual in range(4)
    ]
    assert {
        row.n_changed
        for row in risks.cost_sensitive_decisions(spark, awkward_dir, costs).collect()
    } == {0}


def test_rejects_cost_matrix_with_wrong_shape(spark, small_dir):
    with pytest.raises(ValueError, match="4 rows of 4"):
        risks.cost_sensitive_decisions(spark, small_dir, [[0, 1], [1, 0]])


def test_recalibration_is_fitted_on_previous_valid_run(spark, logged):
    # The calibration fitted on run 1 maps the probabilities to 1.75 / 3, 1.25 / 3, 0.25 / 3 and 0.25 / 3.
    probs = [0.9, 0.1, 0.0, 0.0]
    data_dir = logged(
        [
            (1, "m", 1, probs),
            (1, "m", 2, probs),
            (2, "m", 2, None),
            (3, "m", 2, probs),
            (3, "new", 2, probs),
        ]
    )
    (row,) = rows(risks.recalibrate_probabilities(spark, data_dir, n_bins=2))
    assert row == pytest.approx((3, "m", 1, 1, -math.log(0.1), -math.log(1.25 / 3.5)))


def test_recalibration_reduces_log_loss_of_later_runs(spark, medium_dir):
    metrics_pdf = risks.recalibrate_probabilities(spark, medium_dir).toPandas()
    assert (
        metrics_pdf.n_rows @ metrics_pdf.corrected_log_loss
        < metrics_pdf.n_rows @ metrics_pdf.log_loss
    )


@pytest.mark.parametrize(
    "job", [risks.cost_sensitive_decisions, risks.recalibrate_probabilities]
)
def test_empty_prediction_log_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
