import numpy as np
import pytest
from roadgrade.operators import metrics
from roadgrade.plans.evaluation import bootstrap_precision_interval
from roadgrade.plans.evaluation_sql import IS_VALID_PREDICTION
from tests.support import query

LABELS = [1, 2, 2, 2, 2, 2, 3, 3, 3, 4]
PREDICTIONS = [2, 2, 2, 2, 2, 3, 3, 3, 2, 3]


def weighted_precision(labels, predictions):
    correct = predictions[labels == predictions]
    return sum(
        (labels == c).mean() * (correct == c).sum() / (predictions == c).sum()
        for c in set(correct)
    )


def test_metrics_match_known_values_and_ignore_null_rows(spark):
    scored = spark.createDataFrame(
        [*zip(LABELS, PREDICTIONS), (None, 1), (5, None)], "label int, predicted int"
    )
    assert metrics.evaluate(scored, "label").first().asDict() == pytest.approx(
        {
            "n_rows": 10,
            "accuracy": 0.6,
            "weighted_precision": 0.483333,
            "weighted_recall": 0.6,
            "weighted_f1": 0.535065,
            "balanced_accuracy": 0.366667,
            "n_classes": 4,
            "majority_share": 0.5,
        },
        abs=1e-6,
    )


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="unknown metric"):
        metrics.aggregate_metric("luck")


def test_confidence_intervals_match_row_level_bootstrap(spark, awkward_dir):
    intervals = bootstrap_precision_interval(spark, awkward_dir).collect()
    assert sorted(intervals) == sorted(
        bootstrap_precision_interval(spark, awkward_dir).collect()
    )
    valid_predictions = query(
        f"FROM holdout_predictions WHERE {IS_VALID_PREDICTION}", awkward_dir
    )
    groups = valid_predictions.to_pandas().groupby(["run_id", "model_name"])
    assert len(intervals) == groups.ngroups
    for interval in intervals:
        group = groups.get_group((interval.run_id, interval.model_name))
        labels, predictions = group.severity.to_numpy(), group.predicted.to_numpy()
        resamples = np.random.default_rng(0).integers(
            len(group), size=(1000, len(group))
        )
        low, high = np.quantile(
            [weighted_precision(labels[idx], predictions[idx]) for idx in resamples],
            [0.025, 0.975],
        )
        assert interval.n_rows == len(group)
        assert interval.weighted_precision == pytest.approx(
            weighted_precision(labels, predictions)
        )
        assert (interval.ci_low, interval.ci_high) == pytest.approx(
            (low, high), abs=(high - low) / 8 + 1 / len(group)
        )
