"""Test reports on a small synthetic dataset against hand-calculated results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadgrade.operators.statistics import find_best_thresholds
from roadgrade.plans import cleaning, insights, profiling, risks
from tests.support import query, rows


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    complete_row = query(
        "FROM accidents WHERE COLUMNS(*) IS NOT NULL LIMIT 1", small_dir
    ).to_pylist()[0]
    base_row = {
        name: 1.0 if isinstance(value, float) else value
        for name, value in complete_row.items()
    }
    base_row |= {
        "state": "AA",
        "side": "R",
        "start_time": "2020-01-06 08:00",
        "end_time": "2020-01-06 08:30",
    }

    def make_accident(accident_id, severity, **overrides):
        return base_row | {"accident_id": accident_id, "severity": severity} | overrides

    def make_message(message_id, minute, accident_id, severity):
        return make_accident(
            accident_id,
            severity,
            side="X",
            message_id=message_id,
            sent_at=datetime(2021, 1, 1, 0, minute),
        )

    def make_prediction(severity, probabilities):
        return {
            "run_id": 1,
            "model_name": "m",
            "severity": severity,
            "probabilities": probabilities,
        }

    tables = {
        "accidents": [
            make_accident("a", 2, temperature_f=10.0),
            make_accident("b", 2, temperature_f=10.0),
            make_accident("c", 2, temperature_f=40.0, zipcode=None),
            make_accident("d", 4, temperature_f=None, side="L", city="Bb"),
        ],
        "accident_feed": [
            *(
                make_message(*args, "new", severity)
                for *args, severity in [
                    (1, 0, None),
                    (2, 10, 2),
                    (3, 20, 3),
                    (4, 50, 3),
                ]
            ),
            *[make_message(5, 7, "a", 4)] * 2,
        ],
        "holdout_probabilities": [
            make_prediction(1, [0.5, 0, 0.5, 0]),
            make_prediction(3, [0.5, 0, 0.5, 0]),
            make_prediction(3, [0, 0, 1, 0]),
            make_prediction(3, [0, 0, 100, 0]),
        ],
    }
    output_dir = tmp_path_factory.mktemp("worked")
    for name, records in tables.items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_cleaning_losses(spark, data_dir):
    assert rows(cleaning.cleaning_losses(spark, data_dir)) == [
        ("AA", 2, 3, 1, 1, 1, 1 / 3),
        ("AA", 4, 1, 0, 0, 1, 1.0),
    ]


def test_imputation_error(spark, data_dir):
    # Leave-one-out mean imputation of the three temperatures gives absolute errors of 15, 15 and 30.
    error_row = (
        profiling.imputation_error(spark, data_dir)
        .where("feature = 'temperature_f'")
        .first()
    )
    assert error_row[1:] == pytest.approx((3, math.sqrt(450), math.sqrt(450)))


def test_category_drift_deduplicates_feed_by_accident(spark, data_dir):
    drift_rows = rows(
        profiling.category_drift(spark, data_dir).where("column_name = 'side'")
    )
    assert [row[1:6] for row in drift_rows] == [
        ("L", 1, 0, 0.25, 0),
        ("R", 3, 0, 0.75, 0),
        ("X", 0, 2, 0, 1),
    ]


def test_state_summary(spark, data_dir):
    summary_df = insights.state_severity_summary(spark, data_dir)
    assert [row[:3] for row in rows(summary_df)] == [("AA", 2, 1), ("AA", 4, 1)]
    assert rows(summary_df.select("mean_duration_min")) == [(30,), (30,)]


def test_grading_delay(spark, data_dir):
    assert rows(risks.feed_grading_delay(spark, data_dir)) == [
        ("archived", 4, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0),
        ("new", 3, 1, 1, 1, 1, 10, 10, 10, 20, 20, 20),
    ]


def test_probability_metrics(spark, data_dir):
    metrics = risks.probability_metrics_report(spark, data_dir).first()
    assert metrics[2:] == pytest.approx((3, 1, 2 * math.log(2) / 3, 1 / 3, 0.75))


def test_calibration(spark, data_dir):
    bins_df = risks.severity_calibration(spark, data_dir).where("class_label = 3")
    assert [row[3:] for row in rows(bins_df)] == [
        (5, 2, 1, 0.5, 0.5, 0),
        (9, 1, 1, 1, 1, 0),
    ]


def test_alert_thresholds(spark, data_dir):
    assert [
        row[2:]
        for row in rows(risks.severe_alert_thresholds(spark, data_dir, (50, 51)))
    ] == [
        (50, 1.0, 1, 1, 1.0, 0.5, 0.0),
        (51, 0.5, 3, 2, 2 / 3, 1.0, 1.0),
    ]


def test_finds_best_threshold_with_high_cardinality_labels(spark):
    # Half the rows have unique classes and the rest share one: child purity scores are 1 and 1,000 vs. 500.5 unsplit.
    df = spark.range(2000).selectExpr("id AS x", "least(id, 1000) AS label")
    assert find_best_thresholds(df, ["x"], "label", 1).first()[1:] == pytest.approx(
        (999, 1000, 1000, 500.5 / 2000)
    )
