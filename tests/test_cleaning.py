import math

import pytest

from roadgrade.errors import MissingColumnsError
from roadgrade.operators import cleaning
from roadgrade.operators.imputation import GroupImputer
from roadgrade.plans.cleaning import clean_accidents, clean_reports, parse_report_times
from roadgrade.plans.features import build_feature_table
from roadgrade.sources.store import Table
from roadgrade.sources.tables import read_table
from tests.support import physical_plan, rows


@pytest.fixture
def reports(spark):
    # Each synthetic report checks the relative order of two cleaning steps.
    return spark.createDataFrame(
        [
            ("r1", "OH", "2020-01-06 07:00:00", "Calm", None, 30.0, "X"),
            ("r2", "OH", "2020-01-07 08:00:00", "West", 9.0, 60.0, "X"),
            ("r3", "OH", "2020-01-07T08:00:00", "W", 9.0, 60.0, "X"),
            ("r4", "OH", "2020-01-08 09:00:00", None, None, math.nan, "X"),
            ("r5", "OH", "2019-01-09 10:00:00", "CALM", 2.0, 10.0, None),
            ("r6", "OH", "2020-02-03 11:00:00", "NNE", 4.0, None, "X"),
            ("r7", None, "2020-01-06 12:00:00", "S", 3.0, 50.0, "X"),
            (None, "CA", "2020-01-12 23:59:30.000000000", "Variable", 6.0, 70.0, "X"),
        ],
        """accident_id string, state string, start_time string, wind_direction string, wind_speed_mph double,
           temperature_f double, city string""",
    ).selectExpr("*", "'2020-06-01' AS end_time", "2 AS severity")


def test_cleaning_step_order_produces_expected_imputed_values(reports):
    clean_df = clean_reports(reports).select(
        "accident_id", "wind_direction", "wind_speed_mph", "temperature_f"
    )
    assert rows(clean_df) == [
        (None, "VAR", 6.0, 70.0),
        ("r1", "CALM", 0.0, 30.0),
        ("r2", "W", 9.0, 60.0),
        ("r4", "CALM", 5.0, 40.0),
    ]


def test_extra_column_is_used_in_null_checks_deduplication_and_features(reports):
    sensor_expr = "CASE accident_id WHEN 'r2' THEN 1D WHEN 'r3' THEN 2D WHEN 'r4' THEN double('NaN') END AS sensor"
    features_df = build_feature_table(reports.selectExpr("*", sensor_expr))
    assert rows(features_df.select("accident_id", "sensor", "indicators")) == [
        ("r2", 1.0, []),
        ("r3", 2.0, []),
    ]
    assert "city" not in features_df.columns


@pytest.mark.parametrize(
    "column", ["wind_direction", "state", "start_time", "end_time", "severity"]
)
def test_missing_required_column_raises(reports, column):
    with pytest.raises(MissingColumnsError, match=column):
        build_feature_table(reports.drop(column))


def test_recode_replaces_exact_matches_without_chaining(spark):
    df = spark.createDataFrame([("a",), ("b",), ("A",), ("ab",), (None,)], "x string")
    assert rows(cleaning.recode(df, "x", {"a": "b", "b": "c"})) == [
        (None,),
        ("A",),
        ("ab",),
        ("b",),
        ("c",),
    ]


def test_imputer_supports_integer_columns_and_breaks_ties_by_value(spark):
    values = [(1, 1, 10), (1, 2, 9), (1, None, None), (None, 5, 5), (None, None, None)]
    df = spark.createDataFrame(values, "g int, x int, m int")
    imputed_df = GroupImputer(["g"], means=["x"], modes=["m"]).fill(df, count_as="n")
    assert rows(imputed_df) == [
        (None, None, None, 0),
        (None, 5.0, 5, 0),
        (1, 2.0, 9, 0),
        (1, 1.5, 9, 2),
        (1, 1.0, 10, 0),
    ]


def test_rows_with_nulls_in_different_columns_are_distinct(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", None), ("a", "")], "x string, y string"
    )
    assert rows(cleaning.merge_copies(df, count_as="n")) == [
        (None, "a", 1),
        ("a", None, 2),
        ("a", "", 1),
    ]
    assert df.select(cleaning.content_digest(df, df.columns)).distinct().count() == 3


def test_rerun_overwrites_clean_and_quarantine_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    clean_accidents(spark, small_dir, str(tmp_path))
    clean_df = clean_accidents(spark, awkward_dir, str(tmp_path))
    assert rows(Table(spark, f"{tmp_path}/clean_reports").read()) == rows(clean_df)
    invalid_time_ids = rows(
        parse_report_times(spark, awkward_dir)
        .where("has_bad_time")
        .select("accident_id")
    )
    assert (
        rows(
            Table(spark, f"{tmp_path}/quarantined_reports").read().select("accident_id")
        )
        == invalid_time_ids
        != []
    )


def test_cleaning_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(clean_reports(read_table(spark, small_dir, "accidents")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
    assert not any(
        term in plan for term in ("Python", "Window", "SortMergeJoin", "wind_chill_f")
    )


def test_deduplication_compares_columns_dropped_from_output(spark):
    values = [
        (1, 7, "a", 0.0),
        (2, 7, "a", -0.0),
        (3, 7, "b", 0.0),
        (4, 7, None, 0.0),
        (5, 7, "", 0.0),
    ]
    df = spark.createDataFrame(
        [*values, (6, 8, "a", 0.0)], "id int, size int, note string, reading double"
    )
    deduplicated_df = cleaning.merge_copies(df, "id", "n", dropping=["note", "reading"])
    assert deduplicated_df.columns == ["id", "size", "n"]
    assert rows(deduplicated_df) == [
        (1, 7, 2),
        (3, 7, 1),
        (4, 7, 1),
        (5, 7, 1),
        (6, 8, 1),
    ]


@pytest.mark.parametrize("sieve_words", [1, 2**20])
def test_sparse_deduplication_matches_full_deduplication(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr("roadgrade.operators.joins.SIEVE_WORDS", sieve_words)
    values = [
        (1, "a", None, 0.0),
        (2, "a", None, -0.0),
        (3, None, "a", 0.0),
        (4, "b", "b", -0.0),
    ]
    values += [(row_id, str(row_id % 60), "c", None) for row_id in range(10, 100)]
    df = spark.createDataFrame(
        values, "id int, street string, city string, reading double"
    )
    assert repr(rows(cleaning.merge_sparse_duplicates(df, "id"))) == repr(
        rows(cleaning.merge_copies(df, "id"))
    )
