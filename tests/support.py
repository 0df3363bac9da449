"""Helpers for comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema


def query(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def rows(df):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the SQL result, with a 1e-9 relative tolerance for floats."""
    expected = query(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    actual = rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def expected_train_counts(labels):
    """Return the expected number of training rows per class for an 80/20 stratified split."""
    class_counts = Counter(labels)
    total = sum(class_counts.values())
    n_train = total - -(-total // 5)
    quotas = Counter(
        {label: count * n_train // total for label, count in class_counts.items()}
    )
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(class_counts[label] * n_train % total), label),
    )
    return quotas + Counter(by_remainder[: n_train - sum(quotas.values())])


def assert_stratified(pdf):
    assert Counter(pdf.severity[pdf.split == "train"]) == expected_train_counts(
        pdf.severity
    )


def assert_beats_majority_baseline(pdf):
    """Assert that accuracy exceeds the majority-class baseline by at least five percentage points."""
    assert (pdf.predicted == pdf.severity).mean() >= pdf.severity.value_counts(
        normalize=True
    ).max() + 0.05


def assert_rules_hold(
    rules_df, pdf, label_col, max_depth, min_samples_leaf, min_samples_split
):
    """Route the rows of `pdf` through the decision tree and check each node's statistics, size and depth."""
    nodes = {node.node_path: node for node in rules_df.collect()}
    assert len(nodes) > 1
    stack = [("T", pdf)]
    while stack:
        path, node_pdf = stack.pop()
        node, class_proportions = (
            nodes.pop(path),
            node_pdf[label_col].value_counts(normalize=True).sort_index(),
        )
        assert (node.n_rows, node.predicted) == (
            len(node_pdf),
            class_proportions.idxmax(),
        )
        assert node.gini == pytest.approx(1 - (class_proportions**2).sum())
        assert node.n_rows >= min_samples_leaf
        if node.feature is not None:
            assert node.n_rows >= min_samples_split
            assert len(path) <= max_depth
            left_mask = node_pdf[node.feature] <= node.threshold
            stack += [
                (path + "L", node_pdf[left_mask]),
                (path + "R", node_pdf[~left_mask]),
            ]
    assert not nodes


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    for rdd in sc._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sorted_rows(table):
    def sort_key(row):
        floats = [
            (math.isnan(value), 0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]
        exact = [
            (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact, floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
