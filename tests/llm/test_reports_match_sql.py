"""Compare the exactly reproducible columns of the corpus reports with reference SQL."""

import pytest

from roadgrade.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.fixture(params=["medium_dir", "empty_corpus_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_contamination(spark, data_dir):
    assert_matches_sql(
        queries.contamination_report(spark, data_dir),
        queries_sql.CONTAMINATION_SQL,
        data_dir,
    )


def test_license_phrases(spark, data_dir):
    report_df = queries.license_report(spark, data_dir).drop("labels", "score")
    assert_matches_sql(report_df, queries_sql.LICENSE_PHRASES_SQL, data_dir)


def test_secret_counts(spark, data_dir):
    report_df = queries.secret_report(spark, data_dir).drop("base_sha256", "spans")
    assert_matches_sql(report_df, queries_sql.SECRET_COUNTS_SQL, data_dir)
