"""Tests for the corpus pipeline, and for every report on empty input and after executor loss.

The injected texts are synthetic.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadgrade.llm import pieces, queries
from roadgrade.sources.tables import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DIGEST,
    collect_by_id,
    make_documents_df,
    generate_prose,
)
from tests.support import simulate_executor_loss

REPORT_QUERIES = [
    queries.license_report,
    queries.secret_report,
    queries.page_texts,
    queries.quality_report,
    queries.url_verdicts,
    queries.piece_encodings,
    queries.near_duplicate_report,
    queries.token_count_report,
    queries.token_record_report,
    queries.contamination_report,
    corpus_pipeline.run,
]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {i: generate_prose(i, 1500) for i in range(20)} | {
        None: generate_prose("no id")
    }
    question = generate_prose("question", 20)
    dirty_rows = [
        (100, generate_prose("junk").replace(" ", "### ")),
        (101, None),
        (102, clean_texts[1]),
        (103, clean_texts[2] + " extra"),
        (3, clean_texts[3]),
        (104, f"{generate_prose('leak')} {question.lower()}"),
        (105, f"{generate_prose('secret')} token={DIGEST}"),
    ]
    docs = make_documents_df(spark, [*clean_texts.items(), *dirty_rows], clashing=True)
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [(0, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.dtypes[: -len(pieces.ENCODING_FIELDS)] == docs.dtypes
    rows = collect_by_id(result)
    assert {doc_id: row.text for doc_id, row in rows.items()} == clean_texts | {
        105: f"{generate_prose('secret')} [REDACTED]"
    }
    for row in rows.values():
        assert row[3 : len(docs.columns)] == (*CONFLICTING_COLUMN_NAMES, len(row.text))
        assert row.round_trip


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_report_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, report):
    assert report(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_report_is_recomputed_after_executor_loss(spark, corpus_dir, report):
    result = report(spark, corpus_dir)
    expected = collect_by_id(result)
    simulate_executor_loss(spark)
    assert collect_by_id(result) == expected != {}
