"""Tests for the quality filters. All low-quality text is synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadgrade.llm import quality, queries
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


def test_jensen_shannon_distance_matches_known_values():
    distances = quality.jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), [0.5, 0.5, 0]
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_report_matches_brute_force_counts_and_held_out_labels(
    spark, corpus_dir, small_dir, texts
):
    report = collect_by_id(queries.quality_report(spark, corpus_dir))
    assert {doc_id: row[1:7] for doc_id, row in report.items()} == {
        doc_id: brute_force.quality_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if not report[row["doc_id"]].base_failed]
    assert (
        np.mean([report[row["doc_id"]].kept == row["quality"] for row in labels])
        >= 0.97
    )


def test_rejects_low_quality_text_even_when_its_near_duplicates_dominate(spark):
    words = generate_prose("junk").split()
    low_quality = {
        "shouting": " ".join(words).upper(),
        "symbols": " | ".join(words),
        "keywords": " ".join(word for word in words if len(word) > 5),
    }
    texts = [generate_prose(seed, 30 + 10 * seed) for seed in range(60)]
    texts += [
        f"{i} {text}"
        for i in range(70)
        for text in (low_quality["symbols"], low_quality["keywords"])
    ]
    texts.append(low_quality["shouting"])
    docs_df = make_documents_df(spark, list(enumerate(texts)), clashing=True)
    profiles = quality.fit_language_profiles(docs_df)
    scored_rows = quality.with_quality_metrics(docs_df, profiles).collect()
    assert {row.doc_id for row in scored_rows if row.kept} == set(range(60))
    assert scored_rows[0][3 : 3 + len(CONFLICTING_COLUMN_NAMES)] == tuple(
        CONFLICTING_COLUMN_NAMES
    )

    unknown_lang_df = make_documents_df(
        spark, [(None, low_quality["keywords"])] * 2
    ).withColumn("lang", F.lit("xx"))
    assert quality.drop_low_quality(unknown_lang_df, profiles).count() == 2


def test_only_base_rules_apply_without_language_profiles(spark):
    scored_df = quality.with_quality_metrics(
        make_documents_df(spark, [(1, generate_prose(1).upper()), (2, "too short")]), {}
    )
    assert scored_df.orderBy("doc_id").select("kept", "word_distance").collect() == [
        (True, None),
        (False, None),
    ]
