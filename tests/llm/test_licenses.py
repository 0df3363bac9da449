"""Tests for license detection."""

import pytest

from roadgrade.llm import queries
from roadgrade.llm.license_templates import LicenseTemplate
from roadgrade.llm.licenses import find_licenses
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents_df

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_license_report_matches_brute_force(spark, corpus_dir, texts):
    report = collect_by_id(queries.license_report(spark, corpus_dir))
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        words = brute_force.words(texts[doc_id])
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, ngram in enumerate(
                brute_force.ngrams(words, len(phrase.split()))
            )
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            first_start,
            last_start,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "gnu general public license version 3" in " ".join(words)
        )
        assert row.score == bool(row.labels)


def test_matches_edited_notices_across_diagonals_but_not_reordered_notices(spark):
    words = [f"w{i}" for i in range(30)]
    variants = {
        1: ["x", "y", *words, "z"],
        2: ["x", *words[:10], "new", "words", *words[10:20], *words[21:]],
        3: [words[0], "other", *words[2:28]],
        4: [*words[:12], *words[18:24], *words[12:18], *words[24:]],
        5: words[:15],
        None: words[3:],
    }
    rows = [(doc_id, " ".join(variant)) for doc_id, variant in variants.items()]
    docs = make_documents_df(spark, [*rows, rows[1], (1, None)], clashing=True)
    matches = find_licenses(
        docs, [LicenseTemplate("own", " ".join(words), 0.8)]
    ).select("doc_id", "start", "end", "similarity")
    assert {doc_id: row[1:] for doc_id, row in collect_by_id(matches).items()} == {
        1: (2, 32, 1.0),
        2: (1, 32, 0.9),
        3: (0, 28, 0.9),
        None: (0, 27, 0.9),
    }


def test_rejects_template_that_could_match_without_shared_ngram(spark):
    with pytest.raises(ValueError, match="in a row"):
        find_licenses(
            make_documents_df(spark, []), [LicenseTemplate("short", "public domain")]
        )
