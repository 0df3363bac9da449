"""Tests for secret scanning and its trigram prefilter. All credentials are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadgrade.llm import queries, secret_scan
from roadgrade.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm import brute_force
from tests.llm.corpus import (
    ACCESS_KEY,
    CONFLICTING_COLUMN_NAMES,
    DIGEST,
    collect_by_id,
    make_documents_df,
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "ab", "Abc", "[ab]", "[a-c]", "[^a]", ".", r"\d", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


def satisfies(text, term):
    if isinstance(term, str):
        return term in brute_force.lower(text)
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcA1é")),
        build_trigram_query(pattern),
    )


def test_trigram_query_contains_required_trigrams():
    query = build_trigram_query(r"(?i)api_?key\s*=.*end")
    assert [
        satisfies(text, query)
        for text in ("APIKEY end", "api_key end", "api key end", "apikey")
    ] == [1, 1, 0, 0]
    assert [
        rule.kind
        for rule in secret_scan.RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", [r"\p{L}+abc", "[a-z&&[^b]]cde", "[a[bc]]def", "abc|d", r"\Qabc\E"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_report_matches_brute_force_scan(spark, corpus_dir, texts):
    report = collect_by_id(queries.secret_report(spark, corpus_dir))
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        spans = brute_force.find_secrets(texts[doc_id])
        counts = Counter(span[0] for span in spans)
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            brute_force.sha256(labels),
            ",".join(labels),
        )


def test_index_finds_trigrams_across_block_boundaries_and_prunes_non_matches(spark):
    rows = [
        (shift, "x" * (secret_scan.BLOCK_BYTES - shift) + "AkIa") for shift in range(6)
    ]
    candidates_df = secret_scan.candidates(
        make_documents_df(spark, [*rows, (9, "aki only")]),
        {7: build_trigram_query("AKIA")},
    )
    assert sorted((row.key.doc_id, row.rules) for row in candidates_df.collect()) == [
        (shift, [7]) for shift in range(6)
    ]


def test_redacts_every_secret_type_and_preserves_other_content(spark):
    secrets = [
        f"token={DIGEST}",
        ACCESS_KEY + DIGEST,
        "ghp_" + "x" * 36,
        "xoxb-" + "x" * 12,
        "AIza" + "x" * 35,
        "sk_live_" + "x" * 16,
        "eyJxxxxxxxx.eyJxxxxxxxx.xx",
        "Authorization: Bearer " + "x" * 16,
        "://user:word@",
        "-----BEGIN PRIVATE KEY-----\nxxxx\n-----END PRIVATE KEY-----",
    ]
    rows = [(1, " \ufeff😀 ".join(secrets))] * 2 + [
        (1, "clean"),
        (None, f"é {DIGEST}\ufeff"),
        (2, None),
    ]
    rows.append((3, f"{DIGEST} " * 20_000))
    docs_df = make_documents_df(spark, rows, clashing=True)
    redacted_df = secret_scan.redact_secrets(docs_df, placeholder="#")
    secret_pattern = "|".join(map(re.escape, [*secrets, DIGEST]))
    expected = [
        (
            doc_id,
            text and re.sub(secret_pattern, "#", text),
            "en",
            *CONFLICTING_COLUMN_NAMES,
        )
        for doc_id, text in rows
    ]
    assert redacted_df.columns == docs_df.columns
    assert Counter(map(tuple, redacted_df.collect())) == Counter(expected)
