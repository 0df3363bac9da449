"""Tests for benchmark decontamination."""

from roadgrade.llm import decontamination, findings, queries
from roadgrade.operators import joins
from roadgrade.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents_df


def test_contamination_report_matches_brute_force(spark, corpus_dir, tables, texts):
    report = collect_by_id(queries.contamination_report(spark, corpus_dir))
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        matched_positions, item_ids = brute_force.find_contamination(
            text, tables["benchmark"]
        )
        n_words = len(brute_force.words(text))
        assert report[doc_id][1:] == (
            n_words,
            len(matched_positions),
            len(item_ids),
            brute_force.sha256(item_ids),
            bool(matched_positions),
        )


def test_finds_edited_benchmark_items_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(findings, "MAX_FILTER_SLOTS", 1)
    item_words = [f"w{i}" for i in range(21)]

    def replace_words(*positions):
        return " ".join(
            "x" if position in positions else word
            for position, word in enumerate(item_words)
        )

    rows = [
        (1, f"a b {replace_words()}"),
        (2, replace_words(0, 20)),
        (None, replace_words(3, 9)),
    ]
    rows += [(4, replace_words(3, 9, 15)), (5, "w1 w2 w3")]
    benchmark = create_small_df(
        spark, [(None, replace_words())], "item_id long, text string"
    )
    docs = make_documents_df(spark, rows * 2, clashing=True)
    matches = decontamination.find_benchmark_passages(
        docs, benchmark, None, min_containment=0.8, shingle_words=2
    )
    assert collect_by_id(matches.select("doc_id", "start", "end", "containment")) == {
        1: (1, 2, 23, 1.0),
        2: (2, 0, 21, 0.9),
        None: (None, 0, 21, 0.8),
    }
