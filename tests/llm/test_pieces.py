"""Tests for SentencePiece encoding and decoding."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadgrade.llm import fragments, lattice, pieces, queries
from roadgrade.llm.tokens import read_vocabulary, get_vocabulary_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

# Appending this protobuf field to a model file makes SentencePiece load it as a unigram model.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel(read_vocabulary(path))


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def enumerate_segmentations(model, processor, text):
    if not text:
        yield (), 0.0
    for length in range(1, len(text) + 1):
        if (piece_id := model.spellings.get(text[:length])) is not None:
            ids = (piece_id,)
        elif length == 1:
            piece_id = processor.unk_id()
            ids = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        else:
            continue
        for suffix_ids, suffix_score in enumerate_segmentations(
            model, processor, text[length:]
        ):
            yield ids + suffix_ids, model.scores[piece_id] + suffix_score


def expand_encoding(encoding):
    scores_by_ids = {tuple(encoding["piece_ids"]): encoding["score"]}
    for alternative in encoding["alternatives"]:
        ids = list(encoding["piece_ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["n_replaced"]] = edit["piece_ids"]
        scores_by_ids[tuple(ids)] = alternative["score"]
    return scores_by_ids


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("the a.\né\U000e0001", max_size=11), min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_n_best_matches_brute_force(model, library, texts, n_best):
    for text, encoding in zip(texts, model.encode(pa.array(texts), n_best).to_pylist()):
        candidates = dict(enumerate_segmentations(model, library, text and f" {text}"))
        actual = expand_encoding(encoding)
        assert (
            list(actual.values()) == sorted(candidates.values(), reverse=True)[:n_best]
        )
        assert actual.items() <= candidates.items()
        assert encoding["round_trip"]


def test_n_best_with_stored_scores_matches_sentencepiece(path, monkeypatch):
    monkeypatch.setattr(
        pieces, "_log_probabilities", lambda stored_scores, is_normal: stored_scores
    )
    model_proto = read_vocabulary(path) + UNIGRAM_MODEL_TYPE_BYTES
    unigram = SentencePieceProcessor(model_proto=model_proto)
    text = "Forward scores guide the search"
    expected = [
        sum(map(unigram.get_score, ids))
        for ids in unigram.nbest_encode_as_ids(text, 10)
    ]
    assert (
        list(
            expand_encoding(
                pieces.PieceModel(model_proto).encode(pa.array([text]), 10)[0].as_py()
            ).values()
        )
        == expected
    )


def test_n_best_search_stays_tractable_with_tied_scores(model):
    for encoding in model.encode(pa.array(["a" * 4001, "tie " * 5000]), 6).to_pylist():
        assert len(expand_encoding(encoding)) == 6


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("theaQ7 .\né漢\U000e0001", max_size=40), min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_fragment_splitting_and_path_pruning_preserve_results(
    model, library, texts, n_best
):
    unsplit_encodings = model.encode(pa.array(texts), n_best).to_pylist()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fragments, "LONG_FRAGMENT_BYTES", 0)
        patch.setattr(lattice, "SEARCH_ROOM", 0)
        split_encodings = model.encode(pa.array(texts), n_best).to_pylist()
    for text, expected, actual in zip(texts, unsplit_encodings, split_encodings):
        assert actual["piece_ids"] == expected["piece_ids"]
        assert list(expand_encoding(actual).values()) == list(
            expand_encoding(expected).values()
        )
        assert {library.decode(list(ids)) for ids in expand_encoding(actual)} == {text}
        assert (
            actual["standard_ids"] == expected["standard_ids"] == library.encode(text)
        )


def test_long_text_without_spaces_produces_short_edits(model, library):
    text = "漢字かなthere7another" * 20_000
    encoding = model.encode(pa.array([text]), 4)[0].as_py()
    assert [
        len(edit["piece_ids"]) < 10
        for alternative in encoding["alternatives"]
        for edit in alternative["edits"]
    ] == [True] * 3
    assert encoding["round_trip"]
    assert encoding["standard_ids"] == library.encode(text)


def test_report_round_trips_through_sentencepiece(spark, corpus_dir, texts, library):
    report = collect_by_id(queries.piece_encodings(spark, corpus_dir))
    for doc_id, text in texts.items():
        assert {
            library.decode(list(ids)) for ids in expand_encoding(report[doc_id])
        } == {text.replace("\u2581", " ")}
        assert report[doc_id].round_trip == ("\u2581" not in text)
        assert report[doc_id].standard_ids == library.encode(text)
    n_bpe_pieces = sum(len(library.encode(text)) for text in texts.values())
    assert sum(row.n_pieces for row in report.values()) == pytest.approx(
        n_bpe_pieces, rel=0.02
    )


def test_every_alternative_decodes_on_spark(spark, path):
    rows = [(1, generate_prose(1, 20)), (1, generate_prose(1, 20)), (None, " 😀\x00 x")]
    encoded = pieces.encode_pieces(
        make_documents_df(spark, rows, clashing=True), path, n_best=3
    )
    assert encoded.columns[3:] == [*CONFLICTING_COLUMN_NAMES, *pieces.ENCODING_FIELDS]
    expanded = encoded.select(
        F.col("text").alias("given"), "piece_ids", F.inline("alternatives")
    )
    expanded = expanded.withColumn(
        "piece_ids", pieces.apply_edits(F.col("piece_ids"), F.col("edits"))
    )
    assert [
        row.text == row.given for row in pieces.decode_pieces(expanded, path).collect()
    ] == [True] * 6


def test_decode_handles_edge_case_ids(model, library):
    id_lists = [
        [],
        [1, *library.encode("a b"), 2],
        [library.piece_to_id("<0xFF>")],
        None,
    ]
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        "",
        "a b",
        "\ufffd",
        None,
    ]
