"""Tests for token counts and token records."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadgrade.llm import fragments, queries, token_records, tokens
from roadgrade.llm.batches import split_by_bytes
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'1aZéß\x00\x1c\x85\xa0\u2003\u3000\u2581漢😀",
    "  ",
    "'s",
    "the",
    " the",
    "<|endoftext|>",
    "<s>",
]


def load_reference_encoder(name):
    path = tokens.get_vocabulary_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids(texts):
    encode = load_reference_encoder(queries.BYTE_TOKENIZER)
    return {doc_id: encode(texts[doc_id]) for doc_id in sorted(texts)}


@pytest.fixture(
    scope="module",
    params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json", queries.PIECE_MODEL_FILE],
)
def encoders(request, spark):
    return tokens.get_shared_encoder(
        spark, tokens.get_vocabulary_path(request.param)
    )(), load_reference_encoder(request.param)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_into_fragments_preserves_tokens(encoders, batch):
    encoder, reference_encode = encoders
    expected = list(map(reference_encode, batch))
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(batch))
    ] == expected
    assert encoder.count(pa.array(batch)).to_pylist() == list(map(len, expected))


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 9] * 30 + ["x" * 299] + [""] * 300)
    assert [batch.stop - batch.start for batch in split_by_bytes(texts, 300)] == [
        30,
        1,
        300,
    ]


def test_full_cache_evicts_rare_fragments_without_changing_results():
    encoded = []
    cache = fragments.FragmentCache(
        lambda misses: encoded.extend(misses.to_pylist()) or pc.utf8_upper(misses),
        capacity=40,
    )
    for i in range(20):
        words = ["the", f"rare{i}", "the", f"rare{i - 10}"]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert (encoded.count("the"), encoded.count("rare9")) == (1, 2)


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, texts, ids):
    expected = {
        key: (key, len(texts[key].encode()), len(ids[key]), len(ids[key]) > 1024)
        for key in ids
    }
    assert collect_by_id(queries.token_count_report(spark, corpus_dir)) == expected


def test_counts_all_tokens_in_text_exceeding_batch_size(spark):
    docs_df = make_documents_df(
        spark, [(1, " word" * 2_000_000), (None, None), (None, None)], clashing=True
    )
    actual = (
        tokens.with_token_counts(
            docs_df, tokens.get_vocabulary_path(queries.BYTE_TOKENIZER)
        )
        .drop("text")
        .collect()
    )
    assert sorted(row[2:] for row in actual) == [
        (*CONFLICTING_COLUMN_NAMES, n_tokens) for n_tokens in (0, 0, 2_000_000)
    ]


def test_token_records_match_reference_tokenizer(
    spark, corpus_dir, ids, many_partitions
):
    offsets = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    expected = {
        doc_id: (
            doc_id,
            offset,
            len(token_ids) + 1,
            zlib.crc32(np.array([*token_ids, 2], "<u4")),
        )
        for (doc_id, token_ids), offset in zip(ids.items(), offsets)
    }
    assert collect_by_id(queries.token_record_report(spark, corpus_dir)) == expected


def test_shards_support_sequential_reads_without_index_and_shuffled_reads_with_index(
    spark, tmp_path
):
    rows = [
        (None, "no id"),
        (0, None),
        (0, None),
        *((doc_id, generate_prose(doc_id, 10)) for doc_id in range(1, 30)),
    ]
    path = tmp_path / "a b"
    tokenizer_path = tokens.get_vocabulary_path(queries.PIECE_MODEL_FILE)
    token_records.write_token_records(
        make_documents_df(spark, rows[::-1], clashing=True),
        str(path),
        tokenizer_path,
        70_000,
        3,
    )
    encode = load_reference_encoder(queries.PIECE_MODEL_FILE)
    expected = [(doc_id, [*encode(text or ""), 70_000]) for doc_id, text in rows]

    shards = sorted(path.glob("*/shards/*"))
    decoded_records = []
    data = b"".join(shard.read_bytes() for shard in shards)
    while data:
        end = struct.unpack_from("<Q", data)[0] + 16
        (doc_id, token_ids), data = token_records.decode_record(data[:end]), data[end:]
        decoded_records.append((doc_id, token_ids.tolist()))
    assert (len(shards), decoded_records) == (3, expected)

    shuffled_rows = (
        token_records.TokenRecords.open(spark, str(path)).read(shuffle_seed=1).collect()
    )
    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert shuffled_rows != sorted_rows
    assert [(row.doc_id, row.token_ids) for row in sorted_rows] == expected


def test_truncated_or_corrupted_record_fails_checksum():
    record = token_records.frame(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="checksum"):
                token_records.decode_record(corrupted)
